"""Evaluation documents from JSON Lines or Parquet, always with the declared schema.

Declaring the schema matters for ``scores``: inferred from JSON it would become a
struct with one field per label; declared, it stays ``map<string,double>``.
Timestamps are ISO-8601 text with microseconds; NaN is accepted as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagset.sources.tables import EVALUATIONS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "allowNonNumericNumbers": "true", "mode": "FAILFAST"}


def read_evaluations(spark: SparkSession, path: str | None = None, fmt: str = "json", **options) -> DataFrame:
    """Load evaluation documents in ``fmt`` with the declared schema.

    ``fmt`` is any Spark source: ``json`` and ``parquet`` read ``path``; a connector
    configured only through ``options`` (a document store, say) is read without one.
    """
    reader = spark.read.format(fmt).schema(EVALUATIONS)
    if fmt == "json":
        reader = reader.options(**JSON_OPTIONS)
    reader = reader.options(**options)
    return reader.load(path) if path is not None else reader.load()


def write_evaluations_json(df: DataFrame, path: str) -> None:
    """Write documents as JSON Lines that :func:`read_evaluations` reads back exactly."""
    df.write.mode("errorifexists").options(
        timestampFormat=TIMESTAMP_FORMAT, ignoreNullFields="false"
    ).json(path)
