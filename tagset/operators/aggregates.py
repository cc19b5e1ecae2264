"""Generic keyed aggregates: best row per key and skew-safe row replication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows emitted per generated chunk when replicating a counted group.
REPLICATE_CHUNK = 10_000


def argmax_by_key(df: DataFrame, key: str, score: str, payload: str) -> DataFrame:
    """The payload with the highest score per key, and that score.

    Null (and NaN) scores are dropped first; a tie goes to the greatest payload.
    ``max(struct(score, payload))`` is combined map-side, so a huge key costs one
    small buffer per task rather than one big group.
    """
    cond = F.col(score).isNotNull()
    if isinstance(df.schema[score].dataType, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(score)
    best = df.where(cond).groupBy(key).agg(F.max(F.struct(score, payload)).alias("_b"))
    return best.select(key, F.col(f"_b.{payload}").alias(payload), F.col(f"_b.{score}").alias(score))


def replicate_rows(groups: DataFrame, columns: Sequence[str], times: str,
                   chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Emit each row of ``groups`` ``times`` times, keeping ``columns``.

    Copies are produced in chunks of at most ``chunk`` rows, and the chunks of one
    group are spread over tasks, so no array longer than ``chunk`` is built and a
    group holding a large share of the data is not emitted by a single task.
    """
    n = F.col(times)
    chunks = groups.where(n > 0).select(
        *columns, n.alias("_n"),
        F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("bigint"))).alias("_chunk"),
    )
    spread = chunks.repartition(*[F.col(c) for c in columns], F.col("_chunk"))
    start = F.col("_chunk") * chunk
    stop = F.least(start + chunk, F.col("_n")) - 1
    return spread.select(*columns, F.explode(F.sequence(start, stop)).alias("_copy")).drop("_copy")


def first_reason(checks: Sequence[tuple[str, object]]):
    """The name of the first check whose condition holds, else null."""
    expr = None
    for reason, cond in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr
