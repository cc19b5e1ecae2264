"""Top-k metrics per checkpoint over a stream of evaluation documents.

Per document the example flag and its four ratios are plain expressions; a
stateful aggregation keeps per-checkpoint sums (one small state row per run and
step). There is no watermark, so documents arriving days late still update their
checkpoint. Each micro-batch writes the sums of all checkpoints, a short table, as
the new version of the metrics; a replayed one writes the same sums again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagset.operators import predictions as P
from tagset.operators.versions import Versions
from tagset.sources.tables import EVALUATIONS
from tagset.streaming.triggers import apply_trigger

KEYS = ["run_id", "step"]
# The state holds one row per checkpoint, so a few partitions suffice at any
# input volume (partial sums are combined before the shuffle).
STATE_PARTITIONS = 8


def checkpoint_sums(docs: DataFrame, k: int | None = P.DEFAULT_K) -> DataFrame:
    """Per checkpoint: examples and the sums of the four per-example ratios."""
    scored = P.score_documents(docs, k)
    ex = F.col("is_example")
    p, t, h = F.col("p"), F.col("t"), F.col("h")
    return scored.groupBy(*KEYS).agg(
        F.count_if(ex).cast("bigint").alias("examples"),
        F.sum(F.when(ex, h / p)).alias("sum_precision"),
        F.sum(F.when(ex, h / t)).alias("sum_recall"),
        F.sum(F.when(ex, 2 * h / (p + t))).alias("sum_f1"),
        F.sum(F.when(ex, h / (p + t - h))).alias("sum_accuracy"),
    )


def start_checkpoint_metrics(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    k: int = P.DEFAULT_K,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start the stream over Parquet evaluation documents arriving in ``source_path``.

    ``state_partitions`` is recorded in the checkpoint when the query first starts
    and kept on every restart; the session setting is changed only while starting.
    """
    reader = spark.readStream.schema(EVALUATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    sums = checkpoint_sums(reader.parquet(source_path), k)
    table = Versions(spark, table_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch)

    writer = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = apply_trigger(writer, available_now, interval)
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def read_checkpoint_metrics(spark: SparkSession, table_path: str, k: int = P.DEFAULT_K) -> DataFrame:
    """Current metrics: means are the kept sums divided by the example count."""
    current = Versions(spark, table_path).read()
    n = F.col("examples")

    def mean(c: str):
        return F.when(n > 0, F.col(c) / n)

    return current.select(
        *KEYS, F.lit(k).cast("int").alias("k"), "examples",
        mean("sum_precision").alias("precision"), mean("sum_recall").alias("recall"),
        mean("sum_f1").alias("f1"), mean("sum_accuracy").alias("accuracy"),
    )

