"""Keyword occurrence counts over a stream of metadata files.

The counts are Spark's own streaming aggregation. Its state lives in RocksDB, on disk,
so the number of distinct tokens may exceed an executor's memory. Each micro-batch
writes all counts as the new version of the table; a replayed one writes the same
counts again, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagset.operators import tags as TG
from tagset.operators.versions import Versions
from tagset.sources.tables import ITEM_META
from tagset.streaming.triggers import apply_trigger

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_tag_counts(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet metadata files arriving in ``source_path``."""
    reader = spark.readStream.schema(ITEM_META)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = TG.tag_counts(TG.item_tag_pairs(reader.parquet(source_path)))
    table = Versions(spark, table_path)
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: table.write(batch))
        .option("checkpointLocation", checkpoint_path)
    )
    # The query keeps the state store that is set when it starts.
    previous = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return apply_trigger(writer, available_now, interval).start()
    finally:
        spark.conf.set(STATE_STORE, previous)


def read_tag_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current ``(tag, count)``."""
    return Versions(spark, table_path).read().select("tag", "count")
