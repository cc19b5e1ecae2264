"""The current-document table kept up to date from a stream of evaluation documents.

Every micro-batch is merged with the latest-wins rule (greatest ``created_at``,
then ``eval_id``); because the rule does not depend on arrival order, a replayed
micro-batch or a late document can only leave the table as the full merge would.
Only the checkpoints a micro-batch touches are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagset.plans.tables import current_documents_table, upsert_documents
from tagset.sources.tables import EVALUATIONS
from tagset.streaming.triggers import apply_trigger


def start_evaluation_upsert(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(EVALUATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    docs = reader.parquet(source_path)
    table = current_documents_table(spark, table_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_documents(table, batch)

    writer = docs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = apply_trigger(writer, available_now, interval)
    return writer.start()


def read_current_documents(spark: SparkSession, table_path: str) -> DataFrame:
    return current_documents_table(spark, table_path).read()

