"""Keeping derived tables current: the manifest and the evaluation documents.

* manifest upsert: the manifest table keyed by item id follows each
  recomputation (insert new, update changed, delete vanished, keep equal rows);
* current documents: one document per (run, step, item), the latest stored
  (greatest ``created_at``, then greatest ``eval_id``) winning; merging the same
  documents again, in any order or batching, gives the same table;
* evaluation store: documents appended to a table partitioned by run and step,
  each ``eval_id`` stored once.

The document tables are plain partitioned Parquet. A write that stops midway can leave
some checkpoints merged and others not; repeating the merge completes it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagset.operators.indexing import broadcast_if_small
from tagset.operators.versions import Versions, merge_by_key
from tagset.plans.catalogue import Catalogue
from tagset.session import checkpointed, scratch_path
from tagset.sources.tables import EVALUATIONS, read_table

CHECKPOINT = ["run_id", "step"]
DOCUMENT_KEY = ["run_id", "step", "item_id"]
CURRENT_COLUMNS = ["eval_id", "run_id", "step", "item_id", "scores", "truth", "created_at"]


def latest_documents(docs: DataFrame) -> DataFrame:
    """One document per (run, step, item): greatest ``created_at``, then ``eval_id``.

    ``max_by`` keeps one candidate per key in each task before the shuffle, so a
    key with many stored copies costs one buffer, not one group.
    """
    cols = [c for c in docs.columns if c not in DOCUMENT_KEY]
    best = docs.groupBy(*DOCUMENT_KEY).agg(
        F.max_by(F.struct(*cols), F.struct("created_at", "eval_id")).alias("d")
    )
    return best.select(*DOCUMENT_KEY, *[F.col(f"d.{c}").alias(c) for c in cols])


class CheckpointTable:
    """Evaluation documents in Parquet folders, one for each run and step."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        """All documents; filters on run and step choose folders."""
        stored = T.StructType([f for f in self.schema if f.name not in CHECKPOINT])
        stored = T.StructType([*stored, *(self.schema[c] for c in CHECKPOINT)])
        try:
            rows = self.spark.read.schema(stored).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)  # nothing written yet
        # A folder cannot be named after an empty string, so it is read back as null.
        run_id = F.coalesce("run_id", F.lit("")).alias("run_id")
        return rows.select(*(run_id if c == "run_id" else c for c in self.schema.names))

    def of_same_checkpoints(self, documents: DataFrame) -> DataFrame:
        """Stored documents whose run and step occur in ``documents``.

        The join chooses folders at run time; their list never becomes part of the plan.
        """
        touched = checkpointed(documents.select(*CHECKPOINT).distinct())
        return self.read().join(broadcast_if_small(touched), CHECKPOINT, "left_semi")

    def write(self, documents: DataFrame, mode: str) -> None:
        """``append`` adds documents; ``overwrite`` replaces the checkpoints they are of."""
        (
            documents.select(*self.schema.names)
            .hint("rebalance", *CHECKPOINT)  # else every task writes into every folder
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*CHECKPOINT)
            .parquet(self.path)
        )


def current_documents_table(spark: SparkSession, path: str) -> CheckpointTable:
    """The current-document table at ``path``."""
    return CheckpointTable(spark, path, T.StructType([EVALUATIONS[c] for c in CURRENT_COLUMNS]))


def upsert_documents(table: CheckpointTable, docs: DataFrame) -> dict[str, int]:
    """Merge documents into the current-document table.

    Only the checkpoints with a new winner are rewritten, from a checkpointed copy
    because they are read and replaced in one go. A merge that changes no winner writes
    nothing, so repeating it is a no-op.
    """
    incoming = docs.select(*CURRENT_COLUMNS)
    current = table.of_same_checkpoints(incoming)
    latest = checkpointed(latest_documents(current.unionByName(incoming)).select(*CURRENT_COLUMNS))
    old = table.of_same_checkpoints(latest).select(*DOCUMENT_KEY, F.col("eval_id").alias("_old"))
    new = latest.join(old, DOCUMENT_KEY, "left").where(~F.col("eval_id").eqNullSafe(F.col("_old")))
    changed = checkpointed(new.groupBy(*CHECKPOINT).agg(F.count("*").alias("n")))
    total = changed.agg(F.sum("n")).first()[0] or 0
    if total:
        touched = broadcast_if_small(changed.select(*CHECKPOINT))
        table.write(latest.join(touched, CHECKPOINT, "left_semi"), "overwrite")
    return {"changed": total}


def evaluation_store(spark: SparkSession, path: str) -> CheckpointTable:
    """The evaluation document store at ``path``."""
    return CheckpointTable(spark, path, EVALUATIONS)


def store_new_documents(store: CheckpointTable, docs: DataFrame) -> int:
    """Append documents whose ``eval_id`` is not stored yet; returns rows added.

    A stored copy of a document sits in the same run and step, so only the folders of
    the new documents' checkpoints are read for the check.
    """
    once = docs.dropDuplicates(["eval_id"])
    stored = store.of_same_checkpoints(docs).select("eval_id")
    new = checkpointed(once.join(stored, "eval_id", "left_anti"))
    count = new.count()
    if count:
        store.write(new, "append")
    return count


# ---- named queries -------------------------------------------------------------

def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the recomputed manifest into its keyed table (twice: the second merge
    changes nothing) and return the table."""
    table = Versions(spark, scratch_path(spark, "manifest-table"))
    manifest = checkpointed(Catalogue(spark, data_dir).manifest())
    merge_by_key(table, manifest, ["item_id"])
    merge_by_key(table, manifest, ["item_id"])
    return table.read().select("item_id", "tags", "url")


def evaluation_document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every stored document into the current-document table, then again."""
    table = current_documents_table(spark, scratch_path(spark, "current-documents"))
    docs = read_table(spark, data_dir, "evaluations")
    upsert_documents(table, docs)
    upsert_documents(table, docs)
    return table.read()


def evaluation_store_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all documents to the partitioned store, then again (nothing is added
    twice), and return the stored table."""
    store = evaluation_store(spark, scratch_path(spark, "evaluation-store"))
    docs = read_table(spark, data_dir, "evaluations")
    store_new_documents(store, docs)
    store_new_documents(store, docs)
    return store.read()
