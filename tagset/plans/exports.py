"""File exports of the training-set job and their read-back checks.

* label map: ``index<TAB>tag`` lines without header, in index order, one file;
* tag counts: ``tag<TAB>count`` with header, most frequent first, one file;
* vocabulary rebuilt from a saved count file read by its header;
* training records: manifest items joined to their image bytes, as TFRecord shards.

Every export goes to a new folder under the session's shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagset.functions.tags import is_label_token, tokens
from tagset.operators import tags as T
from tagset.operators import validation as V
from tagset.operators.indexing import is_small, likely_members
from tagset.operators.versions import Versions
from tagset.plans.catalogue import THRESHOLD, URL_PREFIX, Catalogue, run_training_set_job
from tagset.session import checkpointed, scratch_path
from tagset.sources import tsv
from tagset.sources import tfrecord
from tagset.sources.tables import ITEM_META, TAG_TOP_ITEMS



def _count_order():
    return [F.col("count").desc(), F.col("tag").asc()]


def write_label_map(vocabulary: DataFrame, path: str) -> None:
    """One headerless file of ``index, tag`` in ascending index."""
    tsv.write_tsv(vocabulary.select("index", "tag"), path, header=False, single_file=True,
                  order=["index"])


def read_label_map(spark: SparkSession, path: str) -> DataFrame:
    """``(line, index, tag)`` of a label map file."""
    lines = tsv.read_tsv_positional(spark, path, ["index", "tag"])
    return tsv.with_line_numbers(lines).select(
        "line", F.col("index").cast("bigint").alias("index"), "tag"
    )


def write_tag_counts(counts: DataFrame, path: str) -> None:
    """One file with header ``tag, count``, most frequent first, nothing trimmed."""
    tsv.write_tsv(counts.select("tag", "count"), path, header=True, single_file=True,
                  order=_count_order())


def read_tag_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(line, tag, count)`` of a count file; line 1 is the first data line."""
    lines = tsv.read_tsv_header(spark, path)
    return tsv.with_line_numbers(lines).select(
        "line", "tag", F.col("count").cast("bigint").alias("count")
    )


def vocabulary_from_counts_file(spark: SparkSession, path: str, threshold: int = THRESHOLD) -> DataFrame:
    """Rebuild the indexed vocabulary from a saved count file.

    Counts are read as text and cast to whole numbers before comparing, so '1182'
    is larger than '555'. Tags that cannot be labels are dropped.
    """
    counts = tsv.read_tsv_header(spark, path).select(
        "tag", F.col("count").try_cast("bigint").alias("count")
    )
    kept = counts.where(
        F.col("tag").isNotNull() & is_label_token(F.col("tag")) & (F.col("count") > F.lit(threshold))
    )
    return T.index_vocabulary(kept)


def training_records(manifest: DataFrame, image_files: DataFrame) -> DataFrame:
    """``(item_id, tags, content)`` for manifest items with a non-empty file.

    A file belongs to X when its name is 'X.jpg' in any letter case; of several,
    the latest (then the greatest path) wins. The winner is chosen from the listing
    alone; only then are contents read. A short list of winners goes to the files, so no
    bytes move; of a long one a filter goes there, so that hardly any bytes but the
    winners' are shuffled.
    """
    files = image_files.where(F.col("length") > 0)
    listing = (
        files.select(V.item_of_file(F.col("path")).alias("item_id"), "path", "modification_time")
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id", "path", "modification_time")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    latest = F.max_by(
        F.struct("tags", "path", "modification_time", "copies"), F.struct("modification_time", "path")
    )
    winners = checkpointed(
        manifest.select("item_id", "tags").join(listing, "item_id").groupBy("item_id").agg(latest.alias("w"))
        .select("item_id", "w.tags", F.col("w.path").alias("_path"),
                F.col("w.modification_time").alias("_time"), "w.copies")
    )
    same = (F.col("path") == F.col("_path")) & F.col("modification_time").eqNullSafe(F.col("_time"))
    contents = files.select("path", "modification_time", "content")
    if is_small(winners):
        records = contents.join(F.broadcast(winners), same)
    else:
        wanted = winners.select(F.col("_path").alias("path"))
        records = likely_members(contents, ["path"], wanted).join(winners, same)
    if not winners.where("copies > 1").isEmpty():  # a file listed twice gives one record
        records = records.dropDuplicates(["item_id"])
    return records.select("item_id", tokens(F.col("tags")).alias("tags"), "content")


def export_tfrecords(records: DataFrame, path: str, shards: int | None = None) -> None:
    """Write records as TFRecord shards, one per task, into an empty folder.

    ``shards`` spreads the records evenly (round robin) over that many shards;
    by default each partition of ``records`` becomes one shard.
    """
    tfrecord.register(records.sparkSession)
    out = records.select("item_id", "tags", "content")
    if shards:
        out = out.repartition(shards)
    out.write.format("tfrecord").mode("append").save(path)


def read_tfrecords(spark: SparkSession, path: str) -> DataFrame:
    tfrecord.register(spark)
    return spark.read.format("tfrecord").load(path)


def replace_tfrecords(records: DataFrame, path: str, shards: int | None = None) -> str:
    """Write records as the new version under ``path`` and return its folder.

    The shards of an earlier run stay in their folder and count until all new ones are
    written; :func:`latest_tfrecords` reads the newest complete version.
    """
    versions = Versions(records.sparkSession, path)
    folder = versions.new()
    export_tfrecords(records, folder, shards)
    versions.complete(folder)
    return folder


def latest_tfrecords(spark: SparkSession, path: str) -> DataFrame:
    return read_tfrecords(spark, Versions(spark, path).latest())


def run_whole_training_set_job(
    spark: SparkSession,
    item_meta_path: str,
    tag_top_items_path: str,
    image_files: DataFrame,
    tag_counts_path: str,
    vocabulary_path: str,
    label_map_path: str,
    manifest_path: str,
    records_path: str,
    url_prefix: str = URL_PREFIX,
    threshold: int = THRESHOLD,
    shards: int | None = None,
) -> DataFrame:
    """From tab-separated exports to training records; returns the records as written.

    The exports have no header; their columns are those of the metadata and top-list
    tables. Each output replaces that of an earlier run to the same path.
    """
    manifest = run_training_set_job(
        spark,
        tsv.read_tsv_schema(spark, item_meta_path, ITEM_META),
        tsv.read_tsv_schema(spark, tag_top_items_path, TAG_TOP_ITEMS),
        tag_counts_path, vocabulary_path, label_map_path, manifest_path, url_prefix, threshold,
    )
    replace_tfrecords(training_records(manifest, image_files), records_path, shards)
    return latest_tfrecords(spark, records_path)


# ---- named queries -------------------------------------------------------------

def label_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the label map and read it back with line numbers."""
    path = scratch_path(spark, "label-map")
    write_label_map(Catalogue(spark, data_dir).vocabulary, path)
    return read_label_map(spark, path)


def tag_counts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tag counts and read them back with line numbers."""
    path = scratch_path(spark, "tag-counts")
    write_tag_counts(T.tag_counts(Catalogue(spark, data_dir).pairs), path)
    return read_tag_counts(spark, path)


def vocabulary_from_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tag counts, then rebuild the vocabulary from that file."""
    path = scratch_path(spark, "tag-counts")
    write_tag_counts(T.tag_counts(Catalogue(spark, data_dir).pairs), path)
    return vocabulary_from_counts_file(spark, path, THRESHOLD)


def training_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the manifest's training records as TFRecord shards and read them back."""
    cat = Catalogue(spark, data_dir)
    path = scratch_path(spark, "training-records")
    export_tfrecords(training_records(cat.manifest(), cat.table("image_files")), path)
    return read_tfrecords(spark, path)
