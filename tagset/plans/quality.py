"""Data-quality jobs: quarantine bad metadata, top lists, evaluation documents and
image files, and find manifest items without a usable file.

Each validation job writes a clean table and a quarantine table (with a reason
per row); the queries return the quarantine as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagset.operators import validation as V
from tagset.operators.aggregates import first_reason
from tagset.operators.indexing import broadcast_if_small
from tagset.plans.catalogue import Catalogue
from tagset.session import scratch_path
from tagset.sources.tables import read_table


def write_split(clean: DataFrame, quarantine: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean rows and the quarantined rows as two Parquet tables."""
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)


def validate_item_meta(item_meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean metadata rows (one copy each) and quarantined rows with a reason."""
    return V.split_with_repeats(item_meta.select("item_id", "tags", "ext_id"), V.item_meta_checks())


def validate_top_lists(tag_top_items: DataFrame, keywords: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean top-list rows and quarantined rows; tags must exist in the dictionary."""
    known = broadcast_if_small(keywords.select("tag").distinct().withColumn("_known", F.lit(True)))
    flagged = tag_top_items.select("tag", "item_ids").join(known, "tag", "left")
    checks = V.top_list_checks(F.col("_known").isNotNull())
    return V.split_with_repeats(flagged, checks, ["tag", "item_ids"])


def validate_evaluations(evaluations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean documents and ``(eval_id, reason)`` of quarantined ones."""
    flagged = V.flag_restored_copies(evaluations)
    checked = flagged.withColumn("reason", first_reason(V.evaluation_checks(F.col("restored"))))
    clean = checked.where(F.col("reason").isNull()).drop("reason", "restored")
    quarantine = checked.where(F.col("reason").isNotNull()).select("eval_id", "reason")
    return clean, quarantine


def validate_image_files(image_files: DataFrame, item_meta: DataFrame) -> DataFrame:
    """Files that cannot feed training, with the first reason.

    Only path, length and time are read; the file bytes are never loaded.
    """
    files = image_files.select("path", "length", "modification_time").withColumn(
        "item_id", V.image_id_of(F.col("path"))
    )
    known = item_meta.where(F.col("item_id").isNotNull()).select("item_id").distinct().withColumn(
        "_known", F.lit(True)
    )
    usable = (F.col("item_id") != "") & (F.col("length") > 0)
    keepers = files.where(usable).groupBy("item_id").agg(
        F.max(F.struct("modification_time", "path")).alias("_keeper")
    )
    joined = files.join(known, "item_id", "left").join(keepers, "item_id", "left")
    reason = first_reason([
        ("not_image_name", F.col("item_id") == ""),
        ("empty_file", F.col("length") == 0),
        ("unknown_item", F.col("_known").isNull()),
        ("superseded", F.struct("modification_time", "path") < F.col("_keeper")),
    ])
    out = joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select(
        "path",
        F.when(F.col("reason") == "not_image_name", F.lit(None).cast("string"))
        .otherwise(F.col("item_id")).alias("item_id"),
        "reason",
    )


def missing_assets_of(manifest: DataFrame, image_files: DataFrame) -> DataFrame:
    """Manifest items with no file ('no_file') or only empty files ('empty_file')."""
    per_item = (
        image_files.select(V.item_of_file(F.col("path")).alias("item_id"), "length")
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.max(F.col("length") > 0).alias("_usable"))
    )
    joined = manifest.select("item_id").join(per_item, "item_id", "left")
    return joined.where(F.col("_usable").isNull() | ~F.col("_usable")).select(
        "item_id",
        F.when(F.col("_usable").isNull(), "no_file").otherwise("empty_file").alias("reason"),
    )


def _run_split(spark: SparkSession, name: str, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    base = scratch_path(spark, name)
    write_split(clean, quarantine, f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


# ---- named queries -------------------------------------------------------------

def image_meta_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined metadata rows with the first failing reason."""
    clean, quarantine = validate_item_meta(read_table(spark, data_dir, "image_meta"))
    return _run_split(spark, "image-meta-validation", clean, quarantine).select(
        "item_id", "tags", "ext_id", "reason"
    )


def top_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined top-list rows with the first failing reason."""
    clean, quarantine = validate_top_lists(
        read_table(spark, data_dir, "keyword_top_images"), read_table(spark, data_dir, "keywords")
    )
    return _run_split(spark, "top-list-validation", clean, quarantine).select("tag", "item_ids", "reason")


def evaluation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined evaluation documents, one reason each."""
    clean, quarantine = validate_evaluations(read_table(spark, data_dir, "evaluations"))
    return _run_split(spark, "evaluation-validation", clean, quarantine).select("eval_id", "reason")


def asset_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files that cannot feed training, with the first reason."""
    return validate_image_files(read_table(spark, data_dir, "image_files"),
                                read_table(spark, data_dir, "image_meta"))


def missing_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest items without a usable image file."""
    cat = Catalogue(spark, data_dir)
    return missing_assets_of(cat.manifest(), cat.table("image_files"))
