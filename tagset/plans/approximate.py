"""Counts within a stated error: distinct images, distinct images per tag, heavy tags.

Where an exact answer costs no more than a sketch, the exact answer is returned
(it is within any error bound):

* distinct images overall: one HyperLogLog++ sketch (a few KB per task) merged
  across tasks instead of shuffling every id.
* distinct images per tag: many small groups, where a per-tag sketch (about 13 KB
  at 1% error) is larger than the distinct (tag, item) pairs it summarises, so
  the exact two-phase distinct count ships less data.
* heavy tags: the per-tag counts are combined map-side anyway, so the exact
  counts are filtered against the exact pair total (a scalar subquery).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagset.operators import tags as T
from tagset.sources.tables import read_table

DISTINCT_RSD = 0.005
HEAVY_SHARE_PER_MILLE = 1


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null image ids (about 0.5% error), with the row count."""
    meta = read_table(spark, data_dir, "image_meta")
    return meta.agg(
        F.approx_count_distinct("item_id", DISTINCT_RSD).cast("bigint").alias("approx_images"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distinct_items_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct images per token (exact, hence within any stated error)."""
    meta = read_table(spark, data_dir, "image_meta")
    return T.tag_item_counts(meta).select("tag", F.col("items").alias("approx_items"))


def heavy_tags(pairs: DataFrame, per_mille: int = HEAVY_SHARE_PER_MILLE) -> DataFrame:
    """Tokens whose count is at least ``per_mille``/1000 of all pairs, compared exactly."""
    counts = T.tag_counts(pairs)
    # The total is summed from the per-tag counts, so both sides share one scan.
    total = counts.agg(F.sum("count").alias("n")).scalar()
    return counts.where(F.col("count") * F.lit(1000) >= total * F.lit(per_mille)).select(
        "tag", F.col("count").alias("approx_count")
    )


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens making up at least 0.1% of all item-tag pairs, with their counts."""
    return heavy_tags(T.item_tag_pairs(read_table(spark, data_dir, "image_meta")))
