"""Selecting training items through the retained tags' top lists, and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagset.functions.tags import asset_url, is_tagged, tokens
from tagset.operators.tags import item_tag_pairs, label_names, numbered_tags, tagged_rows

DEFAULT_URL_PREFIX = "https://assets.example/images/"


def top_list_pairs(tag_top_items: DataFrame, retained: DataFrame) -> DataFrame:
    """``(tag, item_id)`` for every token of the top lists of retained tags.

    The semi join runs before the explode, so only retained tags' lists are split.
    Empty tokens and repeats are kept.
    """
    lists = tag_top_items.join(retained.select("tag"), "tag", "left_semi").where(
        is_tagged(F.col("item_ids"))
    )
    return lists.select("tag", F.explode(tokens(F.col("item_ids"))).alias("item_id"))


def candidate_items(pairs: DataFrame) -> DataFrame:
    """Distinct non-empty listed ids with the number of retained tags listing them."""
    return (
        pairs.where(F.col("item_id") != F.lit(""))
        .groupBy("item_id")
        .agg(F.count_distinct("tag").alias("tags_listing"))
    )


def regroup_tags(pairs: DataFrame) -> DataFrame:
    """Fold ``(item_id, pos, tag)`` rows back into one comma list per item.

    Tokens are ordered by source position, then by token, repeats kept. Pairs that
    come from ``rows_by_item`` are regrouped where they are, without a shuffle.
    """
    return pairs.groupBy("item_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("pos", "tag"))).getField("tag"), ","
        ).alias("tags")
    )


def rows_by_item(item_meta: DataFrame) -> DataFrame:
    """Tagged metadata rows with an id, all rows of an item in one partition.

    Whole rows are moved before their lists are split: a list travels as one record
    instead of one for each of its tokens.
    """
    rows = tagged_rows(item_meta).where(F.col("item_id").isNotNull())
    return rows.select("item_id", "tags").repartition("item_id")


def _regroup_retained(rows: DataFrame, retained: DataFrame) -> DataFrame:
    return regroup_tags(item_tag_pairs(rows).join(retained.select("tag"), "tag", "left_semi"))


def clean_item_tags(item_meta: DataFrame, retained: DataFrame) -> DataFrame:
    """Every item's retained tags as one comma list in source order."""
    return _regroup_retained(rows_by_item(item_meta), retained)


def training_manifest(
    item_meta: DataFrame,
    retained: DataFrame,
    candidates: DataFrame,
    url_prefix: str = DEFAULT_URL_PREFIX,
) -> DataFrame:
    """``(item_id, tags, url)`` of candidates that keep at least one retained tag.

    Only the lists of candidates are split. The URL is plain string concatenation,
    no escaping.
    """
    rows = rows_by_item(item_meta).join(candidates.select("item_id"), "item_id", "left_semi")
    return _regroup_retained(rows, retained).select(
        "item_id", "tags", asset_url(F.col("item_id"), url_prefix).alias("url")
    )


def dropped_candidates(candidates: DataFrame, manifest: DataFrame, item_meta: DataFrame) -> DataFrame:
    """Why a candidate is missing from the manifest.

    'no_metadata': no metadata row has the id; 'untagged': all its rows have no
    tags; otherwise 'no_retained_tag'.
    """
    status = item_meta.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.max(is_tagged(F.col("tags"))).alias("_tagged")
    )
    dropped = candidates.select("item_id").join(manifest.select("item_id"), "item_id", "left_anti")
    return dropped.join(status, "item_id", "left").select(
        "item_id",
        F.when(F.col("_tagged").isNull(), "no_metadata")
        .when(~F.col("_tagged"), "untagged")
        .otherwise("no_retained_tag")
        .alias("reason"),
    )


def manifest_label_ids(manifest: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each manifest item's tags as vocabulary indexes, in list order, repeats kept."""
    exploded = manifest.select("item_id", F.posexplode(tokens(F.col("tags"))).alias("pos", "tag"))
    indexed = exploded.join(vocabulary.select("tag", "index"), "tag", "left")
    return indexed.repartition("item_id").groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "index"))).getField("index").alias("labels")
    )


def manifest_label_distribution(manifest: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per vocabulary tag: manifest items carrying it and its total occurrences.

    The manifest has one row per item, so repeats are told apart within the row and a task
    only keeps a sum for each tag.
    """

    def counted(tags, images, occurrences):
        return F.transform(tags, lambda tag: F.struct(
            tag.alias("tag"), F.lit(images).alias("images"), F.lit(occurrences).alias("occurrences")))

    lists = tokens(F.col("tags"))
    rows = F.concat(counted(F.array_distinct(lists), 1, 0), counted(lists, 0, 1))
    per_tag = manifest.select(F.inline(rows)).groupBy("tag").agg(
        F.sum("images").alias("images"), F.sum("occurrences").alias("occurrences")
    )
    return vocabulary.select("index", "tag").join(per_tag, "tag", "left").select(
        "index",
        "tag",
        F.coalesce(F.col("images"), F.lit(0)).cast("bigint").alias("images"),
        F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"),
    )


def top_list_coverage(pairs: DataFrame, item_meta: DataFrame, item_pairs: DataFrame) -> DataFrame:
    """Per listed tag: distinct listed ids, those with metadata, those carrying the tag."""
    listed = pairs.select("tag", "item_id").distinct()
    known = item_meta.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    carried = (
        item_pairs.where(F.col("item_id").isNotNull())
        .join(listed, ["tag", "item_id"], "left_semi")
        .select("tag", "item_id")
        .distinct()
        .withColumn("_carries", F.lit(True))
    )
    flagged = (
        listed.join(known.withColumn("_known", F.lit(True)), "item_id", "left")
        .join(carried, ["tag", "item_id"], "left")
    )
    real = F.col("item_id") != F.lit("")
    return flagged.groupBy("tag").agg(
        F.count_if(real).cast("bigint").alias("listed"),
        F.count_if(real & F.col("_known").isNotNull()).cast("bigint").alias("with_metadata"),
        F.count_if(real & F.col("_carries").isNotNull()).cast("bigint").alias("carrying_tag"),
    )


def item_vocabulary_coverage(item_meta: DataFrame, retained: DataFrame) -> DataFrame:
    """Per item: tokens, retained tokens and distinct retained tags."""
    numbers = F.col("numbers")
    return numbered_tags(item_meta, label_names(retained)).select(
        "item_id",
        "tokens",
        F.size(numbers).cast("bigint").alias("retained"),
        F.size(F.array_distinct(numbers)).cast("bigint").alias("distinct_retained"),
    )


def repeated_item_ids(item_meta: DataFrame) -> DataFrame:
    """Ids found in two or more rows, with the number of distinct tag lists (null is one)."""
    return (
        item_meta.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (
                F.count_distinct("tags") + F.max(F.col("tags").isNull().cast("int"))
            ).cast("bigint").alias("distinct_tag_lists"),
        )
        .where(F.col("rows") >= 2)
    )
