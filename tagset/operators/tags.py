"""Item-tag pairs, tag counts and the indexed label vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagset.functions.tags import SEPARATOR, is_label_token, is_tagged, tokens
from tagset.operators.indexing import index_by_order

DEFAULT_THRESHOLD = 300
#: Metadata rows whose tags are brought together in one task.
ROWS_PER_TASK = 25_000


def tagged_rows(item_meta: DataFrame) -> DataFrame:
    """Metadata rows whose tag list is neither null nor ''."""
    return item_meta.where(is_tagged(F.col("tags")))


def item_tag_pairs(item_meta: DataFrame) -> DataFrame:
    """One ``(item_id, pos, tag)`` row per comma token of every tagged row.

    ``pos`` is the 0-based place of the token in its list. Nothing is trimmed or
    deduplicated; repeated rows give repeated pairs and a null id is kept.
    """
    return tagged_rows(item_meta).select(
        "item_id", F.posexplode(tokens(F.col("tags"))).alias("pos", "tag")
    )


def label_names(retained: DataFrame) -> pa.Array:
    """The retained tags in code point order, for use inside tasks.

    Every one of them occurs more often than the threshold, so they are few beside the data.
    """
    names = retained.select("tag").toArrow()["tag"].combine_chunks().cast(pa.string())
    return names.take(pc.sort_indices(names))


def numbered_tags(item_meta: DataFrame, names: pa.Array) -> DataFrame:
    """``(item_id, tokens, numbers)`` per item with an id: how many tokens its rows hold, and
    the places in ``names`` of those found there, repeats kept.

    Tokens are looked up where the rows are read, so an item's tags travel as one short list.
    """

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.split_pattern(batch["tags"], SEPARATOR)
            sizes = pc.list_value_length(lists)
            found = pc.index_in(lists.flatten(), value_set=names)
            before = np.append(0, np.cumsum(found.is_valid().to_numpy(zero_copy_only=False)))
            ends = before[np.append(0, np.cumsum(sizes.to_numpy()))]
            numbers = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.drop_null())
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], sizes.cast(pa.int64()), numbers], ["item_id", "tokens", "numbers"]
            )

    rows = tagged_rows(item_meta).where("item_id is not null").select("item_id", "tags")
    return (
        rows.mapInArrow(looked_up, "item_id string, tokens bigint, numbers array<int>")
        .groupBy("item_id")
        .agg(F.sum("tokens").alias("tokens"), F.flatten(F.collect_list("numbers")).alias("numbers"))
    )


def tag_counts(pairs: DataFrame) -> DataFrame:
    """Occurrences per token: ``(tag, count)``. Partial aggregation absorbs hot tags."""
    return pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("count"))


def item_tag_sets(item_meta: DataFrame) -> DataFrame:
    """``(item_id, tags)``: the distinct tokens of every item with an id, as an array.

    Whole lists are shuffled, not the tokens in them. A task gets about ``ROWS_PER_TASK``
    rows however large the table is, because callers split the lists again.
    """
    tasks = max(1, -(-item_meta.count() // ROWS_PER_TASK))
    rows = tagged_rows(item_meta).where("item_id is not null").repartition(tasks, "item_id")
    lists = rows.groupBy("item_id").agg(F.collect_set("tags").alias("lists"))
    return lists.select("item_id", F.array_distinct(tokens(F.array_join("lists", SEPARATOR))).alias("tags"))


def tag_item_counts(item_meta: DataFrame) -> DataFrame:
    """Distinct non-null item ids per token: ``(tag, items)``; 0 for tokens of rows without id."""
    of_items = item_tag_sets(item_meta).select(F.explode("tags").alias("tag"), F.lit(1).alias("items"))
    without_id = tagged_rows(item_meta).where("item_id is null")
    others = without_id.select(F.explode(tokens(F.col("tags"))).alias("tag"), F.lit(0).alias("items"))
    return of_items.union(others).groupBy("tag").agg(F.sum("items").alias("items"))


def retained_tags(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD, count_col: str = "count") -> DataFrame:
    """Tokens that can be labels and occur strictly more than ``threshold`` times."""
    return counts.where(is_label_token(F.col("tag")) & (F.col(count_col) > F.lit(threshold)))


def index_vocabulary(retained: DataFrame, count_col: str = "count") -> DataFrame:
    """Number retained tags 0..n-1 by count descending, then tag ascending by code point."""
    indexed = index_by_order(retained, [F.col(count_col).desc(), F.col("tag").asc()])
    return indexed.select("tag", F.col(count_col).cast("bigint").alias("count"), "index")


def build_vocabulary(item_meta: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``(tag, count, index)`` of every token occurring more than ``threshold`` times."""
    counts = tag_counts(item_tag_pairs(item_meta))
    return index_vocabulary(retained_tags(counts, threshold))


def build_vocabulary_by_items(item_meta: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Like :func:`build_vocabulary`, but ``count`` is the number of distinct items."""
    counts = tag_item_counts(item_meta).withColumnRenamed("items", "count")
    return index_vocabulary(retained_tags(counts, threshold))


def top_tags(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens with a 1-based ``rank``.

    ``orderBy().limit()`` is planned as a per-partition top-n and a final merge of
    at most ``n`` rows per partition.
    """
    order = [F.col("count").desc(), F.col("tag").asc()]
    top = counts.orderBy(*order).limit(n)
    # The window sees at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "tag", "count"
    )


def vocabulary_threshold_sweep(item_meta: DataFrame, thresholds: Iterable[int]) -> DataFrame:
    """Vocabulary size, retained pairs and covered rows for each threshold.

    Each tagged row gets an id; its best label-token count decides, for every
    threshold at once, whether the row keeps a label. One join of pairs to counts,
    one aggregation per row and one final aggregation.
    """
    ts = sorted({int(t) for t in thresholds})
    counts = tag_counts(item_tag_pairs(item_meta))
    label_counts = counts.where(is_label_token(F.col("tag")))
    # Row ids for the per-row test; the counts above are computed without them so
    # that their aggregation is shared by both uses.
    rows = tagged_rows(item_meta).select(F.monotonically_increasing_id().alias("_row"), "tags")
    pairs = rows.select("_row", F.explode(tokens(F.col("tags"))).alias("tag"))
    vocab_part = label_counts.agg(
        *[F.count_if(F.col("count") > t).alias(f"labels_{t}") for t in ts],
        *[F.sum(F.when(F.col("count") > t, F.col("count")).otherwise(0)).alias(f"pairs_{t}") for t in ts],
    )
    best = (
        pairs.join(label_counts.where(F.col("count") > F.lit(ts[0])), "tag")
        .groupBy("_row")
        .agg(F.max("count").alias("best"))
    )
    rows_part = best.agg(*[F.count_if(F.col("best") > t).alias(f"rows_{t}") for t in ts])
    # Two one-row aggregates side by side: stack them and take each column's value.
    both = vocab_part.unionByName(rows_part, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in vocab_part.columns + rows_part.columns]
    )
    stacked = both.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(t).cast("bigint").alias("threshold"),
                        F.coalesce(F.col(f"labels_{t}"), F.lit(0)).cast("bigint").alias("labels"),
                        F.coalesce(F.col(f"pairs_{t}"), F.lit(0)).cast("bigint").alias("retained_pairs"),
                        F.coalesce(F.col(f"rows_{t}"), F.lit(0)).cast("bigint").alias("covered_rows"),
                    )
                    for t in ts
                ]
            )
        ).alias("s")
    )
    return stacked.select("s.*")
