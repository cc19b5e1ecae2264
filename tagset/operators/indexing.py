"""Gapless positions in a total order, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagset.session import ensure_checkpoint_dir

# Largest size in bytes a lookup table may have to be broadcast to every task.
BROADCAST_MAX_BYTES = 64 << 20


def index_by_order(df: DataFrame, order: list[Column], name: str = "index") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``, with no gaps.

    A window without PARTITION BY would send every row to one task. Instead the rows
    are range-partitioned on the order and sorted within each partition; each row's
    position is its partition's offset (rows in earlier partitions) plus its place
    inside the partition. The range-partitioned rows are checkpointed so that the
    offsets and the positions come from the same partitioning even if a task is
    retried. Only the per-partition row counts, one row per partition, are
    broadcast. ``order`` should be a total order, or ties get arbitrary positions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = placed.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    # One row per partition, so this window is tiny.
    sizes = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    return (
        placed.join(F.broadcast(sizes), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("bigint"))
        .drop("_part", "_row", "_n", "_first", "_offset")
    )


def is_small(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether the values of ``df`` take at most ``max_bytes``, by one aggregation.

    Texts count by their length, because a token can be any length; other values and
    each row's overhead count as 16 bytes.
    """
    size = F.lit(16)
    for field in df.schema.fields:
        text = isinstance(field.dataType, (T.StringType, T.BinaryType))
        size = size + (F.coalesce(F.octet_length(df[field.name]), F.lit(0)) if text else F.lit(16))
    total = df.agg(F.sum(size.cast("bigint"))).first()[0] or 0
    return total <= (BROADCAST_MAX_BYTES if max_bytes is None else max_bytes)


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its values take at most ``max_bytes``.

    Measuring runs a job, so use it on a checkpointed or cheap DataFrame. Beyond the
    bound the join stays a shuffle join and adaptive execution decides at run time.
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


#: Bits of the largest filter that is sent to every task: 64 MB.
FILTER_MAX_BITS = 1 << 29
_BITMAP_BITS = 1 << 15


def likely_members(df: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """``df`` without most rows whose ``keys`` are not in ``wanted``, without a shuffle.

    Use it before a shuffle join whose other columns are large. Some other rows stay, see
    :func:`mark_likely_members`, so the exact join must still follow.
    """
    return mark_likely_members(df, keys, wanted, "_likely").where("_likely").select(*df.columns)


def mark_likely_members(df: DataFrame, keys: list[str], wanted: DataFrame, name: str) -> DataFrame:
    """Add ``name``: false for most rows whose ``keys`` are not in ``wanted``, true for all others.

    Every wanted key sets one bit of a filter, chosen by its hash, and a row without its
    bit is certainly not wanted. At sixteen bits a key one in sixteen of the other rows is
    marked; beyond ``FILTER_MAX_BITS`` more of them are.
    """
    bits = _BITMAP_BITS
    while bits < min(FILTER_MAX_BITS, 16 * wanted.count()):
        bits *= 2

    def place(frame: DataFrame) -> Column:
        return F.pmod(F.xxhash64(*[frame[key] for key in keys]), F.lit(bits))

    bitmaps = (
        wanted.select(place(wanted).alias("_place"))
        .groupBy(F.floor(F.col("_place") / _BITMAP_BITS).alias("_bitmap"))
        .agg(F.bitmap_construct_agg(F.col("_place") % _BITMAP_BITS).alias("_bits"))
    )
    at = place(df)
    within = at % _BITMAP_BITS
    byte = F.conv(F.hex(F.substring("_bits", F.floor(within / 8).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.getbit(byte.cast("int"), (within % 8).cast("int"))
    joined = df.join(F.broadcast(bitmaps), F.floor(at / _BITMAP_BITS) == F.col("_bitmap"), "left")
    return joined.select(*df.columns, F.coalesce(bit == 1, F.lit(False)).alias(name))
