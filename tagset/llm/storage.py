"""Intermediate tables in the shared working folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagset.operators.indexing import likely_members, mark_likely_members
from tagset.session import scratch_path

#: Tables of a few numbers per row are sent to every executor up to so many rows.
BROADCAST_ROWS = 1 << 20


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet to the shared working folder and read it back.

    What follows then starts from files that outlive any executor, and the work
    behind them is done once however often the result is read.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_if_short(table: DataFrame, numbers: Column | None = None) -> DataFrame:
    """Mark a stored table of numbers for broadcast if it is short; else leave it to Spark.

    ``numbers`` says how many a row holds if it has arrays; their sum then counts, not the rows.
    """
    held = table.count() if numbers is None else table.agg(F.sum(numbers)).first()[0] or 0
    return F.broadcast(table) if held <= BROADCAST_ROWS else table


def likely_matches(frame: DataFrame, key: Column, wanted: DataFrame, column: str) -> DataFrame:
    """``frame`` without most rows whose ``key`` is not in ``wanted[column]``.

    It spares a join with the stored table ``wanted`` from moving the others. Keys are
    compared by a 64-bit hash, or by a bounded filter above ``BROADCAST_ROWS`` wanted rows.
    """
    hashes = wanted.select(F.xxhash64(column).alias("wanted_hash"))
    if wanted.count() > BROADCAST_ROWS:
        hashed = frame.withColumn("wanted_hash", F.xxhash64(key))
        return likely_members(hashed, ["wanted_hash"], hashes).drop("wanted_hash")
    return frame.join(F.broadcast(hashes.distinct()), F.xxhash64(key) == hashes.wanted_hash, "left_semi")


def without_matches(frame: DataFrame, key: Column, unwanted: DataFrame, column: str) -> DataFrame:
    """``frame`` without the rows whose ``key`` is in the stored table ``unwanted``; null equals null.

    If ``unwanted`` is too long for a broadcast, only rows that a bounded filter takes for
    unwanted ones are moved to be compared.
    """
    if unwanted.count() <= BROADCAST_ROWS:
        return frame.join(F.broadcast(unwanted), key.eqNullSafe(unwanted[column]), "left_anti")
    hashed = frame.select("*", key.alias("own_key"), F.xxhash64(key).alias("own_hash"))
    hashes = unwanted.select(F.xxhash64(column).alias("own_hash"))
    marked = mark_likely_members(hashed, ["own_hash"], hashes, "likely")
    unclear = marked.where("likely")
    compared = unclear.join(unwanted, unclear.own_key.eqNullSafe(unwanted[column]), "left_anti")
    return marked.where("not likely").union(compared).select(*frame.columns)
