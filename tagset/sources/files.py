"""Image files through Spark's ``binaryFile`` source.

The listing is returned as ``path, modification_time, length, content`` (the
source names the time column ``modificationTime``); selecting only the first
three never reads the bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_image_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """All files under ``path`` (recursively) whose name matches ``glob``.

    Spark's reader skips empty files, so they never appear here; to report them,
    validate a listing that keeps them (such as a stored file inventory).
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )
