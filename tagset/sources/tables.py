"""Declared schemas of the catalogue and evaluation tables, and a reader for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ITEM_META = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("ext_id", T.StringType()),
    ]
)

TAG_TOP_ITEMS = T.StructType(
    [T.StructField("tag", T.StringType()), T.StructField("item_ids", T.StringType())]
)

KEYWORDS = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_tag", T.StringType()),
    ]
)

EVALUATIONS = T.StructType(
    [
        T.StructField("eval_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("scores", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("truth", T.ArrayType(T.LongType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)

IMAGE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MARKS = T.StructType(
    [
        T.StructField("student", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("score", T.LongType()),
    ]
)

# Table name in a data folder -> declared schema.
SCHEMAS = {
    "image_meta": ITEM_META,
    "keyword_top_images": TAG_TOP_ITEMS,
    "keywords": KEYWORDS,
    "evaluations": EVALUATIONS,
    "image_files": IMAGE_FILES,
    "exam_marks": MARKS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
