"""From raw documents to token ids: the steps that prepare a text corpus for training.

Each step takes the documents that the one before it kept and is written before the next
one starts, so that a step can be repeated alone.

Every step takes an empty table, nulls in any column and further columns. Documents are told
apart by id and text, so ids may repeat or be null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagset.llm.bpe import Bpe
from tagset.llm.decontamination import without_benchmark_items
from tagset.llm.jaccard_join import one_of_each_group
from tagset.llm.quality_rules import keep_good_documents
from tagset.llm.secret_scan import mask_secrets
from tagset.llm.storage import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; texts that are null or empty always do."""
    return keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Repeated rows are such a group. Documents without words are kept.
    """
    return one_of_each_group(docs, words=5, percent=80)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; null texts contain none."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts, and keep ``n_chars``, if given, right; null texts stay."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.length(masked["text"]).cast(docs.schema["n_chars"].dataType)
    columns = [length.alias("n_chars") if c == "n_chars" else masked[c] for c in masked.columns]
    return masked.select(*columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, none for a null or empty text."""
    bpe = Bpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = docs.select(docs["doc_id"], docs["source"], bpe.encode(docs["text"]).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_items),
    ("secrets", hide_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
