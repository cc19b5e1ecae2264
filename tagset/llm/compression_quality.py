"""Judge the quality of texts by how well two zstandard dictionaries compress them.

One dictionary is built from good labelled texts, the other from bad ones. A text is cut
into short blocks, so that a dictionary matters throughout, and every block is compressed
with both. The normalised differences in size, over the whole text and for its two most
extreme blocks, are turned into a probability by a logistic calibration.

The model is fitted on a bounded sample of labelled texts; every whole text is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled texts of each class to learn from, half for the dictionary and half for the
#: calibration, and the longest text in bytes that is sampled.
SAMPLED_TEXTS = 3000
LONGEST_SAMPLED = 1 << 15
DICTIONARY_BYTES = 1 << 15
BLOCK_BYTES = 512
LEVEL = 3
#: A score from which a text is predicted to be good.
GOOD_FROM = 0.3


def _blocks(text: str) -> list[bytes]:
    raw = text.encode()
    return [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]


def _dictionary(texts: Sequence[str]) -> bytes:
    """A trained dictionary; too few texts to train one serve as dictionary themselves."""
    blocks = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


class CompressionClassifier:
    """Dictionaries and calibration; small enough to be sent with a task."""

    def __init__(self, good: Sequence[str], bad: Sequence[str]):
        self._dictionaries = [_dictionary(good[::2]), _dictionary(bad[::2])]
        self._open()
        held = [*(good[1::2] or good), *(bad[1::2] or bad)]
        labels = np.repeat([1.0, 0.0], [len(good[1::2] or good), len(bad[1::2] or bad)])
        features = np.array([self._differences(text) for text in held]).reshape(len(held), 3)
        self._weights = np.zeros(4)
        self._fit(features, labels, len(good), len(bad))

    def _open(self) -> None:
        self._compress = []
        for content in self._dictionaries:
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            self._compress.append(
                zstandard.ZstdCompressor(
                    level=LEVEL,
                    dict_data=known,
                    write_content_size=False,
                    write_dict_id=False,
                ).compress
            )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_compress"}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._open()

    def _differences(self, text: str) -> tuple[float, float, float]:
        """(bad - good) / (bad + good) in compressed bytes: overall, least and most."""
        good, bad = (
            np.array([len(compress(block)) for block in _blocks(text) or [b""]])
            for compress in self._compress
        )
        each = (bad - good) / (bad + good)
        return (bad.sum() - good.sum()) / (bad.sum() + good.sum()), each.min(), each.max()

    def _fit(self, features: np.ndarray, labels: np.ndarray, good: int, bad: int) -> None:
        """Logistic regression by Newton steps, lightly regularised."""
        if not good or not bad:  # one class only: nothing to tell apart
            self._weights[0] = 5.0 if good else -5.0 if bad else 0.0
            return
        inputs = np.c_[np.ones(len(features)), features * 10]
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(inputs @ self._weights, -30, 30)))
            slope = inputs.T @ (labels - p) - 1e-2 * self._weights
            curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(4)
            self._weights = self._weights + np.linalg.solve(curve, slope)

    def shifted(self, odds: float) -> CompressionClassifier:
        """Adjust for classes that are more unequal in the corpus than in the sample."""
        self._weights[0] += np.log(odds)
        return self

    def score(self, text: str) -> float:
        """The probability that a text is good."""
        inputs = np.array([1.0, *(10 * x for x in self._differences(text))])
        return float(1 / (1 + np.exp(-np.clip(inputs @ self._weights, -30, 30))))


def fit_classifier(documents: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Learn from up to ``SAMPLED_TEXTS`` texts of each class, taken by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality``: 1 for good, 0 for bad; others are ignored.
    """
    known = labels.select(labels["doc_id"].alias("label_id"), labels["quality"].alias("good"))
    known = known.where("good in (0, 1) and label_id is not null")
    sizes = {row.good: row["count"] for row in known.groupBy("good").count().collect()}
    first = F.xxhash64("label_id"), F.col("label_id")
    sample = [known.where(known.good == c).orderBy(*first).limit(SAMPLED_TEXTS) for c in (1, 0)]
    chosen = F.broadcast(sample[0].union(sample[1]))  # a bounded number of ids
    text = documents["text"]
    rows = (
        documents.where(text.isNotNull() & (F.octet_length(text) <= LONGEST_SAMPLED))
        .join(chosen, documents["doc_id"] == chosen.label_id)
        .select(chosen.good.alias("good"), text.alias("text"))
        .collect()
    )
    texts = {c: sorted((row.text for row in rows if row.good == c), key=hash_order) for c in (1, 0)}
    classifier = CompressionClassifier(texts[1], texts[0])
    if texts[1] and texts[0]:
        classifier.shifted(sizes[1] / sizes[0] * len(texts[0]) / len(texts[1]))
    return classifier


def hash_order(text: str) -> int:
    """A fixed order that has nothing to do with where a text was read."""
    return zlib.crc32(text.encode())


def quality_score(spark: SparkSession, classifier: CompressionClassifier, texts: Column) -> Column:
    """The probability that each text is good; a null text counts as an empty one."""
    shared = spark.sparkContext.broadcast(classifier)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        classifier = shared.value
        return pa.array([classifier.score(text.as_py() or "") for text in texts], pa.float64())

    return score(texts)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a classifier that never saw the held-out fifth of ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = lambda doc_id: F.crc32(doc_id.cast("string")) % 5 == 0
    classifier = fit_classifier(documents, labels.where(~held_out(labels.doc_id)))
    scored = documents.select(
        "doc_id",
        held_out(documents.doc_id).alias("held_out"),
        quality_score(spark, classifier, documents.text).alias("score"),
    )
    return scored.withColumn("predicted", (scored.score >= GOOD_FROM).cast("int"))
