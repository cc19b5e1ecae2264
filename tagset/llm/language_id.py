"""Identify languages with interpolated Kneser-Ney models of characters.

Each language has a model of runs of up to four characters. All models share one sorted
array of hashed runs for each length, so one search serves all languages; beside a run
stand only the languages that have it. A text gets the language whose model has the
lowest cross-entropy per character. The score and the limit above which a prediction is
called unreliable are calibrated on texts that the models were not built from.

The models are fitted on a bounded sample of labelled texts; every whole text is judged.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagset.llm.arrays import ranges
from tagset.llm.storage import broadcast_if_short, stored

ORDER = 4
#: Texts to learn from for each language, about, and for all languages together: with many
#: languages each one gets an equal, smaller share. So many characters of a text are read.
SAMPLED_TEXTS = 600
SAMPLED_IN_ALL = 30_000
LONGEST_SAMPLED = 1 << 13
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_PADDING = " " * (ORDER - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Characters judged at a time, so that a very long text needs little memory.
_STEP = 1 << 19


def _plain(text: str) -> str:
    """Lower-case words between single spaces."""
    return _PADDING + _NOT_LETTERS.sub(" ", text.lower()).strip() + " "


def _runs(text: str) -> list[np.ndarray]:
    """For each length from 1 the hash of the run that ends at each character."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    runs = [letters]
    for _ in range(ORDER - 1):
        longer = letters.copy()
        longer[1:] += runs[-1][:-1] * _FACTOR
        runs.append(longer)
    return runs


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted table, and whether it does."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _language_model(text: str, unseen: float) -> tuple[float, list[tuple[np.ndarray, ...]]]:
    """What an unknown character adds to a text's log-probability, and for each length the
    runs with their ``gain`` and ``weight``.

    A run's gain is what its probability exceeds that of backing off to its ending; its
    weight is what backing off after it costs. So the log-probability of a text is the sum
    of these over all its runs that the language has.
    """
    # The end also stands before the beginning, so that every character has a context.
    runs = _runs(text[-ORDER:] + text)
    tables, start = [], 0.0
    for length in range(1, ORDER + 1):
        ends = runs[length - 1][ORDER:]
        if length == ORDER:
            seen, first, counts = np.unique(ends, return_index=True, return_counts=True)
        else:  # in how many ways the run is continued to the left
            longer = np.unique(runs[length][ORDER:], return_index=True)[1]
            seen, first, counts = np.unique(ends[longer], return_index=True, return_counts=True)
            first = longer[first]
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        if length == 1:
            before, shorter = np.zeros(len(seen), int), unseen
        else:
            known, values = tables[-1][0], tables[-1][3]
            before = np.searchsorted(known, runs[length - 2][ORDER - 1 : -1][first])
            shorter = values[np.searchsorted(known, runs[length - 2][ORDER:][first])]
        total, kinds = np.bincount(before, counts), np.bincount(before)
        weights = np.zeros(1 if length == 1 else len(known))
        found = np.flatnonzero(kinds)
        weights[found] = np.log(discount * kinds[found] / total[found])
        back_off = shorter + weights[before]
        value = np.log((counts - discount) / total[before] + np.exp(back_off))
        if length == 1:
            start = unseen + weights[0]
        else:
            tables[-1] = known, tables[-1][1], weights, values
        tables.append((seen, value - back_off, np.zeros(len(seen)), value))
    return start, [table[:3] for table in tables]


class LanguageModels:
    """Gains and weights of all languages over shared sorted arrays of hashed runs."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        joined = ["".join(map(_plain, texts[name])) for name in self.languages]
        unseen = float(-np.log(len(set().union(*joined)) + 1))
        models = [_language_model(text, unseen) for text in joined]
        self.start = np.array([start for start, _ in models])
        #: For each length: the hashes, where the entries of each begin, and for every entry
        #: its language, gain and weight.
        self.runs = []
        for tables in zip(*(tables for _, tables in models)):
            hashes, gains, weights = (np.concatenate(column) for column in zip(*tables))
            languages = np.repeat(np.arange(len(tables)), [len(table[0]) for table in tables])
            order = np.argsort(hashes, kind="stable")
            known, begins = np.unique(hashes[order], return_index=True)
            begins = np.append(begins, len(order))
            columns = languages, gains, weights, gains + weights
            self.runs.append((known, begins, *(column[order] for column in columns)))

    def _sum(self, text: str) -> np.ndarray:
        """Summed log-probabilities of the characters after the padding."""
        total = (len(text) - ORDER + 1) * self.start
        for (known, begins, language, gain, weight, both), runs in zip(self.runs, _runs(text)):
            at, found = _find(known, runs[ORDER - 2 :])
            places = at[found]
            entries = ranges(begins[places], begins[places + 1])
            total += np.bincount(language[entries], both[entries], len(total))
            # The character before the first only gives its weight, the last one its gain.
            for edge, superfluous in ((0, gain), (-1, weight)):
                if found[edge]:
                    entries = slice(begins[at[edge]], begins[at[edge] + 1])
                    total[language[entries]] -= superfluous[entries]
        return total

    def cross_entropies(self, text: str) -> np.ndarray:
        """For each language the mean negative log-probability of a character."""
        plain = _plain(text)
        total = np.zeros(len(self.languages))
        for start in range(0, len(plain) - ORDER + 1, _STEP):
            total += self._sum(plain[start : start + _STEP + ORDER - 1])
        return -total / (len(plain) - ORDER + 1)


class LanguageIdentifier:
    """Models with a calibrated score and limit."""

    def __init__(self, texts: dict[str, list[str]]):
        self.models = LanguageModels({name: t[::2] for name, t in texts.items()})
        held = [(i, t) for i, name in enumerate(self.models.languages) for t in texts[name][1::2]]
        self._sharpness, self._limit = 10.0, np.inf
        if held:
            right = np.array([i for i, _ in held])
            entropies = np.array([self.models.cross_entropies(t) for _, t in held])
            losses = {
                s: -np.log(self._shares(entropies, s)[np.arange(len(held)), right] + 1e-9).mean()
                for s in (1, 2, 5, 10, 20, 50)
            }
            self._sharpness = min(losses, key=losses.get)
            least = entropies.min(1)
            self._limit = float(np.median(least) + 6 * np.median(abs(least - np.median(least))) + 0.5)

    @staticmethod
    def _shares(entropies: np.ndarray, sharpness: float) -> np.ndarray:
        shares = np.exp(-sharpness * (entropies - entropies.min(-1, keepdims=True)))
        return shares / shares.sum(-1, keepdims=True)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text looks like that language."""
        if text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        entropies = self.models.cross_entropies(text)
        best = int(entropies.argmin())
        share = float(self._shares(entropies, self._sharpness)[best])
        return self.models.languages[best], share, bool(entropies[best] <= self._limit)


def fit_identifier(documents: DataFrame) -> LanguageIdentifier | None:
    """Learn the languages in ``lang`` from the texts of ``documents``.

    Each language gives about ``SAMPLED_TEXTS`` texts, chosen by a hash of text and id, or
    its share of ``SAMPLED_IN_ALL``, but at least one. Rows without text or language teach
    nothing; without any other row there is no result.
    """
    usable = documents.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    usable = usable.where("lang is not null and text <> ''")
    draw = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30))
    sizes = usable.groupBy(F.col("lang").alias("name")).agg(
        F.count("*").alias("texts"), F.min(draw).alias("least")
    )
    sizes = stored(sizes, "languages")
    each = min(SAMPLED_TEXTS, max(1, SAMPLED_IN_ALL // max(1, sizes.count())))
    sample = usable.join(broadcast_if_short(sizes), usable.lang == sizes.name).where(
        (draw * sizes.texts < F.lit(each << 30)) | (draw == sizes.least)
    )
    sample = sample.select("lang", F.substring("text", 1, LONGEST_SAMPLED).alias("text"), draw.alias("draw"))
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("draw", "text").collect():
        if any(map(str.isalpha, row.text)):
            texts.setdefault(row.lang, []).append(row.text)
    return LanguageIdentifier(texts) if texts else None


def identified(spark: SparkSession, identifier: LanguageIdentifier | None, texts: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``reliable`` for each text.

    A text that is null or has no letter is ``und``, and so is any text if nothing was
    learned.
    """
    shared = spark.sparkContext.broadcast(identifier)
    kind = T.StructType().add("lang_pred", T.StringType()).add("score", T.DoubleType())

    @F.arrow_udf(kind.add("reliable", T.BooleanType()))
    def identify(texts: pa.Array) -> pa.Array:
        known = shared.value
        rows = [
            known.identify(text.as_py()) if known else (UNKNOWN, 0.0, False) for text in texts
        ]
        types = pa.string(), pa.float64(), pa.bool_()
        columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate(types)]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "reliable"])

    return identify(texts)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents without learning from a held-out quarter."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(documents.doc_id.cast("string")) % 4 == 2
    identifier = fit_identifier(documents.where(~held_out))
    found = identified(spark, identifier, documents.text)
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
