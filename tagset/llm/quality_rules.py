"""Quality rules kept as a ledger: measurements and one failure bit per rule.

Every rule is evaluated once per document. A policy is a versioned set of rules; it is
applied to the stored bits, so changing a policy never reads the texts again, and the
effect of leaving out a rule follows from counting bit patterns.

Defined results: a null text counts as an empty one and has no words; every row is
judged by its own text alone, so repeated rows get equal results; an empty table gives
an empty ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letters",
)


def _all_but(kept: bytes) -> bytes:
    return bytes(c for c in range(256) if c not in kept)


_WHITE_SPACE = b" \t\n\v\f\r"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NOT_SYMBOLS = _all_but(b"#*$%&|<>")
_NOT_CAPITALS = _all_but(_CAPITALS)
_NOT_LETTERS = _all_but(_CAPITALS + _CAPITALS.lower())


def _repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice."""
    n = len(words)
    if n < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, n)
    pairs = ids[:-1] * len(codes) + ids[1:]
    if len(codes) >= 1 << 21:  # three codes would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(codes) + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= repeated
    return int(covered.sum())


def _measure(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    white_space = len(raw) - len(raw.translate(None, _WHITE_SPACE))
    return (
        len(words),
        len(text) - white_space,
        len(raw.translate(None, _NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_window_words(words),
        len(lines),
        len(raw.translate(None, _NOT_CAPITALS)),
        len(raw.translate(None, _NOT_LETTERS)),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measurements(texts: pa.Array) -> pa.Array:
    """What the rules look at, one struct for each text.

    Words are runs without ASCII white space and ``word_chars`` their characters.
    ``n_symbols`` counts ``#*$%&|<>``; ``n_lines`` lines with a word; ``n_dup_lines``
    those equal to an earlier line; ``n_repeat_words`` words inside three-word windows
    that occur at least twice; ``n_capitals`` and ``n_letters`` ASCII letters.
    """
    rows = [_measure(text.as_py() or "") for text in texts]
    table = np.array(rows, np.int64).reshape(len(rows), len(MEASURES))
    return pa.StructArray.from_arrays(
        [pa.array(table[:, i]) for i in range(len(MEASURES))], names=list(MEASURES)
    )


@dataclass(frozen=True)
class Rule:
    """A named test; ``fails`` turns the struct of measurements into a condition."""

    name: str
    fails: Callable[[Column], Column]


#: The position of a rule is its bit. Append new rules; never reorder them.
RULES = (
    Rule("too_few_words", lambda m: m.n_words < 50),
    Rule("repeated_phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule("symbols", lambda m: 100 * m.n_symbols > 10 * m.word_chars),
    Rule("repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule("long_words", lambda m: m.word_chars > 20 * m.n_words),
    Rule("capitals", lambda m: 100 * m.n_capitals > 60 * m.n_letters),
)
_BITS = {rule.name: 1 << place for place, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A version and the rules whose failure rejects a document."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(_BITS[name] for name in self.rules)


BASIC = Policy(1, ("too_few_words", "repeated_phrases"))
STRICT = Policy(2, tuple(_BITS))


def failure_bits(measured: Column) -> Column:
    """One bit for each failed rule, from the struct of measurements."""
    bits = F.lit(0).cast("long")
    for rule in RULES:
        bit = F.when(rule.fails(measured), _BITS[rule.name]).otherwise(0)
        bits = bits.bitwiseOR(bit.cast("long"))
    return bits


def rejects(policy: Policy, bits: Column) -> Column:
    """Whether any rule of the policy failed."""
    return bits.bitwiseAND(F.lit(policy.mask).cast("long")) != 0


def rule_ledger(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the measurements and ``failed_rules`` of every document."""
    measured = documents.select(
        documents[doc_id].alias("doc_id"), measurements(documents[text]).alias("measured")
    )
    return measured.select(
        "doc_id", "measured.*", failure_bits(measured.measured).alias("failed_rules")
    )


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: one row per rule, from the stored bits.

    ``failed`` documents break the rule; ``failed_alone`` ones break no other rule of
    the policy and would be kept without it. Documents are first counted by their bit
    pattern, of which there are few.
    """
    bits = ledger.failed_rules.bitwiseAND(F.lit(policy.mask).cast("long"))
    patterns = ledger.groupBy(bits.alias("pattern")).agg(F.count("*").alias("documents"))
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(_BITS[name]).cast("long").alias("bit"))
            for name in policy.rules
        )
    )
    each = patterns.select("pattern", "documents", F.inline(rules))
    broken = each.pattern.bitwiseAND(each.bit) != 0
    count = lambda condition: F.sum(F.when(condition, each.documents).otherwise(0))
    return each.groupBy("rule").agg(
        count(broken).alias("failed"), count(each.pattern == each.bit).alias("failed_alone")
    )


def keep_good_documents(documents: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The rows whose ``text`` breaks no rule of the policy, with all their columns."""
    return documents.where(~rejects(policy, failure_bits(measurements(documents["text"]))))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        rejects(BASIC, ledger.failed_rules).alias("base_failed"),
        (~rejects(STRICT, ledger.failed_rules)).alias("kept"),
        "n_lines",
        "n_capitals",
        "n_letters",
        "failed_rules",
    )
