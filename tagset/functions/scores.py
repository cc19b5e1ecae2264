"""Expressions over stored model scores (label -> score maps) and true-label lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A label key in a score map: a decimal integer written with ASCII digits only.
LABEL_KEY = r"^[0-9]+\z"



def _empty_scores() -> Column:
    return F.create_map().cast("map<string,double>")


def _empty_labels() -> Column:
    return F.array().cast("array<bigint>")


def excluded_texts(excluded: Iterable) -> list[str]:
    """Excluded labels as decimal text, so that 0 and '0' exclude the same label."""
    return sorted({str(int(x)) if not isinstance(x, str) else x for x in excluded})


def _score_predicate(excluded: Iterable):
    ex = excluded_texts(excluded)

    def keep(k: Column, v: Column) -> Column:
        cond = v.isNotNull() & ~F.isnan(v) & k.rlike(LABEL_KEY) & k.try_cast("bigint").isNotNull()
        if ex:
            cond = cond & ~F.array_contains(F.array(*[F.lit(x) for x in ex]), k)
        return cond

    return keep


def valid_scores(scores: Column, excluded: Iterable = ()) -> Column:
    """Entries with a decimal-integer key and a value that is neither null nor NaN.

    Excluded labels leave the map before any ranking, so lower labels move up.
    A null map reads as empty.
    """
    return F.map_filter(F.coalesce(scores, _empty_scores()), _score_predicate(excluded))


def has_valid_score(scores: Column, excluded: Iterable = ()) -> Column:
    """Whether :func:`valid_scores` would be non-empty, stopping at the first hit."""
    keep = _score_predicate(excluded)
    return F.coalesce(F.exists(F.map_entries(scores), lambda e: keep(e["key"], e["value"])), F.lit(False))


def _truth_predicate(excluded: Iterable):
    ex = excluded_texts(excluded)

    def keep(x: Column) -> Column:
        cond = x.isNotNull()
        if ex:
            cond = cond & ~F.array_contains(F.array(*[F.lit(v) for v in ex]), x.cast("string"))
        return cond

    return keep


def clean_truth(truth: Column, excluded: Iterable = ()) -> Column:
    """True labels without null entries, repeats and order kept; null reads as empty."""
    return F.coalesce(F.filter(truth, _truth_predicate(excluded)), _empty_labels())


def has_truth(truth: Column, excluded: Iterable = ()) -> Column:
    """Whether :func:`clean_truth` would be non-empty, stopping at the first hit."""
    return F.coalesce(F.exists(truth, _truth_predicate(excluded)), F.lit(False))


def ranked_entries(scores: Column) -> Column:
    """Score entries as structs (neg_score, label, score), best first.

    The order is score descending, then label ascending as a number, so ties are
    broken the same way on every run. ``0.0 - score`` keeps -0.0 out of the sort key.
    """
    return F.sort_array(
        F.transform(
            F.map_entries(scores),
            lambda e: F.struct(
                (F.lit(0.0) - e["value"]).alias("neg_score"),
                e["key"].cast("bigint").alias("label"),
                e["value"].alias("score"),
            ),
        )
    )


def top_labels(ranked: Column, k: int | None) -> Column:
    """Labels of the first ``k`` ranked entries; ``None`` keeps all."""
    labels = ranked.getField("label")
    if k is None:
        return labels
    if k < 0:
        raise ValueError("k must not be negative")
    return F.slice(labels, 1, k)


def overlap(predictions: Column, truth: Column) -> Column:
    """Number of distinct labels found in both lists."""
    return F.size(F.array_intersect(predictions, truth))


def best_entry(scores: Column) -> Column:
    """The best (score, label) entry of a cleaned score map in one pass, no sort.

    The greatest score wins; a tie goes to the smallest label.
    """
    return F.array_max(
        F.transform(
            F.map_entries(scores),
            lambda e: F.struct(
                e["value"].alias("score"), (F.lit(0) - e["key"].cast("bigint")).alias("neg_label")
            ),
        )
    )
