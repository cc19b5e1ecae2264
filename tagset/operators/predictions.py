"""Per-document predictions from stored score maps. No shuffle: every step is an
expression over one row (map filter, in-row sort, slice, set intersection)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagset.functions import scores as S

DEFAULT_K = 100


def prepare(evaluations: DataFrame, excluded: Iterable = ()) -> DataFrame:
    """Add ``valid`` (cleaned score map), ``truth_clean`` and ``is_example``.

    A document is an example when both its cleaned scores and its cleaned truth are
    non-empty. Excluded labels leave both sides before anything is ranked. The flag
    is computed from the stored columns with short-circuiting tests, so a filter on
    it that Spark pushes towards the scan stays cheap.
    """
    ex = list(excluded)
    return (
        evaluations.withColumn("valid", S.valid_scores(F.col("scores"), ex))
        .withColumn("truth_clean", S.clean_truth(F.col("truth"), ex))
        .withColumn(
            "is_example", S.has_valid_score(F.col("scores"), ex) & S.has_truth(F.col("truth"), ex)
        )
    )


def with_predictions(
    prepared: DataFrame, k: int | None = DEFAULT_K, multiplier: int | None = None
) -> DataFrame:
    """Add ``ranked`` entries and ``predictions`` (labels) for examples.

    ``k`` cuts every example at the same length (``None`` keeps all); ``multiplier``
    instead cuts each example at ``multiplier`` times its number of true labels.
    Non-examples get null, so nothing is sorted for them.
    """
    if k == 0:
        # Nothing is predicted, and a document without predictions is no example.
        prepared = prepared.withColumn("is_example", F.lit(False))
    ranked = F.when(F.col("is_example"), S.ranked_entries(F.col("valid")))
    out = prepared.withColumn("ranked", ranked)
    labels = F.col("ranked").getField("label")
    if multiplier is not None:
        preds = F.slice(labels, 1, F.size("truth_clean") * F.lit(multiplier))
    else:
        preds = S.top_labels(F.col("ranked"), k)
    return out.withColumn("predictions", preds)


def with_overlap(scored: DataFrame) -> DataFrame:
    """Add ``p`` (predictions), ``t`` (true labels, repeats counted) and ``h``
    (distinct labels in both)."""
    return (
        scored.withColumn("p", F.size("predictions"))
        .withColumn("t", F.size("truth_clean"))
        .withColumn("h", S.overlap(F.col("predictions"), F.col("truth_clean")))
    )


def score_documents(
    evaluations: DataFrame,
    k: int | None = DEFAULT_K,
    excluded: Iterable = (),
    multiplier: int | None = None,
) -> DataFrame:
    """Documents with ``is_example``, ``predictions``, ``truth_clean``, ``p``, ``t``, ``h``."""
    return with_overlap(with_predictions(prepare(evaluations, excluded), k, multiplier))


def prediction_pairs(evaluations: DataFrame, k: int | None = DEFAULT_K, excluded: Iterable = ()) -> DataFrame:
    """``(eval_id, run_id, step, item_id, predictions, truth)`` for every example."""
    prepared = prepare(evaluations, excluded).where("is_example")
    return with_predictions(prepared, k).where("is_example").select(
        "eval_id", "run_id", "step", "item_id", "predictions",
        F.col("truth_clean").alias("truth"),
    )


def ranked_predictions(evaluations: DataFrame, k: int | None = DEFAULT_K) -> DataFrame:
    """One row per example and predicted label: ``(eval_id, rank, label, score)``."""
    prepared = prepare(evaluations).where("is_example")
    ranked = S.ranked_entries(F.col("valid"))
    cut = ranked if k is None else F.slice(ranked, 1, k)
    # The outer form keeps Spark from re-deriving the ranking for an inferred filter.
    return prepared.select("eval_id", F.posexplode_outer(cut).alias("pos", "e")).where(
        F.col("e").isNotNull()
    ).select(
        "eval_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.label").alias("label"),
        F.col("e.score").alias("score"),
    )


def prediction_sizes(evaluations: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Number of predictions each example ends up with, without sorting anything."""
    prepared = prepare(evaluations).where("is_example")
    return prepared.select(
        "eval_id", F.least(F.lit(k), F.size("valid")).cast("int").alias("n_predictions")
    )


def per_example_metrics(evaluations: DataFrame, k: int | None = DEFAULT_K) -> DataFrame:
    """Overlap counts and the four ratios for each example."""
    scored = with_overlap(with_predictions(prepare(evaluations).where("is_example"), k))
    p, t, h = F.col("p"), F.col("t"), F.col("h")
    return scored.select(
        "eval_id",
        p.cast("int").alias("p"),
        t.cast("int").alias("t"),
        h.cast("int").alias("h"),
        (h / p).alias("precision"),
        (h / t).alias("recall"),
        (2 * h / (p + t)).alias("f1"),
        (h / (p + t - h)).alias("accuracy"),
    )


def top1_label(evaluations: DataFrame) -> DataFrame:
    """Each document's best label and score (ties to the smallest label), found in
    one pass over the map instead of a sort."""
    valid = S.valid_scores(F.col("scores"))
    best = evaluations.select("eval_id", S.best_entry(valid).alias("b")).where(
        F.col("b").isNotNull()
    )
    return best.select(
        "eval_id",
        (F.lit(0) - F.col("b.neg_label")).cast("bigint").alias("label"),
        F.col("b.score").alias("score"),
    )
