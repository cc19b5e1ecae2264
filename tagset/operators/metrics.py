"""Multi-label metrics over scored documents (see ``operators.predictions``).

Example-based means, micro averages, per-label confusion counts, subset accuracy
and Hamming loss, metrics at several cut-offs, threshold tuning and the recall
curve. Every metric is a partial-then-final aggregation; nothing is grouped per
example or collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagset.functions import scores as S
from tagset.session import checkpointed

CHECKPOINT = ["run_id", "step"]


def _means(ex: Column, p: Column, t: Column, h: Column, suffix: str = "") -> list[Column]:
    return [
        F.avg(F.when(ex, h / p)).alias(f"precision{suffix}"),
        F.avg(F.when(ex, h / t)).alias(f"recall{suffix}"),
        F.avg(F.when(ex, 2 * h / (p + t))).alias(f"f1{suffix}"),
        F.avg(F.when(ex, h / (p + t - h))).alias(f"accuracy{suffix}"),
    ]


def mean_metrics(scored: DataFrame, keys: Sequence[str] = CHECKPOINT) -> DataFrame:
    """``examples`` and mean precision, recall, F1 and Jaccard accuracy per group.

    Non-example documents still create their group, with ``examples`` 0 and null
    means. With no keys the result is exactly one row.
    """
    ex = F.col("is_example")
    return scored.groupBy(*keys).agg(
        F.count_if(ex).cast("bigint").alias("examples"),
        *_means(ex, F.col("p"), F.col("t"), F.col("h")),
    )


def metrics_at_k(prepared: DataFrame, ks: Iterable[int], keys: Sequence[str] = CHECKPOINT) -> DataFrame:
    """Mean metrics at several cut-offs from one ranking per document.

    Each example is sorted once; every cut-off is a slice of that ranking and all
    cut-offs are aggregated in a single pass, then stacked into one row per k.
    """
    ks = sorted({int(k) for k in ks})
    labels = F.when(F.col("is_example"), S.ranked_entries(F.col("valid"))).getField("label")
    ranked = prepared.withColumn("labels", F.slice(labels, 1, ks[-1]))
    ex, t = F.col("is_example"), F.size("truth_clean")
    aggs = [F.count_if(ex).cast("bigint").alias("examples")]
    for k in ks:
        cut = F.slice(F.col("labels"), 1, k)
        aggs += _means(ex, F.size(cut), t, S.overlap(cut, F.col("truth_clean")), f"_{k}")
    wide = ranked.groupBy(*keys).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("k"),
                    *[F.col(f"{m}_{k}").alias(m) for m in ("precision", "recall", "f1", "accuracy")],
                )
                for k in ks
            ]
        )
    ).alias("m")
    return wide.select(*keys, "examples", rows).select(
        *keys, "m.k", "examples", "m.precision", "m.recall", "m.f1", "m.accuracy"
    )


def micro_metrics(scored: DataFrame, keys: Sequence[str] = CHECKPOINT) -> DataFrame:
    """Micro-averaged precision, recall and F1 per group with examples."""
    ex = scored.where("is_example")
    tp = F.col("h")
    fp = F.size(F.array_distinct("predictions")) - F.col("h")
    fn = F.size(F.array_distinct("truth_clean")) - F.col("h")
    sums = ex.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("examples"),
        F.sum(tp).alias("TP"), F.sum(fp).alias("FP"), F.sum(fn).alias("FN"),
    )
    TP, FP, FN = F.col("TP"), F.col("FP"), F.col("FN")
    return sums.select(
        *keys, "examples",
        F.try_divide(TP, TP + FP).alias("micro_precision"),
        F.try_divide(TP, TP + FN).alias("micro_recall"),
        F.try_divide(2 * TP, 2 * TP + FP + FN).alias("micro_f1"),
    )


def _explode_structs(df: DataFrame, keys: Sequence[str], structs: Column) -> DataFrame:
    """One row per struct of a never-empty per-row array, fields as columns.

    The outer form keeps Spark from inferring a non-empty filter on the array,
    which it would push below the projection and so compute the array twice.
    """
    return df.select(*keys, F.explode_outer(structs).alias("_s")).where(
        F.col("_s").isNotNull()
    ).select(*keys, "_s.*")


def _marker(**fields) -> Column:
    """A one-element array holding the per-example marker struct."""
    return F.array(F.struct(*[v.alias(k) for k, v in fields.items()]))


def subset_accuracy_hamming(scored: DataFrame, keys: Sequence[str] = CHECKPOINT) -> DataFrame:
    """Exact-match rate and Hamming loss per group with examples.

    L, the number of distinct true labels over the group's examples, comes from the
    same scan: each example emits its distinct true labels plus one marker row with
    its own counts; a first aggregation per (group, label) and a second per group
    give N, the sums and L.
    """
    ex = scored.where("is_example")
    exact = (F.size(F.array_distinct("predictions")) == F.col("h")) & (
        F.size(F.array_distinct("truth_clean")) == F.col("h")
    )
    wrong = F.col("p") + F.col("t") - 2 * F.col("h")
    labels = F.transform(
        F.array_distinct("truth_clean"),
        lambda x: F.struct(x.alias("label"), F.lit(0).alias("n"), F.lit(0).alias("exact"),
                           F.lit(0).alias("wrong")),
    )
    marker = _marker(label=F.lit(None).cast("bigint"), n=F.lit(1), exact=exact.cast("int"),
                     wrong=wrong.cast("int"))
    rows = _explode_structs(ex, keys, F.concat(labels, marker))
    per_label = rows.groupBy(*keys, "label").agg(
        F.sum("n").alias("n"), F.sum("exact").alias("exact"), F.sum("wrong").alias("wrong")
    )
    sums = per_label.groupBy(*keys).agg(
        F.sum("n").alias("examples"), F.sum("exact").alias("_exact"),
        F.sum("wrong").alias("_wrong"), F.count("label").alias("_labels"),
    )
    return sums.select(
        *keys, F.col("examples").cast("bigint").alias("examples"),
        (F.col("_exact") / F.col("examples")).alias("subset_accuracy"),
        F.try_divide(F.col("_wrong"), F.col("examples") * F.col("_labels")).alias("hamming_loss"),
    )


def _label_outcomes(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per example: one row per label seen, flagged tp, fp or fn (set membership),
    plus one marker row (null label, n = 1) that counts the example."""
    pred, truth = F.col("predictions"), F.col("truth_clean")

    def tagged(arr: Column, tp: int, fp: int, fn: int) -> Column:
        return F.transform(
            arr,
            lambda x: F.struct(x.alias("label"), F.lit(tp).alias("tp"), F.lit(fp).alias("fp"),
                               F.lit(fn).alias("fn"), F.lit(0).alias("n")),
        )

    marker = _marker(label=F.lit(None).cast("bigint"), tp=F.lit(0), fp=F.lit(0), fn=F.lit(0), n=F.lit(1))
    outcomes = F.concat(
        tagged(F.array_intersect(pred, truth), 1, 0, 0),
        tagged(F.array_except(pred, truth), 0, 1, 0),
        tagged(F.array_except(truth, pred), 0, 0, 1),
        marker,
    )
    return _explode_structs(examples, keys, outcomes)


def per_label_metrics(scored: DataFrame, keys: Sequence[str] = CHECKPOINT) -> DataFrame:
    """Confusion counts and ratios per group and label; a 0/0 ratio is null.

    One scan: outcomes and the example count are aggregated together, and N reaches
    every label row through a window over the group's aggregated rows (one per label).
    """
    ex = scored.where("is_example")
    counts = _label_outcomes(ex, keys).groupBy(*keys, "label").agg(
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("fp").cast("bigint").alias("fp"),
        F.sum("fn").cast("bigint").alias("fn"),
        F.sum("n").alias("_n"),
    )
    with_n = counts.withColumn("_N", F.sum("_n").over(Window.partitionBy(*keys))).where(
        F.col("label").isNotNull()
    )
    tp, fp, fn, N = F.col("tp"), F.col("fp"), F.col("fn"), F.col("_N")
    tn = N - tp - fp - fn
    return with_n.select(
        *keys, "label", "tp", "fp", "fn", tn.cast("bigint").alias("tn"),
        F.try_divide(tp + tn, N).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def label_prevalence(scored: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group and label: examples where it is true and where it is predicted."""
    ex = scored.where("is_example")
    flags = F.concat(
        F.transform(F.array_distinct("truth_clean"),
                    lambda x: F.struct(x.alias("label"), F.lit(1).alias("t"), F.lit(0).alias("p"))),
        F.transform(F.array_distinct("predictions"),
                    lambda x: F.struct(x.alias("label"), F.lit(0).alias("t"), F.lit(1).alias("p"))),
    )
    return (
        _explode_structs(ex, keys, flags)
        .groupBy(*keys, "label")
        .agg(F.sum("t").cast("bigint").alias("true_examples"),
             F.sum("p").cast("bigint").alias("predicted_examples"))
    )


#: Score ranges that the running totals of one label are split into.
SCORE_RANGES = 64
#: Scores that are ranked in one task; labels are split when a group has more examples.
SCORES_PER_TASK = 500_000
#: Up to this many tasks Spark deals rows out as they come, without holding them in memory.
#: Larger tables give each task more scores instead.
MOST_TASKS = 200


def truth_counts(prepared: DataFrame, keys: Sequence[str] = CHECKPOINT) -> DataFrame:
    """Per group and label, the examples with the label in truth (``positives``).

    The row of a group with a null label holds its ``examples`` and stored ``scores``.
    """
    def row(label, positives=0, examples=0, scores=F.lit(0)):
        return F.struct(label.alias("label"), F.lit(positives).alias("positives"),
                        F.lit(examples).alias("examples"), scores.alias("scores"))

    rows = F.concat(
        F.transform(F.array_distinct("truth_clean"), lambda label: row(label, positives=1)),
        F.array(row(F.lit(None).cast("bigint"), examples=1, scores=F.size("scores"))),
    )
    sums = [F.sum(c).alias(c) for c in ("positives", "examples", "scores")]
    return _explode_structs(prepared.where("is_example"), keys, rows).groupBy(*keys, "label").agg(*sums)


def score_outcomes(prepared: DataFrame, keys: Sequence[str] = CHECKPOINT) -> DataFrame:
    """One row per example and valid score: ``pos`` is 1 with the label in truth, else ``neg`` is.

    Few examples score a label alike, so equal scores are not counted together first:
    that would hold nearly all scores of a task in memory.
    """
    scores = prepared.where("is_example").select(
        *keys, "truth_clean", F.explode_outer("valid").alias("_key", "_value")
    )
    label = F.col("_key").cast("bigint")
    true = F.array_contains("truth_clean", label).cast("int")
    # 0.0 + score makes -0.0 the same score as 0.0.
    return scores.where("_key is not null").select(
        *keys, label.alias("label"), (F.lit(0.0) + F.col("_value")).alias("score"), true.alias("pos")
    ).withColumn("neg", 1 - F.col("pos"))


def running_totals(per_score: DataFrame, keys: Sequence[str], ranges: int = SCORE_RANGES,
                   tasks: int | None = None) -> DataFrame:
    """Add ``tp`` and ``fp``: ``pos`` and ``neg`` summed over all scores at least as high.

    With more than one range, scores of a key are summed within ranges first; a key then
    only needs one row per range in a task, so a label with very many scores is spread
    over many tasks. ``tasks`` fixes the number of tasks that rank the scores.
    """
    spread, parts = per_score, list(keys)
    if ranges > 1:
        inside = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
        spread, parts = spread.withColumn("_range", F.floor(inside * ranges).cast("int")), [*keys, "_range"]
    if tasks:
        spread = spread.repartition(tasks, *parts)
    # Rows with equal scores are in each other's totals.
    within = Window.partitionBy(*parts).orderBy(F.desc("score")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = spread.select(
        "*", F.sum("pos").over(within).alias("tp"), F.sum("neg").over(within).alias("fp")
    )
    if ranges == 1:
        return sums
    above = Window.partitionBy(*keys).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    totals = spread.groupBy(*parts).agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    higher = totals.select(
        *parts,
        F.coalesce(F.sum("_pos").over(above), F.lit(0)).alias("_pos"),
        F.coalesce(F.sum("_neg").over(above), F.lit(0)).alias("_neg"),
    )
    return sums.join(higher, parts).select(
        *per_score.columns, (F.col("tp") + F.col("_pos")).alias("tp"),
        (F.col("fp") + F.col("_neg")).alias("fp"),
    )


def _ranked_labels(prepared: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Truth counts, stored once for their uses, and the running totals of all scores,
    ranked in tasks of about ``SCORES_PER_TASK``."""
    counts = checkpointed(truth_counts(prepared, keys))
    whole = counts.where("label is null")
    size = whole.agg(F.sum("scores").alias("scores"), F.max("examples").alias("most")).first()
    tasks = min(MOST_TASKS, -(-(size.scores or 1) // SCORES_PER_TASK))
    ranges = SCORE_RANGES if (size.most or 0) > SCORES_PER_TASK else 1
    return counts, running_totals(score_outcomes(prepared, keys), ["label", *keys], ranges, tasks)


def best_threshold_per_label(prepared: DataFrame, keys: Sequence[str] = CHECKPOINT) -> DataFrame:
    """Per group and label, the score threshold with the highest F1 (ties: greatest).

    A label is predicted for an example when its score is at least the threshold;
    candidate thresholds are the label's distinct scores.
    """
    counts, ranked = _ranked_labels(prepared, keys)
    true = counts.where("label is not null").select(*keys, "label", "positives")
    curve = ranked.join(true, [*keys, "label"])
    tp, fp, positives = F.col("tp"), F.col("fp"), F.col("positives")
    f1 = 2 * tp / (tp + fp + positives)
    best = curve.groupBy(*keys, "label").agg(
        F.max(F.struct(f1.alias("f1"), F.col("score").alias("threshold"))).alias("b"),
        F.first("positives").alias("positives"),
    )
    return best.select(*keys, "label", F.col("b.threshold").alias("threshold"),
                       F.col("b.f1").alias("f1"), F.col("positives").cast("bigint").alias("positives"))


def mean_average_precision(prepared: DataFrame, keys: Sequence[str] = CHECKPOINT) -> DataFrame:
    """Per group with examples: average precision of each true label's ranking of the
    examples by score, averaged over these labels.

    Equal scores count together. A true label without a score adds nothing to its
    ranking, and a label that is never scored has an average precision of 0.
    """
    counts, ranked = _ranked_labels(prepared, keys)
    tp, fp = F.col("tp"), F.col("fp")
    # Each positive adds its share of all positives, times the precision down to its score.
    precisions = ranked.where("pos > 0").groupBy(*keys, "label").agg(F.sum(tp / (tp + fp)).alias("_sum"))
    sums = counts.join(precisions, [*keys, "label"], "left").groupBy(*keys).agg(
        F.sum("examples").alias("examples"), F.count("label").alias("labels"),
        F.sum(F.try_divide("_sum", "positives")).alias("_sum"),
    )
    mean = F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("labels")
    return sums.select(*keys, "examples", "labels", mean.alias("mean_average_precision"))


def metrics_with_labels(scored: DataFrame, keys: Sequence[str] = CHECKPOINT) -> DataFrame:
    """The overall means of each group (label ``all``) and, one row each, the ratios of
    every label predicted or true in it; a ratio of 0/0 is null.

    Both come from one scan: besides its labels' outcomes each document gives one row
    without a label that carries its own ratios.
    """
    ex, p, t, h = F.col("is_example"), F.col("p"), F.col("t"), F.col("h")
    pred, truth = F.col("predictions"), F.col("truth_clean")
    ratios = {"precision": h / p, "recall": h / t, "f1": 2 * h / (p + t), "accuracy": h / (p + t - h)}

    def outcome(label, tp=0, fp=0, fn=0, n=F.lit(0), own=False):
        counts = [F.lit(v).alias(c) for c, v in (("tp", tp), ("fp", fp), ("fn", fn))]
        values = [
            (F.when(ex, v) if own else F.lit(None).cast("double")).alias(c) for c, v in ratios.items()
        ]
        return F.struct(label.alias("label"), *counts, n.alias("n"), *values)

    document = F.array(outcome(F.lit(None).cast("bigint"), n=ex.cast("int"), own=True))
    labels = F.concat(
        F.transform(F.array_intersect(pred, truth), lambda x: outcome(x, tp=1)),
        F.transform(F.array_except(pred, truth), lambda x: outcome(x, fp=1)),
        F.transform(F.array_except(truth, pred), lambda x: outcome(x, fn=1)),
        document,
    )
    rows = _explode_structs(scored, keys, F.when(ex, labels).otherwise(document))
    sums = rows.groupBy(*keys, "label").agg(
        *[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "n")], *[F.avg(c).alias(c) for c in ratios]
    )
    with_n = sums.withColumn("examples", F.sum("n").over(Window.partitionBy(*keys)))
    tp, fp, fn, n = (F.col(c) for c in ("tp", "fp", "fn", "examples"))
    of_label = {
        "precision": F.try_divide(tp, tp + fp),
        "recall": F.try_divide(tp, tp + fn),
        "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        "accuracy": F.try_divide(n - fp - fn, n),
    }
    whole = F.col("label").isNull()
    return with_n.select(
        *keys, F.coalesce(F.col("label").cast("string"), F.lit("all")).alias("label"), "examples",
        *[F.when(whole, F.col(c)).otherwise(v).alias(c) for c, v in of_label.items()],
    )


def recall_curve_target(prepared: DataFrame, target: float = 0.9,
                        keys: Sequence[str] = CHECKPOINT) -> DataFrame:
    """Per group: the smallest cut-off whose mean recall reaches ``target``.

    Mean recall at k is (1/N) * sum over examples of h_k / t. Each hit (a true label
    at rank r) adds 1/t to every k >= r, so the curve is a running sum over ranks.
    One scan emits every hit plus a rank-0 marker per example (which counts N); the
    aggregation per (group, rank) leaves at most one row per rank, and a window over
    the group's ranks gives the curve.
    """
    ex = prepared.where("is_example")
    truth_set = F.array_distinct("truth_clean")
    ranked_labels = S.ranked_entries(F.col("valid")).getField("label")
    t = F.size("truth_clean")
    hits = F.filter(
        F.transform(ranked_labels, lambda l, i: F.when(F.array_contains(truth_set, l), i + 1)),
        lambda r: r.isNotNull(),
    )
    weighted = F.transform(hits, lambda r: F.struct(r.alias("rank"), (F.lit(1.0) / t).alias("w"),
                                                    F.lit(0).alias("n")))
    marker = _marker(rank=F.lit(0), w=F.lit(0.0), n=F.lit(1))
    rows = _explode_structs(ex, keys, F.concat(marker, weighted))
    per_rank = rows.groupBy(*keys, "rank").agg(F.sum("w").alias("_w"), F.sum("n").alias("_n"))
    group = Window.partitionBy(*keys)
    running = group.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = per_rank.select(
        *keys, "rank", (F.sum("_w").over(running) / F.sum("_n").over(group)).alias("recall")
    )
    reached = (F.col("rank") >= 1) & (F.col("recall") >= F.lit(target - 1e-12))
    summary = curve.groupBy(*keys).agg(
        F.min(F.when(reached, F.struct("rank", "recall"))).alias("_hit"),
        F.max(F.when(F.col("rank") >= 1, F.col("recall"))).alias("_max"),
    )
    return summary.select(
        *keys,
        F.col("_hit.rank").cast("int").alias("k_needed"),
        F.col("_hit.recall").alias("recall_at_k"),
        F.coalesce(F.col("_max"), F.lit(0.0)).alias("max_recall"),
    )
