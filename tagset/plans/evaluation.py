"""The evaluation job: stored model scores -> top-k predictions -> metrics.

Selecting a run and checkpoint is a plain column predicate, so it reaches the
Parquet scan (and prunes partitions of a table partitioned by run and step).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagset.operators import metrics as MT
from tagset.operators import predictions as P
from tagset.sources.tables import read_table

K = P.DEFAULT_K
CUTOFFS = (20, 50, 100, 200)
ADAPTIVE_MULTIPLIER = 5
# Labels excluded by the exclusion example: given as numbers, compared as text.
EXCLUDED_LABELS = (0, 7)
RECALL_TARGET = 0.9
SAMPLE_FRACTION = 0.25
SAMPLE_SEED = 17


def evaluate_checkpoint(
    evaluations: DataFrame, run_id: str, step: int, k: int | None = K, excluded: Iterable = ()
) -> DataFrame:
    """One row: ``run_id, step, k, examples`` and the four mean metrics.

    A checkpoint without documents still gives its row, with ``examples`` 0.
    """
    if run_id is None or step is None:
        raise ValueError("run_id and step are both required")
    docs = evaluations.where((F.col("run_id") == F.lit(run_id)) & (F.col("step") == F.lit(step)))
    scored = P.score_documents(docs, k, excluded)
    means = MT.mean_metrics(scored, keys=[])
    return means.select(
        F.lit(run_id).alias("run_id"),
        F.lit(step).cast("bigint").alias("step"),
        F.lit(k).cast("int").alias("k"),
        "examples", "precision", "recall", "f1", "accuracy",
    )


def run_evaluation_job(
    spark: SparkSession,
    source: str,
    output_path: str,
    run_id: str | None = None,
    step: int | None = None,
    k: int | None = K,
    excluded: Iterable = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Read evaluation documents, score them and write the metrics as Parquet.

    With ``run_id`` and ``step`` one checkpoint is scored. Without them every checkpoint
    is, overall (label ``all``) and label by label. The metrics replace those that an
    earlier run wrote to ``output_path``. Returns the metrics as written.
    """
    from tagset.sources.documents import read_evaluations

    docs = read_evaluations(spark, source, fmt)
    if run_id is None and step is None:
        result = MT.metrics_with_labels(P.score_documents(docs, k, excluded))
    else:
        result = evaluate_checkpoint(docs, run_id, step, k, excluded)
    result.write.mode("overwrite").parquet(output_path)
    return spark.read.schema(result.schema).parquet(output_path)


def metrics_by_checkpoint_of(evaluations: DataFrame, k: int | None = K, excluded: Iterable = ()) -> DataFrame:
    """Mean metrics for every (run_id, step) in one pass."""
    m = MT.mean_metrics(P.score_documents(evaluations, k, excluded))
    return m.select("run_id", "step", F.lit(k).cast("int").alias("k"), "examples",
                    "precision", "recall", "f1", "accuracy")


#: Stands for the checkpoint of an empty table; steps are never negative.
NO_CHECKPOINT = ("", -1)


def default_checkpoint(evaluations: DataFrame) -> tuple[str, int]:
    """The latest checkpoint of the run with the most documents (ties: smallest id).

    One small aggregation whose single row comes back to the driver, so the
    chosen run and step can be pushed into the scan as literals. An empty table has
    no checkpoint; the one named then selects no rows.
    """
    per_run = evaluations.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("step").alias("last")
    )
    row = per_run.orderBy(F.col("n").desc(), F.col("run_id").asc()).first()
    if row is None:
        return NO_CHECKPOINT
    return row["run_id"], int(row["last"])


def stage_totals(evaluations: DataFrame, k: int = K) -> DataFrame:
    """Evaluation documents, examples and predictions, as one row."""
    prepared = P.prepare(evaluations)
    return prepared.agg(
        F.count(F.lit(1)).alias("evaluation_documents"),
        F.count_if("is_example").cast("bigint").alias("examples"),
        F.sum(F.when(F.col("is_example"), F.least(F.lit(k), F.size("valid")))).cast("bigint")
        .alias("predictions"),
    )


def _evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "evaluations")


# ---- named queries -------------------------------------------------------------

def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every example's top-100 predicted labels and its true labels."""
    return P.prediction_pairs(_evaluations(spark, data_dir), K)


def ranked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each example's top-100 labels with rank and score, one row per prediction."""
    return P.ranked_predictions(_evaluations(spark, data_dir), K)


def prediction_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of predictions each example ends up with."""
    return P.prediction_sizes(_evaluations(spark, data_dir), K)


def per_example_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap counts and ratios of each example's top-100 predictions."""
    return P.per_example_metrics(_evaluations(spark, data_dir), K)


def top1_label_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's best-scoring label."""
    return P.top1_label(_evaluations(spark, data_dir))


def _default_checkpoint_metrics(evaluations: DataFrame, excluded: Iterable = ()) -> DataFrame:
    checkpoint = default_checkpoint(evaluations)
    metrics = evaluate_checkpoint(evaluations, *checkpoint, K, excluded)
    return metrics.limit(0) if checkpoint == NO_CHECKPOINT else metrics


def checkpoint_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-100 metrics of one checkpoint: the largest run's latest one."""
    return _default_checkpoint_metrics(_evaluations(spark, data_dir))


def excluded_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-100 metrics of that checkpoint with some labels excluded before the cut."""
    excluded = sorted({int(x) for x in EXCLUDED_LABELS})
    m = _default_checkpoint_metrics(_evaluations(spark, data_dir), EXCLUDED_LABELS)
    return m.select(
        "run_id", "step", "k",
        F.array(*[F.lit(x).cast("bigint") for x in excluded]).alias("excluded"),
        "examples", "precision", "recall", "f1", "accuracy",
    )


def metrics_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-100 metrics for every checkpoint of every run."""
    return metrics_by_checkpoint_of(_evaluations(spark, data_dir), K)


def metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics at cut-offs 20, 50, 100 and 200 for every checkpoint."""
    return MT.metrics_at_k(P.prepare(_evaluations(spark, data_dir)), CUTOFFS).select(
        "run_id", "step", F.col("k").cast("int").alias("k"), "examples",
        "precision", "recall", "f1", "accuracy",
    )


def adaptive_top_k_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics with a per-example cut-off of five times its number of true labels."""
    scored = P.score_documents(_evaluations(spark, data_dir), multiplier=ADAPTIVE_MULTIPLIER)
    return MT.mean_metrics(scored).select(
        "run_id", "step", F.lit(ADAPTIVE_MULTIPLIER).cast("int").alias("multiplier"),
        "examples", "precision", "recall", "f1", "accuracy",
    )


def all_labels_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics with every valid score as a prediction."""
    return MT.mean_metrics(P.score_documents(_evaluations(spark, data_dir), None))


def best_checkpoint_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's checkpoint with the highest top-100 F1 (ties: greatest step)."""
    m = metrics_by_checkpoint_of(_evaluations(spark, data_dir), K).where("examples > 0")
    best = m.groupBy("run_id").agg(
        F.max(F.struct("f1", "step", "examples")).alias("b"),
        F.count(F.lit(1)).alias("checkpoints"),
    )
    return best.select("run_id", "b.step", "b.f1", "b.examples", "checkpoints")


def checkpoint_metric_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of top-100 F1 and recall from each checkpoint to the run's previous one.

    The window runs over per-checkpoint rows, one per step of a run.
    """
    m = metrics_by_checkpoint_of(_evaluations(spark, data_dir), K).where("examples > 0")
    w = Window.partitionBy("run_id").orderBy("step")
    return m.select(
        "run_id", "step",
        F.lag("step").over(w).alias("prev_step"),
        "f1", (F.col("f1") - F.lag("f1").over(w)).alias("f1_delta"),
        "recall", (F.col("recall") - F.lag("recall").over(w)).alias("recall_delta"),
    )


def micro_averaged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-averaged precision, recall and F1 per checkpoint at top-100."""
    return MT.micro_metrics(P.score_documents(_evaluations(spark, data_dir), K))


def subset_accuracy_hamming_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-match rate and Hamming loss per checkpoint at top-100."""
    return MT.subset_accuracy_hamming(P.score_documents(_evaluations(spark, data_dir), K))


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and label: examples where it is true and where it is predicted."""
    return MT.label_prevalence(P.score_documents(_evaluations(spark, data_dir), K), ["run_id"])


def per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label confusion counts and ratios for the default checkpoint at top-100."""
    ev = _evaluations(spark, data_dir)
    run_id, step = default_checkpoint(ev)
    docs = ev.where((F.col("run_id") == run_id) & (F.col("step") == step))
    return MT.per_label_metrics(P.score_documents(docs, K))


def per_label_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the score threshold maximising its F1 on the default checkpoint."""
    ev = _evaluations(spark, data_dir)
    run_id, step = default_checkpoint(ev)
    docs = ev.where((F.col("run_id") == run_id) & (F.col("step") == step))
    return MT.best_threshold_per_label(P.prepare(docs))


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of each label's ranking of the images, averaged per checkpoint."""
    return MT.mean_average_precision(P.prepare(_evaluations(spark, data_dir)))


def smallest_k_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per checkpoint, the smallest cut-off whose mean recall reaches 0.9."""
    return MT.recall_curve_target(P.prepare(_evaluations(spark, data_dir)), RECALL_TARGET)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, items, checkpoints, time span, stored copies and unscorable
    documents of each run."""
    ev = _evaluations(spark, data_dir)
    has_value = F.coalesce(
        F.exists(F.map_values("scores"), lambda v: v.isNotNull() & ~F.isnan(v)), F.lit(False)
    )
    unscorable = F.col("truth").isNull() | (F.size("truth") == 0) | ~has_value
    return ev.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("step").alias("checkpoints"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.min("created_at").alias("first_stored"),
        F.max("created_at").alias("last_stored"),
        (F.count(F.lit(1)) - F.count_distinct("step", "item_id")).alias("restored_copies"),
        F.count_if(unscorable).cast("bigint").alias("unscorable"),
    )


def late_evaluation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents stored after their run had stored documents of a later checkpoint.

    Per checkpoint the earliest storage time is aggregated; a window over the
    run's checkpoints (one row each) gives the earliest time of any later step,
    which is joined back to the documents on (run_id, step).
    """
    ev = _evaluations(spark, data_dir)
    firsts = ev.groupBy("run_id", "step").agg(F.min("created_at").alias("_first"))
    later = Window.partitionBy("run_id").orderBy(F.col("step").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bounds = firsts.select("run_id", "step", F.min("_first").over(later).alias("_m"))
    docs = ev.select("eval_id", "run_id", "step", "created_at").join(bounds, ["run_id", "step"])
    late = docs.where(F.col("_m").isNotNull() & (F.col("created_at") > F.col("_m")))
    lag = F.floor((F.unix_micros("created_at") - F.unix_micros("_m")) / F.lit(1_000_000))
    return late.select("eval_id", "run_id", "step", "created_at", lag.cast("bigint").alias("lag_seconds"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each checkpoint's scores.

    ``percentile_approx`` keeps a bounded quantile summary per checkpoint (rank
    error at most n/1000) and merges the summaries of all tasks.
    """
    ev = _evaluations(spark, data_dir)
    values = ev.select("run_id", "step", F.explode(F.map_values("scores")).alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    q = values.groupBy("run_id", "step").agg(
        F.count(F.lit(1)).alias("values_count"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], 1000).alias("q"),
    )
    return q.select("run_id", "step", "values_count",
                    F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def sampled_checkpoint_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated top-100 metrics per checkpoint from a sample of its documents.

    A hash of the document id draws the sample, so it does not depend on how the table
    is stored. Besides the means, the standard error of each mean tells how far the
    estimate may be from the full evaluation. A checkpoint of which no document was
    drawn has counts of 0 and no means.
    """
    documents = _evaluations(spark, data_dir)
    checkpoints = documents.select("run_id", "step").distinct()
    draw = F.pmod(F.xxhash64(F.lit(SAMPLE_SEED), "eval_id"), F.lit(1 << 20))
    scored = P.score_documents(documents.where(draw < int(SAMPLE_FRACTION * (1 << 20))), K)
    ex = F.col("is_example")
    p, t, h = F.col("p"), F.col("t"), F.col("h")
    per = {
        "precision": h / p, "recall": h / t, "f1": 2 * h / (p + t), "accuracy": h / (p + t - h),
    }
    n = F.count_if(ex)
    aggs = [F.count(F.lit(1)).alias("sampled_documents"), n.cast("bigint").alias("examples")]
    for name, expr in per.items():
        aggs.append(F.avg(F.when(ex, expr)).alias(name))
        aggs.append((F.stddev_samp(F.when(ex, expr)) / F.sqrt(n)).alias(f"{name}_stderr"))
    sampled = checkpoints.join(scored.groupBy("run_id", "step").agg(*aggs), ["run_id", "step"], "left")
    return sampled.fillna(0, ["sampled_documents", "examples"]).select(
        "run_id", "step", F.lit(K).cast("int").alias("k"),
        F.lit(SAMPLE_FRACTION).alias("fraction"), "sampled_documents", "examples",
        "precision", "precision_stderr", "recall", "recall_stderr",
        "f1", "f1_stderr", "accuracy", "accuracy_stderr",
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per checkpoint and label: score bins with observed and calibrated (isotonic)
    probabilities of the label being true."""
    from tagset.operators.calibration import calibrate

    return calibrate(P.prepare(_evaluations(spark, data_dir)))
