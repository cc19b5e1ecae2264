"""Comparing runs and checkpoints: is one better, is a gain more than chance, has training
settled, does the model only know its training images, and are the true labels complete?

Of documents stored more than once for a run, checkpoint and image the latest counts
where a query says *current*. Every comparison first reduces a document to the few numbers
it needs; score maps only move where single scores decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagset.functions import scores as S
from tagset.operators import predictions as P
from tagset.operators.indexing import broadcast_if_small
from tagset.operators.metrics import CHECKPOINT
from tagset.plans.catalogue import Catalogue
from tagset.session import checkpointed
from tagset.sources.tables import read_table

#: The latest stored document of a key has the greatest of these.
_STORED = ("created_at", "eval_id")
#: Each further place in two compared rankings counts this much of the one before.
PERSISTENCE = 0.98
RESAMPLES = 4000
#: Images whose resamples are added up in one step.
SLICE = 10_000
TOLERANCE = 1e-9


def compare_runs(evaluations: DataFrame, k: int = P.DEFAULT_K) -> DataFrame:
    """Every two runs on the images that both scored at their latest checkpoints.

    F1 values are compared as fractions of whole numbers, so ties are exact.
    """
    last = checkpointed(evaluations.groupBy("run_id").agg(F.max("step").alias("step")))
    scored = P.score_documents(evaluations.join(broadcast_if_small(last), CHECKPOINT), k)
    f1 = F.struct((2 * F.col("h")).alias("hits"), (F.col("p") + F.col("t")).alias("size"))
    current = checkpointed(
        scored.select("run_id", "item_id", *_STORED, F.when(F.col("is_example"), f1).alias("f1"))
        .groupBy("run_id", "item_id")
        .agg(F.max_by("f1", F.struct(*_STORED)).alias("f1"))
        .where("f1 is not null")
    )
    one = current.select("item_id", F.col("run_id").alias("run_a"), F.col("f1").alias("a"))
    other = current.select("item_id", F.col("run_id").alias("run_b"), F.col("f1").alias("b"))
    both = one.join(other, "item_id").where("run_a < run_b")
    left = F.col("a.hits").cast("long") * F.col("b.size")
    right = F.col("b.hits").cast("long") * F.col("a.size")
    return both.groupBy("run_a", "run_b").agg(
        F.count("*").alias("images"),
        F.avg(F.col("a.hits") / F.col("a.size")).alias("f1_a"),
        F.avg(F.col("b.hits") / F.col("b.size")).alias("f1_b"),
        F.count_if(left > right).alias("a_better"),
        F.count_if(right > left).alias("b_better"),
    )


def metrics_by_familiarity(evaluations: DataFrame, trained: DataFrame, k: int = P.DEFAULT_K) -> DataFrame:
    """Recall and F1 per checkpoint, apart for images in ``trained`` and for all others."""
    seen = broadcast_if_small(checkpointed(trained.select("item_id").distinct())).withColumn("seen", F.lit(True))
    p, t, h = F.col("p"), F.col("t"), F.col("h")
    measured = P.score_documents(evaluations, k).select(
        *CHECKPOINT, "item_id", "is_example", (h / t).alias("recall"), (2 * h / (p + t)).alias("f1")
    )
    marked = measured.join(seen, "item_id", "left")
    parts = {"seen": F.col("seen").isNotNull(), "unseen": F.col("seen").isNull()}
    sides = {name: F.col("is_example") & side for name, side in parts.items()}
    return marked.groupBy(*CHECKPOINT).agg(
        *[F.count_if(side).alias(f"{name}_examples") for name, side in sides.items()],
        *[
            F.avg(F.when(side, F.col(metric))).alias(f"{name}_{metric}")
            for name, side in sides.items()
            for metric in ("recall", "f1")
        ],
    )


def overlap_of_rankings(one: np.ndarray, other: np.ndarray, persistence: float = PERSISTENCE) -> float:
    """Mean agreement of the first d entries of both lists, for every depth d.

    Agreement is twice the number of shared entries by the number of entries. Depth d
    weighs ``persistence`` to the power d. Equal lists give 1, disjoint ones 0.
    """
    depth = np.arange(1, max(len(one), len(other)) + 1)
    _, at_one, at_other = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    shared = np.bincount(np.maximum(at_one, at_other), minlength=len(depth)).cumsum()
    entries = np.minimum(depth, len(one)) + np.minimum(depth, len(other))
    return float(np.average(2 * shared / entries, weights=persistence**depth))


@F.arrow_udf(T.DoubleType())
def _overlap(ones: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(ones, others)
    return pa.array([overlap_of_rankings(*(x.values.to_numpy() for x in pair)) for pair in pairs], pa.float64())


def ranking_changes(evaluations: DataFrame, k: int = P.DEFAULT_K) -> DataFrame:
    """Per checkpoint, how much its rankings of labels overlap with the same images'
    rankings at the run's checkpoint before (the latest one that has them)."""
    labels = F.slice(S.ranked_entries(S.valid_scores(F.col("scores"))).getField("label"), 1, k)
    lists = evaluations.select(*CHECKPOINT, "item_id", *_STORED, labels.alias("labels"))
    current = lists.groupBy(*CHECKPOINT, "item_id").agg(F.max_by("labels", F.struct(*_STORED)).alias("labels"))
    earlier = Window.partitionBy("run_id", "item_id").orderBy("step")
    pairs = current.where(F.size("labels") > 0).withColumn("before", F.lag("labels").over(earlier))
    compared = pairs.where("before is not null")
    return compared.select(*CHECKPOINT, _overlap("before", "labels").alias("overlap")).groupBy(*CHECKPOINT).agg(
        F.count("*").alias("images"), F.avg("overlap").alias("mean_overlap")
    )


def _poisson_weights(images: np.ndarray, resamples: int) -> np.ndarray:
    """A Poisson number with mean 1 for each image and resample, from the image's hash."""
    seeds = images.astype(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    seeds = (seeds ^ (seeds >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    seeds = (seeds ^ (seeds >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    even = ((seeds ^ (seeds >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    up_to = np.cumsum(np.exp(-1) / np.cumprod(np.r_[1.0, np.arange(1, 17)]))
    return np.searchsorted(up_to, even, side="right")


def f1_intervals(evaluations: DataFrame, k: int = P.DEFAULT_K, resamples: int = RESAMPLES) -> DataFrame:
    """Micro-averaged F1 per checkpoint with a 95 % bootstrap interval over its images.

    Every image weighs a random Poisson number in each resample, drawn from a hash of its
    id: one pass serves all resamples, and the interval doesn't depend on how the
    documents are stored. A checkpoint's images are added up in slices.
    """
    h = F.col("h")
    distinct = F.size(F.array_distinct("predictions")) + F.size(F.array_distinct("truth_clean"))
    examples = P.score_documents(evaluations, k).where("is_example")
    images = checkpointed(
        examples.select(*CHECKPOINT, "item_id", (2 * h).alias("hits"), distinct.alias("size"))
        .groupBy(*CHECKPOINT, "item_id")
        .agg(F.sum("hits").alias("hits"), F.sum("size").alias("size"))
        .select(*CHECKPOINT, F.xxhash64("item_id").alias("image"), "hits", "size")
    )
    totals = checkpointed(
        images.groupBy(*CHECKPOINT).agg(
            F.count("*").alias("images"), (F.sum("hits") / F.sum("size")).alias("micro_f1")
        )
    )
    number = F.pmod("image", F.ceil(F.col("images") / SLICE)).alias("slice")
    sliced = images.join(broadcast_if_small(totals), CHECKPOINT).select(*images.columns, number)

    def resampled(rows: pd.DataFrame) -> pd.DataFrame:
        hits, sizes = np.zeros((2, resamples), np.int64)
        for start in range(0, len(rows), 256):
            part = rows.iloc[start : start + 256]
            weights = _poisson_weights(part["image"].to_numpy(), resamples)
            hits += part["hits"].to_numpy() @ weights
            sizes += part["size"].to_numpy() @ weights
        first = rows.iloc[0]
        return pd.DataFrame(
            {"run_id": first["run_id"], "step": first["step"], "resample": range(resamples),
             "hits": hits, "size": sizes}
        )

    schema = "run_id string, step bigint, resample int, hits bigint, size bigint"
    sums = sliced.groupBy(*CHECKPOINT, "slice").applyInPandas(resampled, schema)
    values = sums.groupBy(*CHECKPOINT, "resample").agg(F.try_divide(F.sum("hits"), F.sum("size")).alias("f1"))
    bounds = values.groupBy(*CHECKPOINT).agg(F.percentile("f1", [0.025, 0.975]).alias("bounds"))
    return totals.join(bounds, CHECKPOINT).select(
        *CHECKPOINT, "images", "micro_f1", F.col("bounds")[0].alias("low"), F.col("bounds")[1].alias("high")
    )


def likely_missing_labels(evaluations: DataFrame) -> DataFrame:
    """Labels that images lack in truth although runs score them as if they had them.

    A run votes for a label if its score reaches the run's mean score of that label on
    images that truly carry it. Each run judges an image by its latest checkpoint.
    """
    prepared = P.prepare(evaluations)
    entries = F.transform(
        F.map_entries("valid"),
        lambda e: F.struct(
            e["key"].cast("bigint").alias("label"),
            e["value"].alias("score"),
            F.array_contains("truth_clean", e["key"].cast("bigint")).alias("carried"),
        ),
    )
    latest = F.struct("step", *_STORED)
    taken = checkpointed(
        prepared.select("run_id", "item_id", latest.alias("at"), F.when(F.col("is_example"), entries).alias("e"))
        .groupBy("run_id", "item_id")
        .agg(F.max_by("e", "at").alias("e"))
        .where("e is not null")
    )
    scores = taken.select("run_id", "item_id", F.inline("e"))
    bars = checkpointed(scores.where("carried").groupBy("run_id", "label").agg(F.avg("score").alias("bar")))
    reached = F.col("score") >= F.col("bar") - TOLERANCE
    votes = (
        scores.where("not carried").join(broadcast_if_small(bars), ["run_id", "label"]).where(reached)
        .groupBy("item_id", "label")
        .agg(F.count("*").alias("votes"), F.avg("score").alias("mean_score"))
    )
    runs = taken.groupBy("item_id").agg(F.count("*").alias("runs"))
    return votes.join(runs, "item_id").select("item_id", "label", "votes", "runs", "mean_score")


# ---- named queries -------------------------------------------------------------

def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two runs compared on the images both scored at their latest checkpoints."""
    return compare_runs(read_table(spark, data_dir, "evaluations"))


def seen_image_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and F1 per checkpoint on images of the training manifest and on others."""
    manifest = Catalogue(spark, data_dir).manifest()
    return metrics_by_familiarity(read_table(spark, data_dir, "evaluations"), manifest)


def ranking_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each checkpoint's label rankings overlap with those before."""
    return ranking_changes(read_table(spark, data_dir, "evaluations"))


def checkpoint_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-averaged F1 of every checkpoint with its 95 % interval."""
    return f1_intervals(read_table(spark, data_dir, "evaluations"))


def missing_truth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that images probably lack by mistake."""
    return likely_missing_labels(read_table(spark, data_dir, "evaluations"))
