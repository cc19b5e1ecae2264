"""Score calibration: per group and label, a map from score bins to the observed
share of true labels, made non-decreasing by isotonic regression.

Every valid score of every example is binned (fixed width over [0, 1]); the
histogram is aggregated per (group, label, bin), so one label's scores are never
gathered in one place. Only the bounded list of a label's bins (at most ``bins``
entries) is collected per group, and the isotonic fit runs on those lists in
Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagset.functions.isotonic import isotonic_rates_udf

DEFAULT_BINS = 10


def calibrate(prepared: DataFrame, keys: Sequence[str] = ("run_id", "step"),
              bins: int = DEFAULT_BINS) -> DataFrame:
    ex = prepared.where("is_example")
    rows = ex.select(
        *keys, F.array_distinct("truth_clean").alias("_truth"),
        F.explode("valid").alias("_key", "score"),
    ).select(
        *keys, F.col("_key").cast("bigint").alias("label"), "score",
        F.array_contains("_truth", F.col("_key").cast("bigint")).alias("_pos"),
    )
    binned = rows.withColumn(
        "bin", F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    )
    hist = binned.groupBy(*keys, "label", "bin").agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if("_pos").cast("bigint").alias("positives"),
    )
    per_label = hist.groupBy(*keys, "label").agg(
        F.sort_array(F.collect_list(F.struct("bin", "examples", "positives"))).alias("h")
    )
    fitted = per_label.withColumn(
        "fit", isotonic_rates_udf()(F.col("h.examples"), F.col("h.positives"))
    )
    out = fitted.select(*keys, "label", F.explode(F.arrays_zip("h", "fit")).alias("z"))
    width = 1.0 / bins
    return out.select(
        *keys, "label",
        F.col("z.h.bin").alias("bin"),
        (F.col("z.h.bin") * width).alias("score_low"),
        ((F.col("z.h.bin") + 1) * width).alias("score_high"),
        F.col("z.h.examples").alias("examples"),
        F.col("z.h.positives").alias("positives"),
        (F.col("z.h.positives") / F.col("z.h.examples")).alias("observed_rate"),
        F.col("z.fit").alias("calibrated"),
    )
