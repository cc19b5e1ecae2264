"""A validation part in which every label keeps its share of images.

Images with many labels cannot be drawn label by label, and a random draw leaves rare
labels with too few or too many. So images are dealt into blocks by a hash, and every block
gets a whole number of validation images for each label, such that the numbers of all blocks
add up to the label's share. Each block then chooses its images for itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagset.functions.tags import tokens
from tagset.session import checkpointed

SHARE = 0.1
#: Images that are chosen from at a time.
BLOCK = 20_000
#: Each label may differ from its share by this number of images or part of them.
LEAST_ERROR, ERROR = 5, 0.02
_PASSES = 50
#: Images judged together after a change; twice as many each time that none changes.
_AHEAD = 16
#: Stands for the label that all images carry; a keyword is never empty.
_ALL = ""


def _chosen(labels: list[np.ndarray], wanted: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Which images to take so that each label is taken ``wanted`` times, as far as possible.

    Images are taken or given back, one after the other, as long as that lowers the
    weighted sum of squared errors. Labels that are then still off gain weight.

    Most images stay as they are, so the next ones are judged together, up to the first
    that changes.
    """
    taken, error = np.zeros(len(labels), bool), -wanted.astype(float)
    sizes = np.array([len(own) for own in labels])
    starts, every = np.append(0, np.cumsum(sizes)), np.concatenate(labels)
    for _ in range(_PASSES):
        changed = False
        # Sums in another order differ a little; what is this close is judged alone.
        close = 1e-12 * (1 + weights.max() * (2 * np.abs(error).max() + 1) * sizes.max())
        image, ahead = 0, _AHEAD
        while image < len(labels):
            end = min(image + ahead, len(labels))
            some = every[starts[image]:starts[end]]
            steps = np.repeat(np.where(taken[image:end], -2, 2), sizes[image:end])
            change = np.add.reduceat(weights[some] * (steps * error[some] + 1), starts[image:end] - starts[image])
            ahead *= 2
            for place in image + np.flatnonzero(change < close):
                own, step = labels[place], -1 if taken[place] else 1
                if weights[own] @ (2 * step * error[own] + 1) < -1e-12:
                    error[own] += step
                    taken[place] = not taken[place]
                    changed, end, ahead = True, place + 1, _AHEAD
                    break
            image = end
        if not error.any():
            break
        if not changed:
            weights = weights * (1 + np.abs(error))
    return taken


def with_parts(manifest: DataFrame, share: float = SHARE) -> DataFrame:
    """``manifest`` with ``part``: ``validation`` for a ``share`` of every label's images,
    else ``train``. The parts only depend on the rows, not on how they are stored."""
    manifest = checkpointed(manifest)  # it is counted, then read twice
    blocks = max(1, -(-manifest.count() // BLOCK))
    placed = manifest.withColumn("_block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int"))
    labels = F.array_union(F.array(F.lit(_ALL)), tokens(F.col("tags")))
    counts = placed.select("_block", F.explode(labels).alias("label")).groupBy("label", "_block").count()
    whole = Window.partitionBy("label")
    so_far = F.sum("count").over(whole.orderBy("_block"))
    # Rounding the running share, from a place that differs by label, keeps the sum right.
    start = F.pmod(F.xxhash64("label"), F.lit(1000)) / 1000
    goals = counts.select(
        "_block", "label",
        (F.floor(so_far * share + start) - F.floor((so_far - F.col("count")) * share + start)).alias("wanted"),
        F.greatest(F.lit(float(LEAST_ERROR)), F.sum("count").over(whole) * ERROR).alias("error"),
    )

    def divided(images: pd.DataFrame, goals: pd.DataFrame) -> pd.DataFrame:
        images = images.sort_values("item_id", ignore_index=True)
        goals = goals.sort_values("label", ignore_index=True)
        number = {label: place for place, label in enumerate(goals["label"])}
        own = [np.array([number[t] for t in {_ALL, *tags.split(",")}]) for tags in images["tags"]]
        taken = _chosen(own, goals["wanted"].to_numpy(), goals["error"].to_numpy() ** -2)
        images["part"] = np.where(taken, "validation", "train")
        return images.drop(columns="_block")

    schema = manifest.withColumn("part", F.lit("")).schema
    return placed.groupBy("_block").cogroup(goals.groupBy("_block")).applyInPandas(divided, schema)
