"""Alerts for runs that stopped storing evaluation documents.

All a run's silences follow from its periods of activity: stretches of time in which no two
documents are further apart than the longest quiet time allowed. The stream keeps these few
periods per run as state. A late document can lengthen a period, join two or start a new
one in between, which corrects the alerts. Each micro-batch replaces the periods of the runs
it changed; a replayed one replaces them by the same periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagset.operators.versions import Versions
from tagset.sources.tables import EVALUATIONS
from tagset.streaming.triggers import apply_trigger

QUIET_HOURS = 24
_PERIODS = "starts array<bigint>, ends array<bigint>, documents array<bigint>"


def joined_periods(starts: np.ndarray, ends: np.ndarray, documents: np.ndarray, quiet: int) -> tuple[list, list, list]:
    """Periods in order, those not more than ``quiet`` apart made one."""
    order = np.argsort(starts, kind="stable")
    starts, documents = starts[order], documents[order]
    ends = np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.r_[True, starts[1:] - ends[:-1] > quiet])
    last = np.r_[first[1:], len(starts)] - 1
    return starts[first].tolist(), ends[last].tolist(), np.add.reduceat(documents, first).tolist()


def start_silence_watch(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    quiet_hours: float = QUIET_HOURS,
) -> StreamingQuery:
    """Start the stream over Parquet evaluation documents arriving in ``source_path``."""
    quiet = int(quiet_hours * 3_600_000_000)
    reader = spark.readStream.schema(EVALUATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    times = reader.parquet(source_path).select("run_id", F.unix_micros("created_at").alias("time"))

    def periods(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = state.get if state.exists else ([], [], [])
        for batch in batches:
            time = batch["time"].to_numpy()
            parts = zip(known, (time, time, np.ones(len(time), np.int64)))
            known = joined_periods(*(np.r_[np.array(a, np.int64), b] for a, b in parts), quiet)
        state.update(tuple(known))
        yield pd.DataFrame({"run_id": [key[0]], "starts": [known[0]], "ends": [known[1]], "documents": [known[2]]})

    changed = times.where("run_id is not null and time is not null").groupBy("run_id").applyInPandasWithState(
        periods, f"run_id string, {_PERIODS}", _PERIODS, "update", GroupStateTimeout.NoTimeout
    )
    table = Versions(spark, table_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # else the state would be updated for each of its two uses
        current = table.read()
        kept = batch if current is None else current.join(batch, "run_id", "left_anti").unionByName(batch)
        table.write(kept)
        batch.unpersist()

    writer = changed.writeStream.outputMode("update").foreachBatch(write_batch)
    return apply_trigger(writer.option("checkpointLocation", checkpoint_path), available_now, interval).start()


def read_silences(spark: SparkSession, table_path: str, quiet_hours: float = QUIET_HOURS) -> DataFrame:
    """``run_id``, ``silent_since``, ``resumed_at`` and the ``documents`` stored before.

    A run that has not resumed is silent once another run has stored a document more than
    ``quiet_hours`` later.
    """
    table = Versions(spark, table_path).read()
    periods = table.select("run_id", F.inline(F.arrays_zip("starts", "ends", "documents")))
    latest = table.agg(F.max(F.array_max("ends")).alias("latest"))
    run = Window.partitionBy("run_id").orderBy("starts")  # a few periods per run
    ordered = periods.select(
        "run_id", "ends", F.lead("starts").over(run).alias("resumed"), F.sum("documents").over(run).alias("documents")
    )
    quiet = F.lit(int(quiet_hours * 3_600_000_000))
    silent = ordered.join(F.broadcast(latest), F.coalesce("resumed", "latest") - F.col("ends") > quiet)
    return silent.select(
        "run_id", F.timestamp_micros("ends").alias("silent_since"),
        F.timestamp_micros("resumed").alias("resumed_at"), "documents",
    )
