"""Streaming jobs: results equal the batch jobs, across a stop and a restart."""

import pytest

from tagset.operators import tags as T
from tagset.plans import evaluation
from tagset.sources.tables import read_table
from tagset.streaming import checkpoint_metrics, evaluation_upsert, tag_counts
from tagset.plans.tables import latest_documents


def _land(df, landing, n):
    df.repartition(n).write.mode("append").parquet(landing)


def test_tag_counts_survive_restart(spark, sf001, tmp_path):
    meta = read_table(spark, sf001, "image_meta")
    first, second = meta.randomSplit([0.5, 0.5], seed=7)
    landing, table, ckpt = (str(tmp_path / n) for n in ("in", "table", "ckpt"))
    _land(first, landing, 3)
    tag_counts.start_tag_counts(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(second, landing, 3)
    tag_counts.start_tag_counts(spark, landing, table, ckpt, max_files_per_trigger=2).awaitTermination()
    tag_counts.start_tag_counts(spark, landing, table, ckpt).awaitTermination()
    got = {r["tag"]: r["count"] for r in tag_counts.read_tag_counts(spark, table).collect()}
    want = {r["tag"]: r["count"] for r in T.tag_counts(T.item_tag_pairs(meta)).collect()}
    assert got == want


def test_checkpoint_metrics_accept_late_documents(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "evaluations")
    late = docs.where("created_at > timestamp'2026-06-01'")
    early = docs.where("NOT (created_at > timestamp'2026-06-01')")
    landing, table, ckpt = (str(tmp_path / n) for n in ("in", "table", "ckpt"))
    _land(early, landing, 2)
    checkpoint_metrics.start_checkpoint_metrics(spark, landing, table, ckpt).awaitTermination()
    _land(late, landing, 2)
    checkpoint_metrics.start_checkpoint_metrics(spark, landing, table, ckpt).awaitTermination()
    got = {(r["run_id"], r["step"]): (r["examples"], r["f1"])
           for r in checkpoint_metrics.read_checkpoint_metrics(spark, table).collect()}
    want = {(r["run_id"], r["step"]): (r["examples"], r["f1"])
            for r in evaluation.metrics_by_checkpoint_of(docs).collect()}
    assert got.keys() == want.keys()
    for key, (n, f1) in want.items():
        assert got[key][0] == n
        assert (f1 is None and got[key][1] is None) or got[key][1] == pytest.approx(f1)


def test_document_upsert_stream(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "evaluations")
    landing, table, ckpt = (str(tmp_path / n) for n in ("in", "table", "ckpt"))
    a, b = docs.randomSplit([0.5, 0.5], seed=11)
    _land(b, landing, 2)
    evaluation_upsert.start_evaluation_upsert(spark, landing, table, ckpt).awaitTermination()
    _land(a, landing, 2)
    evaluation_upsert.start_evaluation_upsert(spark, landing, table, ckpt).awaitTermination()
    got = sorted(r["eval_id"] for r in evaluation_upsert.read_current_documents(spark, table).collect())
    assert got == sorted(r["eval_id"] for r in latest_documents(docs).collect())


def test_late_but_older_document_does_not_win(spark, tmp_path):
    import datetime as dt

    from tagset.sources.tables import EVALUATIONS

    def docs(rows):
        return spark.createDataFrame(
            [(e, "r", 10, None, "i1", {"1": 0.5}, [1], t) for e, t in rows], EVALUATIONS
        )

    landing, table, ckpt = (str(tmp_path / n) for n in ("in", "table", "ckpt"))
    docs([("b", dt.datetime(2026, 5, 2))]).write.mode("append").parquet(landing)
    evaluation_upsert.start_evaluation_upsert(spark, landing, table, ckpt).awaitTermination()
    docs([("a", dt.datetime(2026, 5, 1))]).write.mode("append").parquet(landing)
    evaluation_upsert.start_evaluation_upsert(spark, landing, table, ckpt).awaitTermination()
    assert [r["eval_id"] for r in evaluation_upsert.read_current_documents(spark, table).collect()] == ["b"]
    docs([("c", dt.datetime(2026, 5, 2))]).write.mode("append").parquet(landing)
    evaluation_upsert.start_evaluation_upsert(spark, landing, table, ckpt).awaitTermination()
    # Same time: the greater id wins.
    assert [r["eval_id"] for r in evaluation_upsert.read_current_documents(spark, table).collect()] == ["c"]


def test_late_documents_correct_alerts(spark, tmp_path):
    import datetime as dt

    from tagset.sources.tables import EVALUATIONS
    from tagset.streaming import silence

    day = lambda n: dt.datetime(2026, 5, 1) + dt.timedelta(days=n)
    landing, table, ckpt = (str(tmp_path / n) for n in ("in", "table", "ckpt"))

    def arrive(*stored):
        rows = [(f"{run}{at}", run, 1, None, "i", None, None, day(at)) for run, at in stored]
        spark.createDataFrame(rows, EVALUATIONS).write.mode("append").parquet(landing)
        for _ in range(2):  # a restart without new documents changes nothing
            silence.start_silence_watch(spark, landing, table, ckpt).awaitTermination()
        found = silence.read_silences(spark, table).collect()
        return sorted((r.run_id, (r.silent_since - day(0)).days, r.resumed_at and (r.resumed_at - day(0)).days,
                       r.documents) for r in found)

    assert arrive(("a", 0), ("a", 0), ("a", 6), ("b", 7)) == [("a", 0, 6, 2)]
    # A document in the middle splits the silence; exactly a day is not too long.
    assert arrive(("a", 3), ("c", 8)) == [("a", 0, 3, 2), ("a", 3, 6, 3), ("a", 6, None, 4)]
    assert arrive(("a", 1), ("a", 2), ("a", 7)) == [("a", 3, 6, 5)]


def test_periods_do_not_depend_on_the_order_of_documents():
    import random

    import numpy as np

    from tagset.streaming.silence import joined_periods

    draw = random.Random(2)
    times = [draw.randrange(3000) for _ in range(200)]
    at_once = joined_periods(*(np.array(x) for x in (times, times, [1] * len(times))), 10)
    known = ([], [], [])
    for start in range(0, len(times), 7):
        part = times[start : start + 7]
        columns = zip(known, (part, part, [1] * len(part)))
        known = joined_periods(*(np.array([*a, *b]) for a, b in columns), 10)
    assert known == at_once and sum(known[2]) == 200
    assert all(later - end > 10 for end, later in zip(known[1], known[0][1:]))
