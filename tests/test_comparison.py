"""Comparisons of runs and checkpoints: SQL, hand-worked cases and plain versions."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagset.operators import metrics, predictions
from tagset.plans import comparison, comparison_sql, evaluation, evaluation_sql
from tagset.sources.tables import EVALUATIONS, read_table
from tests.support import assert_same_rows, plan_text, rows_of_spark

DAY = dt.datetime(2026, 5, 1)


def _documents(spark, rows):
    """Rows of (run, step, item, scores, truth); later rows are stored later."""
    full = [
        (f"{n:04}", run, step, None, item, scores, truth, DAY + dt.timedelta(hours=n))
        for n, (run, step, item, scores, truth) in enumerate(rows)
    ]
    return spark.createDataFrame(full, EVALUATIONS)


@pytest.mark.parametrize("name", ["run_comparison", "seen_image_metrics", "missing_truth_labels"])
def test_comparison_query_matches_sql(spark, odd, sf001, name):
    for folder in (odd, sf001):
        found = getattr(comparison, name)(spark, folder)
        assert_same_rows(found, getattr(comparison_sql, f"{name.upper()}_SQL"), folder)


def test_mean_average_precision_matches_sql(spark, odd):
    found = evaluation.mean_average_precision(spark, odd)
    assert_same_rows(found, evaluation_sql.MEAN_AVERAGE_PRECISION_SQL, odd)


def test_average_precision_with_tied_scores(spark):
    rows = [
        ("r", 1, "a", {"7": 0.9, "8": 0.5}, [7]),
        ("r", 1, "b", {"7": 0.9}, [9, 9]),
        ("r", 1, "c", {"7": 0.4}, [7]),
        ("r", 1, "d", {"7": 5.0}, [9]),
        ("r", 2, "a", {"7": 0.1}, None),
    ]
    found = metrics.mean_average_precision(predictions.prepare(_documents(spark, rows))).collect()
    # Label 7: one of three at the tied score 0.9, then two of four. Label 9 is never scored.
    expected = (1 / 2 * 1 / 3 + 1 / 2 * 2 / 4) / 2
    assert [(r.step, r.examples, r.labels) for r in found] == [(1, 4, 2)]
    assert found[0].mean_average_precision == pytest.approx(expected)


def test_running_totals_do_not_depend_on_the_ranges(spark, monkeypatch):
    draw = random.Random(1)
    rows = [(draw.choice("ab"), s, draw.randint(0, 3), draw.randint(0, 3)) for s in
            [-2.0, 0.0, 1.0, 1.5, 7.0, *(draw.random() for _ in range(300))]]
    table = spark.createDataFrame(rows, "key string, score double, pos int, neg int")
    found = {(r.key, r.score): (r.tp, r.fp) for r in metrics.running_totals(table, ["key"]).collect()}
    for key, score, *_ in rows:
        above = [r for r in rows if r[0] == key and r[1] >= score]
        assert found[key, score] == (sum(r[2] for r in above), sum(r[3] for r in above))


def test_more_scores_are_ranked_in_more_tasks(spark, monkeypatch):
    draw = random.Random(3)
    rows = [
        ("r", draw.randint(1, 2), f"i{n}", {str(x): round(draw.random(), 1) for x in range(5)}, [draw.randint(0, 6)])
        for n in range(60)
    ]
    prepared = predictions.prepare(_documents(spark, rows))
    queries = (metrics.mean_average_precision, metrics.best_threshold_per_label)
    whole = [sorted(rows_of_spark(query(prepared))) for query in queries]
    # 300 scores in tasks of 100, then of 20 with the labels split into ranges of scores.
    for scores, tasks in ((100, 3), (20, 15)):
        monkeypatch.setattr(metrics, "SCORES_PER_TASK", scores)
        _, ranked = metrics._ranked_labels(prepared, metrics.CHECKPOINT)
        assert f", {tasks}), REPARTITION_BY_NUM" in plan_text(ranked)
        assert [sorted(rows_of_spark(query(prepared))) for query in queries] == whole


def test_scores_are_not_aggregated_before_they_are_spread(spark):
    rows = [("r", 1, "a", {"7": 0.9, "8": 0.5}, [7])]
    _, ranked = metrics._ranked_labels(predictions.prepare(_documents(spark, rows)), metrics.CHECKPOINT)
    assert "Aggregate" not in plan_text(ranked)


def test_equal_fractions_are_ties(spark):
    # F1 is 2/6 for both runs on image i (1 hit of 4 + 2, 2 hits of 8 + 4), and 2/3 against 2/4 on j.
    four, eight = ({str(label): 0.5 for label in range(n)} for n in (4, 8))
    rows = [
        ("a", 5, "i", four, [0, 90]),
        ("b", 1, "i", {"0": 0.1}, [0]),
        ("b", 9, "i", eight, [0, 1, 90, 91]),
        ("a", 5, "j", {"1": 0.5, "2": 0.5}, [1]),
        ("b", 9, "j", {"1": 0.5, "2": 0.5}, [1, 5]),
        ("b", 9, "k", {"1": 0.5}, [1]),
        ("c", 1, "z", {"1": 0.5}, [1]),
    ]
    (row,) = comparison.compare_runs(_documents(spark, rows)).collect()
    assert tuple(row)[:3] == ("a", "b", 2)
    assert (row.a_better, row.b_better) == (1, 0)
    assert row.f1_a == pytest.approx((1 / 3 + 2 / 3) / 2) and row.f1_b == pytest.approx((1 / 3 + 1 / 2) / 2)


def test_overlap_equals_counting_at_every_depth():
    draw = random.Random(5)
    for _ in range(200):
        one, other = (draw.sample(range(12), draw.randint(1, 10)) for _ in range(2))
        total = weights = 0
        for d in range(1, max(len(one), len(other)) + 1):
            a, b = one[:d], other[:d]
            total += 0.98**d * 2 * len(set(a) & set(b)) / (len(a) + len(b))
            weights += 0.98**d
        found = comparison.overlap_of_rankings(np.array(one), np.array(other))
        assert found == pytest.approx(total / weights)


def test_rankings_are_compared_with_the_last_one_before(spark):
    rows = [
        ("r", 1, "i", {"1": 0.9, "2": 0.8}, None),
        ("r", 2, "i", {}, [1]),
        ("r", 3, "i", {"3": 0.9}, [1]),
        ("r", 3, "i", {"1": 0.9, "2": 0.1}, [1]),
        ("r", 3, "j", {"1": 0.9}, [1]),
        ("r", 4, "i", {"5": 0.9}, []),
    ]
    found = comparison.ranking_changes(_documents(spark, rows)).orderBy("step").collect()
    assert list(map(tuple, found)) == [("r", 3, 1, 1.0), ("r", 4, 1, 0.0)]


def test_intervals_agree_with_other_resamples_and_any_partitioning(spark, monkeypatch):
    draw = random.Random(8)
    rows = []
    for n in range(120):
        scores = {str(label): draw.random() for label in draw.sample(range(30), 12)}
        rows.append(("r", 1, f"i{n % 100}", scores, draw.sample(range(30), draw.randint(1, 9))))
    rows.append(("r", 2, "i", {"1": 0.5}, None))
    documents = _documents(spark, rows)
    (row,) = comparison.f1_intervals(documents, k=5).collect()
    monkeypatch.setattr(comparison, "SLICE", 7)
    assert comparison.f1_intervals(documents.repartition(5), k=5).collect() == [row]

    items = {}
    for r in predictions.score_documents(documents.where("step = 1"), 5).select("item_id", "p", "t", "h").collect():
        items.setdefault(r.item_id, np.zeros(2, int))[:] += (2 * r.h, r.p + r.t)
    sums = np.random.default_rng(4).poisson(1, (40_000, len(items))) @ np.array([*items.values()])
    values = sums[:, 0] / sums[:, 1]
    assert row.images == len(items) == 100
    assert 0.01 <= np.mean(values < row.low) <= 0.04 and 0.01 <= np.mean(values > row.high) <= 0.04
    assert row.low < row.micro_f1 < row.high


def test_evaluation_job_replaces_its_table(spark, odd, tmp_path):
    from tagset.sources.documents import write_evaluations_json

    source, out = str(tmp_path / "documents"), str(tmp_path / "metrics")
    write_evaluations_json(read_table(spark, odd, "evaluations"), source)
    first = rows_of_spark(evaluation.run_evaluation_job(spark, source, out, fmt="json"))
    again = evaluation.run_evaluation_job(spark, source, out, fmt="json")
    assert sorted(map(repr, first)) == sorted(map(repr, rows_of_spark(again)))
    assert_same_rows(again, evaluation_sql.METRICS_WITH_LABELS_SQL, odd)


def test_empty_tables_compare_to_nothing(spark):
    none = spark.createDataFrame([], EVALUATIONS)
    for compare in (comparison.compare_runs, comparison.ranking_changes, comparison.f1_intervals,
                    comparison.likely_missing_labels):
        assert compare(none).collect() == []
    assert metrics.mean_average_precision(predictions.prepare(none)).collect() == []
    assert comparison.metrics_by_familiarity(none, none.select(F.col("item_id"))).collect() == []
