"""Evaluation job: hand-built documents with known metrics, MLlib agreement,
expected-result SQL on the given tables, and plan shape."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagset.operators import metrics as MT
from tagset.operators import predictions as P
from tagset.plans import evaluation, evaluation_sql
from tests.support import assert_same_rows, plan_text

SCHEMA = "eval_id string, run_id string, step long, item_id string, scores map<string,double>, truth array<long>"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        ("e1", {"0": 0.9, "1": 0.8, "2": 0.1}, [0, 2]),
        ("e2", {"1": 0.7, "2": 0.6, "3": 0.2}, [1]),
        ("e3", {"0": 0.9, "2": 0.5, "10": 0.5}, [0, 2]),
        ("e4", {"3": 0.4}, [1, 2, 3]),
        ("e5", {"0": 0.3}, []),
        ("e6", {}, [1]),
    ]
    return spark.createDataFrame(
        [(e, "r", 1, e, s, t) for e, s, t in rows], SCHEMA
    )


def _metrics(df):
    r = MT.mean_metrics(df, keys=[]).first()
    return r["examples"], [round(r[m], 6) for m in ("precision", "recall", "f1", "accuracy")]


def test_fixed_cut_off(docs):
    assert _metrics(P.score_documents(docs, 2)) == (4, [0.75, 0.708333, 0.666667, 0.541667])


def test_exclusion_happens_before_the_cut(docs):
    assert _metrics(P.score_documents(docs, 2, excluded=[0])) == (4, [0.625, 0.833333, 0.625, 0.458333])
    # Text and number name the same label.
    assert _metrics(P.score_documents(docs, 2, excluded=["0"])) == _metrics(
        P.score_documents(docs, 2, excluded=[0])
    )


def test_all_labels_and_adaptive(docs):
    assert _metrics(P.score_documents(docs, None)) == (4, [0.666667, 0.833333, 0.65, 0.5])
    assert _metrics(P.score_documents(docs, None, multiplier=1)) == (4, [0.875, 0.708333, 0.75, 0.666667])


def test_numeric_tie_break_and_dirty_scores(spark):
    df = spark.createDataFrame(
        [("a", "r", 1, "a", {"10": 0.5, "2": 0.5, "x": 0.9, "5": float("nan"), "6": None}, [2, None])],
        SCHEMA,
    )
    pairs = P.prediction_pairs(df, 2).first()
    assert pairs["predictions"] == [2, 10]
    assert pairs["truth"] == [2]


def test_repeated_truth_counts_in_t(spark):
    df = spark.createDataFrame([("a", "r", 1, "a", {"1": 0.9, "2": 0.8}, [1, 1, 3])], SCHEMA)
    assert _metrics(P.score_documents(df, 2)) == (1, [0.5, 0.333333, 0.4, 0.25])


def test_per_label(docs):
    rows = MT.per_label_metrics(P.score_documents(docs, 2)).collect()
    got = {r["label"]: (r["precision"], round(r["recall"], 6), round(r["f1"], 6)) for r in rows}
    assert got[0] == (1.0, 1.0, 1.0)
    assert got[1] == (0.5, 0.5, 0.5)
    assert got[2] == (0.5, 0.333333, 0.4)
    assert got[3] == (1.0, 1.0, 1.0)
    assert all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == 4 for r in rows)


def test_checkpoint_without_documents_gives_a_row(docs):
    row = evaluation.evaluate_checkpoint(docs, "missing", 5).first()
    assert (row["run_id"], row["step"], row["examples"], row["f1"]) == ("missing", 5, 0, None)


def test_agrees_with_mllib(spark, sf001):
    from pyspark.mllib.evaluation import MultilabelMetrics

    ev = spark.read.parquet(f"{sf001}/evaluations.parquet")
    pairs = P.prediction_pairs(ev, 100)
    rdd = pairs.select("predictions", "truth").rdd.map(
        lambda r: ([float(x) for x in r[0]], [float(x) for x in r[1]])
    )
    m = MultilabelMetrics(rdd)
    mine = MT.mean_metrics(P.score_documents(ev, 100), keys=[]).first()
    assert mine["precision"] == pytest.approx(m.precision(), abs=1e-9)
    assert mine["recall"] == pytest.approx(m.recall(), abs=1e-9)
    assert mine["f1"] == pytest.approx(m.f1Measure(), abs=1e-9)
    assert mine["accuracy"] == pytest.approx(m.accuracy, abs=1e-9)


def test_recall_never_falls_with_k(spark, sf001):
    rows = evaluation.metrics_at_k(spark, sf001).collect()
    by_cp = {}
    for r in rows:
        by_cp.setdefault((r["run_id"], r["step"]), []).append((r["k"], r["recall"]))
    for curve in by_cp.values():
        values = [v for _, v in sorted(curve) if v is not None]
        assert values == sorted(values)


EVALUATION_QUERIES = [
    "prediction_pairs", "ranked_predictions", "prediction_sizes", "per_example_metrics",
    "top1_label_per_document", "checkpoint_evaluation", "excluded_label_evaluation",
    "metrics_by_checkpoint", "metrics_at_k", "adaptive_top_k_metrics", "all_labels_metrics",
    "best_checkpoint_per_run", "checkpoint_metric_deltas", "micro_averaged_metrics",
    "subset_accuracy_hamming_loss", "label_prevalence", "per_label_metrics",
    "per_label_threshold_tuning", "smallest_k_for_recall", "run_summary",
    "late_evaluation_documents",
]


@pytest.mark.parametrize("name", EVALUATION_QUERIES)
def test_evaluation_query_matches_sql(spark, odd, name):
    df = getattr(evaluation, name)(spark, odd)
    assert_same_rows(df, getattr(evaluation_sql, f"{name.upper()}_SQL"), odd)


def test_prediction_plan_has_no_shuffle_and_no_python(spark, sf001):
    plan = plan_text(evaluation.prediction_pairs(spark, sf001))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_checkpoint_filter_reaches_the_scan(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/evaluations.parquet")
    plan = plan_text(evaluation.evaluate_checkpoint(ev, "r", 10))
    assert "PushedFilters: [IsNotNull(run_id), IsNotNull(step), EqualTo(run_id,r), EqualTo(step,10)]" in plan


def test_sampled_metrics_with_whole_sample_equal_full(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/evaluations.parquet")
    full = {(r["run_id"], r["step"]): r["f1"] for r in evaluation.metrics_by_checkpoint_of(ev).collect()}
    scored = P.score_documents(ev.sample(fraction=1.0, seed=1), 100)
    est = {(r["run_id"], r["step"]): r["f1"] for r in MT.mean_metrics(scored).collect()}
    assert est.keys() == full.keys()
    for key, value in full.items():
        assert (value is None and est[key] is None) or est[key] == pytest.approx(value)


def test_score_quantiles_within_rank_error(spark, sf001):
    import numpy as np

    q = {(r["run_id"], r["step"]): r for r in evaluation.approx_score_quantiles(spark, sf001).collect()}
    ev = spark.read.parquet(f"{sf001}/evaluations.parquet")
    values = ev.select("run_id", "step", F.explode(F.map_values("scores")).alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    exact = {}
    for r in values.collect():
        exact.setdefault((r["run_id"], r["step"]), []).append(r["v"])
    assert q.keys() == exact.keys()
    for key, vals in exact.items():
        vals = np.sort(vals)
        n = len(vals)
        assert q[key]["values_count"] == n
        for name, frac in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            lo = np.searchsorted(vals, q[key][name], "left") + 1
            hi = np.searchsorted(vals, q[key][name], "right")
            # Below 100 values no rank may lie within 0.01 n of q n; one rank is the floor.
            assert min(abs(r - frac * n) for r in range(lo, hi + 1)) <= max(0.01 * n, 1.0) + 1e-9


def test_evaluation_job_from_json_documents(spark, sf001, tmp_path):
    from tagset.sources import documents

    ev = spark.read.parquet(f"{sf001}/evaluations.parquet")
    src = str(tmp_path / "docs")
    documents.write_evaluations_json(ev, src)
    run_id, step = evaluation.default_checkpoint(ev)
    one = evaluation.run_evaluation_job(spark, src, str(tmp_path / "one"), run_id, step, fmt="json").first()
    want = evaluation.evaluate_checkpoint(ev, run_id, step).first()
    assert one.asDict() == want.asDict()
    every = evaluation.run_evaluation_job(spark, src, str(tmp_path / "all"), fmt="json")
    every = every.where("label = 'all'")
    assert every.count() == ev.select("run_id", "step").distinct().count()


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_metrics_ignore_partitioning(spark, sf001, parts):
    ev = spark.read.parquet(f"{sf001}/evaluations.parquet")
    base = {(r["run_id"], r["step"]): (r["examples"], r["f1"]) for r in evaluation.metrics_by_checkpoint_of(ev).collect()}
    moved = {(r["run_id"], r["step"]): (r["examples"], r["f1"])
             for r in evaluation.metrics_by_checkpoint_of(ev.repartition(parts)).collect()}
    assert base.keys() == moved.keys()
    for key, (n, f1) in base.items():
        assert moved[key][0] == n
        assert (f1 is None and moved[key][1] is None) or moved[key][1] == pytest.approx(f1)


def test_negative_cut_off_and_missing_checkpoint_are_rejected(docs):
    with pytest.raises(ValueError):
        P.score_documents(docs, -1)
    with pytest.raises(ValueError):
        evaluation.evaluate_checkpoint(docs, None, 1)
    with pytest.raises(ValueError):
        evaluation.evaluate_checkpoint(docs, "r", None)


def test_zero_cut_off_leaves_no_example(docs):
    row = MT.mean_metrics(P.score_documents(docs, 0), keys=[]).first()
    assert row["examples"] == 0 and row["f1"] is None
    assert P.prediction_pairs(docs, 0).count() == 0


@pytest.mark.parametrize("name", ["prediction_pairs", "ranked_predictions", "metrics_by_checkpoint",
                                  "label_prevalence", "per_label_metrics", "smallest_k_for_recall"])
def test_each_document_is_cleaned_and_sorted_once(spark, sf001, name):
    plan = plan_text(getattr(evaluation, name)(spark, sf001))
    assert plan.count("sort_array(") == 1
    assert plan.count("map_filter(") == 1


_KEYS = ["0", "1", "2", "3", "10", "007", "x", "-1", " 4"]
_VALUES = [0.0, 0.5, 0.5, 0.9, 1.0, float("nan"), None]


def _model(scores, truth, k):
    valid = [(key, v) for key, v in (scores or {}).items()
             if v is not None and v == v and key.isdigit() and key.isascii()]
    clean = [x for x in (truth or []) if x is not None]
    if not valid or not clean:
        return None
    ranked = sorted(valid, key=lambda e: (-e[1], int(e[0])))
    preds = [int(key) for key, _ in ranked][:k]
    if not preds:
        return None
    h = len(set(preds) & set(clean))
    p, t = len(preds), len(clean)
    return preds, (h / p, h / t, 2 * h / (p + t), h / (p + t - h))


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.dictionaries(st.sampled_from(_KEYS), st.sampled_from(_VALUES), max_size=6)),
            st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(0, 10)), max_size=4)),
        ),
        min_size=1, max_size=12,
    ),
    st.integers(1, 4),
)
def test_predictions_and_means_match_a_plain_model(spark, docs, k):
    rows = [(f"e{i}", "r", 1, f"i{i}", s, t) for i, (s, t) in enumerate(docs)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["eval_id"]: r["predictions"] for r in P.prediction_pairs(df, k).collect()}
    want = {f"e{i}": m[0] for i, (s, t) in enumerate(docs) if (m := _model(s, t, k)) is not None}
    assert got == want
    row = MT.mean_metrics(P.score_documents(df, k), keys=[]).first()
    models = [m[1] for s, t in docs if (m := _model(s, t, k)) is not None]
    assert row["examples"] == len(models)
    for j, name in enumerate(("precision", "recall", "f1", "accuracy")):
        if models:
            assert row[name] == pytest.approx(sum(m[j] for m in models) / len(models))
        else:
            assert row[name] is None


def test_per_label_agrees_with_mllib(spark, sf001):
    from pyspark.mllib.evaluation import MultilabelMetrics

    ev = spark.read.parquet(f"{sf001}/evaluations.parquet")
    run_id, step = evaluation.default_checkpoint(ev)
    docs = ev.where((F.col("run_id") == run_id) & (F.col("step") == step))
    pairs = P.prediction_pairs(docs, 100).select("predictions", "truth")
    m = MultilabelMetrics(pairs.rdd.map(lambda r: ([float(x) for x in r[0]], [float(x) for x in r[1]])))
    rows = MT.per_label_metrics(P.score_documents(docs, 100)).where("tp > 0").collect()
    assert rows
    for r in rows:
        label = float(r["label"])
        assert r["precision"] == pytest.approx(m.precision(label))
        assert r["recall"] == pytest.approx(m.recall(label))
        assert r["f1"] == pytest.approx(m.f1Measure(label))
    micro = MT.micro_metrics(P.score_documents(docs, 100), keys=[]).first()
    assert micro["micro_precision"] == pytest.approx(m.microPrecision)
    assert micro["micro_recall"] == pytest.approx(m.microRecall)
    assert micro["micro_f1"] == pytest.approx(m.microF1Measure)
    sub = MT.subset_accuracy_hamming(P.score_documents(docs, 100), keys=[]).first()
    assert sub["subset_accuracy"] == pytest.approx(m.subsetAccuracy)
    assert sub["hamming_loss"] == pytest.approx(m.hammingLoss)


def test_late_documents_rule(spark, tmp_path):
    import datetime as dt

    from tagset.sources.tables import EVALUATIONS

    t = lambda s: dt.datetime(2026, 5, 1, 0, 0, s)
    rows = [("a", "r", 1, t(1)), ("b", "r", 1, t(5)), ("c", "r", 2, t(3)), ("d", "r", 3, t(4)),
            ("e", "r", 2, t(4)), ("f", "q", 1, t(9)), ("g", "q", 2, t(2))]
    df = spark.createDataFrame([(e, r, s, None, "i", {"1": 0.5}, [1], c) for e, r, s, c in rows], EVALUATIONS)
    folder = str(tmp_path / "data")
    df.write.parquet(f"{folder}/evaluations.parquet")
    got = {r["eval_id"]: r["lag_seconds"] for r in evaluation.late_evaluation_documents(spark, folder).collect()}
    # b: later steps first stored at 3 s; e ties the later step's 4 s and is not late; f is 7 s late.
    assert got == {"b": 2, "f": 7}


def test_run_summary_rules(spark, tmp_path):
    import datetime as dt

    from tagset.sources.tables import EVALUATIONS

    t = lambda d: dt.datetime(2026, 5, d)
    rows = [
        ("a", 10, "i1", {"1": 0.5}, [1], t(1)),
        ("b", 10, "i1", {"1": 0.5}, [1], t(3)),          # re-stored copy of a
        ("c", 20, "i2", {"1": float("nan")}, [1], t(2)),  # no usable score
        ("d", 20, "i3", {"1": 0.4}, [], t(4)),            # empty truth
        ("e", 30, "i1", None, None, t(5)),                # nothing stored
    ]
    df = spark.createDataFrame([(e, "r", s, None, i, sc, tr, c) for e, s, i, sc, tr, c in rows], EVALUATIONS)
    folder = str(tmp_path / "data")
    df.write.parquet(f"{folder}/evaluations.parquet")
    r = evaluation.run_summary(spark, folder).first()
    assert (r["documents"], r["items"], r["checkpoints"], r["first_step"], r["last_step"]) == (5, 3, 3, 10, 30)
    assert (r["first_stored"], r["last_stored"]) == (t(1), t(5))
    assert (r["restored_copies"], r["unscorable"]) == (1, 3)


def test_best_label_and_prediction_sizes(spark):
    rows = [
        ("a", {"5": 0.9, "3": 0.9, "1": 0.2}, [1]),
        ("b", {"x": 0.99, "2": float("nan"), "4": 0.1, "6": None}, [4]),
        ("c", {"x": 0.5}, [1]),
        ("d", {str(i): i / 1000 for i in range(150)}, [0]),
    ]
    df = spark.createDataFrame([(e, "r", 1, e, s, t) for e, s, t in rows], SCHEMA)
    best = {r["eval_id"]: (r["label"], r["score"]) for r in P.top1_label(df).collect()}
    assert best == {"a": (3, 0.9), "b": (4, 0.1), "d": (149, 0.149)}
    sizes = {r["eval_id"]: r["n_predictions"] for r in P.prediction_sizes(df, 100).collect()}
    assert sizes == {"a": 3, "b": 1, "d": 100}


def test_threshold_tuning_worked_example(spark):
    rows = [
        ("e1", {"1": 0.9, "2": 0.5, "3": 0.1}, [1]),
        ("e2", {"1": 0.8, "2": 0.5}, [2]),
        ("e3", {"1": 0.7}, [1]),
        ("e4", {"5": 0.3}, [1]),
    ]
    df = spark.createDataFrame([(e, "r", 1, e, s, t) for e, s, t in rows], SCHEMA)
    got = {r["label"]: (r["threshold"], round(r["f1"], 6), r["positives"])
           for r in MT.best_threshold_per_label(P.prepare(df)).collect()}
    # Label 1 at 0.7: tp 2, fp 1, fn 1 (e4 has no score) -> 2/3; label 2 at 0.5: tp 1, fp 1 -> 2/3.
    assert got == {1: (0.7, 0.666667, 3), 2: (0.5, 0.666667, 1)}


def test_recall_target_worked_example(spark):
    rows = [
        ("e1", 1, {"1": 0.9, "2": 0.8, "3": 0.7}, [3]),
        ("e2", 1, {"4": 0.9, "5": 0.5}, [4, 6]),
        ("e3", 2, {"7": 0.9}, [7]),
    ]
    df = spark.createDataFrame([(e, "r", s, e, sc, t) for e, s, sc, t in rows], SCHEMA)
    got = {r["step"]: (r["k_needed"], r["recall_at_k"], r["max_recall"])
           for r in MT.recall_curve_target(P.prepare(df), 0.9).collect()}
    # Step 1: recall 0.25 at k = 1 and 2, 0.75 at k = 3, never 0.9.
    assert got == {1: (None, None, 0.75), 2: (1, 1.0, 1.0)}


def test_micro_subset_hamming_worked_example(docs):
    scored = P.score_documents(docs, 2)
    micro = MT.micro_metrics(scored, keys=[]).first()
    # TP 5, FP 2, FN 3 over the four examples.
    assert (micro["micro_precision"], micro["micro_recall"]) == pytest.approx((5 / 7, 5 / 8))
    assert micro["micro_f1"] == pytest.approx(2 / 3)
    sub = MT.subset_accuracy_hamming(scored, keys=[]).first()
    # One exact match; 5 wrong labels over 4 examples and 4 distinct true labels.
    assert (sub["examples"], sub["subset_accuracy"], sub["hamming_loss"]) == (4, 0.25, 0.3125)


def test_metrics_at_k_worked_example(docs):
    rows = {r["k"]: (r["examples"], [round(r[m], 6) for m in ("precision", "recall", "f1", "accuracy")])
            for r in MT.metrics_at_k(P.prepare(docs), [1, 2], keys=[]).collect()}
    assert rows[2] == (4, [0.75, 0.708333, 0.666667, 0.541667])
    assert rows[1] == (4, [1.0, 0.583333, 0.708333, 0.583333])


def test_per_example_counts_worked_example(docs):
    got = {r["eval_id"]: (r["p"], r["t"], r["h"]) for r in P.per_example_metrics(docs, 2).collect()}
    assert got == {"e1": (2, 2, 1), "e2": (2, 1, 1), "e3": (2, 2, 2), "e4": (1, 3, 1)}
