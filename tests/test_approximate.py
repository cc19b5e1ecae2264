"""Counts within a stated error, checked against exact counts, and the isotonic fit
against a brute-force formula."""

import numpy as np
from pyspark.sql import functions as F

from tagset.functions.isotonic import pool_adjacent_violators
from tagset.operators import tags as T
from tagset.plans import approximate, evaluation
from tagset.sources.tables import read_table


def test_distinct_images_within_two_percent(spark, sf001):
    meta = read_table(spark, sf001, "image_meta")
    exact = meta.where(F.col("item_id").isNotNull()).select("item_id").distinct().count()
    row = approximate.approx_distinct_images(spark, sf001).first()
    assert abs(row["approx_images"] - exact) <= 0.02 * exact
    assert row["rows"] == meta.count()


def test_heavy_tags_bounds(spark, sf001):
    pairs = T.item_tag_pairs(read_table(spark, sf001, "image_meta"))
    total = pairs.count()
    exact = {r["tag"]: r["count"] for r in T.tag_counts(pairs).collect()}
    got = {r["tag"]: r["approx_count"] for r in approximate.approx_heavy_tags(spark, sf001).collect()}
    for tag, n in exact.items():
        if n >= 0.001 * total:
            assert tag in got
        if n < 0.0008 * total:
            assert tag not in got
    for tag, n in got.items():
        assert abs(n - exact[tag]) <= 0.0001 * total


def _minmax(r, w):
    n = len(r)
    return np.array([
        max(min(np.dot(r[j:k + 1], w[j:k + 1]) / w[j:k + 1].sum() for k in range(i, n))
            for j in range(i + 1))
        for i in range(n)
    ])


def test_pool_adjacent_violators_matches_min_max_formula():
    rng = np.random.default_rng(0)
    for _ in range(500):
        n = int(rng.integers(1, 11))
        r, w = rng.random(n), rng.integers(1, 5, n).astype(float)
        assert np.allclose(pool_adjacent_violators(r, w), _minmax(r, w))


def test_calibration_is_monotone_and_counts_add_up(spark, sf001):
    cal = evaluation.score_calibration(spark, sf001).collect()
    by_label = {}
    for r in cal:
        by_label.setdefault((r["run_id"], r["step"], r["label"]), []).append(r)
    for rows in by_label.values():
        fitted = [r["calibrated"] for r in sorted(rows, key=lambda r: r["bin"])]
        assert fitted == sorted(fitted)
        assert all(0.0 <= x <= 1.0 for x in fitted)
    assert sum(r["examples"] for r in cal) > 0


def test_calibration_bins_match_brute_force(spark, sf001):
    import math

    from tagset.operators.calibration import calibrate
    from tagset.operators import predictions as P

    ev = read_table(spark, sf001, "evaluations")
    got = {(r["run_id"], r["step"], r["label"], r["bin"]): (r["examples"], r["positives"])
           for r in calibrate(P.prepare(ev), bins=10).collect()}
    want = {}
    for r in ev.collect():
        scores = {k: v for k, v in (r["scores"] or {}).items()
                  if v is not None and not math.isnan(v) and k.isdigit()}
        truth = {x for x in (r["truth"] or []) if x is not None}
        if not scores or not truth:
            continue
        for k, v in scores.items():
            b = min(max(math.floor(v * 10), 0), 9)
            key = (r["run_id"], r["step"], int(k), b)
            n, p = want.get(key, (0, 0))
            want[key] = (n + 1, p + (int(k) in truth))
    assert got == want
