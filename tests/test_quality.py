"""Quarantine jobs on small hand-built rows (made up for the tests), one per reason."""

from tagset.plans import quality, quality_sql
from tagset.plans.marks import BEST_MARK_PER_STUDENT_SQL, best_mark_per_student
from tagset.operators.aggregates import argmax_by_key, replicate_rows
from tests.support import assert_same_rows, plan_text

import datetime as dt
import re

import pytest


def test_item_meta_reasons(spark):
    rows = [
        (None, "1,2", "x"),
        ("7 ", "1", "x"),
        ("8", None, "x"),
        ("9", "", "x"),
        ("10", "1,,2", "x"),
        ("11", "1,２", "x"),
        ("12", "\\N", "x"),
        ("13", "1,2", None),
        ("13", "1,2", None),
        ("13", "1,2", None),
        ("14", "3", "y"),
    ]
    df = spark.createDataFrame(rows, "item_id string, tags string, ext_id string")
    clean, quarantine = quality.validate_item_meta(df)
    got = sorted((r["item_id"] or "", r["reason"]) for r in quarantine.collect())
    assert got == sorted([
        ("", "null_item_id"), ("7 ", "padded_item_id"), ("8", "missing_tags"),
        ("9", "missing_tags"), ("10", "bad_token"), ("11", "bad_token"), ("12", "bad_token"),
        ("13", "repeated_row"), ("13", "repeated_row"),
    ])
    assert sorted(r["item_id"] for r in clean.collect()) == ["13", "14"]


def test_replicate_rows_spreads_large_groups(spark):
    groups = spark.createDataFrame([("a", 25), ("b", 0), ("c", 1)], "k string, n long")
    out = replicate_rows(groups, ["k"], "n", chunk=4)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 25, "c": 1}


def test_top_list_reasons(spark):
    tops = spark.createDataFrame(
        [("1", None), ("2", "5,6"), ("1", "5,"), ("1", "5,5"), ("1", "5,6"), ("1", "5,6"), ("3", "")],
        "tag string, item_ids string",
    )
    keywords = spark.createDataFrame([("1", "one", None), ("3", "three", None)],
                                     "tag string, name string, parent_tag string")
    _, quarantine = quality.validate_top_lists(tops, keywords)
    got = sorted((r["tag"], r["item_ids"] or "", r["reason"]) for r in quarantine.collect())
    assert got == sorted([
        ("1", "", "missing_list"), ("2", "5,6", "unknown_tag"), ("1", "5,", "bad_token"),
        ("1", "5,5", "repeated_id"), ("1", "5,6", "repeated_row"), ("3", "", "missing_list"),
    ])


def test_evaluation_reasons(spark):
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    t1 = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [
        ("a", "r", 1, "i1", None, [1], t0),
        ("b", "r", 1, "i2", {}, [1], t0),
        ("c", "r", 1, "i3", {"1": 1.5}, [1], t0),
        ("d", "r", 1, "i4", {"01": 0.5}, [1], t0),
        ("e", "r", 1, "i5", {"2000": 0.5}, [1], t0),
        ("f", "r", 1, "i6", {"1": 0.5}, None, t0),
        ("g", "r", 1, "i7", {"1": 0.5}, [], t0),
        ("h", "r", 1, "i8", {"1": 0.5}, [1, 1], t0),
        ("i", "r", 1, "i9", {"1": 0.5}, [1], t0),
        ("j", "r", 1, "i9", {"1": 0.5}, [1], t1),
        ("k", "r", 1, "i10", {"1": float("nan")}, [1], t0),
    ]
    df = spark.createDataFrame(
        rows, "eval_id string, run_id string, step long, item_id string, "
              "scores map<string,double>, truth array<long>, created_at timestamp"
    )
    _, quarantine = quality.validate_evaluations(df)
    got = dict((r["eval_id"], r["reason"]) for r in quarantine.collect())
    assert got == {
        "a": "null_scores", "b": "empty_scores", "c": "invalid_score", "d": "bad_label_key",
        "e": "bad_label_key", "f": "null_truth", "g": "empty_truth", "h": "repeated_truth_label",
        "j": "restored_copy", "k": "invalid_score",
    }


def test_evaluation_checks_shuffle_no_scores(spark, sf001):
    clean, quarantine = quality.validate_evaluations(spark.read.parquet(f"{sf001}/evaluations.parquet"))
    for checked in (clean, quarantine):
        lines = plan_text(checked, "formatted").splitlines()
        moved = [lines[i + 1] for i, line in enumerate(lines) if re.match(r"\(\d+\) (Exchange|BroadcastExchange)", line)]
        assert moved and not any("scores" in line for line in moved)


def test_best_mark_rules(spark):
    rows = [
        ("plain", "x", 3), ("plain", "y", 9), ("plain", "z", 5),
        ("tie", "y", 7), ("tie", "x", 7),
        ("negative", "x", -4), ("negative", "y", -2),
        ("partial", "x", None), ("partial", "y", 1),
        ("missing", "x", None),
    ]
    df = spark.createDataFrame(rows, "student string, subject string, score long")
    got = {r["student"]: (r["subject"], r["score"]) for r in argmax_by_key(df, "student", "score", "subject").collect()}
    assert got == {"plain": ("y", 9), "tie": ("y", 7), "negative": ("y", -2), "partial": ("y", 1)}


@pytest.mark.parametrize("name", ["image_meta_validation", "top_list_validation",
                                  "evaluation_validation", "asset_file_validation", "missing_assets"])
def test_quality_query_matches_sql(spark, odd, name):
    assert_same_rows(getattr(quality, name)(spark, odd), getattr(quality_sql, f"{name.upper()}_SQL"), odd)


def test_best_mark_matches_sql(spark, odd):
    assert_same_rows(best_mark_per_student(spark, odd), BEST_MARK_PER_STUDENT_SQL, odd)


def test_file_checks_never_read_bytes(spark, sf001):
    plan = plan_text(quality.asset_file_validation(spark, sf001))
    assert "content" not in plan


def test_missing_asset_reasons(spark):
    manifest = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "item_id string, tags string")
    files = spark.createDataFrame(
        [("file:/a/1.JPG", dt.datetime(2026, 5, 1), 10, b"x" * 10),
         ("file:/a/2.jpg", dt.datetime(2026, 5, 1), 0, b""),
         ("file:/a/2.jpg.part", dt.datetime(2026, 5, 1), 5, b"x" * 5)],
        "path string, modification_time timestamp, length long, content binary",
    )
    got = {r["item_id"]: r["reason"] for r in quality.missing_assets_of(manifest, files).collect()}
    assert got == {"2": "empty_file", "3": "no_file"}


def test_file_reasons(spark):
    meta = spark.createDataFrame([("1", "a", None), ("2", "b", None)], "item_id string, tags string, ext_id string")
    t0, t1 = dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1)
    files = spark.createDataFrame(
        [("file:/a/1.jpg", t0, 3, b"old"), ("file:/a/retry/1.jpg", t1, 3, b"new"),
         ("file:/a/2.jpg", t0, 0, b""), ("file:/a/9.jpg", t0, 1, b"x"), ("file:/a/x.tmp.part", t0, 1, b"x")],
        "path string, modification_time timestamp, length long, content binary",
    )
    got = {r["path"]: (r["item_id"], r["reason"]) for r in quality.validate_image_files(files, meta).collect()}
    assert got == {
        "file:/a/1.jpg": ("1", "superseded"), "file:/a/2.jpg": ("2", "empty_file"),
        "file:/a/9.jpg": ("9", "unknown_item"), "file:/a/x.tmp.part": (None, "not_image_name"),
    }
