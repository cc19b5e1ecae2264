"""Training-set job: small hand-built cases, expected-result SQL on the given tables,
and the laws of the vocabulary index."""

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagset.operators import indexing
from tagset.operators import manifest as M
from tagset.operators import tags as T
from tagset.plans import catalogue, catalogue_sql
from tests.support import assert_same_rows

META_SCHEMA = "item_id string, tags string, ext_id string"
TOP_SCHEMA = "tag string, item_ids string"


@pytest.fixture(scope="module")
def small(spark):
    meta = spark.createDataFrame(
        [
            ("i1", "b,a,z", None),
            ("i2", "a,a,c", None),
            ("i3", None, None),
            ("i4", "z", None),
            ("i5", "b,c,", None),
            ("i6", "c,b", None),
            ("i6", "a", None),
        ],
        META_SCHEMA,
    )
    tops = spark.createDataFrame(
        [("a", "i1,i2,i9"), ("b", "i1,i3,i4,i6"), ("c", None), ("z", "i5")], TOP_SCHEMA
    )
    return meta, tops


def test_small_training_set(small):
    meta, tops = small
    pairs = T.item_tag_pairs(meta)
    assert pairs.count() == 13
    counts = {r["tag"]: r["count"] for r in T.tag_counts(pairs).collect()}
    assert counts == {"a": 4, "b": 3, "c": 3, "z": 2, "": 1}
    vocab = T.build_vocabulary(meta, threshold=2)
    assert sorted((r["tag"], r["index"]) for r in vocab.collect()) == [("a", 0), ("b", 1), ("c", 2)]
    retained = vocab.select("tag")
    cands = M.candidate_items(M.top_list_pairs(tops, retained))
    assert sorted(r["item_id"] for r in cands.collect()) == ["i1", "i2", "i3", "i4", "i6", "i9"]
    manifest = M.training_manifest(meta, retained, cands, "https://x/")
    got = sorted((r["item_id"], r["tags"], r["url"]) for r in manifest.collect())
    assert got == [
        ("i1", "b,a", "https://x/i1.jpg"),
        ("i2", "a,a,c", "https://x/i2.jpg"),
        ("i6", "a,c,b", "https://x/i6.jpg"),
    ]
    dropped = {r["item_id"]: r["reason"] for r in M.dropped_candidates(cands, manifest, meta).collect()}
    assert dropped == {"i3": "untagged", "i4": "no_retained_tag", "i9": "no_metadata"}
    ids = {r["item_id"]: r["labels"] for r in M.manifest_label_ids(manifest, vocab).collect()}
    assert ids == {"i1": [1, 0], "i2": [0, 0, 2], "i6": [0, 2, 1]}


def test_padded_and_empty_tokens_are_counted_but_never_labels(spark):
    meta = spark.createDataFrame([("1", " a,a ,a,,a", None), ("2", "a,　a", None)], META_SCHEMA)
    counts = {r["tag"]: r["count"] for r in T.tag_counts(T.item_tag_pairs(meta)).collect()}
    assert counts == {" a": 1, "a ": 1, "a": 3, "": 1, "　a": 1}
    vocab = T.build_vocabulary(meta, threshold=0)
    assert [r["tag"] for r in vocab.collect()] == ["a"]


def test_index_orders_tags_as_text(spark):
    counts = spark.createDataFrame([("555", 400), ("1182", 400), ("7", 900)], "tag string, count long")
    vocab = T.index_vocabulary(T.retained_tags(counts, 300))
    assert [(r["tag"], r["index"]) for r in vocab.orderBy("index").collect()] == [
        ("7", 0), ("1182", 1), ("555", 2)
    ]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.text("ab", min_size=1, max_size=4)), min_size=0,
             max_size=40, unique_by=lambda t: t[1]),
    st.integers(1, 7),
)
def test_index_is_gapless_and_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "count long, tag string").repartition(parts)
    indexed = indexing.index_by_order(df, [F.col("count").desc(), F.col("tag").asc()])
    got = [(r["count"], r["tag"], r["index"]) for r in indexed.collect()]
    want = sorted(rows, key=lambda t: (-t[0], t[1]))
    assert sorted(got, key=lambda t: t[2]) == [(c, t, i) for i, (c, t) in enumerate(want)]


def test_regroup_keeps_source_order_and_repeats(spark):
    pairs = spark.createDataFrame(
        [("x", 2, "c"), ("x", 0, "b"), ("x", 1, "a"), ("x", 0, "a"), ("y", 0, "q")],
        "item_id string, pos int, tag string",
    )
    got = {r["item_id"]: r["tags"] for r in M.regroup_tags(pairs).collect()}
    assert got == {"x": "a,b,a,c", "y": "q"}


CATALOGUE_QUERIES = [
    "keyword_family_counts", "related_labels", "same_name_keywords",
    "item_tag_pairs", "tag_counts", "tag_item_counts", "build_vocabulary",
    "build_vocabulary_by_images", "vocabulary_size", "vocabulary_threshold_sweep", "top_tags",
    "item_vocabulary_coverage", "repeated_item_ids", "clean_item_tags", "top_list_pairs",
    "candidate_items", "training_manifest", "dropped_candidates", "manifest_label_ids",
    "manifest_label_distribution", "tag_top_list_coverage", "keyword_names_in_vocabulary",
    "stage_counts",
]


@pytest.mark.parametrize("name", CATALOGUE_QUERIES)
def test_catalogue_query_matches_sql(spark, odd, name):
    df = getattr(catalogue, name)(spark, odd)
    assert_same_rows(df, getattr(catalogue_sql, f"{name.upper()}_SQL"), odd)


def test_laws_on_given_tables(spark, sf001):
    cat = catalogue.Catalogue(spark, sf001)
    pairs_n = cat.pairs.count()
    assert T.tag_counts(cat.pairs).agg(F.sum("count")).first()[0] == pairs_n
    by_images = {r["tag"]: r["count"] for r in catalogue.build_vocabulary_by_images(spark, sf001).collect()}
    by_count = {r["tag"]: r["count"] for r in cat.vocabulary.collect()}
    assert all(t in by_count and by_count[t] >= n for t, n in by_images.items())
    vocab = set(by_count)
    for row in cat.manifest().collect():
        assert set(row["tags"].split(",")) <= vocab
    sweep = catalogue.vocabulary_threshold_sweep(spark, sf001).orderBy("threshold").collect()
    for a, b in zip(sweep, sweep[1:]):
        assert a["labels"] >= b["labels"] and a["retained_pairs"] >= b["retained_pairs"]
        assert a["covered_rows"] >= b["covered_rows"]


def test_training_set_job_writes_all_outputs(spark, sf001, tmp_path):
    cat = catalogue.Catalogue(spark, sf001)
    out = {n: str(tmp_path / n) for n in ("counts", "vocabulary", "label_map", "manifest")}
    manifest = catalogue.run_training_set_job(
        spark, cat.item_meta, cat.tag_top_items, out["counts"], out["vocabulary"],
        out["label_map"], out["manifest"], url_prefix="https://x/",
    )
    assert manifest.count() == cat.manifest().count()
    for name in ("counts", "vocabulary", "label_map"):
        parts = [p for p in os.listdir(out[name]) if p.startswith("part-")]
        assert len(parts) == 1
    first = open(os.path.join(out["label_map"], [p for p in os.listdir(out["label_map"])
                                                   if p.startswith("part-")][0])).readline()
    assert first.split("\t")[0] == "0"


_TOKEN = st.sampled_from(["1", "22", " 1", "1 ", "", "\\N", "２", "é", "1,2"])


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.sampled_from(["a", "b", "a ", ""])),
            st.one_of(st.none(), st.just(""), st.lists(_TOKEN, min_size=1, max_size=5).map(",".join)),
        ),
        max_size=25,
    )
)
def test_tokens_counts_and_regroup_match_a_plain_model(spark, rows):
    meta = spark.createDataFrame([(i, t, None) for i, t in rows], META_SCHEMA)
    tagged = [(i, t) for i, t in rows if t is not None and t != ""]
    pairs = [(i, p, tok) for i, t in tagged for p, tok in enumerate(t.split(","))]
    got_pairs = sorted((r["item_id"] or "\0", r["pos"], r["tag"]) for r in T.item_tag_pairs(meta).collect())
    assert got_pairs == sorted((i or "\0", p, tok) for i, p, tok in pairs)
    counts = {}
    for _, _, tok in pairs:
        counts[tok] = counts.get(tok, 0) + 1
    assert {r["tag"]: r["count"] for r in T.tag_counts(T.item_tag_pairs(meta)).collect()} == counts
    everything = spark.createDataFrame(sorted({(tok,) for tok in counts}) or [("x",)], "tag string")
    regrouped = {r["item_id"]: r["tags"] for r in M.clean_item_tags(meta, everything).collect()}
    want = {}
    for i, p, tok in sorted(((i, p, tok) for i, p, tok in pairs if i is not None), key=lambda x: (x[0], x[1], x[2])):
        want.setdefault(i, []).append(tok)
    assert regrouped == {i: ",".join(v) for i, v in want.items()}


def test_threshold_sweep_counts_rows_and_pairs(spark):
    meta = spark.createDataFrame(
        [("1", "a,b", None), ("1", "a,b", None), ("2", "a", None), ("3", "b, a", None), ("4", "c", None),
         ("5", None, None)],
        META_SCHEMA,
    )
    got = {r["threshold"]: (r["labels"], r["retained_pairs"], r["covered_rows"])
           for r in T.vocabulary_threshold_sweep(meta, [0, 1, 2, 3]).collect()}
    # Counts: a 3 (plus ' a' once, padded), b 3, c 1; five tagged rows.
    assert got == {0: (3, 7, 5), 1: (2, 6, 4), 2: (2, 6, 4), 3: (0, 0, 0)}


def test_repeated_ids_and_top_list_coverage(spark, small):
    meta, tops = small
    extra = spark.createDataFrame([("i3", None, None), ("i1", "b,a,z", None)], META_SCHEMA)
    repeated = {r["item_id"]: (r["rows"], r["distinct_tag_lists"])
                for r in M.repeated_item_ids(meta.unionByName(extra)).collect()}
    # i3: two null lists count as one value; i1: the same list twice.
    assert repeated == {"i1": (2, 1), "i3": (2, 1), "i6": (2, 2)}
    retained = T.build_vocabulary(meta, threshold=2).select("tag")
    pairs = M.top_list_pairs(tops, retained)
    cov = {r["tag"]: (r["listed"], r["with_metadata"], r["carrying_tag"])
           for r in M.top_list_coverage(pairs, meta, T.item_tag_pairs(meta)).collect()}
    # a lists i1, i2 (carry a) and i9 (no metadata); b lists i1, i6 (carry b), i3, i4 (do not).
    assert cov == {"a": (3, 2, 2), "b": (4, 4, 2)}


def test_coverage_laws_on_given_tables(spark, sf001):
    rows = catalogue.item_vocabulary_coverage(spark, sf001).collect()
    assert rows and all(r["distinct_retained"] <= r["retained"] <= r["tokens"] for r in rows)
    cov = catalogue.tag_top_list_coverage(spark, sf001).collect()
    assert all(r["carrying_tag"] <= r["with_metadata"] <= r["listed"] for r in cov)
    ids = catalogue.manifest_label_ids(spark, sf001).collect()
    manifest = {r["item_id"]: r["tags"] for r in catalogue.Catalogue(spark, sf001).manifest().collect()}
    assert all(len(r["labels"]) == len(manifest[r["item_id"]].split(",")) and None not in r["labels"] for r in ids)


def test_tag_lists_are_split_after_the_last_shuffle(small):
    meta, _ = small
    retained = F.broadcast(T.retained_tags(T.tag_counts(T.item_tag_pairs(meta)), 2))
    for rows in (
        M.clean_item_tags(meta, retained),
        M.training_manifest(meta, retained, meta.select("item_id").distinct()),
    ):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        before_join = plan[: plan.index("Generate posexplode")]
        assert "Exchange hashpartitioning" not in before_join


def test_label_distribution_keeps_no_items(spark):
    manifest = spark.createDataFrame([("1", "a,b,a"), ("2", "a"), ("3", "c")], "item_id string, tags string")
    vocabulary = spark.createDataFrame([("a", 0), ("b", 1), ("d", 2)], "tag string, index long")
    found = M.manifest_label_distribution(manifest, vocabulary)
    assert sorted(map(tuple, found.collect())) == [(0, "a", 2, 3), (1, "b", 1, 1), (2, "d", 0, 0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[[^\]]*item_id", plan)


def test_family_pairs_stay_with_their_images(spark, sf001):
    plan = catalogue.keyword_family_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(\w+#\d+, item_id|hashpartitioning\(item_id#\d+, \w+#", plan)


def test_coverage_counts_tokens_where_they_are_read(spark, small):
    meta, _ = small
    found = M.item_vocabulary_coverage(meta, spark.createDataFrame([("a",), ("c",)], "tag string"))
    assert sorted(map(tuple, found.collect())) == [
        ("i1", 3, 1, 1), ("i2", 3, 3, 2), ("i4", 1, 0, 0), ("i5", 3, 1, 1), ("i6", 3, 2, 2)
    ]
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_items_per_tag_shuffle_lists_not_pairs(spark):
    meta = spark.createDataFrame([("1", "a,a,b", None), ("1", "b,c,", None), (None, "a,n", None)], META_SCHEMA)
    found = T.tag_item_counts(meta)
    assert dict(map(tuple, found.collect())) == {"a": 1, "b": 1, "c": 1, "": 1, "n": 0}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(tag#\d+, item_id", plan)


def test_larger_tables_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(T, "ROWS_PER_TASK", 3)
    meta = spark.createDataFrame([(str(i), "a,b", None) for i in range(40)], META_SCHEMA)
    assert T.item_tag_sets(meta).rdd.getNumPartitions() == 14
