"""Exact top lists against scoring every document for every item."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest

from tagset.llm import lexical_search

DRAW = random.Random(11)
WORDS = ["the", "THE", "of", "naïve", "x1", "Zebra", "zebra", "日本", "é", "rare", "a", "b"]


def _text(most):
    return "".join(DRAW.choice(WORDS) + DRAW.choice(" \n.-'_") for _ in range(DRAW.randint(0, most)))


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _expected(documents, items, top):
    counted = [(i, Counter(_terms(t))) for i, t in documents]
    with_terms = [c for _, c in counted if c]
    size, total = len(with_terms), sum(c.total() for c in with_terms)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in counted:
            m, score = 75 + 25 * counts.total() * size // max(total, 1), 0
            for term in _terms(text):
                if tf := counts[term]:
                    df = sum(term in c for c in with_terms)
                    weight = math.floor(1000 * math.log((2 * size + 2) / (2 * df + 1)))
                    score += weight * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, n, doc, -s) for n, (s, doc) in enumerate(sorted(scores)[:top], 1)]
    return rows


@pytest.mark.parametrize("postings, at_once", [(1 << 20, 5000), (50, 7)])
def test_lists_equal_scoring_everything(spark, monkeypatch, postings, at_once):
    monkeypatch.setattr(lexical_search, "TEXTS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    documents = [(i, _text(60)) for i in range(300)] + [(400 + i, "rare zebra") for i in range(30)]
    documents += [(500, None), (501, ""), (502, "... --"), (503, "the of " * 20_000)]
    items = [(i, _text(12)) for i in range(20)] + [(90, None), (91, "unknown"), (92, "zebra rare")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int")
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical_search.search(docs.repartition(3), asked).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(documents, items, 20))


def test_visiting_strata_in_small_steps_changes_nothing(monkeypatch):
    import numpy as np
    import pyarrow as pa

    documents = [_text(80) for _ in range(200)]
    counted = [Counter(_terms(t)) for t in documents]
    terms = sorted(set().union(*counted))
    rows = [(t, d, c[term]) for t, term in enumerate(terms) for d, c in enumerate(counted) if c[term]]
    term, place, tf = np.array(rows).T
    lists = dict(doc_ids=pa.array(range(200)), lengths=pa.array([c.total() for c in counted]))
    lists |= dict(places=pa.array(place), tfs=pa.array(tf), terms=pa.array(range(len(terms))))
    lists["holders"] = pa.array(np.bincount(term))
    weights = np.arange(1, len(terms) + 1) * 100
    block = lexical_search._Block(lists, weights, 200, sum(c.total() for c in counted))
    for _ in range(50):
        asked = np.unique(np.array(DRAW.choices(range(len(terms)), k=3)))
        lists = []
        for first in (1, 1000):
            monkeypatch.setattr(lexical_search, "FIRST_STRATA", first)
            lists.append([x.tolist() for x in block.best(asked, np.ones(len(asked), int), 5)])
        assert lists[0] == lists[1]


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, "c")], "doc_id long, text string")
    asked = spark.createDataFrame([(None, "a"), (None, "a")], "item_id long, text string")
    found = lexical_search.search(docs, asked).orderBy("rank").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in found] == [(None, 1, None), (None, 2, 3), (None, 3, 3)]
    assert lexical_search.search(docs.limit(0), asked).collect() == []
    assert lexical_search.search(docs, asked.limit(0)).collect() == []


def test_given_tables_equal_the_sql(spark, sf0001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(sf0001, name)}.parquet'")
    expected = con.execute(lexical_search.BENCHMARK_SEARCH_SQL).fetchall()
    found = lexical_search.benchmark_search(spark, sf0001).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
