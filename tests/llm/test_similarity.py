"""Near copies and benchmark items against brute force, with odd rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagset.llm import jaccard_join, storage
from tagset.llm.components import connected_components
from tagset.llm.decontamination import contained_items, without_benchmark_items
from tagset.llm.jaccard_join import Fragments, jaccard_components, one_of_each_group
from tagset.llm.shingles import shingle_set, word_hashes

SCHEMA = "doc_id long, text string, words string, id int"


def _shingles(text, n):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def _documents():
    draw = random.Random(5)
    texts = []
    passage = [f"common{i}" for i in range(30)]
    for _ in range(12):
        base = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([5, 12, 60, 300]))]
        if draw.random() < 0.5:
            base += passage
        texts.append(" ".join(base))
        for _ in range(draw.randrange(7)):
            copy = list(base)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(len(copy))] = f"n{draw.randrange(4000)}"
            texts.append(draw.choice([" ", "\n", "\t "]).join(copy))
    texts += [None, None, "", " \n", "One", "one", "two words", "Two  WORDS", "É é", texts[0], texts[0]]
    order = list(range(len(texts)))
    draw.shuffle(order)
    return [(i, texts[at], "clash", 7) for i, at in enumerate(order)]


def _expected(rows, n, percent):
    sets = {i: _shingles(text, n) for i, text, *_ in rows}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    size = Counter(find(i) for i in sets)
    return {i: (len(sets[i]), find(i), size[find(i)]) for i in sets}


@pytest.mark.parametrize("n, percent, block", [(4, 85, 64), (5, 80, 2)])
def test_groups_equal_brute_force(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", block)
    rows = _documents()
    found = jaccard_components(spark.createDataFrame(rows, SCHEMA), n, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_documents) for r in found} == _expected(
        rows, n, percent
    )


def test_work_on_near_copies_grows_with_their_number(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    met = []

    def counted(documents, units, words, percent):
        met.append(units.agg(F.sum(F.size("units"))).first()[0])
        return links(documents, units, words, percent)

    links = jaccard_join._links
    monkeypatch.setattr(jaccard_join, "_links", counted)
    base = [f"w{i}" for i in range(400)]
    work = []
    for number in (200, 800):
        texts = [(i, " ".join([*base[: i % 390], f"n{i}", *base[i % 390 + 1 :]])) for i in range(number)]
        met.clear()
        found = jaccard_components(spark.createDataFrame(texts, "doc_id long, text string"), 5, 80)
        assert {(r.component_id, r.n_documents) for r in found.collect()} == {(0, number)}
        work.append(sum(met))
    assert work[1] <= 5 * work[0]


def test_condensed_signatures_connect_the_same_sets():
    draw = np.random.default_rng(8)
    owners = np.repeat(np.arange(60), 5)
    signatures = draw.integers(0, 90, 300).astype(np.uint64)
    signatures[::25] = 1 << 40

    def connected(owners, signatures):
        part = np.arange(60)
        for _ in range(60):
            for signature in np.unique(signatures):
                held = owners[signatures == signature]
                part[held] = part[held].min()
        return part.tolist()

    owners_left, signatures_left = jaccard_join._condensed(owners, signatures)
    assert connected(owners_left, signatures_left) == connected(owners, signatures)
    assert (signatures_left == 1 << 40).sum() == 1


def test_linked_sets_share_a_signature():
    draw = np.random.default_rng(3)
    for percent in (80, 85):
        for _ in range(400):
            size = int(draw.integers(1, 400))
            a = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
            changes = int(len(a) * (100 - percent) / (100 + percent))
            b = np.unique(np.r_[a[changes:], draw.integers(0, 1 << 63, changes).astype(np.uint64)])
            if 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)):
                continue
            frequent = a[draw.random(len(a)) < draw.choice([0, 0.5, 1])]
            cut = Fragments(percent, frequent)
            assert len(np.intersect1d(cut.signatures(a), cut.signatures(b)))


def test_one_document_of_each_group_stays(spark):
    rows = _documents()
    groups = {component for _, component, _ in _expected(rows, 5, 80).values()}
    repeated = [*rows, rows[0], (None, "a text without an id", "x", 1)]
    kept = one_of_each_group(spark.createDataFrame(repeated, SCHEMA))
    assert kept.columns == ["doc_id", "text", "words", "id"]
    ids = [row.doc_id for row in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(groups)
    assert ids.count(None) == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id int, text string")
    assert jaccard_components(empty, 4, 85).count() == 0
    assert one_of_each_group(empty).count() == 0
    assert contained_items(empty, items).count() == 0


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = "Ab cd\x0bef g " * 500 + "x" * 300
    whole, shingles = word_hashes(text), shingle_set(text, 4)
    monkeypatch.setattr("tagset.llm.shingles._STEP", 64)
    assert (word_hashes(text) == whole).all()
    assert len(whole) == len(text.encode().split())
    assert len(shingles) == len(_shingles(text, 4))


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(300) if i != 150] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    parts = {}
    for row in found:
        parts.setdefault(row.component, set()).add(row.node)
    assert sorted(map(len, parts.values())) == [150, 151]


def test_contained_items(spark):
    draw = random.Random(1)
    item = [f"q{i}" for i in range(40)]
    filler = lambda n: [f"f{draw.randrange(10**6)}" for _ in range(n)]
    slightly = [*item[:20], "changed", *item[21:]]
    documents = [
        (1, " ".join(filler(5000) + item + filler(5000)), "x", 1),
        (2, " ".join(filler(9) + slightly).upper().replace(" ", ", "), "x", 1),
        (3, " ".join(filler(9) + item[:20] + filler(9) + item[20:30]), "x", 1),
        (4, None, "x", 1),
        (5, "", "x", 1),
        (None, " ".join(item), "x", 1),
        (1, " ".join(item), "x", 1),
        (6, " ".join(filler(100)), "x", 1),
    ]
    items = [(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "only four words here"), (4, "")]
    documents = spark.createDataFrame(documents, SCHEMA)
    items = spark.createDataFrame(items, "item_id int, text string")
    found = {(r.doc_id, r.item_id): (r.n_shingles, r.n_found) for r in contained_items(documents, items).collect()}
    assert found == {(1, 1): (36, 36), (2, 1): (36, 31), (None, 1): (36, 36)}
    clean = without_benchmark_items(documents, items)
    assert clean.columns == documents.columns
    assert sorted(row.doc_id for row in clean.collect()) == [3, 4, 5, 6]


def test_items_of_any_length_equal_brute_force(spark):
    draw = random.Random(4)
    text = lambda n: [f"v{draw.randrange(6)}" for _ in range(n)]
    documents = [(i, " ".join(text(draw.choice([0, 1, 2, 4, 5, 9, 60])))) for i in range(80)]
    items = [(i, ", ".join(text(1 + i % 8)).upper()) for i in range(40)]
    expected = set()
    for doc_id, document in documents:
        words = document.encode().split()
        for item_id, item in items:
            wanted = _shingles(item.replace(",", ""), 5)
            length = len(next(iter(wanted)))
            held = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
            if 100 * len(wanted & held) >= 80 * len(wanted):
                expected.add((doc_id, item_id))
    documents = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(documents, items).collect()} == expected
    long_items = {row.item_id for row in items.collect() if row.item_id % 8 >= 4}
    contaminated = {doc_id for doc_id, item_id in expected if item_id in long_items}
    clean = {row.doc_id for row in without_benchmark_items(documents, items).collect()}
    assert clean == set(range(80)) - contaminated


def test_texts_that_share_an_id_are_kept_apart(spark):
    words = lambda name: [f"{name}{i}" for i in range(60)]
    text = lambda name, *end: " ".join([*words(name), *end])
    # Each near copy shares its id with a text that resembles nothing.
    rows = [(None, text("a")), (None, text("a", "end")), (None, text("b")), (7, text("c")), (7, text("d")), (8, text("d", "end"))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_components(documents, 5, 80).collect()
    assert sorted((r.n_shingles, r.n_documents) for r in found) == [(56, 1), (56, 1), (56, 2), (56, 2), (57, 2), (57, 2)]
    items = spark.createDataFrame([(1, text("a")), (2, text("c"))], "item_id int, text string")
    clean = without_benchmark_items(documents, items).collect()
    assert sorted(row.text for row in clean) == sorted([text("b"), text("d"), text("d", "end")])


def test_frequent_ngrams_are_counted_over_all_documents(spark):
    passages = [" ".join(f"p{n}w{i}" for i in range(8)) for n in range(10)]
    texts = [f"own{n} {passages[n % 10]} end{n}" for n in range(160)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    frequent = set(jaccard_join._frequent_shingles(documents, 5).tolist())
    assert frequent == {h for passage in passages for h in shingle_set(passage, 5).tolist()}


def test_rows_are_left_out_alike_beyond_the_broadcast_bound(spark, monkeypatch):
    rows = [(i, f"text {i}") for i in range(500)] + [(None, "none"), (7, "again")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    unwanted = spark.createDataFrame([(i,) for i in [*range(0, 500, 7), None]], "id long")
    left = lambda: sorted(storage.without_matches(documents, documents.doc_id, unwanted, "id").collect())
    wanted = sorted(row for row in rows if row[0] is not None and row[0] % 7)
    assert left() == wanted
    monkeypatch.setattr(storage, "BROADCAST_ROWS", 0)
    assert left() == wanted
    found = storage.likely_matches(documents, documents.doc_id, unwanted, "id").collect()
    assert {row for row in rows if row not in wanted} <= {tuple(row) for row in found}
    assert len(found) < 150
