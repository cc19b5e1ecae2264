"""Every step of the corpus pipeline on small tables with odd rows."""

import os
import random

import pytest

import corpus_pipeline

DRAW = random.Random(21)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string"


def _prose(words=80):
    return " ".join(f"w{DRAW.randrange(50_000)}" for _ in range(words))


def _rows(spark, texts):
    rows = [(i, t, "en", None, None if t is None else len(t), "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    items = [(1, "the item asks who wrote this short poem about rain"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def _ids(frame):
    return sorted((row.doc_id for row in frame.collect()), key=str)


def test_quality_step_drops_what_breaks_a_rule(spark, folder):
    good = _prose()
    docs = _rows(spark, [(1, good), (1, good), (None, good), (2, None), (3, ""), (4, "too short"), (5, "again " * 90)])
    kept = corpus_pipeline.apply_quality_rules(spark, docs, folder)
    assert kept.columns == docs.columns and _ids(kept) == [1, 1, None]


def test_near_copies_leave_one_document(spark, folder):
    text, other = _prose(), _prose()
    copies = [(1, text), (2, text), (2, text), (3, text + " more"), (4, other), (None, other), (5, None)]
    kept = corpus_pipeline.drop_near_copies(spark, _rows(spark, copies), folder)
    texts = [row.text for row in kept.collect()]
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert sum(t is not None and t.startswith(text) for t in texts) == 1 and texts.count(other) == 1
    assert texts.count(None) == 1


def test_benchmark_step_drops_only_contaminated_texts(spark, folder):
    leak = f"{_prose(30)} The item asks: who wrote this short poem about rain? {_prose(30)}"
    docs = _rows(spark, [(1, leak), (1, "clean text with the same id as another"), (None, leak), (2, None)])
    kept = corpus_pipeline.remove_benchmark_items(spark, docs, folder)
    assert kept.columns == docs.columns and _ids(kept) == [1, 2]


def test_secrets_are_masked_and_lengths_follow(spark, folder):
    # The credential is made up for the test.
    docs = _rows(spark, [(1, "my password = abcdefghijkl123 ok"), (2, "nothing here"), (3, None)])
    for given in (docs, docs.drop("n_chars")):
        masked = corpus_pipeline.hide_secrets(spark, given, folder)
        texts = {row.doc_id: row for row in masked.collect()}
        assert masked.columns == given.columns and "abcdefghijkl123" not in texts[1].text
        assert texts[2].text == "nothing here" and texts[3].text is None
        if "n_chars" in given.columns:
            assert texts[1].n_chars == len(texts[1].text)


def test_token_step_and_empty_tables(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder")
    docs = _rows(spark, [(1, "hello world"), (2, None)])
    sizes = {row.doc_id: row.n_tokens for row in corpus_pipeline.encode_texts(spark, docs, folder).collect()}
    assert sizes == {1: 2, 2: 0}
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs.limit(0), folder).collect() == []
