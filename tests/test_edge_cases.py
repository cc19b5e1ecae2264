"""Empty ids, repeated documents and sampled checkpoints."""

from datetime import datetime

from pyspark.sql import functions as F

from tagset.functions.tags import has_bad_token
from tagset.plans import evaluation, tables
from tagset.session import scratch_path
from tagset.sources.tables import EVALUATIONS


def _documents(spark):
    at = lambda day: datetime(2026, 3, day)
    rows = [
        ("a", "", 10, None, "1", {"1": 0.5}, [1], at(1)),
        ("b", "r", 10, None, "1", {"1": 0.5}, [1], at(1)),
        ("b", "r", 10, None, "1", {"1": 0.5}, [1], at(1)),
        ("c", "", 10, None, "1", {"2": 0.5}, [1], at(2)),
    ]
    names = ["eval_id", "run_id", "step", "model_name", "item_id", "scores", "truth", "created_at"]
    frame = spark.createDataFrame([dict(zip(names, row)) for row in rows], EVALUATIONS)
    return frame.select(*EVALUATIONS.names)


def test_store_keeps_empty_runs_and_adds_each_document_once(spark):
    store = tables.evaluation_store(spark, scratch_path(spark, "store"))
    documents = _documents(spark)
    assert tables.store_new_documents(store, documents) == 3
    assert tables.store_new_documents(store, documents) == 0
    assert sorted((r.eval_id, r.run_id) for r in store.read().collect()) == [("a", ""), ("b", "r"), ("c", "")]


def test_current_documents_of_an_empty_run(spark):
    table = tables.current_documents_table(spark, scratch_path(spark, "current"))
    for _ in range(2):
        tables.upsert_documents(table, _documents(spark))
        found = sorted((r.run_id, r.eval_id) for r in table.read().collect())
        assert found == [("", "c"), ("r", "b")]


def test_every_checkpoint_has_a_sampled_row(spark, sf001):
    found = evaluation.sampled_checkpoint_metrics(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/evaluations.parquet")
    wanted = stored.select("run_id", "step").distinct()
    assert found.count() == wanted.count()
    assert found.join(wanted, ["run_id", "step"], "left_anti").count() == 0
    assert 0 < found.agg(F.sum("sampled_documents")).first()[0] < stored.count()


def test_a_final_newline_is_no_digit(spark):
    rows = spark.createDataFrame([("12\n",), ("12",)], "tags string")
    assert [r[0] for r in rows.select(has_bad_token(F.col("tags"))).collect()] == [True, False]
