"""Replaced and partitioned tables: merges, idempotence and invisible unfinished writes."""

import os

import pytest
from pyspark.sql import functions as F

from tagset.operators.versions import Versions, digests, merge_by_key
from tagset.plans import tables
from tagset.sources.tables import read_table
from tests.support import plan_text


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_inserts_updates_deletes_and_is_idempotent(spark, tmp_path):
    table = Versions(spark, str(tmp_path / "t"))
    first = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "item_id string, tags string")
    assert merge_by_key(table, first, ["item_id"])["inserted"] == 3
    second = spark.createDataFrame([("1", "a"), ("2", "B"), ("4", "d")], "item_id string, tags string")
    stats = merge_by_key(table, second, ["item_id"])
    assert stats == {"inserted": 1, "updated": 1, "deleted": 1, "unchanged": 1}
    assert _rows(table.read()) == [("1", "a"), ("2", "B"), ("4", "d")]
    version = table.number()
    assert merge_by_key(table, second, ["item_id"]) == {"inserted": 0, "updated": 0, "deleted": 0, "unchanged": 3}
    assert table.number() == version


def test_unfinished_write_is_invisible(spark, tmp_path):
    path = str(tmp_path / "t")
    table = Versions(spark, path)
    table.write(spark.createDataFrame([("1",)], "item_id string"))
    # A write that stopped before Spark committed it has no success file.
    stopped = table.new()
    spark.createDataFrame([("2",)], "item_id string").write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert _rows(table.read()) == [("1",)]
    table.write(spark.createDataFrame([("3",)], "item_id string"))
    assert _rows(table.read()) == [("3",)]


def test_document_upsert_ignores_order_and_batching(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "evaluations")
    one = tables.current_documents_table(spark, str(tmp_path / "one"))
    tables.upsert_documents(one, docs)
    assert tables.upsert_documents(one, docs) == {"changed": 0}
    two = tables.current_documents_table(spark, str(tmp_path / "two"))
    late, early = docs.randomSplit([0.5, 0.5], seed=3)
    tables.upsert_documents(two, late)
    tables.upsert_documents(two, early)
    tables.upsert_documents(two, late)
    key = lambda df: sorted((r["eval_id"], r["run_id"], r["step"], r["item_id"]) for r in df.collect())
    assert key(one.read()) == key(two.read()) == key(tables.latest_documents(docs))


def test_partitioned_merge_rewrites_only_touched_checkpoints(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "evaluations")
    table = tables.current_documents_table(spark, str(tmp_path / "t"))
    tables.upsert_documents(table, docs)
    one = docs.select("run_id", "step").first()
    subset = docs.where((docs.run_id == one["run_id"]) & (docs.step == one["step"]))
    newer = subset.withColumn("created_at", F.col("created_at") + F.expr("INTERVAL 1 DAY")).withColumn(
        "eval_id", F.concat(F.col("eval_id"), F.lit("-new"))
    )
    assert tables.upsert_documents(table, newer)["changed"] == subset.select("item_id").distinct().count()
    current = table.read()
    assert current.count() == tables.latest_documents(docs).count()
    touched = current.where((current.run_id == one["run_id"]) & (current.step == one["step"]))
    assert all(r["eval_id"].endswith("-new") for r in touched.collect())
    others = current.where(~((current.run_id == one["run_id"]) & (current.step == one["step"])))
    assert not any(r["eval_id"].endswith("-new") for r in others.collect())


def test_append_table_stores_each_document_once(spark, sf001, tmp_path):
    store = tables.evaluation_store(spark, str(tmp_path / "store"))
    docs = read_table(spark, sf001, "evaluations")
    a, b = docs.randomSplit([0.5, 0.5], seed=5)
    assert tables.store_new_documents(store, a) == a.count()
    assert tables.store_new_documents(store, docs) == b.count()
    assert tables.store_new_documents(store, docs) == 0
    stored = store.read()
    assert stored.count() == docs.count() == stored.select("eval_id").distinct().count()
    one = docs.select("run_id", "step").first()
    part = stored.where((stored.run_id == one["run_id"]) & (stored.step == one["step"]))
    expected = docs.where((docs.run_id == one["run_id"]) & (docs.step == one["step"]))
    assert sorted(r["eval_id"] for r in part.collect()) == sorted(r["eval_id"] for r in expected.collect())
    plan = plan_text(part)
    assert "PartitionFilters" in plan


def test_repeating_a_stopped_merge_completes_it(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "evaluations")
    store = tables.evaluation_store(spark, str(tmp_path / "store"))
    table = tables.current_documents_table(spark, str(tmp_path / "current"))
    # A stopped write got some checkpoints into place and others not.
    store.write(docs.where("step < 100000"), "append")
    table.write(tables.latest_documents(docs.where("step < 100000")), "append")
    tables.store_new_documents(store, docs)
    tables.upsert_documents(table, docs)
    ids = lambda df: sorted(r["eval_id"] for r in df.select("eval_id").collect())
    assert ids(store.read()) == ids(docs)
    assert ids(table.read()) == ids(tables.latest_documents(docs))


@pytest.mark.parametrize("name", ["manifest_upsert", "evaluation_document_upsert", "evaluation_store_partitioned"])
def test_table_query_matches_sql(spark, odd, name):
    from tagset.plans import tables_sql
    from tests.support import assert_same_rows

    assert_same_rows(getattr(tables, name)(spark, odd), getattr(tables_sql, f"{name.upper()}_SQL"), odd)


def test_checkpoint_evaluation_from_the_store_prunes_partitions(spark, sf001, tmp_path):
    from tagset.plans import evaluation

    docs = read_table(spark, sf001, "evaluations")
    store = tables.evaluation_store(spark, str(tmp_path / "store"))
    tables.store_new_documents(store, docs)
    run_id, step = evaluation.default_checkpoint(docs)
    from_store = evaluation.evaluate_checkpoint(store.read(), run_id, step)
    plan = plan_text(from_store)
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert from_store.first().asDict() == evaluation.evaluate_checkpoint(docs, run_id, step).first().asDict()


def test_partitioned_writes_make_few_files(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "evaluations").repartition(32)
    checkpoints = docs.select("run_id", "step").distinct().count()
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        tables.store_new_documents(tables.evaluation_store(spark, str(tmp_path / "store")), docs)
        tables.upsert_documents(tables.current_documents_table(spark, str(tmp_path / "current")), docs)
    finally:
        spark.conf.unset(setting)
    for name in ("store", "current"):
        assert len(list((tmp_path / name).rglob("*.parquet"))) <= 1.5 * checkpoints


def test_merge_compares_digests_of_all_values(spark):
    rows = [("1", "a", None), ("2", None, "a"), ("3", "", None), ("4", None, None), ("5", "a", None)]
    found = {r.item_id: r.row for r in digests(spark.createDataFrame(rows, "item_id string, x string, y string"), ["item_id"]).collect()}
    assert found["1"] == found["5"] and len(set(found.values())) == 4
    assert {len(value) for value in found.values()} == {32}
