"""Queries that choose a checkpoint themselves, on a table without documents."""

import pytest

from tagset.plans import evaluation


@pytest.mark.parametrize(
    "query",
    [
        evaluation.checkpoint_evaluation,
        evaluation.excluded_label_evaluation,
        evaluation.per_label_metrics,
        evaluation.per_label_threshold_tuning,
    ],
)
def test_no_documents_give_no_rows(spark, sf0001, tmp_path, query):
    documents = spark.read.parquet(f"{sf0001}/evaluations.parquet")
    documents.limit(0).write.parquet(str(tmp_path / "evaluations.parquet"))
    assert query(spark, str(tmp_path)).collect() == []
