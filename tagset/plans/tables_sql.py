"""Expected-result SQL (DuckDB dialect) for the table-maintenance queries."""

from tagset.plans.catalogue_sql import _BASE

MANIFEST_UPSERT_SQL = _BASE + "SELECT item_id, tags, url FROM manifest"

EVALUATION_DOCUMENT_UPSERT_SQL = """
SELECT eval_id, run_id, step, item_id, scores, truth, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, step, item_id
                               ORDER BY created_at DESC, eval_id DESC) AS rn
  FROM evaluations
) WHERE rn = 1
"""

EVALUATION_STORE_PARTITIONED_SQL = """
SELECT eval_id, run_id, step, model_name, item_id, scores, truth, created_at FROM evaluations
"""
