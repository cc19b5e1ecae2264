"""Expected-result SQL (DuckDB dialect) for the comparison queries."""

from tagset.plans.catalogue_sql import _BASE
from tagset.plans.evaluation_sql import _scored

_CURRENT = """
, current AS (
  SELECT * FROM measured
  QUALIFY row_number() OVER (PARTITION BY run_id, step, item_id ORDER BY created_at DESC, eval_id DESC) = 1
)
"""

RUN_COMPARISON_SQL = _scored() + _CURRENT + """
, latest AS (
  SELECT run_id, item_id, 2 * h AS hits, p + t AS size FROM current
  WHERE is_example AND (run_id, step) IN (SELECT (run_id, max(step)) FROM evaluations GROUP BY run_id)
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*)::BIGINT AS images,
       avg(a.hits / a.size) AS f1_a, avg(b.hits / b.size) AS f1_b,
       count(*) FILTER (WHERE a.hits * b.size > b.hits * a.size)::BIGINT AS a_better,
       count(*) FILTER (WHERE a.hits * b.size < b.hits * a.size)::BIGINT AS b_better
FROM latest a JOIN latest b ON a.item_id = b.item_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
"""

SEEN_IMAGE_METRICS_SQL = _scored() + "," + _BASE.replace("WITH", "", 1) + """
, marked AS (
  SELECT *, item_id IN (SELECT item_id FROM manifest) AS seen FROM measured
)
SELECT run_id, step,
       count(*) FILTER (WHERE is_example AND seen)::BIGINT AS seen_examples,
       count(*) FILTER (WHERE is_example AND NOT seen)::BIGINT AS unseen_examples,
       avg(h / t) FILTER (WHERE is_example AND seen) AS seen_recall,
       avg(2 * h / (p + t)) FILTER (WHERE is_example AND seen) AS seen_f1,
       avg(h / t) FILTER (WHERE is_example AND NOT seen) AS unseen_recall,
       avg(2 * h / (p + t)) FILTER (WHERE is_example AND NOT seen) AS unseen_f1
FROM marked GROUP BY run_id, step
"""

MISSING_TRUTH_LABELS_SQL = _scored() + _CURRENT + """
, taken AS (
  SELECT * FROM (
    SELECT * FROM current
    QUALIFY row_number() OVER (PARTITION BY run_id, item_id ORDER BY step DESC) = 1
  ) WHERE is_example
), scores AS (
  SELECT run_id, item_id, truth_clean, unnest(entries, recursive := true) FROM taken
), bars AS (
  SELECT run_id, label, avg(score) AS bar FROM scores
  WHERE list_contains(truth_clean, label) GROUP BY run_id, label
), runs AS (
  SELECT item_id, count(*)::BIGINT AS runs FROM taken GROUP BY item_id
)
SELECT item_id, label, count(*)::BIGINT AS votes, any_value(runs) AS runs, avg(score) AS mean_score
FROM scores JOIN bars USING (run_id, label) JOIN runs USING (item_id)
WHERE NOT list_contains(truth_clean, label) AND score >= bar - 1e-9
GROUP BY item_id, label
"""
