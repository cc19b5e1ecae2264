"""Expected-result SQL (DuckDB dialect) for the data-quality queries."""

from tagset.plans.catalogue_sql import _BASE

IMAGE_META_VALIDATION_SQL = r"""
WITH checked AS (
  SELECT item_id, tags, ext_id,
    CASE WHEN item_id IS NULL THEN 'null_item_id'
         WHEN regexp_matches(item_id, '^\s|\s$') THEN 'padded_item_id'
         WHEN tags IS NULL OR tags = '' THEN 'missing_tags'
         WHEN len(list_filter(string_split(tags, ','),
                  lambda t: NOT regexp_full_match(t, '[0-9]+'))) > 0 THEN 'bad_token'
    END AS reason
  FROM image_meta
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, tags, ext_id) AS copy
  FROM checked WHERE reason IS NULL
)
SELECT item_id, tags, ext_id, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT item_id, tags, ext_id, 'repeated_row' FROM numbered WHERE copy > 1
"""

TOP_LIST_VALIDATION_SQL = r"""
WITH checked AS (
  SELECT tag, item_ids,
    CASE WHEN item_ids IS NULL OR item_ids = '' THEN 'missing_list'
         WHEN tag NOT IN (SELECT tag FROM keywords) THEN 'unknown_tag'
         WHEN len(list_filter(string_split(item_ids, ','),
                  lambda t: NOT regexp_full_match(t, '[0-9]+'))) > 0 THEN 'bad_token'
         WHEN len(list_distinct(string_split(item_ids, ','))) < len(string_split(item_ids, ','))
           THEN 'repeated_id'
    END AS reason
  FROM keyword_top_images
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY tag, item_ids) AS copy FROM checked WHERE reason IS NULL
)
SELECT tag, item_ids, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT tag, item_ids, 'repeated_row' FROM numbered WHERE copy > 1
"""

EVALUATION_VALIDATION_SQL = r"""
WITH firsts AS (
  SELECT run_id, step, item_id, min((created_at, eval_id)) AS first FROM evaluations
  GROUP BY ALL
), checked AS (
  SELECT e.eval_id,
    CASE WHEN e.scores IS NULL THEN 'null_scores'
         WHEN cardinality(e.scores) = 0 THEN 'empty_scores'
         WHEN len(list_filter(map_values(e.scores),
                  lambda v: v IS NULL OR isnan(v) OR v < 0 OR v > 1)) > 0 THEN 'invalid_score'
         WHEN len(list_filter(map_keys(e.scores),
                  lambda k: NOT (regexp_full_match(k, '0|[1-9][0-9]{0,3}')
                                 AND TRY_CAST(k AS INTEGER) <= 1999))) > 0 THEN 'bad_label_key'
         WHEN e.truth IS NULL THEN 'null_truth'
         WHEN len(e.truth) = 0 THEN 'empty_truth'
         WHEN len(list_distinct(list_filter(e.truth, lambda x: x IS NOT NULL)))
              < len(list_filter(e.truth, lambda x: x IS NOT NULL)) THEN 'repeated_truth_label'
         WHEN (e.created_at, e.eval_id) <> f.first THEN 'restored_copy'
    END AS reason
  FROM evaluations e JOIN firsts f USING (run_id, step, item_id)
)
SELECT eval_id, reason FROM checked WHERE reason IS NOT NULL
"""

ASSET_FILE_VALIDATION_SQL = r"""
WITH files AS (
  SELECT path, length, modification_time,
         regexp_extract(regexp_extract(path, '[^/]*$', 0), '^([0-9]+)\.[jJ][pP][gG]$', 1) AS digits
  FROM image_files
), keepers AS (
  SELECT digits, max((modification_time, path)) AS keeper FROM files
  WHERE digits <> '' AND length > 0 GROUP BY digits
), checked AS (
  SELECT f.path, f.digits,
    CASE WHEN f.digits = '' THEN 'not_image_name'
         WHEN f.length = 0 THEN 'empty_file'
         WHEN f.digits NOT IN (SELECT item_id FROM image_meta WHERE item_id IS NOT NULL)
           THEN 'unknown_item'
         WHEN (f.modification_time, f.path) < k.keeper THEN 'superseded'
    END AS reason
  FROM files f LEFT JOIN keepers k USING (digits)
)
SELECT path, CASE WHEN reason = 'not_image_name' THEN NULL ELSE digits END AS item_id, reason
FROM checked WHERE reason IS NOT NULL
"""


MISSING_ASSETS_SQL = _BASE + r"""
, per_item AS (
  SELECT substr(regexp_extract(path, '[^/]*$', 0), 1,
                length(regexp_extract(path, '[^/]*$', 0)) - 4) AS item_id,
         bool_or(length > 0) AS usable
  FROM image_files
  WHERE lower(regexp_extract(path, '[^/]*$', 0)) LIKE '%.jpg'
    AND length(regexp_extract(path, '[^/]*$', 0)) > 4
  GROUP BY 1
)
SELECT m.item_id, CASE WHEN p.item_id IS NULL THEN 'no_file' ELSE 'empty_file' END AS reason
FROM manifest m LEFT JOIN per_item p ON p.item_id = m.item_id
WHERE p.item_id IS NULL OR NOT p.usable
"""
