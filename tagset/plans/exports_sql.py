"""Expected-result SQL (DuckDB dialect) for the export queries."""

from tagset.plans.catalogue_sql import _BASE

LABEL_MAP_EXPORT_SQL = _BASE + """
SELECT index + 1 AS line, index, tag FROM vocabulary
"""

TAG_COUNTS_EXPORT_SQL = _BASE + """
SELECT row_number() OVER (ORDER BY count DESC, tag)::BIGINT AS line,
       CASE WHEN tag = '' THEN NULL ELSE tag END AS tag, count
FROM counts
"""

VOCABULARY_FROM_SAVED_COUNTS_SQL = _BASE + "SELECT tag, count, index FROM vocabulary"

TRAINING_RECORDS_EXPORT_SQL = _BASE + r"""
, files AS (
  SELECT substr(regexp_extract(path, '[^/]*$', 0), 1,
                length(regexp_extract(path, '[^/]*$', 0)) - 4) AS item_id,
         path, modification_time, content
  FROM image_files
  WHERE length > 0 AND lower(regexp_extract(path, '[^/]*$', 0)) LIKE '%.jpg'
    AND length(regexp_extract(path, '[^/]*$', 0)) > 4
)
SELECT m.item_id, string_split(m.tags, ',') AS tags,
       arg_max(f.content, (f.modification_time, f.path)) AS content
FROM manifest m JOIN files f ON f.item_id = m.item_id
GROUP BY m.item_id, m.tags
"""
