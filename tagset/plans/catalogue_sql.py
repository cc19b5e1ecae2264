"""Expected-result SQL (DuckDB dialect) for the catalogue queries, over views named after
the tables. Each constant states what its query returns, independently of Spark."""

# Tokens of tagged rows, label tokens above the threshold 300, and their indexes.
_BASE = r"""
WITH tagged AS (
  SELECT item_id, tags, ext_id FROM image_meta WHERE tags IS NOT NULL AND tags <> ''
), pairs AS (
  SELECT item_id,
         unnest(range(len(string_split(tags, ','))))::INTEGER AS pos,
         unnest(string_split(tags, ',')) AS tag
  FROM tagged
), counts AS (
  SELECT tag, count(*)::BIGINT AS count FROM pairs GROUP BY tag
), retained AS (
  SELECT tag, count FROM counts
  WHERE tag <> '' AND NOT regexp_matches(tag, '^\s|\s$') AND count > 300
), vocabulary AS (
  SELECT tag, count, (row_number() OVER (ORDER BY count DESC, tag) - 1)::BIGINT AS index
  FROM retained
), top_pairs AS (
  SELECT tag, unnest(string_split(item_ids, ',')) AS item_id FROM keyword_top_images
  WHERE item_ids IS NOT NULL AND item_ids <> '' AND tag IN (SELECT tag FROM retained)
), candidates AS (
  SELECT item_id, count(DISTINCT tag)::BIGINT AS tags_listing FROM top_pairs
  WHERE item_id <> '' GROUP BY item_id
), clean AS (
  SELECT item_id, string_agg(tag, ',' ORDER BY pos, tag) AS tags FROM pairs
  WHERE item_id IS NOT NULL AND tag IN (SELECT tag FROM retained) GROUP BY item_id
), manifest AS (
  SELECT item_id, tags, 'https://assets.example/images/' || item_id || '.jpg' AS url FROM clean
  WHERE item_id IN (SELECT item_id FROM candidates)
)
"""

ITEM_TAG_PAIRS_SQL = _BASE + "SELECT item_id, pos, tag FROM pairs"

TAG_COUNTS_SQL = _BASE + "SELECT tag, count FROM counts"

TAG_ITEM_COUNTS_SQL = _BASE + """
SELECT tag, count(DISTINCT item_id)::BIGINT AS items FROM pairs GROUP BY tag
"""

BUILD_VOCABULARY_SQL = _BASE + "SELECT tag, count, index FROM vocabulary"

BUILD_VOCABULARY_BY_IMAGES_SQL = _BASE + r"""
, by_items AS (
  SELECT tag, count(DISTINCT item_id)::BIGINT AS count FROM pairs GROUP BY tag
)
SELECT tag, count, (row_number() OVER (ORDER BY count DESC, tag) - 1)::BIGINT AS index
FROM by_items WHERE tag <> '' AND NOT regexp_matches(tag, '^\s|\s$') AND count > 300
"""

VOCABULARY_SIZE_SQL = _BASE + "SELECT count(*)::BIGINT AS labels FROM retained"

VOCABULARY_THRESHOLD_SWEEP_SQL = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, tags FROM image_meta
  WHERE tags IS NOT NULL AND tags <> ''
), row_pairs AS (
  SELECT rid, unnest(string_split(tags, ',')) AS tag FROM rows
), label_counts AS (
  SELECT tag, count(*) AS c FROM row_pairs GROUP BY tag
  HAVING tag <> '' AND NOT regexp_matches(tag, '^\s|\s$')
), best AS (
  SELECT rid, max(c) AS b FROM row_pairs JOIN label_counts USING (tag) GROUP BY rid
)
SELECT t.threshold::BIGINT AS threshold,
       (SELECT count(*) FROM label_counts WHERE c > t.threshold)::BIGINT AS labels,
       (SELECT coalesce(sum(c), 0) FROM label_counts WHERE c > t.threshold)::BIGINT AS retained_pairs,
       (SELECT count(*) FROM best WHERE b > t.threshold)::BIGINT AS covered_rows
FROM (VALUES (50), (100), (300), (1000), (5000)) AS t(threshold)
"""

TOP_TAGS_SQL = _BASE + """
SELECT rank, tag, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, tag)::INTEGER AS rank, tag, count FROM counts
) WHERE rank <= 100
"""

ITEM_VOCABULARY_COVERAGE_SQL = _BASE + """
SELECT item_id, count(*)::BIGINT AS tokens,
       count(*) FILTER (WHERE tag IN (SELECT tag FROM retained))::BIGINT AS retained,
       count(DISTINCT tag) FILTER (WHERE tag IN (SELECT tag FROM retained))::BIGINT
         AS distinct_retained
FROM pairs WHERE item_id IS NOT NULL GROUP BY item_id
"""

REPEATED_ITEM_IDS_SQL = """
SELECT item_id, count(*)::BIGINT AS rows,
       (count(DISTINCT tags) + max(CASE WHEN tags IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS distinct_tag_lists
FROM image_meta WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) >= 2
"""

CLEAN_ITEM_TAGS_SQL = _BASE + "SELECT item_id, tags FROM clean"

TOP_LIST_PAIRS_SQL = _BASE + "SELECT tag, item_id FROM top_pairs"

CANDIDATE_ITEMS_SQL = _BASE + "SELECT item_id, tags_listing FROM candidates"

TRAINING_MANIFEST_SQL = _BASE + "SELECT item_id, tags, url FROM manifest"

DROPPED_CANDIDATES_SQL = _BASE + """
, status AS (
  SELECT item_id, bool_or(tags IS NOT NULL AND tags <> '') AS tagged FROM image_meta
  WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT c.item_id,
       CASE WHEN s.item_id IS NULL THEN 'no_metadata'
            WHEN NOT s.tagged THEN 'untagged'
            ELSE 'no_retained_tag' END AS reason
FROM candidates c LEFT JOIN status s ON s.item_id = c.item_id
WHERE c.item_id NOT IN (SELECT item_id FROM manifest)
"""

MANIFEST_LABEL_IDS_SQL = _BASE + """
, tokens AS (
  SELECT item_id, unnest(range(len(string_split(tags, ',')))) AS pos,
         unnest(string_split(tags, ',')) AS tag
  FROM manifest
)
SELECT t.item_id, list(v.index ORDER BY t.pos) AS labels
FROM tokens t JOIN vocabulary v ON v.tag = t.tag GROUP BY t.item_id
"""

MANIFEST_LABEL_DISTRIBUTION_SQL = _BASE + """
, tokens AS (SELECT item_id, unnest(string_split(tags, ',')) AS tag FROM manifest)
SELECT v.index, v.tag, count(DISTINCT t.item_id)::BIGINT AS images,
       count(t.item_id)::BIGINT AS occurrences
FROM vocabulary v LEFT JOIN tokens t ON t.tag = v.tag GROUP BY v.index, v.tag
"""

TAG_TOP_LIST_COVERAGE_SQL = _BASE + """
, listed AS (SELECT DISTINCT tag, item_id FROM top_pairs)
, known AS (SELECT DISTINCT item_id FROM image_meta WHERE item_id IS NOT NULL)
, carried AS (SELECT DISTINCT tag, item_id FROM pairs WHERE item_id IS NOT NULL)
SELECT l.tag,
       count(*) FILTER (WHERE l.item_id <> '')::BIGINT AS listed,
       count(*) FILTER (WHERE l.item_id <> '' AND k.item_id IS NOT NULL)::BIGINT AS with_metadata,
       count(*) FILTER (WHERE l.item_id <> '' AND c.item_id IS NOT NULL)::BIGINT AS carrying_tag
FROM listed l
LEFT JOIN known k ON k.item_id = l.item_id
LEFT JOIN carried c ON c.tag = l.tag AND c.item_id = l.item_id
GROUP BY l.tag
"""

KEYWORD_NAMES_IN_VOCABULARY_SQL = _BASE + """
SELECT v.index, v.tag, v.count, k.name, k.parent_tag
FROM vocabulary v LEFT JOIN keywords k ON k.tag = v.tag
"""

APPROX_DISTINCT_ITEMS_PER_TAG_SQL = _BASE + """
SELECT tag, count(DISTINCT item_id)::BIGINT AS approx_items FROM pairs GROUP BY tag
"""

APPROX_HEAVY_TAGS_SQL = _BASE + """
SELECT tag, count AS approx_count FROM counts
WHERE count * 1000 >= (SELECT count(*) FROM pairs)
"""


def _stage_counts_sql() -> str:
    from tagset.plans.evaluation_sql import _scored

    scored = _scored().strip()
    assert scored.startswith("WITH ")
    return _BASE + ", " + scored[len("WITH "):] + """
SELECT 'metadata_rows' AS stage, (SELECT count(*) FROM image_meta)::BIGINT AS value
UNION ALL SELECT 'tagged_rows', (SELECT count(*) FROM tagged)
UNION ALL SELECT 'item_tag_pairs', (SELECT count(*) FROM pairs)
UNION ALL SELECT 'distinct_tags', (SELECT count(*) FROM counts)
UNION ALL SELECT 'vocabulary', (SELECT count(*) FROM retained)
UNION ALL SELECT 'candidates', (SELECT count(*) FROM candidates)
UNION ALL SELECT 'manifest_rows', (SELECT count(*) FROM manifest)
UNION ALL SELECT 'evaluation_documents', (SELECT count(*) FROM evaluations)
UNION ALL SELECT 'examples', (SELECT count(*) FROM measured WHERE is_example)
UNION ALL SELECT 'predictions', (SELECT coalesce(sum(p), 0) FROM measured WHERE is_example)
"""


STAGE_COUNTS_SQL = _stage_counts_sql()

KEYWORD_FAMILY_COUNTS_SQL = _BASE.replace("WITH", "WITH RECURSIVE", 1) + """
, up AS (
  SELECT tag, tag AS ancestor FROM keywords
  UNION
  SELECT up.tag, k.parent_tag FROM up JOIN keywords k ON k.tag = up.ancestor
  WHERE k.parent_tag IN (SELECT tag FROM keywords)
), own AS (
  SELECT tag, count(DISTINCT item_id) AS images FROM pairs GROUP BY tag
), family AS (
  SELECT ancestor AS tag, count(DISTINCT item_id) AS family_images FROM up JOIN pairs USING (tag) GROUP BY ancestor
)
SELECT k.tag, (SELECT count(*) - 1 FROM up WHERE ancestor = k.tag)::BIGINT AS narrower,
       coalesce(images, 0)::BIGINT AS images, coalesce(family_images, 0)::BIGINT AS family_images
FROM keywords k LEFT JOIN own ON own.tag = k.tag LEFT JOIN family f ON f.tag = k.tag
"""

RELATED_LABELS_SQL = _BASE + """
, sets AS (
  SELECT DISTINCT tag, item_id FROM pairs WHERE item_id IS NOT NULL AND tag IN (SELECT tag FROM retained)
), sizes AS (SELECT tag, count(*) AS size FROM sets GROUP BY tag)
, shared AS (
  SELECT a.tag, b.tag AS related_tag, count(*) AS shared
  FROM sets a JOIN sets b ON a.item_id = b.item_id AND a.tag <> b.tag GROUP BY ALL
), alike AS (
  SELECT s.tag, related_tag, shared, shared / (x.size + y.size - shared) AS similarity
  FROM shared s JOIN sizes x ON x.tag = s.tag JOIN sizes y ON y.tag = related_tag
)
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related_tag))::INTEGER AS rank,
       related_tag, shared::BIGINT AS shared, similarity
FROM alike QUALIFY rank <= 10
"""

SAME_NAME_KEYWORDS_SQL = _BASE + r"""
, named AS (
  SELECT tag, trim(regexp_replace(lower(strip_accents(name)), '\s+', ' ', 'g')) AS plain FROM keywords
)
SELECT min(n.tag) AS tag, list(n.tag ORDER BY n.tag) AS tags, coalesce(sum(c.count), 0)::BIGINT AS count,
       count(r.tag)::BIGINT AS retained, count(r.tag) = 0 AND coalesce(sum(c.count), 0) > 300 AS gained
FROM named n LEFT JOIN counts c ON c.tag = n.tag LEFT JOIN retained r ON r.tag = n.tag
WHERE plain <> '' GROUP BY plain HAVING count(*) > 1
"""
