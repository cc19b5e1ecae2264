"""Expected-result SQL (DuckDB dialect) for the evaluation queries, over a view named
``evaluations``. Ranking is score descending, then label ascending as a number."""


def _scored(k: str = "100", excluded: tuple[str, ...] = ()) -> str:
    """Documents with cleaned scores and truth, the example flag, ranking and overlap."""
    ex_list = "[" + ", ".join(f"'{x}'" for x in excluded) + "]::VARCHAR[]"
    cut = "labels" if k == "all" else f"labels[1:{k}]"
    return f"""
WITH cleaned AS (
  SELECT *,
    list_filter(CASE WHEN scores IS NULL THEN [] ELSE map_entries(scores) END,
      lambda e: e.value IS NOT NULL AND NOT isnan(e.value)
                AND regexp_full_match(e.key, '[0-9]+')
                AND NOT list_contains({ex_list}, e.key)) AS valid,
    coalesce(list_filter(truth,
      lambda x: x IS NOT NULL AND NOT list_contains({ex_list}, CAST(x AS VARCHAR))),
      []::BIGINT[]) AS truth_clean
  FROM evaluations
), ranked AS (
  SELECT *, len(valid) > 0 AND len(truth_clean) > 0 AS is_example,
    list_sort(list_transform(valid,
      lambda e: {{'neg': 0.0 - e.value, 'label': CAST(e.key AS BIGINT), 'score': e.value}}))
      AS entries
  FROM cleaned
), labelled AS (
  SELECT *, list_transform(entries, lambda e: e.label) AS labels FROM ranked
), scored AS (
  SELECT *, {cut} AS preds FROM labelled
), measured AS (
  SELECT *, len(preds) AS p, len(truth_clean) AS t,
         len(list_intersect(preds, truth_clean)) AS h
  FROM scored
)
"""


_MEANS = """
  count(*) FILTER (WHERE is_example)::BIGINT AS examples,
  avg(h / p) FILTER (WHERE is_example) AS precision,
  avg(h / t) FILTER (WHERE is_example) AS recall,
  avg(2 * h / (p + t)) FILTER (WHERE is_example) AS f1,
  avg(h / (p + t - h)) FILTER (WHERE is_example) AS accuracy
"""

# The default checkpoint: latest step of the run with the most documents.
_DEFAULT_CHECKPOINT = """
, chosen AS (
  SELECT run_id, max(step) AS step FROM evaluations GROUP BY run_id
  ORDER BY count(*) DESC, run_id LIMIT 1
)
"""

PREDICTION_PAIRS_SQL = _scored() + """
SELECT eval_id, run_id, step, item_id, preds AS predictions, truth_clean AS truth
FROM measured WHERE is_example
"""

RANKED_PREDICTIONS_SQL = _scored() + """
SELECT eval_id, CAST(r AS INTEGER) AS rank, entries[r].label AS label, entries[r].score AS score
FROM (SELECT eval_id, entries, unnest(range(1, least(100, len(entries)) + 1)) AS r
      FROM measured WHERE is_example)
"""

PREDICTION_SIZES_SQL = _scored() + """
SELECT eval_id, CAST(least(100, len(valid)) AS INTEGER) AS n_predictions
FROM measured WHERE is_example
"""

PER_EXAMPLE_METRICS_SQL = _scored() + """
SELECT eval_id, CAST(p AS INTEGER) AS p, CAST(t AS INTEGER) AS t, CAST(h AS INTEGER) AS h,
       h / p AS precision, h / t AS recall, 2 * h / (p + t) AS f1, h / (p + t - h) AS accuracy
FROM measured WHERE is_example
"""

TOP1_LABEL_PER_DOCUMENT_SQL = _scored() + """
SELECT eval_id, entries[1].label AS label, entries[1].score AS score
FROM measured WHERE len(entries) > 0
"""

METRICS_BY_CHECKPOINT_SQL = _scored() + f"""
SELECT run_id, step, CAST(100 AS INTEGER) AS k, {_MEANS}
FROM measured GROUP BY run_id, step
"""

CHECKPOINT_EVALUATION_SQL = _scored() + _DEFAULT_CHECKPOINT + f"""
SELECT c.run_id, c.step, CAST(100 AS INTEGER) AS k,
  count(*) FILTER (WHERE m.is_example)::BIGINT AS examples,
  avg(m.h / m.p) FILTER (WHERE m.is_example) AS precision,
  avg(m.h / m.t) FILTER (WHERE m.is_example) AS recall,
  avg(2 * m.h / (m.p + m.t)) FILTER (WHERE m.is_example) AS f1,
  avg(m.h / (m.p + m.t - m.h)) FILTER (WHERE m.is_example) AS accuracy
FROM chosen c LEFT JOIN measured m ON m.run_id = c.run_id AND m.step = c.step
GROUP BY c.run_id, c.step
"""

EXCLUDED_LABEL_EVALUATION_SQL = _scored("100", ("0", "7")) + _DEFAULT_CHECKPOINT + """
SELECT c.run_id, c.step, CAST(100 AS INTEGER) AS k, [0, 7]::BIGINT[] AS excluded,
  count(*) FILTER (WHERE m.is_example)::BIGINT AS examples,
  avg(m.h / m.p) FILTER (WHERE m.is_example) AS precision,
  avg(m.h / m.t) FILTER (WHERE m.is_example) AS recall,
  avg(2 * m.h / (m.p + m.t)) FILTER (WHERE m.is_example) AS f1,
  avg(m.h / (m.p + m.t - m.h)) FILTER (WHERE m.is_example) AS accuracy
FROM chosen c LEFT JOIN measured m ON m.run_id = c.run_id AND m.step = c.step
GROUP BY c.run_id, c.step
"""

METRICS_AT_K_SQL = _scored("all") + """
, cut AS (
  SELECT run_id, step, is_example, kk.k, truth_clean, labels[1:kk.k] AS preds
  FROM measured, (VALUES (20), (50), (100), (200)) AS kk(k)
), m AS (
  SELECT *, len(preds) AS p, len(truth_clean) AS t, len(list_intersect(preds, truth_clean)) AS h
  FROM cut
)
SELECT run_id, step, CAST(k AS INTEGER) AS k,
  count(*) FILTER (WHERE is_example)::BIGINT AS examples,
  avg(h / p) FILTER (WHERE is_example) AS precision,
  avg(h / t) FILTER (WHERE is_example) AS recall,
  avg(2 * h / (p + t)) FILTER (WHERE is_example) AS f1,
  avg(h / (p + t - h)) FILTER (WHERE is_example) AS accuracy
FROM m GROUP BY run_id, step, k
"""

ADAPTIVE_TOP_K_METRICS_SQL = _scored("all").replace(
    "labels AS preds", "labels[1:5 * len(truth_clean)] AS preds"
) + f"""
SELECT run_id, step, CAST(5 AS INTEGER) AS multiplier, {_MEANS}
FROM measured GROUP BY run_id, step
"""

ALL_LABELS_METRICS_SQL = _scored("all") + f"""
SELECT run_id, step, {_MEANS} FROM measured GROUP BY run_id, step
"""

BEST_CHECKPOINT_PER_RUN_SQL = _scored() + f"""
, m AS (SELECT run_id, step, {_MEANS} FROM measured GROUP BY run_id, step)
SELECT run_id, arg_max(step, (f1, step)) AS step, max(f1) AS f1,
       arg_max(examples, (f1, step)) AS examples, count(*)::BIGINT AS checkpoints
FROM m WHERE examples > 0 GROUP BY run_id
"""

CHECKPOINT_METRIC_DELTAS_SQL = _scored() + f"""
, m AS (SELECT run_id, step, {_MEANS} FROM measured GROUP BY run_id, step)
SELECT run_id, step, lag(step) OVER w AS prev_step, f1, f1 - lag(f1) OVER w AS f1_delta,
       recall, recall - lag(recall) OVER w AS recall_delta
FROM m WHERE examples > 0
WINDOW w AS (PARTITION BY run_id ORDER BY step)
"""

MICRO_AVERAGED_METRICS_SQL = _scored() + """
, s AS (
  SELECT run_id, step, count(*) AS examples, sum(h) AS tp,
         sum(len(list_distinct(preds)) - h) AS fp, sum(len(list_distinct(truth_clean)) - h) AS fn
  FROM measured WHERE is_example GROUP BY run_id, step
)
SELECT run_id, step, examples::BIGINT AS examples, tp / (tp + fp) AS micro_precision,
       tp / (tp + fn) AS micro_recall, 2 * tp / (2 * tp + fp + fn) AS micro_f1
FROM s
"""

SUBSET_ACCURACY_HAMMING_LOSS_SQL = _scored() + """
, s AS (
  SELECT run_id, step, count(*) AS n,
         avg(CASE WHEN len(list_distinct(preds)) = h AND len(list_distinct(truth_clean)) = h
                  THEN 1.0 ELSE 0.0 END) AS subset_accuracy,
         sum(p + t - 2 * h) AS wrong
  FROM measured WHERE is_example GROUP BY run_id, step
), u AS (
  SELECT run_id, step, count(DISTINCT l) AS labels
  FROM (SELECT run_id, step, unnest(truth_clean) AS l FROM measured WHERE is_example)
  GROUP BY run_id, step
)
SELECT s.run_id, s.step, s.n::BIGINT AS examples, s.subset_accuracy,
       s.wrong / (s.n * u.labels) AS hamming_loss
FROM s JOIN u USING (run_id, step)
"""

LABEL_PREVALENCE_SQL = _scored() + """
, t AS (SELECT run_id, unnest(list_distinct(truth_clean)) AS label FROM measured WHERE is_example)
, p AS (SELECT run_id, unnest(list_distinct(preds)) AS label FROM measured WHERE is_example)
, tc AS (SELECT run_id, label, count(*) AS n FROM t GROUP BY ALL)
, pc AS (SELECT run_id, label, count(*) AS n FROM p GROUP BY ALL)
SELECT coalesce(tc.run_id, pc.run_id) AS run_id, coalesce(tc.label, pc.label) AS label,
       coalesce(tc.n, 0)::BIGINT AS true_examples, coalesce(pc.n, 0)::BIGINT AS predicted_examples
FROM tc FULL JOIN pc ON tc.run_id = pc.run_id AND tc.label = pc.label
"""

PER_LABEL_METRICS_SQL = _scored() + _DEFAULT_CHECKPOINT + """
, ex AS (SELECT m.* FROM measured m JOIN chosen c USING (run_id, step) WHERE m.is_example)
, n AS (SELECT count(*) AS n FROM ex)
, labels AS (
  SELECT DISTINCT run_id, step, unnest(list_concat(preds, truth_clean)) AS label FROM ex
)
, counts AS (
  SELECT l.run_id, l.step, l.label,
         count(*) FILTER (WHERE list_contains(e.preds, l.label)
                            AND list_contains(e.truth_clean, l.label)) AS tp,
         count(*) FILTER (WHERE list_contains(e.preds, l.label)
                            AND NOT list_contains(e.truth_clean, l.label)) AS fp,
         count(*) FILTER (WHERE NOT list_contains(e.preds, l.label)
                            AND list_contains(e.truth_clean, l.label)) AS fn
  FROM labels l JOIN ex e ON TRUE
  GROUP BY l.run_id, l.step, l.label
)
SELECT run_id, step, label, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn,
       (n.n - tp - fp - fn)::BIGINT AS tn,
       (tp + n.n - tp - fp - fn) / n.n AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM counts, n
"""

PER_LABEL_THRESHOLD_TUNING_SQL = _scored() + _DEFAULT_CHECKPOINT + """
, ex AS (SELECT m.* FROM measured m JOIN chosen c USING (run_id, step) WHERE m.is_example)
, s AS (
  SELECT run_id, step, CAST(e.key AS BIGINT) AS label, e.value AS score,
         list_contains(truth_clean, CAST(e.key AS BIGINT)) AS pos
  FROM (SELECT run_id, step, truth_clean, unnest(valid) AS e FROM ex)
)
, positives AS (
  SELECT run_id, step, label, count(*) AS positives
  FROM (SELECT run_id, step, unnest(list_distinct(truth_clean)) AS label FROM ex)
  GROUP BY ALL
)
, cand AS (SELECT DISTINCT run_id, step, label, score AS x FROM s)
, curve AS (
  SELECT c.run_id, c.step, c.label, c.x,
         count(*) FILTER (WHERE s.pos AND s.score >= c.x) AS tp,
         count(*) FILTER (WHERE NOT s.pos AND s.score >= c.x) AS fp
  FROM cand c JOIN s USING (run_id, step, label) GROUP BY ALL
)
SELECT c.run_id, c.step, c.label,
       arg_max(c.x, (2 * c.tp / (2 * c.tp + c.fp + p.positives - c.tp), c.x)) AS threshold,
       max(2 * c.tp / (2 * c.tp + c.fp + p.positives - c.tp)) AS f1,
       any_value(p.positives)::BIGINT AS positives
FROM curve c JOIN positives p USING (run_id, step, label)
GROUP BY c.run_id, c.step, c.label
"""

SMALLEST_K_FOR_RECALL_SQL = _scored("all") + """
, ex AS (SELECT * FROM measured WHERE is_example)
, ks AS (
  SELECT run_id, step, unnest(range(1, max(len(valid)) + 1)) AS k FROM ex GROUP BY run_id, step
)
, curve AS (
  SELECT ks.run_id, ks.step, ks.k,
         avg(len(list_intersect(ex.labels[1:ks.k], ex.truth_clean)) / len(ex.truth_clean)) AS recall
  FROM ks JOIN ex USING (run_id, step) GROUP BY ALL
)
, mx AS (
  SELECT run_id, step, avg(len(list_intersect(labels, truth_clean)) / len(truth_clean)) AS max_recall
  FROM ex GROUP BY ALL
)
SELECT mx.run_id, mx.step,
       CAST(min(c.k) FILTER (WHERE c.recall >= 0.9 - 1e-12) AS INTEGER) AS k_needed,
       arg_min(c.recall, c.k) FILTER (WHERE c.recall >= 0.9 - 1e-12) AS recall_at_k,
       any_value(mx.max_recall) AS max_recall
FROM mx LEFT JOIN curve c USING (run_id, step)
GROUP BY mx.run_id, mx.step
"""

RUN_SUMMARY_SQL = """
SELECT run_id, count(*)::BIGINT AS documents, count(DISTINCT item_id)::BIGINT AS items,
       count(DISTINCT step)::BIGINT AS checkpoints, min(step) AS first_step, max(step) AS last_step,
       min(created_at) AS first_stored, max(created_at) AS last_stored,
       (count(*) - count(DISTINCT (step, item_id)))::BIGINT AS restored_copies,
       count(*) FILTER (WHERE truth IS NULL OR len(truth) = 0
         OR NOT coalesce(list_bool_or(list_transform(map_values(scores),
                lambda v: v IS NOT NULL AND NOT isnan(v))), false))::BIGINT AS unscorable
FROM evaluations GROUP BY run_id
"""

LATE_EVALUATION_DOCUMENTS_SQL = """
SELECT d.eval_id, d.run_id, d.step, d.created_at,
       CAST(floor((epoch_us(d.created_at) - epoch_us(m.m)) / 1000000) AS BIGINT) AS lag_seconds
FROM evaluations d
JOIN (SELECT a.eval_id, min(b.created_at) AS m FROM evaluations a
      JOIN evaluations b ON b.run_id = a.run_id AND b.step > a.step GROUP BY a.eval_id) m
  ON m.eval_id = d.eval_id
WHERE d.created_at > m.m
"""

MEAN_AVERAGE_PRECISION_SQL = _scored("all") + """
, examples AS (SELECT * FROM measured WHERE is_example)
, truths AS (
  SELECT run_id, step, label, count(*) AS positives
  FROM (SELECT run_id, step, unnest(list_distinct(truth_clean)) AS label FROM examples)
  GROUP BY ALL
), scores AS (
  SELECT run_id, step, truth_clean, unnest(entries, recursive := true) FROM examples
), distinct_scores AS (
  SELECT run_id, step, label, score, count(*) AS n,
         count(*) FILTER (WHERE list_contains(truth_clean, label)) AS pos
  FROM scores GROUP BY ALL
), curve AS (
  SELECT run_id, step, label, pos,
         sum(pos) OVER w / sum(n) OVER w AS precision
  FROM distinct_scores WINDOW w AS (PARTITION BY run_id, step, label ORDER BY score DESC)
), averages AS (
  SELECT t.run_id, t.step, t.label, coalesce(sum(c.pos * c.precision), 0) / any_value(positives) AS ap
  FROM truths t LEFT JOIN curve c ON c.run_id = t.run_id AND c.step = t.step AND c.label = t.label
  GROUP BY ALL
)
SELECT run_id, step,
       (SELECT count(*) FROM examples e WHERE e.run_id = a.run_id AND e.step = a.step)::BIGINT AS examples,
       count(*)::BIGINT AS labels, avg(ap) AS mean_average_precision
FROM averages a GROUP BY run_id, step
"""

#: One row for each checkpoint and one for each of its labels.
METRICS_WITH_LABELS_SQL = _scored() + f"""
, overall AS (SELECT run_id, step, {_MEANS} FROM measured GROUP BY run_id, step)
, labels AS (
  SELECT run_id, step, unnest(list_distinct(list_concat(preds, truth_clean))) AS label, preds, truth_clean
  FROM measured WHERE is_example
), counts AS (
  SELECT run_id, step, label,
         count(*) FILTER (WHERE list_contains(preds, label) AND list_contains(truth_clean, label)) AS tp,
         count(*) FILTER (WHERE NOT list_contains(truth_clean, label)) AS fp,
         count(*) FILTER (WHERE NOT list_contains(preds, label)) AS fn
  FROM labels GROUP BY ALL
)
SELECT run_id, step, 'all' AS label, examples, precision, recall, f1, accuracy FROM overall
UNION ALL
SELECT c.run_id, c.step, label::VARCHAR, examples,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END, (examples - fp - fn) / examples
FROM counts c JOIN overall o ON o.run_id = c.run_id AND o.step = c.step
"""
