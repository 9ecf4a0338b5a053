"""Reference SQL (DuckDB) for the k-nearest-neighbour queries, over tables named
``train_points`` and ``query_points`` (point_id, line), with k = 3. The search is a plain
cross join ranked by (dist2, train_id)."""

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_VALID = " AND ".join(f"coalesce(regexp_full_match(f[{i}], '{_DECIMAL}'), false)"
                      for i in range(1, 5))

POINTS = f"""
WITH ts AS (SELECT point_id, string_split(line, ',') AS f FROM train_points),
qs AS (SELECT DISTINCT ON (point_id) point_id, string_split(line, ',') AS f FROM query_points),
train AS (
  SELECT 'train' AS source, point_id, [CAST(f[1] AS DOUBLE), CAST(f[2] AS DOUBLE),
         CAST(f[3] AS DOUBLE), CAST(f[4] AS DOUBLE)] AS features, nullif(f[5], '') AS label
  FROM ts WHERE len(f) >= 4 AND {_VALID} AND nullif(f[5], '') IS NOT NULL),
queries AS (
  SELECT 'query' AS source, point_id, [CAST(f[1] AS DOUBLE), CAST(f[2] AS DOUBLE),
         CAST(f[3] AS DOUBLE), CAST(f[4] AS DOUBLE)] AS features, nullif(f[5], '') AS label
  FROM qs WHERE len(f) >= 4 AND {_VALID}),
pairs AS (
  SELECT q.point_id AS query_id, t.point_id AS train_id, t.label,
         (q.features[1] - t.features[1]) * (q.features[1] - t.features[1])
         + (q.features[2] - t.features[2]) * (q.features[2] - t.features[2])
         + (q.features[3] - t.features[3]) * (q.features[3] - t.features[3])
         + (q.features[4] - t.features[4]) * (q.features[4] - t.features[4]) AS dist2,
         q.label AS actual
  FROM queries q CROSS JOIN train t),
nn AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY dist2, train_id) AS rank
  FROM pairs QUALIFY rank <= 3),
votes AS (
  SELECT query_id, label, count(*) AS votes, any_value(actual) AS actual FROM nn
  GROUP BY query_id, label),
plain AS (
  SELECT query_id AS point_id, label, votes, actual FROM votes
  QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, label) = 1)
"""

POINT_TABLE = POINTS + "SELECT * FROM train UNION ALL SELECT * FROM queries"

ALL_PAIR_DISTANCES = POINTS + "SELECT query_id, train_id, label, dist2 FROM pairs"

THREE_NEAREST = POINTS + """
SELECT query_id, CAST(rank AS INTEGER) AS rank, train_id, label, dist2 FROM nn"""

MAJORITY_LABELS = POINTS + "SELECT point_id, label, votes FROM plain"

CONFUSION_COUNTS = POINTS + """
SELECT actual, label AS predicted, count(*) AS queries FROM plain WHERE actual IS NOT NULL
GROUP BY actual, label"""

LEAVE_ONE_OUT_ACCURACY = POINTS + """
, lpairs AS (
  SELECT a.point_id AS id, a.label AS own, b.point_id AS train_id, b.label,
         (a.features[1] - b.features[1]) * (a.features[1] - b.features[1])
         + (a.features[2] - b.features[2]) * (a.features[2] - b.features[2])
         + (a.features[3] - b.features[3]) * (a.features[3] - b.features[3])
         + (a.features[4] - b.features[4]) * (a.features[4] - b.features[4]) AS dist2
  FROM train a JOIN train b ON a.point_id <> b.point_id),
lnn AS (SELECT id, own, label, row_number() OVER (PARTITION BY id ORDER BY dist2, train_id) AS r
        FROM lpairs QUALIFY r <= 15),
ks AS (SELECT * FROM range(1, 16) t(k)),
lv AS (SELECT k, id, any_value(own) AS own, label, count(*) AS votes
       FROM lnn JOIN ks ON r <= k GROUP BY k, id, label),
lp AS (SELECT k, id, own, label FROM lv
       QUALIFY row_number() OVER (PARTITION BY k, id ORDER BY votes DESC, label) = 1)
SELECT CAST(k AS INTEGER) AS k, count(*) AS rows,
       CAST(sum(CASE WHEN label = own THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       sum(CASE WHEN label = own THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM lp GROUP BY k"""

#: Weighted votes: each neighbour weighs exp(-dist2 * dist2 / 2); a label's weights are added
#: in rank order; the largest sum wins, ties to the smallest label.
WEIGHTED_LABELS = POINTS + """
, wv AS (
  SELECT query_id, label,
         list_reduce(list(exp(-dist2 * dist2 / 2) ORDER BY rank), lambda a, b: a + b) AS score
  FROM nn GROUP BY query_id, label)
SELECT query_id AS point_id, label, score FROM wv
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, label) = 1"""

PLAIN_AND_WEIGHTED_ACCURACY = POINTS + """
, wv AS (
  SELECT query_id, label,
         list_reduce(list(exp(-dist2 * dist2 / 2) ORDER BY rank), lambda a, b: a + b) AS score
  FROM nn GROUP BY query_id, label),
weighted AS (
  SELECT query_id AS point_id, label FROM wv
  QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, label) = 1),
scored AS (
  SELECT 'plain' AS method, p.label = p.actual AS hit FROM plain p WHERE p.actual IS NOT NULL
  UNION ALL
  SELECT 'weighted', w.label = p.actual FROM weighted w JOIN plain p USING (point_id)
  WHERE p.actual IS NOT NULL)
SELECT method, count(*) AS labelled, CAST(sum(CAST(hit AS INTEGER)) AS BIGINT) AS correct,
       sum(CAST(hit AS INTEGER)) / count(*) AS accuracy
FROM scored GROUP BY method"""
