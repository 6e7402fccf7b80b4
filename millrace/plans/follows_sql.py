"""DuckDB SQL stating what the follower-graph reports return (view ``follows``)."""

EDGES_SQL = """
WITH e AS (
  SELECT follower_id AS src, followee_id AS dst, min(followed_at) AS first_at
  FROM follows WHERE follower_id <> followee_id GROUP BY 1, 2
), fc AS (
  SELECT user_id, CAST(sum(i) AS BIGINT) AS followers, CAST(sum(o) AS BIGINT) AS following FROM (
    SELECT dst AS user_id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e) GROUP BY user_id
), mutual AS (
  SELECT a.src AS user_a, a.dst AS user_b,
         CASE WHEN a.first_at IS NULL OR b.first_at IS NULL THEN NULL ELSE greatest(a.first_at, b.first_at) END AS since
  FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
), adj AS (
  SELECT DISTINCT src, dst FROM (SELECT src, dst FROM e UNION ALL SELECT dst, src FROM e)
)
"""

FOLLOWER_COUNTS_SQL = EDGES_SQL + "SELECT * FROM fc"

DEGREE_DISTRIBUTION_SQL = EDGES_SQL + "SELECT followers, count(*) AS accounts FROM fc GROUP BY 1"

MUTUAL_FOLLOWS_SQL = EDGES_SQL + "SELECT * FROM mutual"

COMMON_FRIENDS_SQL = EDGES_SQL + """
, fr AS (SELECT user_a AS u, user_b AS v FROM mutual UNION ALL SELECT user_b, user_a FROM mutual)
SELECT m.user_a, m.user_b,
       (SELECT count(*) FROM fr x JOIN fr y ON x.v = y.v WHERE x.u = m.user_a AND y.u = m.user_b) AS common
FROM mutual m
"""

FOLLOW_RECOMMENDATIONS_SQL = EDGES_SQL + """
, c AS (
  SELECT f.src AS user_id, g.dst AS candidate_id, count(*) AS paths
  FROM e f JOIN e g ON f.dst = g.src
  WHERE f.src <> g.dst AND NOT EXISTS (SELECT 1 FROM e x WHERE x.src = f.src AND x.dst = g.dst)
  GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY paths DESC, candidate_id) AS INTEGER) AS rank,
       candidate_id, paths
FROM c QUALIFY rank <= 5
"""

TRIANGLE_COUNT_SQL = EDGES_SQL + """
, tri AS (
  SELECT a.src AS x, a.dst AS y, b.dst AS z FROM adj a JOIN adj b ON a.dst = b.src JOIN adj c ON b.dst = c.src AND c.dst = a.src
  WHERE a.src < a.dst AND a.dst < b.dst)
SELECT n.user_id, count(t.u) AS triangles
FROM (SELECT DISTINCT src AS user_id FROM adj) n
LEFT JOIN (SELECT x AS u FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) t ON t.u = n.user_id
GROUP BY n.user_id
"""
