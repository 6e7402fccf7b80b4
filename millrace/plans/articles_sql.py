"""DuckDB SQL stating what the article reports return (view ``article_lines``)."""

RELATED_ARTICLES_SQL = r"""
WITH occ AS (
  SELECT file_name, unnest(regexp_extract_all(lower(nfc_normalize(line)), '[\pL\pM\pN]+')) AS word FROM article_lines),
p AS (SELECT file_name, word, count(*) AS tf FROM occ GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM p GROUP BY word),
n AS (SELECT count(DISTINCT file_name) AS n FROM article_lines),
w AS (SELECT file_name, word, tf * ln(n.n / df) AS x FROM p JOIN d USING (word), n),
l AS (SELECT file_name, sqrt(sum(x * x)) AS length FROM w GROUP BY file_name HAVING length > 0),
s AS (
  SELECT a.file_name, b.file_name AS related_file, sum(a.x * b.x) AS dot
  FROM w a JOIN w b ON a.word = b.word AND a.file_name <> b.file_name GROUP BY ALL),
c AS (
  SELECT s.file_name, related_file, round(dot / (l.length * m.length), 6) AS similarity
  FROM s JOIN l ON l.file_name = s.file_name JOIN l m ON m.file_name = related_file)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY similarity DESC, related_file) AS INTEGER) AS rank,
       related_file, similarity
FROM c WHERE similarity > 0 QUALIFY rank <= 5
"""
