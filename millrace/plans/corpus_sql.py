"""DuckDB SQL stating what the corpus reports return (view ``text_lines``)."""

_WORDS = r"regexp_extract_all(lower(nfc_normalize(line)), '[\pL\pM\pN]+')"

WORDS_SQL = f"""
WITH lw AS (SELECT line_id, file_name, line_no, {_WORDS} AS ws FROM text_lines),
occ AS (SELECT file_name, unnest(ws) AS word FROM lw)
"""

WORD_COUNT_SQL = WORDS_SQL + "SELECT word, count(*) AS n FROM occ GROUP BY word"

GREP_LINES_SQL = """
SELECT file_name, line_no, line FROM text_lines WHERE regexp_matches(line, '[Tt]ur[a-z]*l')
"""

INVERTED_INDEX_SQL = WORDS_SQL + "SELECT word, file_name, count(*) AS tf FROM occ GROUP BY 1, 2"

TF_IDF_SQL = WORDS_SQL + """
, p AS (SELECT word, file_name, count(*) AS tf FROM occ GROUP BY 1, 2),
d AS (SELECT word, count(*) AS df FROM p GROUP BY 1),
n AS (SELECT count(DISTINCT file_name) AS n FROM text_lines)
SELECT p.file_name, p.word, p.tf, d.df, p.tf * ln(n.n / d.df) AS tf_idf
FROM p JOIN d USING (word), n
"""

TOP_WORDS_PER_FILE_SQL = WORDS_SQL + """
, p AS (SELECT word, file_name, count(*) AS n FROM occ GROUP BY 1, 2)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM p QUALIFY rank <= 10
"""

BIGRAM_COUNT_SQL = WORDS_SQL + """
, pairs AS (SELECT unnest(list_zip(ws[1:len(ws)-1], ws[2:])) AS p FROM lw WHERE len(ws) >= 2)
SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS n FROM pairs GROUP BY 1, 2
"""

WORD_COOCCURRENCE_SQL = WORDS_SQL + """
, pairs AS (
  SELECT unnest(list_zip(ws[1:len(ws)-1], ws[2:])) AS p FROM lw WHERE len(ws) >= 2
  UNION ALL
  SELECT unnest(list_zip(ws[1:len(ws)-2], ws[3:])) AS p FROM lw WHERE len(ws) >= 3)
SELECT least(p[1], p[2]) AS word_a, greatest(p[1], p[2]) AS word_b, count(*) AS n
FROM pairs WHERE p[1] <> p[2] GROUP BY 1, 2
"""

RELATIVE_FREQUENCY_SQL = WORDS_SQL + """
, pairs AS (SELECT unnest(list_zip(ws[1:len(ws)-1], ws[2:])) AS p FROM lw WHERE len(ws) >= 2),
c AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS n FROM pairs GROUP BY 1, 2)
SELECT first_word, second_word, n, n / sum(n) OVER (PARTITION BY first_word) AS freq FROM c
"""

WORD_LENGTH_STATS_SQL = WORDS_SQL + """
SELECT count(*) AS words, avg(length(word)) AS mean_length,
       CAST(median(length(word)) AS DOUBLE) AS median_length, stddev_pop(length(word)) AS stddev_length
FROM occ
"""

REPEATED_LINES_SQL = r"""
WITH t AS (
  SELECT regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS line_text,
         file_name, line_no
  FROM text_lines)
SELECT line_text, count(*) AS copies, count(DISTINCT file_name) AS files,
       min({'f': file_name, 'l': line_no}).f AS first_file, min({'f': file_name, 'l': line_no}).l AS first_line_no
FROM t WHERE line_text <> '' GROUP BY line_text HAVING count(*) >= 2
"""

FILE_STATS_SQL = r"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE len(regexp_extract_all(line, '[\pL\pM\pN]+')) = 0) AS blank_lines,
       CAST(sum(len(regexp_extract_all(line, '[\pL\pM\pN]+'))) AS BIGINT) AS words,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes, max(line_no) AS max_line_no
FROM text_lines GROUP BY file_name
"""
