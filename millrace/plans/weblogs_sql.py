"""DuckDB SQL stating what the web log reports return.

Each statement reads a view named ``access_log`` (and ``ip_blocks``); tests run
them over the same Parquet files and compare with the Spark jobs.
"""

from millrace.functions.weblog import MONTH_ABBREVIATIONS

_MONTHS = "|".join(MONTH_ABBREVIATIONS)

# The well-formed line shape with one capture group per field.
_LINE = (
    r'^([^\s"]+) - ([^\s"]+) \[(\d{2})/(' + _MONTHS + r')/(\d{4}):((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) '
    r'([+-])((?:[01]\d|2[0-3]))([0-5]\d)\] "([^\s"]+) ([^\s"]+) ([^\s"]+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"$'
)

HITS_SQL = f"""
WITH lines AS (
  SELECT server, line, min(received_at) AS received_at, min(offset_id) AS offset_id
  FROM access_log WHERE regexp_full_match(line, '{_LINE}')
  GROUP BY server, line
), fields AS (
  SELECT server, line, received_at, offset_id,
         regexp_extract(line, '{_LINE}', ['client','usr','dd','mon','yyyy','hms','sgn','oh','om',
                                          'method','target','protocol','status','bytes','referer','agent']) AS f
  FROM lines
), hits AS (
  SELECT server, line, received_at, offset_id,
         f.client AS client, nullif(f.usr, '-') AS "user",
         try_strptime(f.dd || '/' || f.mon || '/' || f.yyyy || ':' || f.hms, '%d/%b/%Y:%H:%M:%S')
           - (CASE WHEN f.sgn = '-' THEN -1 ELSE 1 END)
             * (CAST(f.oh AS INTEGER) * INTERVAL 1 HOUR + CAST(f.om AS INTEGER) * INTERVAL 1 MINUTE) AS event_time,
         f.method AS method, f.target AS target, split_part(f.target, '?', 1) AS path, f.protocol AS protocol,
         CAST(f.status AS INTEGER) AS status,
         CASE WHEN f.bytes = '-' THEN NULL ELSE TRY_CAST(f.bytes AS BIGINT) END AS bytes,
         nullif(f.referer, '-') AS referer, nullif(f.agent, '-') AS agent
  FROM fields
)
"""

STATUS_COUNTS_DAILY_SQL = HITS_SQL + """
SELECT CAST(event_time AS DATE) AS day, status, count(*) AS hits
FROM hits WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

TOP_PATHS_SQL = HITS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, path) AS INTEGER) AS rank, path, hits, clients FROM (
  SELECT path, count(*) AS hits, count(DISTINCT client) AS clients
  FROM hits WHERE event_time IS NOT NULL GROUP BY path)
QUALIFY rank <= 20
"""

TOP_CLIENTS_BY_BYTES_SQL = HITS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, client) AS INTEGER) AS rank, client, hits, bytes FROM (
  SELECT client, count(*) AS hits, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes
  FROM hits WHERE event_time IS NOT NULL GROUP BY client)
QUALIFY rank <= 20
"""

HOURLY_TRAFFIC_SQL = HITS_SQL + """
SELECT date_trunc('hour', event_time) AS hour, count(*) AS hits,
       CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes, count(DISTINCT client) AS clients,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
FROM hits WHERE event_time IS NOT NULL GROUP BY 1
"""

ERROR_RATE_BY_PATH_SQL = HITS_SQL + """
SELECT path, count(*) AS hits,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_rate
FROM hits WHERE event_time IS NOT NULL GROUP BY path
"""

DAILY_UNIQUE_CLIENTS_SQL = HITS_SQL + """
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT client) AS clients, count(*) AS hits
FROM hits WHERE event_time IS NOT NULL GROUP BY 1
"""

SESSIONIZE_CLIENTS_SQL = HITS_SQL + """
, ordered AS (
  SELECT client, event_time, bytes, path,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM hits WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY client ORDER BY event_time)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY client ORDER BY event_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered
)
SELECT client, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS hits,
       CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes, count(DISTINCT path) AS paths
FROM numbered GROUP BY client, session_no
"""

TRAFFIC_BY_COUNTRY_SQL = HITS_SQL + r"""
, blocks AS (
  SELECT country_code,
         (CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216
          + CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536
          + CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256
          + CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT)) AS first,
         CAST(pow(2, 32 - CAST(split_part(network, '/', 2) AS INTEGER)) AS BIGINT) AS size
  FROM ip_blocks
), clients AS (
  SELECT client, count(*) AS hits,
         CASE WHEN regexp_full_match(client, '(25[0-5]|2[0-4]\d|1\d\d|\d{1,2}|0\d\d)(\.(25[0-5]|2[0-4]\d|1\d\d|\d{1,2}|0\d\d)){3}')
              THEN CAST(split_part(client, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client, '.', 2) AS BIGINT) * 65536
                   + CAST(split_part(client, '.', 3) AS BIGINT) * 256 + CAST(split_part(client, '.', 4) AS BIGINT)
         END AS ip
  FROM hits WHERE event_time IS NOT NULL GROUP BY client
)
SELECT b.country_code, CAST(sum(c.hits) AS BIGINT) AS hits, count(*) AS clients
FROM clients c LEFT JOIN blocks b ON c.ip >= b.first - (b.first % b.size) AND c.ip < b.first - (b.first % b.size) + b.size
GROUP BY b.country_code
"""

TOP_REFERRER_HOSTS_SQL = HITS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, referrer_host) AS INTEGER) AS rank, referrer_host, hits FROM (
  SELECT lower(regexp_extract(referer, '://([^/:?#]*)', 1)) AS referrer_host, count(*) AS hits
  FROM hits WHERE event_time IS NOT NULL AND strpos(referer, '://') > 0 GROUP BY 1)
QUALIFY rank <= 20
"""

TRAFFIC_ROLLUP_SQL = HITS_SQL + """
SELECT CASE grouping(day, status_class) WHEN 0 THEN 'day_class' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       day, status_class, count(*) AS hits, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes
FROM (SELECT CAST(event_time AS DATE) AS day, substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class, bytes
      FROM hits WHERE event_time IS NOT NULL)
GROUP BY ROLLUP (day, status_class)
"""

CLIENT_CLICK_SEQUENCES_SQL = HITS_SQL + """
SELECT client, CAST(event_time AS DATE) AS day, count(*) AS hits,
       list(path ORDER BY event_time, server, line) AS paths
FROM hits WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

TOTAL_ORDER_SORT_LOG_SQL = HITS_SQL + """
SELECT row_number() OVER (ORDER BY event_time, server, line) AS seq, event_time, server, line
FROM hits WHERE event_time IS NOT NULL
"""

LATE_ARRIVAL_STATS_SQL = HITS_SQL.replace(
    "SELECT server, line, min(received_at) AS received_at, min(offset_id) AS offset_id\n"
    "  FROM access_log WHERE regexp_full_match(line, '" + _LINE + "')\n  GROUP BY server, line",
    "SELECT server, line, received_at, offset_id\n"
    "  FROM access_log WHERE regexp_full_match(line, '" + _LINE + "')",
) + """
SELECT CAST(event_time AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000) AS late_1d,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_s
FROM hits WHERE event_time IS NOT NULL GROUP BY 1
"""

PARSE_ACCESS_LOG_SQL = HITS_SQL + """
SELECT server, client, "user", event_time, method, target, path, protocol, status, bytes,
       referer, agent, received_at, offset_id
FROM hits WHERE event_time IS NOT NULL
"""

CLIENT_RETENTION_SQL = HITS_SQL + """
, days AS (SELECT DISTINCT client, CAST(event_time AS DATE) AS day FROM hits WHERE event_time IS NOT NULL),
cohorts AS (SELECT client, day, min(day) OVER (PARTITION BY client) AS cohort_day FROM days),
sizes AS (SELECT cohort_day, count(DISTINCT client) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(*) AS clients, cohort_size,
       count(*) / cohort_size AS share
FROM cohorts JOIN sizes USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""
