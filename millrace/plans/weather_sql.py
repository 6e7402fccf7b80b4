"""DuckDB SQL stating what the weather reports return (view ``weather_obs``)."""

VALID_SQL = r"""
WITH v AS (
  SELECT line, min(obs_id) AS obs_id FROM weather_obs
  WHERE regexp_full_match(line, '\d{6}\d{12}[+-]\d{5}[+-]\d{6}[+-]\d{4}[+-]\d{4}[0129]\d{5}')
    AND try_strptime(substr(line, 7, 12), '%Y%m%d%H%M') IS NOT NULL
    AND CAST(substr(line, 15, 2) AS INTEGER) < 24 AND CAST(substr(line, 17, 2) AS INTEGER) < 60
  GROUP BY line
), u AS (
  SELECT substr(line, 1, 6) AS station, strptime(substr(line, 7, 12), '%Y%m%d%H%M') AS obs_time,
         CAST(substr(line, 37, 5) AS INTEGER) AS t10
  FROM v WHERE substr(line, 37, 5) <> '+9999' AND substr(line, 42, 1) IN ('0', '1')
)
"""

PARSE_WEATHER_OBS_SQL = VALID_SQL + """
SELECT obs_id, substr(line, 1, 6) AS station, strptime(substr(line, 7, 12), '%Y%m%d%H%M') AS obs_time,
       CAST(substr(line, 19, 6) AS INTEGER) / 1000.0 AS latitude, CAST(substr(line, 25, 7) AS INTEGER) / 1000.0 AS longitude,
       CAST(substr(line, 32, 5) AS INTEGER) AS elevation,
       CASE WHEN substr(line, 37, 5) = '+9999' THEN NULL ELSE CAST(substr(line, 37, 5) AS INTEGER) / 10.0 END AS temperature,
       substr(line, 42, 1) AS quality,
       CASE WHEN substr(line, 43, 5) = '99999' THEN NULL ELSE CAST(substr(line, 43, 5) AS INTEGER) / 10.0 END AS pressure
FROM v
"""

MAX_TEMPERATURE_BY_YEAR_SQL = VALID_SQL + """
SELECT CAST(year(obs_time) AS INTEGER) AS year, max(t10) / 10.0 AS max_temp,
       arg_min(station, (-t10, station, obs_time)) AS station, arg_min(obs_time, (-t10, station, obs_time)) AS obs_time,
       count(*) AS readings
FROM u GROUP BY 1
"""

STATION_MONTHLY_STATS_SQL = VALID_SQL + """
SELECT station, CAST(date_trunc('month', obs_time) AS DATE) AS month, count(*) AS readings,
       min(t10) / 10.0 AS min_temp, max(t10) / 10.0 AS max_temp, avg(t10) / 10.0 AS mean_temp
FROM u GROUP BY 1, 2
"""

STATION_MOVING_AVERAGE_SQL = VALID_SQL + """
, d AS (SELECT station, CAST(obs_time AS DATE) AS day, avg(t10) / 10.0 AS daily_mean FROM u GROUP BY 1, 2)
SELECT station, day, daily_mean,
       CAST(count(*) OVER w AS INTEGER) AS days_in_window, avg(daily_mean) OVER w AS avg_7d
FROM d WINDOW w AS (PARTITION BY station ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""
