"""Estimates of missing temperatures against what the station measured at like times."""

from __future__ import annotations

import math
import os

import pytest

from millrace.plans import weather
from millrace.plans.weather_sql import VALID_SQL
from tests.conftest import data_root, duck

LIKE_TIMES_SQL = VALID_SQL + """
, g AS (
  SELECT obs_id, substr(line, 1, 6) AS station, strptime(substr(line, 7, 12), '%Y%m%d%H%M') AS t FROM v
  WHERE substr(line, 37, 5) = '+9999' OR substr(line, 42, 1) NOT IN ('0', '1')),
d AS (
  SELECT obs_id, t10, abs(dayofyear(t) - dayofyear(obs_time)) AS days,
         abs(hour(t) * 60 + minute(t) - hour(obs_time) * 60 - minute(obs_time)) AS minutes
  FROM g JOIN u USING (station))
SELECT g.obs_id, count(t10), avg(t10) / 10
FROM g LEFT JOIN d ON g.obs_id = d.obs_id AND least(days, 365 - days) <= 15 AND least(minutes, 1440 - minutes) <= 120
GROUP BY g.obs_id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_estimates_are_near_readings_at_like_times(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    found = {r["obs_id"]: r["estimate"] for r in weather.fill_missing_temperatures(spark, data_dir).collect()}
    like = duck(data_dir).execute(LIKE_TIMES_SQL).fetchall()
    assert found.keys() == {obs_id for obs_id, *_ in like} and all(map(math.isfinite, found.values()))
    errors = [abs(found[obs_id] - mean) for obs_id, n, mean in like if n >= 20]
    assert sum(e <= 3 for e in errors) >= 0.9 * len(errors)


def test_stations_without_readings(spark):
    line = "{:06}20200{}011200+50000+010000+0100{}99999"
    known = [line.format(1, m, f"+01{m}00") for m in range(1, 10)]
    unknown = [line.format(2, 5, "+99999"), line.format(1, 5, "+99999"), "cut off"]
    rows = lambda lines: spark.createDataFrame(list(enumerate(lines)), "obs_id long, line string")
    for readings in (known, []):
        model = weather.temperature_model(weather.usable_readings(rows(readings)))
        found = weather.estimated_temperatures(rows(readings + unknown), model).collect()
        assert [r["station"] for r in sorted(found)] == ["000002", "000001"]
        assert all(math.isfinite(r["estimate"]) for r in found)
