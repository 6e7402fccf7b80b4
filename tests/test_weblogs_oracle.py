"""Web log reports against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from millrace.plans import weblogs
from millrace.plans import weblogs_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    ("status_counts_daily", sql.STATUS_COUNTS_DAILY_SQL),
    ("top_paths", sql.TOP_PATHS_SQL),
    ("top_clients_by_bytes", sql.TOP_CLIENTS_BY_BYTES_SQL),
    ("hourly_traffic", sql.HOURLY_TRAFFIC_SQL),
    ("error_rate_by_path", sql.ERROR_RATE_BY_PATH_SQL),
    ("daily_unique_clients", sql.DAILY_UNIQUE_CLIENTS_SQL),
    ("client_retention", sql.CLIENT_RETENTION_SQL),
    ("sessionize_clients", sql.SESSIONIZE_CLIENTS_SQL),
    ("traffic_by_country", sql.TRAFFIC_BY_COUNTRY_SQL),
    ("top_referrer_hosts", sql.TOP_REFERRER_HOSTS_SQL),
    ("traffic_rollup", sql.TRAFFIC_ROLLUP_SQL),
    ("client_click_sequences", sql.CLIENT_CLICK_SEQUENCES_SQL),
    ("total_order_sort_log", sql.TOTAL_ORDER_SORT_LOG_SQL),
    ("late_arrival_stats", sql.LATE_ARRIVAL_STATS_SQL),
    ("parse_access_log", sql.PARSE_ACCESS_LOG_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, query, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    got = getattr(weblogs, name)(spark, data_dir)
    want = duck(data_dir).execute(query).fetchall()
    assert_same_rows(got, want)
