"""Sales reports against DuckDB SQL, and the merge of the status history."""

from __future__ import annotations

import os

import pytest

from millrace.plans import crawl, crawl_sql, sales, sales_sql
from millrace.session import fresh_dir
from millrace.sources import read_table
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_clicks_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = duck(data_dir).execute(sales_sql.LAST_CLICK_ATTRIBUTION_SQL).fetchall()
    assert_same_rows(sales.last_click_attribution(spark, data_dir), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = {(r[0], r[2]): r for r in duck(data_dir).execute(sales_sql.SALES_BY_NATION_YEAR_SQL).fetchall()}
    got = {(r[0], r[2]): r for r in sales.sales_by_nation_year(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert tuple(row[:5]) == want[key][:5]
        assert row["revenue"] == pytest.approx(want[key][5], rel=1e-9)


def test_history_is_the_same_in_any_order_of_batches(spark, sf0001):
    fetches = read_table(spark, sf0001, "crawl_pages")
    late, early = fetches.where("fetch_id % 3 = 0"), fetches.where("fetch_id % 3 != 0")
    path = fresh_dir(spark, "history-test")
    for batch in (early, late, early):
        periods = crawl.upsert_status_history(spark, path, batch)
    assert_same_rows(spark.read.parquet(periods), duck(sf0001).execute(crawl_sql.URL_STATUS_HISTORY_SQL).fetchall())
