"""Weather and basket reports against DuckDB SQL and a brute-force apriori."""

from __future__ import annotations

import os
from itertools import combinations

import pytest

from millrace.plans import baskets, weather
from millrace.plans import baskets_sql, weather_sql
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (weather, "parse_weather_obs", weather_sql.PARSE_WEATHER_OBS_SQL),
    (weather, "max_temperature_by_year", weather_sql.MAX_TEMPERATURE_BY_YEAR_SQL),
    (weather, "station_monthly_stats", weather_sql.STATION_MONTHLY_STATS_SQL),
    (weather, "station_moving_average", weather_sql.STATION_MOVING_AVERAGE_SQL),
    (baskets, "product_pair_counts", baskets_sql.PRODUCT_PAIR_COUNTS_SQL),
    (baskets, "store_daily_baskets", baskets_sql.STORE_DAILY_BASKETS_SQL),
]


@pytest.mark.parametrize("module,name,query", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, module, name, query, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(getattr(module, name)(spark, data_dir), duck(data_dir).execute(query).fetchall())


def _apriori(sets, min_count):
    counts = {}
    for s in sets:
        for x in s:
            counts[(x,)] = counts.get((x,), 0) + 1
    level = {k: v for k, v in counts.items() if v >= min_count}
    found = dict(level)
    size = 1
    while level:
        size += 1
        items = sorted({x for k in level for x in k})
        cand = {}
        for s in sets:
            keep = sorted(x for x in s if x in items)
            for c in combinations(keep, size):
                if all(sub in level for sub in combinations(c, size - 1)):
                    cand[c] = cand.get(c, 0) + 1
        level = {k: v for k, v in cand.items() if v >= min_count}
        found.update(level)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_itemsets_and_rules_match_apriori(spark, folder):
    import math

    data_dir = os.path.join(data_root(), folder)
    rows = duck(data_dir).execute("SELECT products FROM baskets WHERE len(products) > 0").fetchall()
    sets = [set(r[0]) for r in rows]
    n = len(sets)
    want = _apriori(sets, math.ceil(0.01 * n))
    got = {tuple(r["items"]): r["baskets"] for r in baskets.frequent_itemsets(spark, data_dir).collect()}
    assert got == want
    for r in baskets.association_rules(spark, data_dir).collect():
        s = tuple(sorted(list(r["antecedent"]) + [r["consequent"]]))
        conf = want[s] / want[tuple(r["antecedent"])]
        assert abs(r["confidence"] - conf) < 1e-9 and conf >= 0.3
        assert abs(r["lift"] - conf / (want[(r["consequent"],)] / n)) < 1e-9
    expected_rules = sum(
        1 for s, c in want.items() if len(s) >= 2 for y in s
        if c / want[tuple(x for x in s if x != y)] >= 0.3
    )
    assert baskets.association_rules(spark, data_dir).count() == expected_rules
