"""DuckDB SQL stating what the sales reports return."""

SALES_BY_NATION_YEAR_SQL = """
SELECT n_name AS nation, max(r_name) AS region, CAST(year(o_orderdate) AS INTEGER) AS year,
       count(*) AS items, count(DISTINCT l_orderkey) AS orders,
       sum(CASE WHEN isfinite(l_extendedprice) AND isfinite(l_discount)
                THEN l_extendedprice * (1 - l_discount) ELSE 0 END) AS revenue
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY n_name, year(o_orderdate)
"""

LAST_CLICK_ATTRIBUTION_SQL = """
WITH purchases AS (SELECT row_number() OVER () AS n, * FROM events WHERE event_type = 'purchase'),
     clicks AS (SELECT * FROM events WHERE event_type = 'click')
SELECT p.event_id, p.user_id, p.value, c.event_id AS click_id, (epoch_us(p.ts) - epoch_us(c.ts)) // 1000000 AS delay_s
FROM purchases p LEFT JOIN clicks c ON c.user_id = p.user_id AND c.ts <= p.ts
QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY c.ts DESC NULLS LAST, c.event_id DESC) = 1
"""
