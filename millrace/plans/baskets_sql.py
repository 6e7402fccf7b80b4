"""DuckDB SQL stating what the basket reports return (view ``baskets``)."""

PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT basket_id, unnest(products) AS p FROM baskets)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS baskets
FROM b x JOIN b y ON x.basket_id = y.basket_id AND x.p < y.p GROUP BY 1, 2
"""

STORE_DAILY_BASKETS_SQL = """
WITH d AS (SELECT store_id, CAST(bought_at AS DATE) AS day, products FROM baskets)
SELECT store_id, day, count(*) AS baskets, CAST(sum(coalesce(len(products), 0)) AS BIGINT) AS scans,
       (SELECT count(DISTINCT p) FROM (SELECT unnest(products) AS p FROM d d2
         WHERE d2.store_id = d.store_id AND d2.day = d.day)) AS products
FROM d GROUP BY store_id, day
"""
