"""Sales of a shop: revenue by nation and year, and the clicks that led to purchases.

Orders arrive as ``lineitem``, ``orders``, ``customer``, ``nation`` and ``region``;
``events`` holds what users did on the site. Their times carry no zone and are taken
as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, clock_micros
from millrace.operators.asof import latest_mark
from millrace.operators.lookup import join_reference
from millrace.session import fresh_dir
from millrace.sources import read_table


def sales_rows(items: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Every line item with its order, customer, nation and region; what is missing is null.

    Orders meet their customers first, so that only one join shuffles the line items.
    """
    places = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left").select("n_nationkey", "n_name", "r_name")
    located = join_reference(customers, places, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    bought = orders.join(located, F.col("o_custkey") == F.col("c_custkey"), "left")
    return items.join(bought, F.col("l_orderkey") == F.col("o_orderkey"), "left").select(
        *items.columns, "o_custkey", "o_orderdate", "c_name", "c_mktsegment", "n_name", "r_name"
    )


def _finite(number: Column) -> Column:
    return number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf"))


def revenue_by_nation_and_year(sales: DataFrame) -> DataFrame:
    """Items, distinct orders and discounted revenue per customer nation and order year.

    Rows whose price or discount is unusable are counted but add nothing to the revenue.
    """
    price, discount = F.col("l_extendedprice"), F.col("l_discount")
    revenue = F.when(_finite(price) & _finite(discount), price * (F.lit(1.0) - discount)).otherwise(F.lit(0.0))
    return (
        sales.groupBy(F.col("n_name").alias("nation"), F.year("o_orderdate").alias("year"))
        .agg(
            F.max("r_name").alias("region"),
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("l_orderkey").alias("orders"),
            F.sum(revenue).alias("revenue"),
        )
        .select("nation", "region", "year", "items", "orders", "revenue")
    )


def credited_clicks(events: DataFrame) -> DataFrame:
    """Each purchase with the same user's latest click up to its time, ties to the largest click id.

    One row per purchase row. Purchases without a user, a time or an earlier click have
    a null click.
    """
    purchase = F.col("event_type") == "purchase"
    usable = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    timed = events.where(F.col("event_type").isin("purchase", "click") & usable).select(
        "event_id", "user_id", "event_type", "value", clock_micros(F.col("ts")).alias("at")
    )
    marked = timed.withColumn("click", F.when(~purchase, F.struct("at", "event_id")))
    found = latest_mark(marked, "user_id", "at", "click", chunk=MICROS_PER_HOUR).where(purchase)
    delay = F.floor((F.col("at") - F.col("latest.at")) / F.lit(MICROS_PER_SECOND)).cast("long")
    credited = found.select("event_id", "user_id", "value", F.col("latest.event_id").alias("click_id"), delay.alias("delay_s"))
    nothing = F.lit(None).cast("long")
    others = events.where(purchase & ~usable)
    return credited.unionByName(
        others.select("event_id", "user_id", "value", nothing.alias("click_id"), nothing.alias("delay_s"))
    )


# ---------------------------------------------------------------- jobs over a data folder

def sales_by_nation_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the joined sales rows as a table and report revenue from it."""
    tables = [read_table(spark, data_dir, name) for name in ("lineitem", "orders", "customer", "nation", "region")]
    out = fresh_dir(spark, "sales-rows")
    sales = sales_rows(*tables)
    sales.write.parquet(out)
    return revenue_by_nation_and_year(spark.read.schema(sales.schema).parquet(out))


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return credited_clicks(read_table(spark, data_dir, "events"))
