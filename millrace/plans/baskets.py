"""Market basket analysis over shop receipts (``baskets``).

A basket's itemset is the distinct product codes of its list. Frequent sets
and rules come from MLlib's parallel FP-growth, which shards the
conditional pattern trees by item instead of counting candidate sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import utc_date
from millrace.operators.lineage import cut
from millrace.sources import read_table


def itemsets(baskets: DataFrame) -> DataFrame:
    """(basket_id, items) for baskets with a non-empty list."""
    return baskets.where(F.col("products").isNotNull() & (F.size("products") > 0)).select(
        "basket_id", F.array_distinct("products").alias("items")
    )


def _fp_model(sets: DataFrame, min_support: float, min_confidence: float):
    from pyspark.ml.fpm import FPGrowth

    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(sets)


def frequent_sets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    sets = cut(itemsets(baskets))
    n = sets.count()
    freq = _fp_model(sets, min_support, 0.0).freqItemsets
    return freq.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def rules(baskets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    sets = cut(itemsets(baskets))
    r = _fp_model(sets, min_support, min_confidence).associationRules
    return r.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support",
        "confidence",
        "lift",
    )


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Baskets containing each unordered pair of different products.

    Pairs are generated inside each basket from its sorted distinct items,
    so a pair is born ordered (smaller code first) and only partial counts
    are shuffled.
    """
    s = baskets.select(F.array_sort(F.array_distinct(F.coalesce("products", F.array()))).alias("s"))
    n = F.size("s")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.transform(F.slice("s", i + 1, n), lambda b: F.struct(F.get(F.col("s"), i - 1).alias("a"), b.alias("b"))),
        )
    )
    exploded = s.where(n >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("baskets")
    )


def store_days(baskets: DataFrame) -> DataFrame:
    """Baskets, scans and distinct products per store and UTC day.

    Distinct products are counted in two levels, (store, day, product) then
    (store, day), with partial aggregation in both.
    """
    keyed = baskets.select("store_id", utc_date("bought_at").alias("day"), "products")
    per_day = keyed.groupBy("store_id", "day").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum(F.coalesce(F.size("products"), F.lit(0))).cast("long").alias("scans")
    )
    products = (
        keyed.select("store_id", "day", F.explode("products").alias("product"))
        .where(F.col("product").isNotNull())
        .groupBy("store_id", "day", "product")
        .agg(F.lit(1).alias("_one"))
        .groupBy("store_id", "day")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    return per_day.join(products, ["store_id", "day"], "left").select(
        "store_id", "day", "baskets", "scans", F.coalesce("products", F.lit(0)).cast("long").alias("products")
    )


# ---------------------------------------------------------------- jobs over a data folder

def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    return frequent_sets(read_table(spark, data_dir, "baskets"), min_support)


def association_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    return rules(read_table(spark, data_dir, "baskets"), min_support, min_confidence)


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_counts(read_table(spark, data_dir, "baskets"))


def store_daily_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_days(read_table(spark, data_dir, "baskets"))
