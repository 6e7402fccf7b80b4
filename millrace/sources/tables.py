"""Explicit schemas and readers for the raw input tables.

Every table is a Parquet dataset named ``<table>.parquet`` inside a data
folder. Reading with an explicit schema keeps jobs independent of footer
inference and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "access_log": T.StructType([
        T.StructField("offset_id", T.LongType()),
        T.StructField("server", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "crawl_pages": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("outlinks", T.ArrayType(T.StringType())),
    ]),
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "weather_obs": T.StructType([
        T.StructField("obs_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "follows": T.StructType([
        T.StructField("follower_id", T.LongType()),
        T.StructField("followee_id", T.LongType()),
        T.StructField("followed_at", T.TimestampType()),
    ]),
    "forum_follows": T.StructType([
        T.StructField("follower_id", T.LongType()),
        T.StructField("followee_id", T.LongType()),
    ]),
    "article_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "baskets": T.StructType([
        T.StructField("basket_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("bought_at", T.TimestampType()),
        T.StructField("products", T.ArrayType(T.StringType())),
    ]),
    "samples": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
    ]),
    "ip_blocks": T.StructType([
        T.StructField("network", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
    "lineitem": T.StructType([
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.TimestampNTZType()),
    ]),
    "orders": T.StructType([
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampNTZType()),
        T.StructField("o_orderpriority", T.StringType()),
    ]),
    "customer": T.StructType([
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]),
    "nation": T.StructType([
        T.StructField("n_nationkey", T.IntegerType()),
        T.StructField("n_name", T.StringType()),
        T.StructField("n_regionkey", T.IntegerType()),
    ]),
    "region": T.StructType([
        T.StructField("r_regionkey", T.IntegerType()),
        T.StructField("r_name", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table that a job keeps at ``path``; no rows while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Raw-text tables whose rows go through CPU-heavy parsing right after the scan.
PARSED_TABLES = {"access_log", "text_lines", "weather_obs"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch-read one table with its explicit schema.

    Raw-text tables are spread over at least the cluster's default
    parallelism, because a few large unsplittable files (one row group each)
    would otherwise leave most cores idle during parsing. With many input
    files this is a no-op.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in PARSED_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as is
        return df
    return df.repartition(target) if current < target else df


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder (or glob) of arriving Parquet files of table ``name`` as a stream.

    The file source lists files in name order, so landing files named by
    their first offset gives batches in offset order. A path to one file is
    turned into a glob that matches only that file, because the file source
    watches folders and globs, not single files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_watchable(path))


def _as_watchable(path: str) -> str:
    trimmed = path.rstrip("/")
    last = trimmed.rsplit("/", 1)[-1]
    if last.endswith(".parquet") and not any(c in last for c in "*?[{"):
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return trimmed
