"""Total-order sort written as range-split files, with global row numbers.

The classic distributed sort: sample the keys to pick split points
(``repartitionByRange``), sort every range in its own task, and write one
file per range. Part files are named by task number, so file-name order is
key order. Global positions are then derived without moving any rows: count
the rows of each file (a tiny table), turn the counts into starting offsets,
and add each row's index within its file (``_metadata.row_index``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Upper bound on the number of part files whose offsets are broadcast.
MAX_FILES = 1_000_000


def write_sorted(df: DataFrame, order: Sequence[str], path: str, partitions: int | None = None) -> None:
    """Write ``df`` to ``path`` as files covering consecutive key ranges, each sorted."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
        .write.mode("errorifexists")
        .parquet(path)
    )


def _file_offsets(rows: DataFrame) -> DataFrame:
    per_file = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    in_order = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    return per_file.withColumn("_offset", F.coalesce(F.sum("_rows").over(in_order), F.lit(0))).select(
        "_file", "_offset"
    )


def read_numbered(spark: SparkSession, path: str, seq_col: str = "seq") -> DataFrame:
    """Read files written by ``write_sorted`` and add 1-based global positions."""
    rows = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    offsets = _file_offsets(rows.select("_file"))
    if offsets.count() > MAX_FILES:
        numbered = rows.join(offsets, "_file")
    else:
        numbered = rows.join(F.broadcast(offsets), "_file")
    data_cols = [c for c in rows.columns if c not in ("_file", "_row")]
    return numbered.select(
        (F.col("_offset") + F.col("_row") + 1).cast("long").alias(seq_col), *data_cols
    )


def order_violations(spark: SparkSession, path: str, order: Sequence[str]) -> int:
    """Number of adjacent row pairs, within or across files, that are out of order."""
    rows = spark.read.parquet(path).select(
        F.struct(*order).alias("_k"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    within = Window.partitionBy("_file").orderBy("_row")
    inside = rows.withColumn("_prev", F.lag("_k").over(within)).where(F.col("_prev") > F.col("_k")).count()
    bounds = rows.groupBy("_file").agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi"))
    across_w = Window.orderBy("_file")
    across = bounds.withColumn("_prev_hi", F.lag("_hi").over(across_w)).where(F.col("_prev_hi") > F.col("_lo")).count()
    return int(inside + across)
