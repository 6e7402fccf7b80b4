"""A keyed table kept as numbered versions in one folder.

Each upsert reads the newest version, merges a batch into it and writes the
result as the next version (``<path>/version=<n>``). Nothing being read is
ever overwritten, so a failed upsert leaves the previous version intact and
a retry simply writes the same next version again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest complete version, or None when the table is empty."""
    try:
        versions = spark.read.parquet(path).select("version").distinct().collect()
    except Exception as err:  # no table yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return max((r[0] for r in versions), default=None)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    v = latest_version(spark, path)
    if v is None:
        return None
    return spark.read.parquet(f"{path}/version={v}")


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    first: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> int:
    """Merge ``batch`` into the table at ``path``; returns the new version number.

    ``first`` builds the table from a batch when there is none yet, ``merge``
    combines the current table with a batch.
    """
    v = latest_version(spark, path)
    merged = first(batch) if v is None else merge(spark.read.parquet(f"{path}/version={v}"), batch)
    nxt = 0 if v is None else v + 1
    merged.write.mode("overwrite").parquet(f"{path}/version={nxt}")
    return nxt
