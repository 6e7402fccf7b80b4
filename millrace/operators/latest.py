"""Keep the current row per key: a later version replaces an earlier one.

Implemented as one hash aggregation on the key with the maximum of a struct
that starts with the ordering columns. Partial aggregation keeps one row per
key and map task before the shuffle, so repeated versions never travel, and
no sort of the whole input is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_col: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    Columns keep their input order. When ``count_col`` is given it holds the
    number of input rows of the key, or the sum of ``weight_col`` when rows
    already stand for several versions.
    """
    payload = [c for c in df.columns if c not in keys and c not in order and c != weight_col]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    aggs = [best]
    if count_col:
        counted = F.sum(weight_col).cast("long") if weight_col else F.count(F.lit(1))
        aggs.append(counted.alias(count_col))
    merged = df.groupBy(*keys).agg(*aggs)
    out_cols = [c for c in df.columns if c != weight_col]
    select = [F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in out_cols]
    if count_col:
        select.append(F.col(count_col))
    return merged.select(*select)


def merge_latest(
    current: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Upsert a batch of raw versions into a table produced by ``latest_by_key``.

    The result equals ``latest_by_key`` over all versions seen so far, so
    merging in any order or in several batches gives the same rows.
    """
    weighted_batch = batch.withColumn(count_col, F.lit(1).cast("long"))
    both = current.unionByName(weighted_batch.select(*current.columns))
    return latest_by_key(both.withColumnRenamed(count_col, "_w"), keys, order, count_col, weight_col="_w")
