"""One-pass summaries: frequent items with bounded error.

``heavy_hitters`` keeps a Misra-Gries summary of ``capacity`` counters in
every task (fed with Arrow batches through ``mapInPandas``), so only the
summaries are shuffled. Summed over tasks, every counter underestimates its
item's true count by at most N / (capacity + 1), N being the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.lineage import cut

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _misra_gries(capacity: int, column: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[column].dropna()
            rows += len(batch)
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(str), "count": counters.values.astype("int64")})
        out["rows"] = 0
        total = pd.DataFrame({"item": [None], "count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items holding at least ``support`` of all rows, with estimated counts.

    Every item with count >= support * N is returned; none with count below
    (support - error) * N is; estimates are within error / 2 * N. Columns:
    ``item``, ``est_count``.
    """
    capacity = math.ceil(1.0 / error)
    slack = 1.0 / (capacity + 1)
    summaries = cut(
        df.select(F.col(column).cast("string").alias(column)).mapInPandas(_misra_gries(capacity, column), _SUMMARY_SCHEMA)
    )
    n = summaries.agg(F.sum("rows")).first()[0] or 0
    merged = summaries.where("item IS NOT NULL").groupBy("item").agg(F.sum("count").alias("low"))
    return merged.where(F.col("low") >= (support - slack) * n).select(
        "item", F.round(F.col("low") + n * slack / 2).cast("long").alias("est_count")
    )
