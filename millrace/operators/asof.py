"""For each row the latest mark of its key at or before the row's time.

One window per key would put all rows of a hot key into a single task. Here each
key's timeline is cut into chunks: a window within the chunk finds marks of the same
chunk, and one maximum per chunk, carried forward in chunk order, supplies the rest.
The only window over a whole key runs over one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_mark(rows: DataFrame, key: str, time: str, mark: str, chunk: int, out_col: str = "latest") -> DataFrame:
    """Add ``out_col``: the largest ``mark`` among rows of the same key up to this row's ``time``.

    ``time`` is a number. ``mark`` is a struct that starts with the time and is null in
    rows that are no marks, so the largest is the latest; fields after the time break
    ties. ``chunk`` is the length of a chunk in units of ``time``. Rows of equal time
    see each other's marks. Rows without a key or time must be left out by the caller.
    """
    chunked = rows.withColumn("_chunk", F.floor(F.col(time) / F.lit(chunk)))
    so_far = Window.partitionBy(key, "_chunk").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_chunks = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        chunked.groupBy(key, "_chunk")
        .agg(F.max(mark).alias("_last"))
        .select(key, "_chunk", F.max("_last").over(earlier_chunks).alias("_carried"))
    )
    found = chunked.withColumn("_own", F.max(mark).over(so_far)).join(carried, [key, "_chunk"], "left")
    return found.withColumn(out_col, F.coalesce("_own", "_carried")).select(*rows.columns, out_col)
