"""Joins against small reference tables with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows shipped to every executor by a broadcast join.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_reference(
    facts: DataFrame,
    reference: DataFrame,
    on,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``facts`` with a reference table, broadcasting it only when small.

    The reference side is counted first; above ``max_broadcast_rows`` the
    join is left to a shuffle join, so a reference table that grows does not
    overwhelm executor memory.
    """
    if reference.count() <= max_broadcast_rows:
        return facts.join(F.broadcast(reference), on, how)
    return facts.join(reference, on, how)
