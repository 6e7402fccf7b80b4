"""Cutting the lineage of iterative jobs.

Iterative jobs (graph rounds, model fitting) build a plan that grows every
round. Writing a round's result to the shared checkpoint folder
(``spark.checkpoint.dir``) replaces the plan with a scan of that data, so
rounds stay the same size and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.session import shared_dir


def ensure_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return the reloaded frame."""
    ensure_checkpoint_dir(df)
    return df.checkpoint(eager=True)
