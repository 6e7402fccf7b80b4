"""Idempotent micro-batch sinks.

``foreachBatch`` may run a batch again after a failure. Every batch here is
written to its own ``batch=<id>`` partition with dynamic partition
overwrite, so a re-run replaces its own earlier attempt instead of adding
rows, which turns at-least-once delivery into exactly-once results.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.latest import latest_by_key
from millrace.sources import stored_table


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch into ``path`` under ``batch=<batch_id>``."""
    (
        df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch")
        .parquet(path)
    )


#: Every tenth batch takes in the nine before it, every hundredth the ninety-nine before it, and so on.
MERGED_BATCHES = 10


def batches_to_read(last: int) -> list[int]:
    """The batches that together hold everything up to batch ``last``, latest first.

    Their number grows with the digits of ``last``, not with ``last``.
    """
    found = []
    while last >= 0:
        found.append(last)
        width = 1
        while (last + 1) % (width * MERGED_BATCHES) == 0:
            width *= MERGED_BATCHES
        last -= width
    return found


def upsert_log(path: str, keys: Sequence[str]):
    """foreachBatch function that logs each batch's updated rows, one for each of ``keys``.

    Batches merge earlier ones as they are written, so reading the log takes few of
    them however long the stream has run, and a row is written again only once for
    each digit of the number of batches. Merged batches stay as they are: a batch that
    is replayed needs them. The storage's own retention may delete them later.
    """

    def sink(df: DataFrame, batch_id: int) -> None:
        after = next(iter(batches_to_read(batch_id)[1:]), -1)
        earlier = [b for b in batches_to_read(batch_id - 1) if b > after]
        if earlier:
            schema = T.StructType([*df.schema.fields, T.StructField("batch", T.LongType())])
            log = stored_table(df.sparkSession, path, schema).where(F.col("batch").isin(earlier))
            df = latest_by_key(log.unionByName(df.withColumn("batch", F.lit(int(batch_id)).cast("long"))), keys, ["batch"]).drop("batch")
        write_batch(df, batch_id, path)

    return sink


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current value per key from an update log: the row of the latest batch."""
    log = spark.read.parquet(path)
    last = max((int(found[1]) for found in re.finditer(r"/batch=([0-9]+)/", "\n".join(log.inputFiles()))), default=-1)
    return latest_by_key(log.where(F.col("batch").isin(batches_to_read(last))), keys, ["batch"]).drop("batch")


def open_groups(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(key, value) of the groups that a stopped windowed aggregation has not written yet."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    saved = operators.where("operatorName = 'stateStoreSave'").select("operatorId").first()
    return spark.read.format("statestore").option("operatorId", saved["operatorId"]).load(checkpoint)


def run_to_completion(writer, checkpoint: str):
    """Start a query that processes everything available, then stops; wait for it."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
