"""A log that is ingested in several deliveries ends as the same tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from millrace.plans import weblogs
from millrace.sources import read_table
from tests.conftest import normalized_rows


def test_deliveries_merge_in_any_order(spark, sf0001):
    raw = read_table(spark, sf0001, "access_log")
    work = tempfile.mkdtemp(prefix="ingest-")
    # Alternate lines, so that both halves touch the same days.
    for half in (0, 1):
        raw.where(F.col("offset_id") % 2 == half).write.parquet(f"{work}/half-{half}")
    want = normalized_rows(weblogs.hits(raw).select(*weblogs.HIT_COLUMNS).collect())
    rejected = normalized_rows(weblogs.quarantine(raw).collect())
    for half in (1, 0, 1):
        counts = weblogs.ingest_access_log(spark, f"{work}/half-{half}", f"{work}/out")
        assert min(counts.values()) >= 0
        assert sum(counts.values()) == spark.read.parquet(f"{work}/half-{half}").count()
    assert normalized_rows(spark.read.parquet(f"{work}/out/hits").select(*weblogs.HIT_COLUMNS).collect()) == want
    stored = spark.read.parquet(f"{work}/out/quarantine").select(*weblogs.quarantine(raw).columns)
    assert normalized_rows(stored.collect()) == rejected


def test_a_delivery_without_a_good_line_gives_an_empty_table(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    raw = spark.createDataFrame([(1, "a", None, "not a log line")], "offset_id long, server string, received_at timestamp, line string")
    raw.write.parquet(f"{work}/access_log.parquet")
    assert weblogs.parse_access_log(spark, work).count() == 0
