"""Ways through a site: sequences of pages that many visits follow.

A visit is a run of a client's hits without a pause of more than 30 minutes. It
follows a sequence if it requests those pages in that order, with or without others
between. MLlib's PrefixSpan grows frequent sequences page by page, each over what is
left of the visits behind it. Pages that are too rare by themselves are dropped
before visits are put together, so that a crawler's endless visits shrink to a few
pages, and most hits need not travel to their visits at all.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.lineage import cut
from millrace.operators.lookup import join_reference
from millrace.operators.sessions import assign_sessions, session_starts
from millrace.plans.weblogs import hits
from millrace.sources import read_table

ANY_LENGTH = 2**31 - 1


def page_sequences(h: DataFrame, min_support: float = 0.01, gap_minutes: int = 30) -> DataFrame:
    """(pages, length, visits, support) of every sequence that at least ``min_support`` of all visits follow."""
    rows = cut(h.select("client", "event_time", "server", "line", "path"))
    gap = gap_minutes * 60
    starts = cut(session_starts(rows, "client", "event_time", gap))
    visit = ["client", "session_start"]
    total = starts.select(*visit).distinct().count()
    if total == 0:
        return rows.select(F.array("path").alias("pages"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("visits"), F.lit(0.0).alias("support"))

    def visited(pages: DataFrame) -> DataFrame:
        """The hits of ``pages``, each with its visit among all hits."""
        return assign_sessions(join_reference(rows, pages, "path"), "client", "event_time", gap, starts=starts)

    # A page has at least as many hits as visits, and hits are counted without bringing visits together.
    enough = F.col("n") / total >= min_support
    often = cut(rows.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where(enough).select("path"))
    per_page = visited(often).select(*visit, "path").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    # At most as many pages as an average visit has, divided by the support.
    usual = cut(per_page.where(enough).select("path"))
    # Hits are put in order slot by slot, so that lines, which only settle ties, stay where they are.
    runs = visited(usual).groupBy(*visit, "slot").agg(
        F.array_sort(F.collect_list(F.struct("event_time", "server", "line", "path"))).path.alias("pages")
    )
    ordered = runs.groupBy(*visit).agg(
        F.transform(F.flatten(F.array_sort(F.collect_list(F.struct("slot", "pages"))).pages), lambda page: F.array(page)).alias("pages")
    )
    sequences = cut(ordered.select("pages"))
    # Visits without a usual page count for the support, but follow nothing.
    known = sequences.count()
    least = min_support * total / max(known, 1)
    span = PrefixSpan(minSupport=min(1.0, least * (1 - 1e-9)), maxPatternLength=ANY_LENGTH, sequenceCol="pages")
    return span.findFrequentSequentialPatterns(sequences).select(
        F.flatten("sequence").alias("pages"),
        F.size("sequence").alias("length"),
        F.col("freq").alias("visits"),
        (F.col("freq") / F.lit(float(total))).alias("support"),
    ).where(F.col("support") >= min_support)


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_sequences(hits(read_table(spark, data_dir, "access_log")))
