"""Web crawl analysis over ``crawl_pages`` fetch records.

A url's *current* fetch is its row with the largest ``fetched_at`` (ties:
largest ``fetch_id``). The link graph has an edge from every url whose
current fetch returned 200 to each of its outlinks with the fragment
removed; empty targets and self-links are dropped and repeated links count
once. Because the current fetches hold one row per url, edges are distinct
per source without any extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.urls import url_host, without_fragment
from millrace.operators import graph, versioned
from millrace.operators.latest import latest_by_key, merge_latest
from millrace.operators.lineage import cut
from millrace.operators.topk import top_k
from millrace.session import fresh_dir
from millrace.sources import read_table, stored_table

CRAWL_ORDER = ["fetched_at", "fetch_id"]
PAGE_COLUMNS = ["url", "fetch_id", "fetched_at", "http_status", "content_type", "title", "outlinks", "fetches"]


def _crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_pages")


def current_fetches(crawl: DataFrame) -> DataFrame:
    """One row per url from its latest fetch, with ``fetches``, the number of its rows."""
    return latest_by_key(crawl, ["url"], CRAWL_ORDER, count_col="fetches").select(*PAGE_COLUMNS)


def link_graph(current: DataFrame, drop_empty: bool = True) -> DataFrame:
    """Distinct (src_url, dst_url) edges from good pages."""
    targets = F.array_distinct(F.transform(F.col("outlinks"), without_fragment))
    e = current.where(F.col("http_status") == 200).select(
        F.col("url").alias("src_url"), F.explode(targets).alias("dst_url")
    )
    keep = F.col("dst_url") != F.col("src_url")
    if drop_empty:
        keep = keep & (F.col("dst_url") != "")
    return e.where(keep)


def _current_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fetches with only what links need, so that nothing else is read and shuffled."""
    fetches = _crawl(spark, data_dir).select("url", *CRAWL_ORDER, "http_status", "outlinks")
    return latest_by_key(fetches, ["url"], CRAWL_ORDER)


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_graph(_current_links(spark, data_dir))


def sources_per_target(edges: DataFrame) -> DataFrame:
    return edges.groupBy("dst_url").agg(
        F.count(F.lit(1)).alias("inlinks"), F.array_sort(F.collect_list("src_url")).alias("sources")
    )


def most_linked(edges: DataFrame, k: int = 25) -> DataFrame:
    counts = edges.groupBy("dst_url").agg(F.count(F.lit(1)).alias("inlinks"))
    return top_k(counts, [F.col("inlinks").desc(), F.col("dst_url").asc()], k).select("rank", "dst_url", "inlinks")


def failed_targets(edges: DataFrame, current: DataFrame) -> DataFrame:
    status = current.select(F.col("url").alias("dst_url"), F.col("http_status").alias("dst_status"))
    return edges.join(status, "dst_url").where(
        F.col("dst_status").isNull() | (F.col("dst_status") != 200)
    ).select("src_url", "dst_url", "dst_status")


def frontier(edges: DataFrame, crawl: DataFrame) -> DataFrame:
    fetched = crawl.select(F.col("url").alias("dst_url")).distinct()
    new = edges.join(fetched, "dst_url", "left_anti")
    return new.groupBy(F.col("dst_url").alias("url")).agg(F.count(F.lit(1)).alias("linking_pages"))


def host_graph(edges: DataFrame) -> DataFrame:
    h = edges.select(url_host(F.col("src_url")).alias("src_host"), url_host(F.col("dst_url")).alias("dst_host"))
    return (
        h.where(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull() & (F.col("src_host") != F.col("dst_host")))
        .groupBy("src_host", "dst_host")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def host_summary(current: DataFrame) -> DataFrame:
    ok = F.col("http_status") == 200
    return (
        current.withColumn("host", url_host(F.col("url")))
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("urls"),
            F.count_if(ok).alias("ok_urls"),
            F.avg(F.when(ok, F.coalesce(F.size(F.array_distinct("outlinks")), F.lit(0)))).alias("mean_outlinks"),
            F.max("fetched_at").alias("last_fetched"),
        )
    )


def orphans(current: DataFrame) -> DataFrame:
    """Good pages that no good page links to (self-links aside)."""
    linked = link_graph(current, drop_empty=False).select(F.col("dst_url").alias("url")).distinct()
    pages = current.where(F.col("http_status") == 200).select("url", "fetched_at")
    return pages.join(linked, "url", "left_anti")


def page_ranks(current: DataFrame, crawl: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """PageRank over every crawled url and every link target.

    Urls are replaced by 64-bit ids once (the node table is materialized
    first, so the ids are stable), which keeps every round's join on longs.
    """
    edges = link_graph(current)
    names = crawl.select("url").unionByName(edges.select(F.col("dst_url").alias("url"))).distinct()
    nodes = cut(names.withColumn("id", F.monotonically_increasing_id()))
    src_ids = nodes.select(F.col("url").alias("src_url"), F.col("id").alias("src"))
    dst_ids = nodes.select(F.col("url").alias("dst_url"), F.col("id").alias("dst"))
    e = edges.join(src_ids, "src_url").join(dst_ids, "dst_url").select("src", "dst")
    ranks = graph.pagerank(nodes.select("id"), e, damping=damping, tolerance=tolerance)
    return ranks.join(nodes, "id").select("url", "rank")


def bow_tie(edges: DataFrame, crawl: DataFrame) -> DataFrame:
    """(url, part) of every crawled url and link target.

    ``core`` is the largest set of urls that all reach each other; ``out`` can be
    reached from it, ``in`` reaches it, and ``other`` does neither.
    """
    e = cut(edges.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst")))
    urls = cut(crawl.select(F.col("url").alias("id")).unionByName(e.select(F.col("dst").alias("id"))).distinct())
    core = cut(graph.largest_strong_component(urls, e))
    ahead = graph.reached(e, core)
    behind = graph.reached(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")), core)
    places = [df.select("id", F.lit(True).alias(name)) for df, name in ((ahead, "ahead"), (behind, "behind"))]
    both = urls.join(places[0], "id", "left").join(places[1], "id", "left")
    part = F.when(F.col("ahead") & F.col("behind"), "core").when(F.col("ahead"), "out").when(F.col("behind"), "in").otherwise("other")
    return both.select(F.col("id").alias("url"), part.alias("part"))


# ---------------------------------------------------------------- incremental page table

def upsert_fetches(current: DataFrame, seen_ids: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of fetch records into the page table.

    ``seen_ids`` lists the fetch ids already merged; rows of the batch found
    there are ignored, so re-applying a batch changes nothing. Returns the
    new page table and the new list of seen ids.
    """
    fresh = batch.join(seen_ids, "fetch_id", "left_anti").dropDuplicates(["fetch_id"])
    merged = merge_latest(current, fresh, ["url"], CRAWL_ORDER, "fetches").select(*PAGE_COLUMNS)
    return merged, seen_ids.unionByName(fresh.select("fetch_id"))


def upsert_page_table(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Merge a batch of fetch records into the versioned page table at ``path``.

    The fetch ids merged so far are kept beside the pages (``path/seen``,
    versioned the same way), so re-applying a batch changes nothing.
    """
    v = versioned.latest_version(spark, f"{path}/pages")
    if v is None:
        pages, seen = current_fetches(batch.dropDuplicates(["fetch_id"])), batch.select("fetch_id").distinct()
        nxt = 0
    else:
        pages, seen = upsert_fetches(
            spark.read.parquet(f"{path}/pages/version={v}"), spark.read.parquet(f"{path}/seen/version={v}"), batch
        )
        nxt = v + 1
    seen.write.mode("overwrite").parquet(f"{path}/seen/version={nxt}")
    pages.write.mode("overwrite").parquet(f"{path}/pages/version={nxt}")
    return nxt


# ---------------------------------------------------------------- status history

def counted_fetches(fetches: DataFrame) -> DataFrame:
    """One fetch per url and time: the one with the largest id."""
    latest = latest_by_key(fetches.select("url", "fetched_at", "fetch_id", "http_status"), ["url", "fetched_at"], ["fetch_id"])
    return latest.select("url", "fetched_at", "fetch_id", "http_status")


def status_periods(counted: DataFrame) -> DataFrame:
    """Longest runs of fetches of a url with the same status; null is a status like any other."""
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    before = F.lag(F.struct("http_status")).over(by_time)
    begins = before.isNull() | ~before["http_status"].eqNullSafe(F.col("http_status"))
    runs = counted.withColumn("_begins", begins).withColumn("_run", F.count_if("_begins").over(by_time))
    periods = runs.groupBy("url", "_run").agg(
        F.min("fetched_at").alias("valid_from"), F.first("http_status").alias("http_status"), F.count(F.lit(1)).alias("fetches")
    )
    ends = F.lead("valid_from").over(Window.partitionBy("url").orderBy("valid_from"))
    return periods.select("url", "valid_from", ends.alias("valid_to"), "http_status", "fetches")


def upsert_status_history(spark: SparkSession, path: str, batch: DataFrame) -> str:
    """Merge a batch of fetches, late ones included, into the history at ``path``.

    A late fetch can split a period, so the counted fetches are kept beside the
    periods, both as numbered versions. The order of batches makes no difference and
    re-applying one changes nothing. Returns the folder of the new periods.
    """
    version = versioned.upsert(
        spark, f"{path}/fetches", batch, counted_fetches, lambda known, new: counted_fetches(
            known.unionByName(new.select(*known.columns))
        )
    )
    periods = f"{path}/periods/version={version}"
    status_periods(spark.read.parquet(f"{path}/fetches/version={version}")).write.parquet(periods)
    return periods


# ---------------------------------------------------------------- jobs over a data folder

def latest_crawl_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_fetches(_crawl(spark, data_dir))


def url_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fetches into a fresh history table and return its periods."""
    crawl = _crawl(spark, data_dir)
    periods = upsert_status_history(spark, fresh_dir(spark, "status-history"), crawl)
    return stored_table(spark, periods, status_periods(counted_fetches(crawl)).schema)


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _edges(spark, data_dir)


def write_link_edges(spark: SparkSession, data_dir: str, output: str) -> None:
    _edges(spark, data_dir).write.mode("overwrite").parquet(output)


def reverse_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_per_target(_edges(spark, data_dir)).select("dst_url", "inlinks", "sources")


def top_linked_pages(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    return most_linked(_edges(spark, data_dir), k)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every url; the final ranks are also written to a fresh table."""
    crawl = _crawl(spark, data_dir)
    ranks = page_ranks(_current_links(spark, data_dir), crawl)
    out = fresh_dir(spark, "pagerank")
    ranks.write.parquet(out)
    return spark.read.parquet(out)


def web_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    return bow_tie(_edges(spark, data_dir), _crawl(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    current = _current_links(spark, data_dir)
    return failed_targets(link_graph(current), current)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return frontier(_edges(spark, data_dir), _crawl(spark, data_dir))


def host_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_graph(_edges(spark, data_dir))


def host_crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_summary(_current_links(spark, data_dir))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphans(_current_links(spark, data_dir))
