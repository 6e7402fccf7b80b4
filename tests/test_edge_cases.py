"""Hand-made rows covering cases the generated tables may not hold.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from millrace.plans import baskets, crawl, follows, weather, weblogs

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 0, 0)

GOOD = '10.0.0.1 - - [02/Mar/2026:05:30:00 +0530] "GET /a?x=1 HTTP/1.1" 200 123 "https://Ref.Example:8080/p" "UA x"'
LINES = [
    (1, "s1", T0, GOOD),
    (2, "s1", T0 + dt.timedelta(hours=5), GOOD),  # redelivery
    (3, "s2", T0, GOOD),  # same line, other server: a separate hit
    (4, "s1", T0, '10.0.0.2 - bob [30/Feb/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 - "-" "-"'),  # no such date
    (5, "s1", T0, '10.0.0.2 - - [01/mar/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 - "-" "-"'),  # month case
    (6, "s1", T0, '10.0.0.2 - - [01/Mar/2026:00:00:00 +0000] GET / HTTP/1.1 200 - "-" "-"'),  # quotes missing
    (7, "s1", T0, None),
    (8, "s1", T0, ""),
    (9, "s1", T0, '10.0.0.3 - alice [01/Mar/2026:23:59:59 -0500] "POST /b HTTP/2.0" 503 - "-" "-"'),
    (10, "s1", T0, '10.0.0.3 - - [01/Mar/2026:24:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "-"'),  # hour 24
]


def _log(spark):
    return spark.createDataFrame(LINES, "offset_id long, server string, received_at timestamp, line string")


def test_hits_parse_and_dedup(spark):
    h = {(r.server, r.offset_id): r for r in weblogs.hits(_log(spark)).collect()}
    assert set(h) == {("s1", 1), ("s2", 3), ("s1", 9)}
    a = h[("s1", 1)]
    assert a.event_time == dt.datetime(2026, 3, 2, 0, 0)
    assert (a.method, a.target, a.path, a.protocol, a.status, a.bytes) == ("GET", "/a?x=1", "/a", "HTTP/1.1", 200, 123)
    assert a.user is None and a.referer == "https://Ref.Example:8080/p" and a.agent == "UA x"
    b = h[("s1", 9)]
    assert b.event_time == dt.datetime(2026, 3, 2, 4, 59, 59) and b.user == "alice" and b.bytes is None
    assert b.referer is None and b.agent is None


def test_quarantine_reasons(spark):
    q = {r.offset_id: r.reason for r in weblogs.quarantine(_log(spark)).collect()}
    assert q == {4: "bad_date", 5: "bad_format", 6: "bad_format", 7: "null_line", 8: "bad_format", 10: "bad_format"}


def test_referrer_host_and_rollup_law(spark):
    h = weblogs.hits(_log(spark))
    hosts = {r.referrer_host: r.hits for r in weblogs.referrer_hosts(h).collect()}
    assert hosts == {"ref.example": 2}
    levels = {}
    for r in weblogs.day_status_rollup(h).collect():
        levels[r.level] = levels.get(r.level, 0) + r.hits
    assert levels == {"day_class": 3, "day": 3, "all": 3}


def test_sessions_split_on_gap_across_chunks(spark):
    # One client with hits 00:50, 01:10 (same session across an hour boundary) and 02:00 (new session).
    rows = [("c", T0 + dt.timedelta(minutes=m), 10, "/p") for m in (50, 70, 120)]
    rows += [("d", T0 + dt.timedelta(minutes=m), None, "/q") for m in (0, 31)]
    h = spark.createDataFrame(rows, "client string, event_time timestamp, bytes long, path string")
    got = sorted((r.client, r.session_start, r.hits, r.bytes, r.paths) for r in weblogs.client_sessions(h, 30).collect())
    assert got == [
        ("c", T0 + dt.timedelta(minutes=50), 2, 20, 1),
        ("c", T0 + dt.timedelta(minutes=120), 1, 10, 1),
        ("d", T0, 1, 0, 1),
        ("d", T0 + dt.timedelta(minutes=31), 1, 0, 1),
    ]


def test_weather_validation(spark):
    good = "000001199001011200+57685+136067+3275-0160099999"
    rows = [
        (1, "f", good),
        (2, "f", good),  # repeated record
        (3, "f", good[:-1]),  # truncated
        (4, "f", "000001199002301200+57685+136067+3275-0160099999"),  # 30 February
        (5, "f", "000001199001012400+57685+136067+3275-0160099999"),  # hour 24
        (6, "f", "000001199001011200+57685+136067+3275+9999910123"),  # temperature missing
        (7, "f", "0000X1199001011200+57685+136067+3275-0160099999"),  # letter in a digit field
        (8, "f", "000001199001011200+57685+136067+3275-0160399999"),  # quality 3
    ]
    raw = spark.createDataFrame(rows, "obs_id long, source_file string, line string")
    obs = {r.obs_id: r for r in weather.observations(raw).collect()}
    assert set(obs) == {1, 6}
    assert obs[1].temperature == -16.0 and obs[1].pressure is None and obs[1].latitude == 57.685
    assert obs[6].temperature is None and obs[6].pressure == 1012.3
    bad = {r.obs_id for r in weather.invalid_records(raw).collect()}
    assert bad == {3, 4, 5, 7, 8}


def test_crawl_edges_fragments_self_links_and_refetch(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, "https://a.example/", t, 200, None, None, ["https://b.example/#x", "https://a.example/#top", "#frag", "https://b.example/"]),
        (2, "https://a.example/", t - dt.timedelta(days=1), 404, None, None, None),
        (3, "https://b.example/", t, None, None, None, None),
        (4, "https://c.example/", t, 200, None, None, ["https://a.example/"]),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp, http_status int, content_type string, title string, outlinks array<string>")
    cur = crawl.current_fetches(df)
    assert {(r.url, r.fetch_id, r.fetches) for r in cur.collect()} == {
        ("https://a.example/", 1, 2), ("https://b.example/", 3, 1), ("https://c.example/", 4, 1)
    }
    edges = {(r.src_url, r.dst_url) for r in crawl.link_graph(cur).collect()}
    assert edges == {("https://a.example/", "https://b.example/"), ("https://c.example/", "https://a.example/")}
    broken = {(r.src_url, r.dst_url, r.dst_status) for r in crawl.failed_targets(crawl.link_graph(cur), cur).collect()}
    assert broken == {("https://a.example/", "https://b.example/", None)}
    assert {r.url for r in crawl.orphans(cur).collect()} == {"https://c.example/"}


def test_crawl_upsert_is_idempotent(spark):
    t = dt.datetime(2026, 1, 1)
    schema = "fetch_id long, url string, fetched_at timestamp, http_status int, content_type string, title string, outlinks array<string>"
    b1 = spark.createDataFrame([(1, "u", t, 200, None, None, None)], schema)
    b2 = spark.createDataFrame([(2, "u", t + dt.timedelta(days=1), 500, None, None, None)], schema)
    cur = crawl.current_fetches(b1)
    seen = b1.select("fetch_id")
    cur, seen = crawl.upsert_fetches(cur, seen, b2)
    cur, seen = crawl.upsert_fetches(cur, seen, b2)
    assert [(r.fetch_id, r.fetches) for r in cur.collect()] == [(2, 2)]


def test_follow_edges_self_repeats_and_null_times(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(1, 2, t), (1, 2, None), (2, 1, None), (3, 3, t), (2, 3, t), (3, 2, t + dt.timedelta(days=3)), (1, 3, None)]
    f = spark.createDataFrame(rows, "follower_id long, followee_id long, followed_at timestamp")
    e = follows.distinct_edges(f)
    counts = {r.user_id: (r.followers, r.following) for r in follows.degree_counts(e).collect()}
    assert counts == {1: (1, 2), 2: (2, 2), 3: (2, 1)}
    mutual = {(r.user_a, r.user_b): r.since for r in follows.reciprocal_pairs(e).collect()}
    assert mutual == {(1, 2): None, (2, 3): t + dt.timedelta(days=3)}
    tri = {r.user_id: r.triangles for r in follows.triangles_per_node(e).collect()}
    assert tri == {1: 1, 2: 1, 3: 1}


def test_baskets_null_empty_and_repeats(spark):
    rows = [(1, 1, T0, ["a", "b", "a"]), (2, 1, T0, []), (3, 1, T0, None), (4, 2, T0, ["b", "a", "c"])]
    b = spark.createDataFrame(rows, "basket_id long, store_id int, bought_at timestamp, products array<string>")
    pairs = {(r.product_a, r.product_b): r.baskets for r in baskets.pair_counts(b).collect()}
    assert pairs == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}
    days = {r.store_id: (r.baskets, r.scans, r.products) for r in baskets.store_days(b).collect()}
    assert days == {1: (3, 3, 2), 2: (1, 3, 3)}
    sets = {tuple(r["items"]): r["baskets"] for r in baskets.frequent_sets(b, 0.75).collect()}
    assert sets == {("a",): 2, ("b",): 2, ("a", "b"): 2}


def test_versioned_page_table_ignores_reapplied_batch(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    schema = "fetch_id long, url string, fetched_at timestamp, http_status int, content_type string, title string, outlinks array<string>"
    path = str(tmp_path / "pages")
    b1 = spark.createDataFrame([(1, "u", t, 200, None, None, None), (2, "v", t, 404, None, None, None)], schema)
    b2 = spark.createDataFrame([(3, "u", t + dt.timedelta(hours=1), 500, None, None, None)], schema)
    crawl.upsert_page_table(spark, path, b1)
    crawl.upsert_page_table(spark, path, b2)
    crawl.upsert_page_table(spark, path, b2)
    pages = spark.read.parquet(f"{path}/pages/version=2")
    assert {(r.url, r.fetch_id, r.fetches) for r in pages.collect()} == {("u", 3, 2), ("v", 2, 1)}
