"""Frequent page sequences against a plain search. All visits are made up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

from millrace.plans.visits import frequent_page_sequences, page_sequences


def follows(pages, sequence):
    rest = iter(pages)
    return all(page in rest for page in sequence)


def test_sequences_equal_a_plain_search(spark):
    rng = random.Random(2)
    visits = [rng.choices("abcd", weights=[6, 3, 2, 1], k=rng.choice([1, 2, 4])) for _ in range(50)] + [["rare"], ["a"] * 12]
    start, rows = dt.datetime(2026, 3, 1), []
    for i, pages in enumerate(visits):
        # Two visits a client, an hour apart; hits of one moment are ordered by server, then line.
        begin = start + dt.timedelta(hours=i % 2)
        rows += [(f"c{i // 2}", begin + dt.timedelta(minutes=29 * (k // 2)), f"s{k % 2}", f"line {k}", page) for k, page in enumerate(pages)]
    rng.shuffle(rows)
    hits = spark.createDataFrame(rows, "client string, event_time timestamp, server string, line string, path string")
    least, want = 0.05, {}
    merged = {}
    for client, at, server, line, page in sorted(rows, key=lambda r: r[:4]):
        runs = merged.setdefault(client, [])
        if not runs or at - runs[-1][0] > dt.timedelta(minutes=30):
            runs.append([at, []])
        runs[-1][0] = at
        runs[-1][1].append(page)
    found_visits = [pages for runs in merged.values() for _, pages in runs]
    for n in range(1, 6):
        for sequence in product(["a", "b", "c", "d", "rare"], repeat=n):
            count = sum(follows(pages, sequence) for pages in found_visits)
            if count >= least * len(found_visits):
                want[sequence] = count
    found = page_sequences(hits, least).collect()
    assert {tuple(r["pages"]): r["visits"] for r in found} == want
    assert all(r["length"] == len(r["pages"]) and r["support"] == r["visits"] / len(found_visits) for r in found)
    assert page_sequences(hits.limit(0)).count() == 0


def test_no_page_is_usual(spark):
    rows = [(f"c{i}", dt.datetime(2026, 3, 1), "s", "l", f"/{i}") for i in range(9)]
    assert page_sequences(spark.createDataFrame(rows, "client string, event_time timestamp, server string, line string, path string"), 0.5).count() == 0


def test_parts_of_a_sequence_are_frequent_too(spark, sf0001):
    found = {tuple(r["pages"]) for r in frequent_page_sequences(spark, sf0001).collect()}
    assert found and all(s[:i] + s[i + 1 :] in found for s in found if len(s) > 1 for i in range(len(s)))
