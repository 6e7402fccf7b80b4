"""Texts with very many identifiers, and tables with very many empty texts. All addresses and numbers are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from millrace.llm.personal_data import KINDS, masked, personal_data, with_kinds, without_personal_data
from millrace.llm.sharding import deal, sharded


def test_every_identifier_of_a_crowded_text(spark):
    text = " ".join(f"é{i} user{i}@mail.example, +1 (200) 555-{1000 + i}" for i in range(3000))
    rows = [(1, text), (2, "a@b.example"), (3, None), (4, "nothing here")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["c0"]: [(s["start"], s["end"], KINDS[s["kind"]]) for s in r["base"]] for r in personal_data(table, keep=["doc_id"]).collect()}
    forms = {"email": r"user\d+@mail\.example", "phone": r"\+1 \(200\) 555-\d{4}"}
    want = sorted((m.start(), m.end(), kind) for kind, form in forms.items() for m in re.finditer(form, text))
    assert found == {1: want, 2: [(0, 11, "email")], 3: [], 4: []}
    hidden = {r["doc_id"]: r["text"] for r in without_personal_data(table).collect()}
    assert hidden == {1: " ".join(f"é{i} <EMAIL>, <PHONE>" for i in range(3000)), 2: "<EMAIL>", 3: None, 4: "nothing here"}


def test_overlapping_spans_are_masked_once(spark):
    spans = "array(struct(1 AS start, 0 AS kind, 4 AS end), struct(2 AS start, 1 AS kind, 6 AS end), struct(6 AS start, 3 AS kind, 7 AS end))"
    table = spark.range(1).select(F.lit("0123456789").alias("text"), F.expr(spans).alias("spans"))
    assert table.select(masked(F.col("text"), F.col("spans"))).first()[0] == "0<EMAIL><PHONE>789"


def test_identifiers_take_the_kind_of_the_first_span_they_overlap(spark):
    spans = [(10 * i, i % 4, 10 * i + 3) for i in range(50)]
    items = [(5 * i, 5 * i + 2) for i in range(100)]
    table = spark.createDataFrame([(spans, items)], "spans array<struct<start:int,kind:int,end:int>>, items array<struct<start:int,end:int>>")
    found = table.select(with_kinds(F.col("items"), F.col("spans")).alias("found")).first()["found"]
    want = [next((k for start, k, end in spans if start < e and end > s), None) for s, e in items]
    assert [r["kind"] for r in found] == want


def test_empty_texts_share_a_shard_without_filling_one_lane(spark):
    rows = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.col("id").cast("string"), 60)).alias("text"))
    found = sharded(rows, 4).toPandas()
    assert len(found) == 8000 and found[found["size"] == 8].shard.nunique() == 1
    for _, part in found.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.05 * sizes.min()


def test_lanes_of_a_part_follow_one_another():
    dealt = deal([(0, 0, 0, 5, 2), (0, 0, 1, 5, 3), (1, 0, 0, 8, 1), (2, 0, 0, 1, 4)], 2)
    assert dealt == [(0, 0, 0, 0, 0), (0, 0, 1, 0, 2), (1, 0, 0, 1, 0), (2, 0, 0, 1, 1)]
