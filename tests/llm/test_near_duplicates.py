"""Candidates of the near-duplicate search. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from millrace.llm.near_duplicates import candidate_edges, linked_documents, near_duplicates, sketches
from millrace.operators.graph import connected_components


def test_texts_that_share_a_template_are_not_compared_all_against_all(spark):
    rng = random.Random(3)
    template = " ".join(f"t{i}" for i in range(42))
    # A third of each text is the same, so two of them have a similarity of 0.2.
    rows = [(i, template + " " + " ".join(f"w{rng.randrange(10**9)}" for _ in range(80))) for i in range(2_000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    edges = candidate_edges(sketches(texts, "doc_id", "text", 3).select("id", "bands"))
    families = connected_components(edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct(), edges)
    assert max((r["count"] for r in families.groupBy("component").count().collect()), default=0) < 20


def test_near_copies_under_one_key_are_found(spark):
    rng = random.Random(5)
    rows = []
    for group in range(150):
        words = [f"g{group}x{i}" for i in range(100)]
        for copy in range(3):
            changed = list(words)
            changed[rng.randrange(100)] = f"new{group}-{copy}"
            rows.append((3 * group + copy, " ".join(changed)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85)
    whole = found.groupBy("component_id").count().where("count = 3").count()
    assert whole >= 0.99 * 150


def test_job_names_one_of_each_group(spark, sf0001):
    found = linked_documents(spark, sf0001)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert found.where("kept").count() == found.select("component_id").distinct().count()
