"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

import numpy as np

from corpus_pipeline import keep_one_of_each, run
from millrace.llm.byte_pairs import MULTILINGUAL_RANKS, read_ranks


def test_texts_that_share_an_id_are_kept(spark):
    rows = [(1, "the first of two texts under one id"), (1, "quite another text that has the same number"), (2, "a text of its own that stands alone")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    assert sorted(tuple(r) for r in keep_one_of_each(spark, docs, "").collect()) == sorted(rows)


def test_all_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(3, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.randint(90, 150))) for _ in range(30)]
    # Made-up address. Of the others, one repeats another text, one nearly does, and three are rejected.
    texts[4] += " write to someone@mail.example today"
    rows = list(enumerate([*texts, texts[0], texts[1] + " end", "too short", "", None]))
    documents = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    names = {rank: piece for piece, rank in read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)).items()}
    found = [(r["doc_id"], b"".join(names[i] for i in np.frombuffer(r["ids"], dtype="<u4")).decode()) for r in run(spark, str(tmp_path)).collect()]
    # A single source is taken whole, once.
    assert sorted(found) == [(i, t.replace("someone@mail.example", "<EMAIL>")) for i, t in enumerate(texts)]
