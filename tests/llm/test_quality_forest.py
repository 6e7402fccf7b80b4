"""Quality verdicts learnt from labels, and all rule counts against a plain version. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from millrace.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text: str | None) -> tuple[int, ...]:
    words, lines = re.findall(WORD, text or ""), (text or "").split("\n")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    again = sum(bool(re.search(WORD, line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeated)


def test_all_five_counts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["ab", "é", "#", "$x", " ", " ", "\n", "\t", " "], k=rng.choice([3, 40, 200]))) for _ in range(80)]
    texts += ["a b\na b\n\na b\n", "\n\n \n", "x\nx", "line\r\nline\r\n", "", None, "same same same same", "x y z " * 30]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["_id"]: tuple(r[f"_{c}"] for c in quality.COUNTS) for r in quality.rule_counts(table, "doc_id", "text").collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_forest_tells_unseen_documents_apart(spark):
    rng = random.Random(6)
    usual = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]

    def good():
        words = rng.choices(usual, k=rng.randint(80, 200))
        return " ".join(w.capitalize() + "." if i % 12 == 0 else w for i, w in enumerate(words))

    def bad():
        return " ".join(w.upper() + rng.choice(["!!", "$$", "#", "|>"]) for w in rng.choices(usual, k=rng.randint(80, 200)))

    rows = [(i, good() if i % 4 else bad()) for i in range(800)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    # Only the first half is labelled.
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.good_documents(documents, labels).collect()}
    unseen = range(400, 800)
    assert sum(i in kept for i in unseen if i % 4) >= 0.95 * 300
    assert sum(i in kept for i in unseen if i % 4 == 0) <= 0.05 * 100
