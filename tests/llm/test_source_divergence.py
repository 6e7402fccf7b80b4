"""Differences between sources against a plain count of all terms. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from millrace.llm.source_divergence import source_divergence, source_divergence_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least, top):
    rows = [tuple(v or "" for v in r) for r in rows]
    terms = {}
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text)]
        terms.setdefault(lang, []).append((source, words))
    found = set()
    for lang, documents in terms.items():
        within = Counter(w for _, words in documents for w in set(words))
        kept = [w for w, n in within.items() if n >= least]

        def shares(chosen):
            count = Counter(w for source, words in documents for w in words if source in chosen)
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 1_000_000_000 * (count[w] + 2) // total for w in kept}, count

        sources = {source for source, _ in documents}
        of_lang = shares(sources)[0]
        for a in sources:
            p, count = shares({a})
            pairs = []
            for b in sources - {a}:
                q = shares({b})[0]
                pairs.append((-sum((p[w] - q[w]) ** 2 // (p[w] + q[w]) for w in kept), b.encode(), b))
            marked = [(-((p[w] - of_lang[w]) ** 2 // (p[w] + of_lang[w])), w.encode(), w) for w in kept if count[w] and p[w] > of_lang[w]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(marked)[:top])):
                found |= {(lang, a, part, item, -value, rank + 1) for rank, (value, _, item) in enumerate(values)}
    return found


def test_values_and_ranks_equal_a_plain_count(spark):
    rng = random.Random(4)
    words = ["The", "été", "don't", "x-ray", "ΣΑΣ", "a1b", *(f"w{chr(97 + i)}" for i in range(26)), "日本"]
    rows = [
        (" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.choice([3, 40, 90]))), rng.choice(["en", "de", None]), f"s{rng.randrange(7)}")
        for _ in range(150)
    ]
    rows += [(None, "en", "silent"), ("", "en", None), ("word", "xx", "a"), ("other", "xx", "b"), rows[0], rows[0], ("deep " * 20_000, "en", "s1")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, number int")
    found = source_divergence(documents, least_documents=10, top=4).collect()
    assert {tuple(r) for r in found} == plain(rows, 10, 4) and len(found) == len(plain(rows, 10, 4))
    assert source_divergence(documents.limit(0)).count() == 0


def test_job_covers_every_pair_of_sources(spark, sf0001):
    found = source_divergence_audit(spark, sf0001)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    pairs = {(r["lang"], r["source"], r["item"]): r["value"] for r in found.where("part = 'pair'").collect()}
    assert pairs and all(pairs[lang, b, a] == value for (lang, a, b), value in pairs.items())
