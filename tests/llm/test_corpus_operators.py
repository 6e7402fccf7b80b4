"""The corpus operators against plain versions of what they compute, on small rows that include odd ones.

All texts, identifiers and urls are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from millrace.llm import byte_pairs, main_text, quality
from millrace.llm.inner_product_search import top_products
from millrace.llm.mixing import mixed_documents, mixed_sources
from millrace.llm.near_duplicates import near_duplicates
from millrace.llm.personal_data import KINDS, personal_data, without_personal_data
from millrace.llm.repeated_passages import without_repeats
from millrace.llm.sharding import sharded
from millrace.llm.url_filter import filtered_urls

SCHEMA = "doc_id long, text string, source string, id string, _copies int"


def texts(seed: int = 3, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "pa lo mi ré zu ta".split() for b in "n st r k ß".split()]
    out: list[str | None] = [" ".join(rng.choices(words, k=rng.choice([2, 30, 80, 200]))) for _ in range(n)]
    out += [out[3], out[3], out[5] + " end", "start " + out[7][:150] + " " + out[9], "x" * 3000, "", None, " \n\t", "one"]
    return out


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "clash", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + [rows[3], (None, "no id here", "s1", None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_similar_documents_are_linked(documents, nothing):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = [shingles(t) for t in texts()]
    want = list(range(len(sets)))
    for a, s in enumerate(sets):
        for b in range(a):
            if s and 100 * len(s & sets[b]) >= 85 * len(s | sets[b]):
                want = [want[b] if w == want[a] else w for w in want]
    got = {r["id"]: r["component_id"] for r in near_duplicates(documents, width=3, percent=85).collect()}
    assert got == dict(enumerate(want))
    assert near_duplicates(nothing).count() == 0


def test_repeated_passages_go(documents, nothing):
    seen, want = set(), {}
    for i, t in enumerate(texts()):
        data = (t or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        want[i] = bytes(np.frombuffer(data, dtype=np.uint8)[~gone])
    got = {r["id"]: bytes(r["kept"]) for r in without_repeats(documents).collect()}
    assert got == want | {None: b"no id here"}
    assert without_repeats(nothing).count() == 0


def test_token_ids_equal_the_merge_procedure(documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.MULTILINGUAL_RANKS)
    ranks = byte_pairs.read_ranks(path)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "README.md")) as readme:
        pattern = re.search(r'PATTERN = r"""(.*?)"""', readme.read())[1]
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = {r["id"]: r for r in byte_pairs.encoded(documents, path, decode=True).collect()}
    for i, t in enumerate(texts()):
        assert np.frombuffer(found[i]["ids"], dtype="<u4").tolist() == plain.encode_ordinary(t or "")
        assert bytes(found[i]["decoded"]) == (t or "").encode()
    assert byte_pairs.encoded(nothing, path).count() == 0
    prefixes = byte_pairs.Prefixes(byte_pairs.Vocabulary(ranks), b"international")
    prefixes.append(b"isation")
    prefixes.replace(5, 8, b"nat")
    assert prefixes.tokens() == byte_pairs.Prefixes(prefixes.vocabulary, prefixes.data).tokens()


def test_rule_counts_and_verdicts(spark, documents, nothing):
    def count(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        c = Counter(zip(w, w[1:], w[2:]))
        return len(w), sum(map(len, w)), len({i + k for i in range(len(w) - 2) if c[tuple(w[i : i + 3])] > 1 for k in range(3)})

    found = quality.rule_counts(documents, "doc_id", "text").where("_id IS NOT NULL").collect()
    assert {r["_id"]: (r["_n_words"], r["_word_chars"], r["_n_repeat_words"]) for r in found} == {i: count(t) for i, t in enumerate(texts())}
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    kept = quality.good_documents(documents, labels)
    assert kept.columns == documents.columns and kept.count() == sum(count(t)[0] >= 50 for t in [*texts(), texts()[3]])
    assert quality.good_documents(nothing, labels).count() == 0


def test_sources_meet_their_targets(documents, nothing):
    found = mixed_sources(documents).toPandas()
    for _, rows in found.groupby("source", dropna=False):
        assert abs((rows["size"] * rows["copies"]).sum() - rows["target"].max()) <= rows["size"].max()
    assert found.copies.max() <= 3 and abs(found.drop_duplicates("source").target.sum() - found["size"].sum()) < 1e-6
    assert mixed_documents(documents).columns == documents.columns
    assert mixed_sources(nothing).count() == 0


def test_shards_are_even_and_gapless(documents, nothing):
    found = sharded(documents, 3).toPandas()
    assert len(found) == documents.count()
    for _, rows in found.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() < 1.3 * sizes.min()
    assert sharded(nothing, 3).count() == 0


def test_equal_texts_share_a_shard(spark):
    # Of 4 shards the first text fills 1.2 and the second 0.95.
    copies = {"a" * 992: 1200, "b" * 992: 950} | {f"{i:03}" * 164: 6 for i in range(617)}
    rows = [(t,) for t, n in copies.items() for _ in range(n)]
    table = spark.createDataFrame(rows, "text string").withColumn("doc_id", F.monotonically_increasing_id())
    found = sharded(table, 4).toPandas()
    assert len(found) == len(rows)
    used = found.groupby("text_crc32")["shard"].nunique()
    assert sorted(used)[-2:] == [1, used[zlib.crc32(b"a" * 992)]] and used.max() > 1
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.05 * sizes.min()


def test_personal_data_by_form_and_context(spark, nothing):
    rows = [(i, f"No {i}: please call me on +1 ({100 + i}) 555-{1000 + i} soon") for i in range(20)]
    rows += [(50, "é call me on 555 0199 22 today"), (51, "a@b.com_x@y.z 1.2.3.256 0.0.0.255, 4111 1111 1111 1111"), (52, None), (53, "1" * 5000)]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string"), keep=["doc_id"]).collect()
    spans = {r["c0"]: [(KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for r in found}
    assert spans[50] == [("phone", 13, 24)]
    assert spans[51] == [("email", 0, 7), ("email", 7, 13), ("ip", 24, 33), ("card", 35, 54)]
    assert spans[52] == spans[53] == []
    masked = without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 50").first()
    assert masked["text"] == "é call me on <PHONE> today"
    assert without_personal_data(nothing).count() == 0


def test_contexts_are_learnt_to_the_end(spark):
    # Made-up numbers. Each context is trusted only once the one ahead has revealed a number that both have.
    rows = []
    for k, name in enumerate("abcdefghi"):
        seeds = [f"+1 ({100 + k}) 555-{1000 + i}" for i in range(7 if k else 8)]
        rows += [f"{name * 3} at {n}" for n in [*seeds, *([f"555 0199 {9 + k}"] if k else []), f"555 0199 {10 + k}"]]
        rows += [f"{name * 3} at 777 0199 {10 + k}"] if k else []
    rows += [f"call {'w' * 70} +1 (300) 555-{1000 + i}" for i in range(9)] + [f"call {'w' * 70} 555 0100 22"]
    found = without_personal_data(spark.createDataFrame([(t,) for t in rows], "text string")).collect()
    assert [r["text"] for r in found if "<PHONE>" not in r["text"]] == []


def test_urls_follow_listed_and_mined_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = ["http://A.example.NET/en/1?x", "https://b.net/es/2", "http://c.org/fr/#y", "http://d.com/es/3", None, "no scheme/en/", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls * 3)), "page_id long, url string")
    found = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filtered_urls(pages, rules).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1][2:] == ("net/", "block") and found[2][2:] == ("org/fr/", "allow")
    assert found[3] == ("d.com", "/es/3", None, "block")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert filtered_urls(pages.limit(0), rules).count() == 0


def test_all_tokens_of_a_url_count(spark):
    deep = "/news/world/europe/berlin/city/centre/a/b/c/d/e/f/g/h/i/j/k/l/m/n/o/p/q/r/s/t/u/v/w/x/y/z/"
    urls = [f"http://{host}{deep}{word}" for host, word in [("a.net", "cheap-pills"), ("b.org", "concert")] * 20]
    urls += [f"http://c.com{deep}cheap-pills", f"http://c.com{deep}concert", "http://c.com/pills", "http://net.1.2.3.4.5.6.c.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["id"]: r["verdict"] for r in filtered_urls(pages, {"net/": "block", "org/": "allow"}, default="none").collect()}
    assert [found[i] for i in range(40, 44)] == ["block", "allow", "block", "block"]


def test_largest_inner_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 8)).round(2)
    vectors[10] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1100, [1.0, None]), (1200, [float("nan")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    want = {(q, n + 1, i, int(s)) for q in range(0, 900, 100)
            for n, (s, i) in enumerate(sorted(((whole[q] @ whole[i], i) for i in range(900) if i != q), key=lambda p: (-p[0], p[1]))[:10])}
    assert {tuple(r) for r in top_products(table, "id % 100 = 0").collect()} == want
    assert top_products(table.limit(0), "id % 100 = 0").count() == 0


def test_main_text_follows_the_host(spark):
    body = "<p>Some words of the article &amp; more of them, enough to win.</p>"
    page = f'<nav><a href=x>Menu</a></nav><div class="story-7">{body}<form>Mail</form><p>End</p></div><div class=comments>{body * 3}</div><footer>c</footer>'
    short = '<div class="story-8"><p>Hi</p></div><div class="box"><p>Longer words that are no article at all</p></div>'
    pages = spark.createDataFrame([(1, "http://h/1", page), (2, "http://h/2", page), (3, "http://h/3", short), (4, None, None)], "page_id long, url string, html string")
    found = {r["id"]: r["text"] for r in main_text.main_texts(pages).collect()}
    assert found == {1: "Some words of the article & more of them, enough to win. End", 2: found[1], 3: "Hi", 4: ""}
    assert main_text.main_texts(pages.limit(0)).count() == 0


def test_main_text_has_title_and_lead(spark):
    lead, body = "lead " * 60, "body " * 400
    inner = f'<h1>Title</h1><div class="intro">{lead}</div><div class="wrap"><div class="text"><p>{body}</p></div></div>'
    menu = '<div class="topnav"><ul><li><a href="/">Home</a></li></ul></div>'
    pages = [
        ("http://a/", f'<html><body>{menu}<div class="page">{inner}</div><footer>End</footer></body></html>'),
        ("http://b/", f"<html><body>{menu}{inner}</body></html>"),
        ("http://c/", f"{menu}{inner}"),
        ("http://d/", f"<body>{menu}{inner}<article>{body * 2}</article></body>"),
    ]
    rows = [(i, url, page) for i, (url, page) in enumerate(pages)]
    found = {r["id"]: r["text"] for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = f"Title {lead}{body}".strip()
    assert found == {0: whole, 1: whole, 2: whole, 3: (body * 2).strip()}
