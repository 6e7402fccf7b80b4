"""The prefix trie against one built from a dictionary. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from millrace.llm.conversation_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(talks):
    members = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    found = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(path))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        found.add((
            convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(p not in inner for p in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("shard_turns", [15, 100, 250_000])
def test_nodes_equal_a_plain_trie(spark, shard_turns):
    rng = random.Random(7)
    said = [("user", "hi"), ("assistant", "hé"), ("user", ""), ("", "what?")]
    talks = {c: [rng.choice(said) for _ in range(rng.choice([1, 2, 3, 6]))] for c in range(-3, 90)}
    talks |= {c: talks[0] for c in range(200, 290)} | {500: [said[0]] * 120, 501: [said[0]] * 119 + [said[1]]}
    rows = [(c, None if i == 0 else i, role or None, text or None, "clash") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "")], "conv_id long, turn long, role string, text string, key string")
    turnless = spark.createDataFrame([(7,), (300,), (300,), (None,)], "conv_id long")
    found = prefix_trie(table, turnless, shard_turns=shard_turns)
    assert found.columns == COLUMNS
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain(talks | {300: []})


def test_turnless_and_no_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(nothing).count() == 0
    only = prefix_trie(nothing, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]


def test_repeated_rows_and_numbers_have_a_fixed_order(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["depth"], r["n_convs"]) for r in found} == {(0, 2), (1, 2), (2, 2), (3, 2)}
