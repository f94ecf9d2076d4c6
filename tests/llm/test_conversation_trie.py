"""The conversation trie against one built in plain Python from invented chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from accesslens.llm import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    result = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * (len(n[-1][1].split()) if n else 0) for n in below)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        result.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved, digest))
    return sorted(result, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_plain_trie(spark, monkeypatch, seed):
    """Small limits make every node and tour span several slices."""
    monkeypatch.setattr(conversation_trie, "SLICE_PLACES", 7)
    monkeypatch.setattr(conversation_trie, "MANY_CHILDREN", 3)
    draw = random.Random(seed)
    texts = ["", "hello there", "what now ?", "a b c", "ß \x00"]
    made = {c: [(draw.choice(["user", "assistant", ""]), draw.choice(texts)) for _ in range(draw.randrange(5))] for c in range(-3, 60)}
    made[100], made[101] = made[5], [("user", "x")] * 30
    rows = [(c, None if i == 0 else i * 2, role or None, text or None, "x") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x")], SCHEMA).repartition(3)
    everyone = spark.createDataFrame([(c,) for c in made], "conv_id bigint")
    found = conversation_trie.prefix_trie(turns, everyone).collect()
    assert sorted(map(tuple, found), key=str) == expected(made)


def test_no_rows(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
