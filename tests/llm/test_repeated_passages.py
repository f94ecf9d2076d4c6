"""Passages that documents repeat, against a plain search over all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from accesslens.llm import repeated_passages

SCHEMA = "doc_id bigint, text string, places string, version string"


def expected(rows: list[tuple[int | None, str | None]], window: int) -> list[tuple]:
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, w in words:
        for at in range(len(w) - window + 1) if i is not None else ():
            key = tuple(w[at : at + window])
            first[key] = min(first.get(key, i), i)
    result = []
    for i, w in words:
        gone = set()
        for at in range(len(w) - window + 1) if i is not None else ():
            if first[tuple(w[at : at + window])] < i:
                gone.update(range(at, at + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        result.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(result, key=str)


def made_up(seed: int, count: int) -> list[tuple[int | None, str | None]]:
    """Invented documents that share passages of all lengths, with few distinct words and odd rows."""
    draw = random.Random(seed)
    vocabulary = ["a", "b", "ß", "漢字", " ", "ab", "a\x00", "long" * 50]
    passages = [[draw.choice(vocabulary) for _ in range(draw.randrange(5, 60))] for _ in range(12)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(count):
        words: list[str] = []
        for _ in range(draw.randrange(5)):
            cut = draw.choice(passages)
            words += cut[draw.randrange(3) : len(cut) - draw.randrange(3)] + [str(draw.random())] * draw.randrange(3)
        rows.append((draw.randrange(-5, count), draw.choice([" ", "\n", "\t "]).join(words)))
    tail = " ".join(map(str, range(40)))
    return [*rows, (None, tail), (1, tail), (1, tail), (2, "x " + tail), (3, None), (4, ""), (5, " \n"), (6, "w" * 9000), (7, "a " * 3000), (8, "a " * 2000)]


@pytest.mark.parametrize(("seed", "window"), [(1, 13), (2, 13), (3, 9), (4, 20)])
def test_matches_search_over_all_windows(spark, monkeypatch, seed, window):
    monkeypatch.setattr(repeated_passages, "GROUP_CHARS", 2000)
    rows = made_up(seed, 150)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    found = repeated_passages.without_repeats(docs, window).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in found], key=str) == expected(rows, window)


def test_no_rows(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
