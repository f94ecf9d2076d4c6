"""Quality rules: document statistics, two hard limits, and boosted trees for the rest.

Plain counts describe a document: words, symbols, repeated lines and repeated
passages.  Texts that are too short or mostly repeat themselves fail outright.
Gradient-boosted trees over the same statistics judge the others.  Trees may
only lower a score as symbols, capitals or repetition grow, so a cleaner text
never scores worse than a dirtier one that is equal otherwise.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm import documents

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

TREES = 40
DEPTH = 3
BINS = 32
LEARNING_RATE = 0.2
MIN_LEAF = 5
SAMPLE_PER_CLASS = 2000
# Characters of all training texts of a class together.
SAMPLE_CHARS = 20_000_000
# Documents whose probability of being good lies under this are dropped.
THRESHOLD = 0.3

# Inputs of the trees, each with its direction: -1 where more is never better, 0 where either may be.
FEATURES = {
    "words": 0,
    "mean_word_length": 0,
    "symbols_per_word": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": -1,
}
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of WINDOW words that occurs at least twice, all occurrences included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    order = np.argsort(mixed)
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    paired = np.zeros(n, bool)
    paired[order[1:][same]] = paired[order[:-1][same]] = True
    likely = np.flatnonzero(paired).tolist()  # equal hashes; the words themselves decide
    windows = Counter(tuple(words[i : i + WINDOW]) for i in likely)
    edges = np.zeros(len(words) + 1, np.int64)
    for i in likely:
        if windows[tuple(words[i : i + WINDOW])] > 1:
            edges[i] += 1
            edges[i + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in STATISTICS for one text; null counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = len(raw) - len(raw.translate(None, WHITE_SPACE))
    return (
        len(words),
        len(text or "") - spaces,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, CAPITALS)),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Tree inputs, one row per document, from rows of STATISTICS."""
    words, chars, symbols, dup_lines, repeated, lines, capitals = counts.T.astype(float)
    some_words, some_lines = np.maximum(words, 1), np.maximum(lines, 1)
    return np.column_stack([
        words,
        chars / some_words,
        symbols / some_words,
        dup_lines / some_lines,
        repeated / some_words,
        capitals / np.maximum(chars, 1),
    ])


@dataclass(frozen=True)
class Trees:
    """All trees as node arrays.  A leaf points to itself, so every row takes DEPTH steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        rows, logit = np.arange(len(x)), np.full(len(x), self.base)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(DEPTH):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            logit += self.value[node]
        return 1 / (1 + np.exp(-logit))


def train(x: np.ndarray, y: np.ndarray, good_share: float) -> Trees:
    """Boost regression trees on the logistic loss; `good_share` sets the base rate of the scores."""
    share = float(np.clip(good_share, 1e-3, 1 - 1e-3))
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots: list[int] = []
    if len(set(y.tolist())) < 2:
        return flatten(roots, nodes, float(np.log(share / (1 - share))))
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    directions = list(FEATURES.values())
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)])
    base = float(np.log(share / (1 - share)))
    logit = np.full(len(y), base)

    def grow(rows: np.ndarray, depth: int, low: float, high: float) -> int:
        g, h = slope[rows], curve[rows]
        value = float(np.clip(-g.sum() / (h.sum() + 1), low, high))
        at = len(nodes)
        nodes.append([0, 0.0, at, at, LEARNING_RATE * value])
        best = (1e-6, None)
        for f, direction in enumerate(directions if depth else []):
            b, n = binned[rows, f], len(cuts[f]) + 1
            gl, hl, nl = (np.cumsum(np.bincount(b, w, n))[:-1] for w in (g, h, None))
            gr, hr, nr = g.sum() - gl, h.sum() - hl, len(rows) - nl
            vl, vr = np.clip(-gl / (hl + 1), low, high), np.clip(-gr / (hr + 1), low, high)
            gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - g.sum() ** 2 / (h.sum() + 1)
            gain[(nl < MIN_LEAF) | (nr < MIN_LEAF) | (direction * (vr - vl) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                c = int(gain.argmax())
                best = (gain[c], (f, c, vl[c], vr[c]))
        if best[1]:
            f, c, vl, vr = best[1]
            goes_left, middle = binned[rows, f] <= c, (vl + vr) / 2
            left_bounds, right_bounds = (low, high), (low, high)
            if directions[f] < 0:  # every leaf on the right stays at or under every leaf on the left
                left_bounds, right_bounds = (middle, high), (low, middle)
            left = grow(rows[goes_left], depth - 1, *left_bounds)
            right = grow(rows[~goes_left], depth - 1, *right_bounds)
            nodes[at][:4] = [f, cuts[f][c], left, right]
        return at

    for _ in range(TREES):
        p = 1 / (1 + np.exp(-logit))
        slope, curve = weight * (p - y), weight * p * (1 - p)
        roots.append(grow(np.arange(len(y)), DEPTH, -np.inf, np.inf))
        forest = flatten(roots[-1:], nodes, 0.0)
        p = np.clip(forest.probability(x), 1e-12, 1 - 1e-12)
        logit += np.log(p / (1 - p))
    return flatten(roots, nodes, base)


def flatten(roots: list[int], nodes: list[list[float]], base: float) -> Trees:
    table = np.array(nodes or [[0, 0, 0, 0, 0]], float)
    whole = table[:, [0, 2, 3]].astype(np.int64)
    return Trees(np.array(roots, np.int64), whole[:, 0], table[:, 1], whole[:, 1], whole[:, 2], table[:, 4], base)


def fit(docs: DataFrame, labels: DataFrame) -> Trees:
    """Train on a bounded sample of labelled documents."""
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    sample = documents.labelled_sample(docs, labels, "quality", F.lit(True), SAMPLE_PER_CLASS, SAMPLE_CHARS)
    counts = np.array([statistics(text) for text, _ in sample] or np.zeros((0, len(STATISTICS))), np.int64)
    return train(features(counts), np.array([y for _, y in sample]), 0.5 if share is None else share)


def judge(docs: DataFrame, trees: Trees, keep: list[str]) -> DataFrame:
    """Add the document statistics, `base_failed`, the trees' `probability` and `kept` to every document.

    A null text counts as empty, so it has zero counts and fails.
    """
    schema = ", ".join([*(f"{name} bigint" for name in STATISTICS), "base_failed boolean", "probability double", "kept boolean"])

    def start():
        def columns(texts: list[str | None]) -> dict:
            counts = np.array([statistics(t) for t in texts], np.int64).reshape(-1, len(STATISTICS))
            named = dict(zip(STATISTICS, counts.T, strict=True))
            failed = (named["n_words"] < MIN_WORDS) | (100 * named["n_repeat_words"] > MAX_REPEATED_PERCENT * named["n_words"])
            probability = trees.probability(features(counts))
            return named | {"base_failed": failed, "probability": probability, "kept": ~failed & (probability >= THRESHOLD)}

        return columns

    return documents.map_texts(docs, start, schema, keep)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with trees trained on its quality labels."""
    docs, labels = documents.read(spark, tables_dir, "documents"), documents.read(spark, tables_dir, "labels")
    judged = judge(docs, fit(docs, labels), ["doc_id"])
    return judged.select("doc_id", *STATISTICS[:5], "base_failed", "kept", "probability")
