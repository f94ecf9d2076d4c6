"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams, a passage of a few
words is the mean of its words, and a linear softmax turns it into a toxicity
probability.  Embeddings and softmax are trained jointly.  A misspelt or
inflected insult shares most n-grams with the known form, and so its vector.

A document is as toxic as its most toxic passage: one insult in a long text is
not averaged away.  Because everything up to the softmax is linear, a trained
model boils down to one number per n-gram bucket, which is all that tasks need.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm import documents

BUCKETS = 1 << 16
DIMENSIONS = 8
PASSAGE_WORDS = 2
MIN_TEXTS = 5
SAMPLE_PER_CLASS = 1500
# Characters of all training texts of a class together.
SAMPLE_CHARS = 10_000_000
THRESHOLD = 0.3
CACHED_WORDS = 200_000
# Punctuation around a word is ignored.
EDGES = re.compile(r"^\W+|\W+$")


def subwords(word: str) -> list[int]:
    """Buckets of a word's character 3- to 5-grams, marked at both ends."""
    w = f"<{word}>"
    grams = [w[i : i + n] for n in (3, 4, 5) for i in range(len(w) - n + 1)] or [w]
    return [zlib.crc32(g.encode()) & (BUCKETS - 1) for g in grams]


@dataclass(frozen=True)
class ToxicityModel:
    """`weights[b]` is the logit that n-gram bucket b adds to its word."""

    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from a list of texts to scores between 0 and 1."""
        words = WordLogits(self.weights)

        def score(texts: list[str | None]) -> np.ndarray:
            logits = np.zeros(len(texts))
            for i, text in enumerate(texts):
                found = documents.words((text or "").lower())
                if len(words) > CACHED_WORDS:
                    words.clear()
                logits[i] = best_passage(np.fromiter(map(words.__getitem__, found), np.float64, len(found)))[0]
            return 1 / (1 + np.exp(-np.clip(logits + self.bias, -30, 30)))

        return score


class WordLogits(dict):
    """Logit of each word, worked out when first asked for."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        core = EDGES.sub("", word)
        value = self[word] = self[core] if core != word else float(self.weights[subwords(word)].mean())
        return value


def best_passage(logits: np.ndarray) -> tuple[float, int]:
    """Highest mean over any PASSAGE_WORDS words in a row, and where it starts."""
    if len(logits) == 0:
        return 0.0, 0
    total = np.concatenate([[0.0], np.cumsum(logits)])
    n = min(PASSAGE_WORDS, len(logits))
    sums = total[n:] - total[:-n]
    at = int(sums.argmax())
    return float(sums[at]) / PASSAGE_WORDS, at


def train(sample: list[tuple[str, int]], toxic_share: float, epochs: int = 8, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together on (text, 0 or 1) rows by stochastic gradient steps.

    The sample may hold more toxic rows than the corpus; `toxic_share` is the
    share among all labels, and the bias is moved to match it.  With only one
    label present there is nothing to learn and every score is that share.
    """
    share = min(max(toxic_share, 1e-3), 1 - 1e-3)
    labels = np.array([y for _, y in sample], np.float64)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    index: dict[str, int] = {}
    texts = [np.array([index.setdefault(EDGES.sub("", w), len(index)) for w in documents.words(text.lower())], np.int64) for text, _ in sample]
    grams = [np.array(subwords(w)) for w in index]
    sizes = np.array([len(g) for g in grams] or [1])
    flat, starts = np.concatenate(grams), np.concatenate([[0], np.cumsum(sizes)[:-1]])

    rng = np.random.default_rng(seed)
    known = common_grams(texts, grams, BUCKETS)
    vectors = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS)) * known[:, None]
    softmax = rng.normal(0, 1.0, DIMENSIONS)
    seen, seen_softmax, bias = np.full(BUCKETS, 1e-6), np.full(DIMENSIONS, 1e-6), 0.0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 100)):
            word_logits = np.add.reduceat((vectors @ softmax)[flat], starts) / sizes
            slope = np.zeros(len(sizes))
            bias_slope = 0.0
            for r in rows:
                own = texts[r]
                logit, at = best_passage(word_logits[own])
                used = own[at : at + PASSAGE_WORDS]
                if epoch == 0 and len(own):  # start from whole texts, before any passage stands out
                    logit, used = float(word_logits[own].mean()), own
                error = 1 / (1 + np.exp(-np.clip(logit + bias, -30, 30))) - labels[r]
                np.add.at(slope, used, error / max(len(used), 1))
                bias_slope += error / len(rows)
            active = np.flatnonzero(slope)
            where = np.concatenate([grams[w] for w in active]) if len(active) else np.zeros(0, int)
            by_gram = np.bincount(where, np.repeat(slope[active] / sizes[active], sizes[active]), BUCKETS)
            touched = np.flatnonzero(by_gram * known)
            softmax_slope = by_gram[touched] @ vectors[touched]
            seen[touched] += by_gram[touched] ** 2
            seen_softmax += softmax_slope**2
            vectors[touched] -= (0.3 * by_gram[touched] / np.sqrt(seen[touched]))[:, None] * softmax
            softmax -= 0.1 * softmax_slope / np.sqrt(seen_softmax)
            bias -= 0.3 * bias_slope
    drawn = labels.mean()
    return ToxicityModel(vectors @ softmax, bias + float(np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))))


def common_grams(texts: list[np.ndarray], grams: list[np.ndarray], buckets: int) -> np.ndarray:
    """Which buckets occur in MIN_TEXTS texts or more; rarer n-grams would only be learned by heart."""
    counts = np.zeros(buckets, np.int64)
    for own in texts:
        if len(own):
            counts[np.unique(np.concatenate([grams[w] for w in np.unique(own)]))] += 1
    return counts >= MIN_TEXTS


def fit(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out_fold: int = 2, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents outside the held-out fold."""
    allowed = documents.fold_of(F.col("doc_id"), folds) != held_out_fold
    share = labels.where(allowed).agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    sample = documents.labelled_sample(docs, labels, "toxic", allowed, per_class, SAMPLE_CHARS)
    return train(sample, 0.1 if share is None else share)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], name: str = "score") -> DataFrame:
    """Add a toxicity score between 0 and 1 to every document; an empty or null text gets the base rate."""

    def start():
        scorer = model.scorer()
        return lambda texts: {name: scorer(texts)}

    return documents.map_texts(docs, start, f"{name} double", keep)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with a model trained outside the held-out fold."""
    docs, labels = documents.read(spark, tables_dir, "documents"), documents.read(spark, tables_dir, "labels")
    scored = score(docs, fit(docs, labels), ["doc_id"])
    return scored.select(
        "doc_id",
        documents.in_fold(F.col("doc_id"), 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays under the threshold, with their columns unchanged.

    A text without words is never toxic, whatever share of the labels is.
    """
    name = documents.free_name("toxicity", docs.columns)
    scored = score(docs, fit(docs, labels), docs.columns, name)
    wordless = ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return scored.where((F.col(name) < THRESHOLD) | wordless).select(*docs.columns)
