"""Quality scores learned from trusted good documents and unlabelled text.

No document has to be marked as bad.  The classifier sees trusted positives and
a sample of the corpus as it comes, estimates which share of the corpus is
good, and minimises the non-negative unbiased risk of positive-unlabelled
learning (Kiryo et al., 2017): the risk on negatives is what remains of the
unlabelled risk once the positives' share is taken out, held at zero or above.

A text is described by how often its words use each character n-gram and by
how often a word follows itself.  The first part of the linear model boils down
to one number per word, which tasks cache.
"""

from __future__ import annotations

import operator
import zlib
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm import documents

BUCKETS = 1 << 11
# N-gram features are shrunk by this against the repeated-word share, as there are many of them.
N_GRAM_SCALE = 12.0
POSITIVES = 1500
UNLABELLED = 3000
# Characters of all trusted texts together, and of all unlabelled ones.
SAMPLE_CHARS = 20_000_000
THRESHOLD = 0.3
CACHED_WORDS = 200_000


def grams(word: str) -> list[int]:
    """Buckets of a word's characters and character pairs, with its ends marked."""
    w = f"\x02{word}\x03"
    return [zlib.crc32(g.encode()) & (BUCKETS - 1) for g in [*w[1:-1], *(w[i : i + 2] for i in range(len(w) - 1))]]


def stutter(words: list[str]) -> float:
    """Share of a text's words that equal the word before."""
    return sum(map(operator.eq, words, islice(words, 1, None))) / len(words)


class WordScores(dict):
    """The model's contribution of each word, worked out when first asked for."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        value = self[word] = float(self.weights[grams(word)].mean())
        return value


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    stutter_weight: float
    bias: float
    good_share: float

    def scorer(self):
        """A function from a list of texts to scores between 0 and 1; a text without words scores 0."""
        words = WordScores(self.weights)

        def score(texts: list[str | None]) -> np.ndarray:
            logits = np.full(len(texts), -30.0)
            for i, text in enumerate(texts):
                if found := documents.words(text or ""):
                    if len(words) > CACHED_WORDS:
                        words.clear()
                    logits[i] = sum(map(words.__getitem__, found)) / len(found) + self.stutter_weight * stutter(found) + self.bias
            return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

        return score


def features(texts: list[str]) -> np.ndarray:
    """Mean over a text's words of their n-gram frequencies, then the share of repeated words; one row per text."""
    known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    rows = np.zeros((len(texts), BUCKETS + 1), np.float32)
    for row, text in zip(rows, texts, strict=True):
        found = documents.words(text)
        used, weights = [], []
        for w in found:
            if w not in known:
                g = grams(w)
                known[w] = np.array(g), np.full(len(g), 1 / len(g))
            used.append(known[w][0])
            weights.append(known[w][1])
        if found:
            row[:-1] = np.bincount(np.concatenate(used), np.concatenate(weights), BUCKETS) / len(found)
            row[-1] = stutter(found)
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def descend(x: np.ndarray, slope, steps: int) -> np.ndarray:
    """Adam on a linear model; `slope` maps the scores of all rows to their gradient."""
    w, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    for t in range(1, steps + 1):
        g = x.T @ slope(x @ w).astype(np.float32) + 1e-6 * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_good_share(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives in unlabelled data, from scores that tell the two apart.

    Above any score lie at least `share` times as many unlabelled as positive
    rows, by proportion, and the ratio comes down to the share where no
    negatives are left.  The smallest ratio over scores that keep half of the
    positives is the estimate.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.5, 26))
    ratios = [(unlabelled >= c).mean() / max((positive >= c).mean(), 1e-9) for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.99))


def train(positives: list[str], unlabelled: list[str], steps: int = 300) -> QualityModel:
    """Fit the linear model; without positives or unlabelled texts every text with words counts as good."""
    if not positives or not unlabelled:
        return QualityModel(np.zeros(BUCKETS), 0.0, 1.0, 1.0)
    x = features([*positives, *unlabelled])
    mean, scale = x.mean(0), (x.std(0) + 1e-4) * np.append(np.full(BUCKETS, N_GRAM_SCALE), 1)
    x = np.hstack([(x - mean) / scale, np.ones((len(x), 1))]).astype(np.float32)
    n, m = len(positives), len(unlabelled)

    def tell_apart(z: np.ndarray) -> np.ndarray:
        return np.concatenate([(sigmoid(z[:n]) - 1) / n, sigmoid(z[n:]) / m])

    held = np.arange(len(x)) % 2 == 0  # the share is read off rows that the separating model has not seen
    half_n, half_m = (~held[:n]).sum(), (~held[n:]).sum()
    if half_n and half_m:
        w = descend(x[~held], lambda z: np.concatenate([(sigmoid(z[:half_n]) - 1) / half_n, sigmoid(z[half_n:]) / half_m]), 100)
    else:
        w = descend(x, tell_apart, 100)
        held[:] = True
    z = x @ w
    share = estimate_good_share(z[:n][held[:n]], z[n:][held[n:]])

    def risk_slope(z: np.ndarray) -> np.ndarray:
        """Gradient of share * R(positive as good) + max(0, R(unlabelled as bad) - share * R(positive as bad))."""
        p, u = sigmoid(z[:n]), sigmoid(z[n:])
        as_bad = np.logaddexp(0, z)
        left = as_bad[n:].mean() - share * as_bad[:n].mean()
        negatives = np.concatenate([-share * p / n, u / m])
        if left < 0:  # over-fitted: step back up until the risk is possible again
            return -negatives
        return np.concatenate([share * (p - 1) / n, np.zeros(m)]) + negatives

    w = descend(x, risk_slope, steps)
    weights = w[:-1] / scale
    return QualityModel(weights[:-1], float(weights[-1]), float(w[-1] - mean @ weights), share)


def fit(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> QualityModel:
    """Train on a bounded sample: trusted positives outside the held-out fold, and documents as they come."""
    trusted = labels.where((F.col("quality") == 1) & (documents.fold_of(F.col("doc_id"), folds) != held_out_fold))
    order = F.xxhash64("doc_id")
    chosen = trusted.select("doc_id", F.lit(1).alias("trusted")).orderBy(order, "doc_id").limit(POSITIVES)
    as_they_come = docs.where("doc_id IS NOT NULL").select("doc_id", F.lit(0).alias("trusted")).orderBy(order, "doc_id").limit(UNLABELLED)
    rows = documents.sample_texts(docs, chosen.unionAll(as_they_come).distinct(), "trusted", SAMPLE_CHARS)
    return train([r.text for r in rows if r.trusted], [r.text for r in rows if not r.trusted])


def score(docs: DataFrame, model: QualityModel, keep: list[str], name: str = "score") -> DataFrame:
    """Add a quality score between 0 and 1 to every document; null and wordless texts score 0."""

    def start():
        scorer = model.scorer()
        return lambda texts: {name: scorer(texts)}

    return documents.map_texts(docs, start, f"{name} double", keep)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, with a model trained outside the held-out fold."""
    docs, labels = documents.read(spark, tables_dir, "documents"), documents.read(spark, tables_dir, "labels")
    scored = score(docs, fit(docs, labels), ["doc_id"])
    return scored.select(
        "doc_id",
        documents.in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
