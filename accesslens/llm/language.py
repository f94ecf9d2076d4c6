"""Language identification by cross-parsing entropy.

Labelled text of each language is indexed in a suffix automaton.  A document is
cut greedily into the longest phrases that occur in that text; the language
that needs the fewest phrases per character wins (Ziv and Merhav, 1993).

Only letters and spaces count; digits, marks and line breaks are passed over,
since they say nothing about the language.  Text is read as UTF-8 bytes, so every
script has a small alphabet.

The automata are small transition tables, so a task parses thousands of text
blocks at once with array look-ups, one byte position at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession, Window

from accesslens.llm import documents

# Bytes of labelled text indexed per language and in all, rows they may come from, and characters of these rows.
TRAINING_BYTES = 16_000
ALL_TRAINING_BYTES = 3_200_000
TRAINING_ROWS = 60
TRAINING_ROW_CHARS = 1_000_000
# Texts are parsed in blocks of this many bytes, a phrase ending with its block.
BLOCK = 256
BLOCKS_AT_ONCE = 20_000
UNKNOWN = "und"


@lru_cache(1)
def counted_characters() -> np.ndarray:
    """Which code points count: letters and the space."""
    return np.fromiter((chr(c).isalpha() or c == 32 for c in range(0x110000)), bool, 0x110000)


def letters_of(text: str | None) -> bytes:
    """Lower-case letters and spaces of a text in UTF-8; nothing if it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    found = points[counted_characters()[points]].tobytes().decode("utf-32-le").encode()
    return b"" if found.isspace() else found


def suffix_automaton(symbols: np.ndarray, alphabet: int) -> np.ndarray:
    """Transitions of the suffix automaton, one row per state; -1 where no substring goes on."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols.tolist():
        new, p = len(follow), last
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(follow)
                follow.append(dict(follow[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(follow), alphabet), -1, np.int32)
    for state, edges in enumerate(follow):
        for c, to in edges.items():
            table[state, c] = to
    return table


def parsing_table(sample: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Next state per state and symbol, with `~next` where a phrase ends before the symbol.

    Also the symbol of each byte, and the number of symbols.  The last but one
    stands for any byte that the sample lacks and always ends a phrase; the last
    is padding, byte 0, and changes nothing.
    """
    known = np.unique(np.frombuffer(sample, np.uint8))
    symbol_of = np.full(256, len(known), np.uint8)
    symbol_of[known] = np.arange(len(known))
    symbol_of[0] = len(known) + 1
    table = suffix_automaton(symbol_of[np.frombuffer(sample, np.uint8)], len(known))
    restart = np.maximum(table[0], 0)
    moves = np.where(table >= 0, table, ~restart[None, :])
    states = np.arange(len(table), dtype=np.int32)
    whole = np.column_stack([moves, np.full(len(table), ~0, np.int32), states]).astype(np.int32)
    return whole.ravel(), symbol_of, len(known) + 2


@dataclass(frozen=True)
class LanguageModel:
    """Labelled text of each language, as `letters_of` gives it."""

    samples: dict[str, bytes]

    def predictor(self):
        """A function from a list of texts to (language, score) lists."""
        languages = list(self.samples)
        tables = [parsing_table(s) for s in self.samples.values()]

        def phrases(blocks: np.ndarray) -> np.ndarray:
            """Phrases of each block (a column of bytes) in each language."""
            counts = np.ones((len(tables), blocks.shape[1]), np.int32)
            for (table, symbol_of, width), count in zip(tables, counts, strict=True):
                state = np.zeros(blocks.shape[1], np.int32)
                for symbols in symbol_of[blocks]:
                    state = table[state * width + symbols]
                    ended = state >> 31  # -1 where a phrase ended
                    state ^= ended
                    count -= ended
            return counts

        def predict(texts: list[str | None]) -> tuple[list[str], list[float]]:
            counted = [letters_of(t) for t in texts]
            lengths = np.array([len(c) for c in counted], np.int64)
            blocks = -(-lengths // BLOCK)
            starts = np.concatenate([[0], np.cumsum(blocks)])
            total = np.zeros((len(tables), len(texts)))
            owner = np.repeat(np.arange(len(texts)), blocks)
            padded = np.zeros(starts[-1] * BLOCK, np.uint8)
            for own, at in zip(counted, starts, strict=False):
                padded[at * BLOCK : at * BLOCK + len(own)] = np.frombuffer(own, np.uint8)
            padded = padded.reshape(-1, BLOCK)
            for at in range(0, len(padded), BLOCKS_AT_ONCE):
                found = phrases(np.ascontiguousarray(padded[at : at + BLOCKS_AT_ONCE].T))
                for sums, own in zip(total, found, strict=True):
                    np.add.at(sums, owner[at : at + BLOCKS_AT_ONCE], own)
            named, scores = [], []
            for letters, own in zip(counted, total.T, strict=True):
                if not tables or not letters:
                    named.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    best = int(own.argmin())
                    named.append(languages[best])
                    others = np.delete(own, best)
                    scores.append(float(1 - own[best] / others.min()) if len(others) else 1.0)
            return named, scores

        return predict


def train(texts: dict[str, list[str]]) -> LanguageModel:
    """Index up to TRAINING_BYTES of each language; less of each when they are many, so that a task holds them all."""
    share = min(TRAINING_BYTES, ALL_TRAINING_BYTES // max(len(texts), 1))
    joined = {name: b" ".join(filter(None, map(letters_of, rows)))[:share] for name, rows in sorted(texts.items())}
    return LanguageModel({name: sample for name, sample in joined.items() if sample})


def fit(docs: DataFrame, folds: int = 4, held_out_fold: int = 2) -> LanguageModel:
    """Train on a bounded sample of labelled documents of every language, outside the held-out fold."""
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & (documents.fold_of(F.col("doc_id"), folds) != held_out_fold))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = usable.select("doc_id", "lang", F.row_number().over(by_hash).alias("place"))
    chosen = ranked.where(F.col("place") <= TRAINING_ROWS).select("doc_id", "lang").distinct()
    texts: dict[str, list[str]] = {}
    for r in documents.sample_texts(docs.select("doc_id", "text"), chosen, "lang", TRAINING_ROW_CHARS):
        texts.setdefault(r.lang, []).append(r.text)
    return train(texts)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Add `lang_pred` and `score` to every document.

    The score is how many phrases the best language saves against the second
    best, from 0 (a tie) to 1.  A text without a letter is `und` with score 0,
    as is every text when no language has labelled rows.
    """

    def start():
        predict = model.predictor()

        def columns(texts: list[str | None]) -> dict:
            named, scores = predict(texts)
            return {"lang_pred": named, "score": scores}

        return columns

    return documents.map_texts(docs, start, "lang_pred string, score double", keep)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out fold."""
    docs = documents.read(spark, tables_dir, "documents")
    found = identify(docs, fit(docs), ["doc_id"])
    return found.select("doc_id", documents.in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
