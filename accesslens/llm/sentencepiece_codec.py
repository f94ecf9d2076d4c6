"""SentencePiece BPE encoding and decoding with a merge-type prefix table.

In byte-pair encoding each prefix of a word has exactly one possible last
token.  An Aho-Corasick automaton finds every vocabulary entry that ends at a
position; the right one is the entry that may follow the last token of the
prefix before it.  Two tokens may stand side by side exactly when encoding
their joined text gives those two tokens back.  The table of last tokens is
then read backwards into ids.  Time is linear in the text, and the pair tests
are remembered, as a corpus uses few pairs.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm import documents

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
CACHED_WORDS = 300_000
CACHED_LENGTH = 64
CACHED_PAIRS = 250_000
# Latin letters, and everything between them.
PARTS = re.compile(r"[A-Za-z\u00c0-\u024f]+|[^A-Za-z\u00c0-\u024f]+")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Codec:
    """Encodes and decodes text with the vocabulary of one BPE model file.

    The model must not rewrite its input (identity normalisation), adds one
    space before the text, and spells characters it lacks as bytes.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.scores = [vocabulary.get_score(i) for i in range(size)]
        self.byte_ids = {int(m[1], 16): i for i, p in enumerate(self.pieces) if vocabulary.is_byte(i) and (m := BYTE_PIECE.fullmatch(p))}
        longest = max((len(p) for p in self.ids if set(p) == {SPACE}), default=1)
        self.first_of_run = [len(self.merge(SPACE * n)[0]) for n in range(1, 3 * longest + 1)]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            # A piece that its own merges cannot build never ends a prefix.
            if set(piece) != {SPACE} or len(piece) == 1:
                if self.merge(piece) == [piece]:
                    self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, array] = {}
        self.parts: dict[str, array] = {}
        # Where no piece holds both letters and other characters, words can be cut between them.
        self.in_parts = all(len(PARTS.findall(p.lstrip(SPACE))) < 2 for p in self.ids)
        self.surfaces = [self.surface(i, special) for i in range(size)]

    def merge(self, text: str) -> list[str]:
        """Plain BPE on a short text: join the best-scored neighbours, leftmost first, until none is a piece."""
        parts = list(text)
        while True:
            joined = [(-self.scores[i], at) for at in range(len(parts) - 1) if (i := self.ids.get(parts[at] + parts[at + 1])) is not None]
            if not joined:
                return parts
            at = min(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, first: int, second: int) -> bool:
        """Whether two tokens may stand side by side; remembered under both ids."""
        a, b = self.pieces[first], self.pieces[second]
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        fits = self.pairs[first << 20 | second] = self.merge(a + b) == [a, b]
        return fits

    def encode_word(self, word: str) -> array:
        """Ids of a text in which a space mark stands at most at the start."""
        n = len(word)
        last = [-1] * n  # last token of each prefix; -1 where a character is spelt in bytes
        length = [1] * n
        pairs = self.pairs
        for end, (size, token) in self.automaton.iter(word):
            if last[end] < 0:  # at most one token fits, so the rest of the matches can be passed over
                before = last[end - size] if end >= size else -1
                if before >= 0:
                    fits = pairs.get(before << 20 | token)
                    if fits is None:
                        fits = self.may_follow(before, token)
                    if not fits:
                        continue
                last[end], length[end] = token, size
        ids: list[int] = []
        at = n - 1
        while at >= 0:
            if last[at] >= 0:
                ids.append(last[at])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(word[at].encode()))
            at -= length[at]
        ids.reverse()
        return array("i", ids)

    def word(self, word: str) -> array:
        """Ids of one space mark and the characters after it, which are not in the cache yet."""
        first, *rest = PARTS.findall(word) if self.in_parts else [word]
        ids = self.part(SPACE + first)
        if rest:
            ids = ids[:]  # the part's own ids stay as they are in the cache
            for part in rest:
                ids += self.part(part)
        remember(self.words, word, ids)
        return ids

    def part(self, part: str) -> array:
        """Ids of a run of letters or of other characters, with the space mark if it starts a word."""
        ids = self.parts.get(part)
        if ids is None:
            ids = self.encode_word(part)
            remember(self.parts, part, ids)
        return ids

    def encode(self, text: str | None) -> array:
        """Ids of a text, without begin or end marks; null and empty texts have none."""
        ids = array("i")
        if not text:
            return ids
        known = self.words.get
        run = 0  # space marks waiting before the next word
        for word in text.replace(SPACE, " ").split(" "):
            if word:
                own = known(word) or self.word(word)
                if run:
                    alone = self.pieces[own[0]] == SPACE  # the word's own mark joined nothing, so it joins the run
                    self.spaces(ids, run + alone)
                    ids += own[1:] if alone else own
                    run = 0
                else:
                    ids += own
            else:
                run += 1
        if run:
            self.spaces(ids, run)
        return ids

    def spaces(self, ids: list[int], run: int) -> None:
        """Space marks merge last and from the left, so the marks close by decide each piece."""
        while run:
            size = self.first_of_run[min(run, len(self.first_of_run)) - 1]
            ids.append(self.ids[SPACE * size])
            run -= size

    def surface(self, i: int, special: set[int]) -> bytes:
        if i not in special:
            return self.pieces[i].replace(SPACE, " ").encode()
        if m := BYTE_PIECE.fullmatch(self.pieces[i]):
            return bytes([int(m[1], 16)])
        return " ⁇ ".encode() if i == 0 else b""

    def decode(self, ids: list[int] | array | None) -> str:
        """Text of a list of ids, without the space put before the text; bytes that are no UTF-8 become U+FFFD."""
        raw = b"".join(map(self.surfaces.__getitem__, ids or []))
        return raw.removeprefix(b" ").decode(errors="replace")


def remember(cache: dict[str, array], key: str, ids: array) -> None:
    """Keep the ids of a short text, starting anew when the cache is full."""
    if len(key) <= CACHED_LENGTH:
        if len(cache) >= CACHED_WORDS:
            cache.clear()
        cache[key] = ids


def read_model(spark: SparkSession, tokenizer_dir: str | None = None) -> bytes:
    """The model file of a tokenizer folder, by default the one that TOKENIZER_DIR names.

    A plain path is read on the driver; one with a scheme goes through Spark's
    file readers.  Either way tasks get the bytes, not the path.
    """
    path = f"{os.environ['TOKENIZER_DIR'] if tokenizer_dir is None else tokenizer_dir}/{MODEL_FILE}"
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()


@lru_cache(2)
def codec(model: bytes) -> Codec:
    """One codec per Python worker, shared by its tasks."""
    return Codec(model)


def encode(docs: DataFrame, model: bytes, keep: list[str], name: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of each text; null and empty texts get an empty list.

    With `decoded`, a column of that name holds the text that the ids decode to.
    """

    def start():
        own = codec(model)

        def columns(texts: list[str | None]) -> dict:
            ids, ends, back = array("i"), [0], []
            for text in texts:
                found = own.encode(text)
                if decoded:
                    back.append(own.decode(found))
                ids.extend(found)
                ends.append(len(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(ids, np.int32)))
            return {name: lists} | ({decoded: back} if decoded else {})

        return columns

    return documents.map_texts(docs, start, f"{name} array<int>" + (f", {decoded} string" if decoded else ""), keep)


def decode(tokens: DataFrame, model: bytes, keep: list[str], ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that each list of ids stands for; a null list gives an empty text."""

    def start():
        own = codec(model)
        return lambda rows: {name: [own.decode(r) for r in rows]}

    return documents.map_texts(tokens, start, f"{name} string", keep, ids)


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    tokens = encode(docs, model, ["doc_id"], decoded="decoded")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document and return digests of both results."""
    return round_trip(documents.read(spark, tables_dir, "documents"), read_model(spark))
