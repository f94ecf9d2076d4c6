"""Removal of passages that documents repeat from one another, by prefix-partitioned suffix trees.

A window is a run of consecutive words.  A word goes if some window over it also
starts in a document with a smaller id, so the first document keeps the passage.

Suffixes are split by variable-length prefixes, in two steps.  They are taken at
places that the words themselves choose: equal windows choose the same place, and
every window chooses one.  Suffixes that share their short prefix with no other are
leaves and end there.  The others are extended to a whole window to either side and
dealt into groups that fit into memory.  In a group they are sorted by their words,
which lays out the subtree below each prefix: neighbours share an internal node as
deep as their common prefix.  Leaves below a node that is deep enough repeat a window.

What repeats inside one batch is settled there.  A passage that many documents share
so crosses the network once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm import documents

WINDOW = 13
# Words of a window beyond its short prefix: a prefix has as many places in a window, and one more.
SIDE = 5
SLICE_BYTES = 4 << 20
# Characters of text whose suffixes make one group: some ten megabytes of sampled suffixes.
GROUP_CHARS = 32 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)

GROUPED = "bucket int, settled boolean, docs binary, versions binary, places binary, values binary, around binary"
FOUND = "doc_id bigint, version bigint, places binary, hits binary"


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code of each word of all texts, and the row that each word is in."""
    texts = pc.fill_null(texts, b"").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = ends[:-1][ends[:-1] < ends[1:]]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(lengths.max(), BASE))
    weighted = (data[starts[0] :].astype(np.uint64) + np.uint64(1)) * inside[starts[0] :]
    weighted *= powers[np.arange(starts[0], len(data)) - np.repeat(starts, lengths)]
    return mixed(np.add.reduceat(weighted, starts - starts[0])), np.searchsorted(ends, starts, "right") - 1


def combined(codes: np.ndarray, at: np.ndarray | slice, length: int) -> np.ndarray:
    """A hash of the `length` words from each place; a slice means every place."""
    places = np.arange(len(codes) - length + 1) if isinstance(at, slice) else at
    h = np.zeros(len(places), np.uint64)
    for j in range(length):
        h = h * BASE + codes[places + j]
    return mixed(h)


def chosen_places(codes: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Places of short prefixes, such that each window has one and equal windows have the same.

    A window's least group of few words decides, and its place modulo the number of
    possible places is taken (mod-minimizer; Groot Koerkamp and Pibiri, 2024), so
    neighbouring windows mostly agree.
    """
    if len(codes) < window:
        return np.zeros(0, np.int64)
    options = SIDE + 1
    few = (window - SIDE - 1) % options + 1
    bits = np.uint64(len(codes).bit_length())
    least = (combined(codes, slice(None), few) >> bits << bits) | np.arange(len(codes) - few + 1, dtype=np.uint64)
    size, reach = window - few + 1, 1
    while reach < size:
        step = min(reach, size - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    windows = np.flatnonzero(owner[: len(owner) - window + 1] == owner[window - 1 :])
    at = (least[windows] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return np.unique(windows + (at - windows) % options)


def slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with a few megabytes of text each, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def packed(values: np.ndarray) -> bytes:
    """Bytes of the differences between whole numbers, which compress well when neighbours are close."""
    return np.diff(values, prepend=values.dtype.type(0)).tobytes()


def unpacked(parts: list[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.cumsum(np.frombuffer(p, kind), dtype=kind) for p in parts])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins in columns that are sorted together."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new


def runs(*keys: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of equal rows."""
    starts = np.flatnonzero(run_starts(*keys)).tolist()
    return list(zip(starts, [*starts, len(keys[0])][1:], strict=True))


def grouped_rows(bucket: np.ndarray, settled: bool, docs, versions, places, values, around) -> pa.RecordBatch:
    """One row per bucket with the packed places of that bucket and their values: prefixes, or what was found."""
    order = np.argsort(bucket, kind="stable")
    rows = []
    for own in (order[a:b] for a, b in runs(bucket[order])):
        rows.append((int(bucket[own[0]]), settled, packed(docs[own]), packed(versions[own]), packed(places[own]), values[own].tobytes(), around[own].tobytes()))
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 5]
    names = ["bucket", "settled", "docs", "versions", "places", "values", "around"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def by_row(docs: np.ndarray, versions: np.ndarray, places: np.ndarray, hits: np.ndarray) -> pa.RecordBatch:
    """One row per document with its packed places and what was found at each."""
    order = np.lexsort((places, versions, docs))
    docs, versions, places, hits = docs[order], versions[order], places[order], hits[order]
    spans = runs(docs, versions)
    firsts = [a for a, _ in spans]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(docs[firsts]),
            pa.array(versions[firsts]),
            pa.array([places[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([hits[a:b].tobytes() for a, b in spans], pa.binary()),
        ],
        names=["doc_id", "version", "places", "hits"],
    )


# Which of the windows around a place repeat, one bit for each number of words before the place.
EVERY_WINDOW = (1 << (SIDE + 1)) - 1


def short_prefixes(window: int, buckets: int) -> Callable:
    """Suffixes of each slice by their short prefix; those that repeat inside the slice are settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2):
            ids, versions = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            codes, owner = word_codes(part.column(2))
            at = chosen_places(codes, owner, window)
            prefixes = combined(codes, at, window - SIDE)
            order = np.argsort(prefixes, kind="stable")
            new = run_starts(prefixes[order])
            repeated = ~new
            repeated[:-1] |= ~new[1:]
            place = (at - np.searchsorted(owner, owner[at])).astype(np.uint32)
            bucket = (prefixes >> np.uint64(32)).astype(np.int64) % buckets
            for chosen, settled in ((np.sort(order[repeated]), True), (np.sort(order[new]), False)):
                if len(chosen):
                    to = np.full(len(chosen), bucket[chosen[0]]) if settled else bucket[chosen]
                    row = owner[at[chosen]]
                    yield grouped_rows(to, settled, ids[row], versions[row], place[chosen], prefixes[chosen], np.zeros((len(chosen), 0), np.uint32))

    return run


def whole_windows(window: int, buckets: int) -> Callable:
    """Suffixes at the places found so far, with the words of a whole window to either side.

    A suffix that a smaller document of the slice has with all these words is settled.
    """
    length = window - SIDE
    beside = np.r_[np.arange(-1, -SIDE - 1, -1), np.arange(length, window)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2):
            ids, versions = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            codes, owner = word_codes(part.column(2))
            found = [np.unique(np.frombuffer(p, np.uint32)) for p in part.column(3).to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            place = np.concatenate(found)
            at = place + np.searchsorted(owner, row)
            prefixes = combined(codes, at, length)
            near = at[:, None] + beside
            inside = (near >= 0) & (near < len(owner))
            near[~inside] = 0
            inside &= owner[near] == row[:, None]
            # The low half of a word's code, never zero; zero stands for the end of the text.
            around = np.where(inside, codes[near].astype(np.uint32) | np.uint32(1), np.uint32(0))
            whole = prefixes.copy()
            for j in range(around.shape[1]):
                whole = whole * BASE + around[:, j]
            order = np.lexsort((ids[row], whole))
            later = not_smallest(ids[row][order], run_starts(whole[order]))
            bucket = (prefixes >> np.uint64(32)).astype(np.int64) % buckets
            for chosen, settled in ((np.sort(order[later]), True), (np.sort(order[~later]), False)):
                if len(chosen):
                    to = np.full(len(chosen), bucket[chosen[0]]) if settled else bucket[chosen]
                    yield grouped_rows(to, settled, ids[row[chosen]], versions[row[chosen]], place[chosen], prefixes[chosen], around[chosen])

    return run


def not_smallest(docs: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Whether a document is above the first one of its run; documents rise inside each run."""
    return docs > docs[np.maximum.accumulate(np.where(new, np.arange(len(docs)), 0))]


def repeated_in(group: tuple[np.ndarray, ...]) -> np.ndarray:
    """For short prefixes: all windows around a prefix that several suffixes of the group share."""
    _, prefixes, _ = group
    _, which, count = np.unique(prefixes, return_inverse=True, return_counts=True)
    return np.where(count[which] > 1, EVERY_WINDOW, 0).astype(np.uint8)


def deep_nodes(group: tuple[np.ndarray, ...]) -> np.ndarray:
    """For whole windows: those below an internal node of window depth that a smaller document has too.

    Sorted suffixes with the length of what neighbours share stand for the subtrees.
    """
    docs, prefixes, around = group
    before, after = around[:, :SIDE], around[:, SIDE:]
    order = np.lexsort((*after.T[::-1], prefixes))
    docs, before, after, prefixes = docs[order], before[order], after[order], prefixes[order]
    differs = np.c_[np.diff(prefixes) != 0, after[1:] != after[:-1], np.ones(len(docs) - 1, bool)]
    shared = np.r_[-1, differs.argmax(1) - 1]
    hits, left = np.zeros(len(docs), np.uint8), np.zeros(len(docs), np.uint64)
    for n in range(SIDE + 1):
        if n:
            left = left * BASE + before[:, n - 1]
        node = np.cumsum(shared < SIDE - n).astype(np.uint64)
        window = mixed(mixed(left) + node * BASE)
        by = np.lexsort((docs, window))
        again = np.zeros(len(docs), np.uint8)
        again[by] = not_smallest(docs[by], run_starts(window[by]))
        hits |= again << n
    hits &= existing_windows(np.c_[before, after])
    result = np.zeros_like(hits)
    result[order] = hits
    return result


def in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, list[tuple], tuple[np.ndarray, ...]]]:
    """The rows of one bucket after the other with their documents, versions and places; settled rows come one by one."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for (_, settled), group in groupby(rows, key=itemgetter(0, 1)):
        for part in ([r] for r in group) if settled else [list(group)]:
            yield settled, part, tuple(unpacked([r[i] for r in part], kind) for i, kind in ((2, np.int64), (3, np.int64), (4, np.uint32)))


def in_groups(judge: Callable, whole: bool, buckets: int) -> Callable:
    """Judge the suffixes of one bucket after the other; settled ones pass.  What is found is dealt by document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for settled, part, (docs, versions, places) in in_buckets(batches):
            around = np.frombuffer(b"".join(r[6] for r in part), np.uint32).reshape(len(docs), -1)
            if settled:
                hits = existing_windows(around) if whole else np.full(len(docs), EVERY_WINDOW, np.uint8)
            else:
                hits = judge((docs, np.frombuffer(b"".join(r[5] for r in part), np.uint64), around))
            hit = np.flatnonzero(hits)
            if len(hit):
                to = (mixed((docs[hit] ^ versions[hit]).view(np.uint64)) >> np.uint64(32)).astype(np.int64) % buckets
                yield grouped_rows(to, False, docs[hit], versions[hit], places[hit], hits[hit], np.zeros((len(hit), 0), np.uint32))

    return run


def in_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All that was found in each document, as one row."""
    for _, part, row in in_buckets(batches):
        yield by_row(*row, np.frombuffer(b"".join(r[5] for r in part), np.uint8))


def existing_windows(around: np.ndarray) -> np.ndarray:
    """All windows that do not reach over an end of the text."""
    hits = np.zeros(len(around), np.uint8)
    for n in range(SIDE + 1):
        exists = (n == 0 or around[:, n - 1] != 0) & (n == SIDE or around[:, 2 * SIDE - n - 1] != 0)
        hits |= exists.astype(np.uint8) << n
    return hits


def found_by_row(suffixes: DataFrame, judge: Callable, whole: bool, buckets: int, name: str) -> DataFrame:
    """Deal suffixes into their groups, judge them and collect what was found per document."""

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions("bucket", "settled")

    found = dealt(suffixes).mapInArrow(in_groups(judge, whole, buckets), GROUPED)
    return documents.stored(dealt(found).mapInArrow(in_documents, FOUND), name)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows that also start in a document with a smaller id: (doc_id, version, places, hits).

    `version` is a hash of the text, as rows may share an id.  A bit n of a hit
    says that the window which starts n words before the place repeats.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    buckets = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS
    first = found_by_row(texts.mapInArrow(short_prefixes(window, buckets), GROUPED), repeated_in, False, buckets, "repeated-prefixes")
    # Both sides are shuffled at any size: what is found grows with the corpus.
    marked = texts.join(first.drop("hits").hint("merge"), ["doc_id", "version"])
    return found_by_row(marked.mapInArrow(whole_windows(window, buckets), GROUPED), deep_nodes, True, buckets, "repeated-windows")


def kept_words(text: bytes | None, places: bytes | None, hits: bytes | None, window: int = WINDOW) -> tuple[int, list[bytes]]:
    """Number of words of a text and those that no repeated window covers."""
    words = (text or b"").split()
    if not places:
        return len(words), words
    at, found = np.frombuffer(places, np.uint32).astype(np.int64), np.frombuffer(hits, np.uint8)
    change = np.zeros(len(words) + 1, np.int64)
    for n in range(SIDE + 1):
        starts = at[(found >> n) & 1 == 1] - n
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
    covered = np.cumsum(change[:-1]) > 0
    return len(words), [w for w, gone in zip(words, covered.tolist(), strict=True) if not gone]


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is left of every document, as (doc_id, n_words, n_removed, kept), `kept` being binary.

    The words that stay are joined by single spaces.  Null texts have no words.
    Rows without an id stay whole, and nothing is removed on their account.  Rows
    that share an id are no reason to remove from each other.
    """
    found = repeated_windows(docs, window).withColumnRenamed("doc_id", "id").hint("merge")
    texts = docs.select("doc_id", F.xxhash64("text").alias("version_"), F.col("text").cast("binary").alias("text"))
    joined = texts.join(found, (F.col("doc_id").cast("bigint") == F.col("id")) & (F.col("version_") == F.col("version")), "left").select("doc_id", "text", "places", "hits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            rows = [kept_words(*row, window) for row in zip(*(c.to_pylist() for c in part.columns[1:]), strict=True)]
            counts = [pa.array([n for n, _ in rows], pa.int64()), pa.array([n - len(kept) for n, kept in rows], pa.int64())]
            yield pa.RecordBatch.from_arrays([part.column(0), *counts, pa.array([b" ".join(kept) for _, kept in rows], pa.binary())], names=["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_removed bigint, kept binary")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in every document once passages of earlier documents are gone."""
    left = without_repeats(documents.read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
