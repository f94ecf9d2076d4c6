"""Near-duplicate documents by SimHash, with a search that misses no link.

Each document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

Links are found by the generalised pigeonhole principle (Qin et al., 2018).
The bits are dealt into partitions, correlated bits together.  If partition i
has u_i units and the units sum to one more than the allowed distance, then two
fingerprints within that distance differ by fewer than u_i bits in some
partition i.  Units go where few candidates are expected: a dynamic programme
divides them by estimates from a bounded sample of fingerprints.  The sample
only steers speed; every allocation finds every link.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyspark.sql.functions as F
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession

from accesslens.llm import documents
from accesslens.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 16
SAMPLE = 3000
# Cost of writing and sorting one probe, in comparisons of two fingerprints.
PROBE_COST = 50


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the shingles' hashes, as a signed 64-bit number; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = words[at : at + SHINGLES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS, name: str = "fp") -> DataFrame:
    """Add the fingerprint of every document's text; a null text has no words."""

    def start():
        return lambda texts: {name: [fingerprint(t, shingle_words) for t in texts]}

    return documents.map_texts(docs, start, f"{name} bigint", keep, F.col("text").cast("binary"))


def group_bits(sample: np.ndarray, partitions: int) -> list[list[int]]:
    """Deal the 64 bits into equal partitions, each grown from its most correlated bits."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(0)
    spread = np.sqrt((bits**2).sum(0)) + 1e-9
    related = np.abs(bits.T @ bits) / spread[:, None] / spread
    np.fill_diagonal(related, 0)
    left, groups = set(range(BITS)), []
    for k in range(partitions, 0, -1):
        size, free = len(left) // k, sorted(left)
        group = [max(free, key=lambda b: related[b, free].sum())]
        while len(group) < size:
            group.append(max((b for b in free if b not in group), key=lambda b: related[b, group].sum()))
        groups.append(sorted(group))
        left -= set(group)
    return groups


def plan_search(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Partitions with their units, cheapest by estimate for `total` fingerprints."""
    probe = sample[: len(sample) // 2 or 1]
    differing = probe[:, None] ^ sample[len(probe) :][None, :]
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for partitions in range(1, max_bits + 2):
        groups = group_bits(sample, partitions)
        costs = []
        for group in groups:
            apart = np.bitwise_count(differing & np.uint64(sum(1 << b for b in group)))
            row = [0.0]
            for units in range(1, max_bits + 2):
                near = sum(comb(len(group), r) for r in range(min(units, len(group) + 1)))
                share = max(near / 2.0 ** len(group), float((apart < units).mean()) if apart.size else 0.0)
                row.append(near * PROBE_COST + share * total)
            costs.append(row)
        # cheapest[u]: lowest cost of the partitions so far with u units among them
        cheapest: list[tuple[float, list[int]]] = [(0.0, [])] + [(float("inf"), [])] * (max_bits + 1)
        for row in costs:
            cheapest = [min((cheapest[u - own][0] + row[own], [*cheapest[u - own][1], own]) for own in range(u + 1)) for u in range(max_bits + 2)]
        cost, units = cheapest[-1]
        if best is None or cost < best[0]:
            best = cost, [(g, u) for g, u in zip(groups, units, strict=True) if u]
    return best[1]


def signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def keys(fp: Column, plan: list[tuple[list[int], int]], probing: bool) -> Column:
    """One (part, bits) key per partition; for probing, also those that differ by fewer than its units."""

    def own(part: int, group: list[int], units: int) -> Column:
        value = fp.bitwiseAND(F.lit(signed(sum(1 << b for b in group))))
        flips = [signed(sum(1 << b for b in bits)) for r in range(units if probing else 1) for bits in combinations(group, r)]
        return F.transform(F.lit(flips), lambda flip: F.struct(F.lit(part).alias("part"), value.bitwiseXOR(flip).alias("bits")))

    return F.concat(*(own(part, group, units) for part, (group, units) in enumerate(plan)))


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b) of representatives whose fingerprints differ by 1 to `max_bits` bits.

    `distinct` has one row (fp, rep) per fingerprint.  The distance test is
    part of the join, so candidates are compared and dropped in place.
    """
    total = distinct.count()
    chosen = distinct.select("fp").orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()
    plan = plan_search(np.array([r.fp for r in chosen] or [0], np.int64).view(np.uint64), total, max_bits)
    probe = distinct.select(F.col("fp").alias("fp_a"), F.col("rep").alias("a"), F.inline(keys(F.col("fp"), plan, True)))
    index = distinct.select(F.col("fp").alias("fp_b"), F.col("rep").alias("b"), F.inline(keys(F.col("fp"), plan, False)))
    near = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits
    same = (probe.part == index.part) & (probe.bits == index.bits)
    return probe.join(index, same & (F.col("fp_a") < F.col("fp_b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document, as (doc_id, fp, component_id).

    `component_id` is the smallest doc_id that can be reached over links.
    Documents without words share the fingerprint zero.  Where no document of
    a fingerprint has an id, the group is null.
    """
    found = documents.stored(fingerprints(docs, ["doc_id"], shingle_words), "fingerprints")
    distinct = documents.stored(found.groupBy("fp").agg(F.min("doc_id").alias("rep")).where("rep IS NOT NULL"), "distinct-fingerprints")
    groups = connected_components(links(distinct, max_bits))
    named = distinct.join(groups, F.col("rep") == F.col("node"), "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return found.join(named, "fp", "left").select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays.

    Rows that share an id count as one document.  Rows without an id stay.
    """
    repeats = near_duplicates(docs, shingle_words, max_bits).where("doc_id > component_id").select("doc_id")
    repeats = documents.sent_if_small(documents.stored(repeats.distinct(), "near-duplicates"))
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents.read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
