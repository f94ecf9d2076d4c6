"""Fuzzy deduplication of lines by MinHash.

A line's signature holds the minima of its character shingles under several hashes.
Short lines take all their shingles; longer ones sample them at the start of each word
and all along longer words.  Lines that agree on all minima of some band are
candidates; the exact Jaccard similarity of their complete character shingles
decides.  Linked lines form components, and the first line of
each component, by document and position, is the one to keep.

Any two candidates that are similar end in one component, without comparing all
pairs of a large group.  In each band bucket a line is first compared with the
bucket's most frequent line; what is connected by then needs no further comparison.
Lines still apart from it are compared with the rest of the bucket in turns: first with
a few others, then, if still apart, with 16 times as many, until they have met all.
Short sketches rule out most pairs without their texts and no similar one.

Everything is DataFrame expressions.
"""

from __future__ import annotations

import random
from itertools import count

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from accesslens.llm import documents
from accesslens.llm.components import connected_components
from accesslens.session import discard

SHINGLE = 10
SIMILARITY = 0.8
BANDS, ROWS = 6, 3
# Characters up to which a line's signature takes all its shingles.  A little longer lines have both kinds of
# signature, so that any two similar lines have one kind in common.
SHORT = 100
# 64-bit words of a line's sketch.
WORDS = 16
# A bucket's lines are compared by their sketches alone if a turn takes at most CROWD * CROWD comparisons.
CROWD = 1000

# One shingle per word, or per character in scripts written without spaces.  Past its first
# shingle, a longer word gives one at each of some characters, and one where none of them comes
# for a shingle's length: no part is skipped, and words that differ in length fall into step again.
LATIN, STEPS = r"\x21-\x{24F}", "05aeAE/=-"
SAMPLED = (
    rf"(?s)(?=(\S.{{0,{SHINGLE - 1}}}))"
    rf"(?:(?<![{LATIN}])[{LATIN}]{{1,{SHINGLE}}}|[{LATIN}][{LATIN}&&[^{STEPS}]]{{0,{SHINGLE - 1}}}|\S)"
)


def lines(docs: DataFrame) -> DataFrame:
    """Non-blank lines with their place and a 128-bit key of their content: (doc_id, line_no, line, key_a, key_b).

    Spaces around a line do not matter.
    """
    split = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    trimmed = split.withColumn("line", F.trim("line")).where("line <> ''")
    return trimmed.withColumns({"key_a": F.xxhash64("line"), "key_b": F.xxhash64(F.lit(1), "line")})


def bands(found: DataFrame) -> DataFrame:
    """Band buckets of every distinct line with its number of copies: (band, key_a, key_b, copies).

    A line of at most SHINGLE characters has no near-copy and so no bucket.
    """
    draw = random.Random(5)
    masks = [draw.getrandbits(32) - (1 << 31) for _ in range(BANDS * ROWS)]
    length = F.length("line")
    ways = F.when(length <= SHORT, F.array(F.lit(True))).when(length <= SHORT / SIMILARITY, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    sampled = found.where(length > SHINGLE).select("key_a", "key_b", "line", F.explode(ways).alias("whole"))
    # Shingles of short lines are cut by place, as matching each by a regular expression takes much longer.
    taken = sampled.withColumn("taken", F.when(~F.col("whole"), F.regexp_extract_all("line", F.lit(SAMPLED), F.lit(1))))
    n = F.when(F.col("whole"), F.length("line") - SHINGLE + 1).otherwise(F.size("taken"))
    placed = taken.select("*", F.explode(F.when(n > 0, F.sequence(F.lit(1), n))).alias("at"))
    shingle = F.when(F.col("whole"), F.substring("line", F.col("at"), F.lit(SHINGLE))).otherwise(F.get("taken", F.col("at") - 1))
    hashed = placed.select("key_a", "key_b", "whole", (F.col("at") == 1).cast("bigint").alias("first"), F.hash(shingle).alias("h"))
    minima = hashed.groupBy("key_a", "key_b", "whole").agg(F.sum("first").alias("copies"), *(F.min(F.col("h").bitwiseXOR(F.lit(m))).alias(f"m{i}") for i, m in enumerate(masks)))
    buckets = [F.xxhash64(F.lit(b), "whole", *(f"m{b * ROWS + r}" for r in range(ROWS))) for b in range(BANDS)]
    return minima.select("key_a", "key_b", "copies", F.explode(F.array(*buckets)).alias("band"))


def shingles(line: Column) -> Column:
    """64-bit hashes of all character shingles of a line, each once; a shorter line is one shingle.

    In UTF-32 every character has four bytes, so a shingle is found without reading the line up to it.
    """

    def hashes(wide: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.length(wide) / 4 - SHINGLE, F.lit(0)).cast("int"))
        return F.transform(places, lambda at: F.xxhash64(F.substring(wide, at * 4 + 1, F.lit(SHINGLE * 4))))

    return F.array_distinct(F.flatten(F.transform(F.array(F.encode(line, "UTF-32")), hashes)))


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lines' character shingles."""
    both = F.array(F.struct(shingles(a).alias("a"), shingles(b).alias("b")))
    shared = F.transform(both, lambda s: F.struct(F.size(F.array_intersect(s["a"], s["b"])).alias("n"), (F.size(s["a"]) + F.size(s["b"])).alias("sum")))
    return F.element_at(F.transform(shared, lambda s: s["n"] / (s["sum"] - s["n"])), 1)


def sketched(texts: DataFrame) -> DataFrame:
    """Add each line's number of shingles, `n`, and the parities of their hashes over 1024 places, `bits`.

    Parities of two lines differ at no more places than there are shingles in only one
    of them, so many differences rule out that the lines are similar.
    """
    hashed = texts.select("key", F.explode(shingles(F.col("line"))).alias("h"))
    bit, word = F.expr("shiftleft(1L, CAST(h & 63 AS INT))"), F.col("h").bitwiseAND(F.lit((WORDS - 1) * 64))
    parities = [F.bit_xor(F.when(word == i * 64, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"bits_{i}") for i in range(WORDS)]
    return texts.join(hashed.groupBy("key").agg(F.count("*").alias("n"), *parities), "key")


def may_be_similar() -> Column:
    """Whether sizes and parities of two sketched lines, with suffixes _a and _b, allow SIMILARITY."""
    apart = sum((F.bit_count(F.col(f"bits_{i}_a").bitwiseXOR(F.col(f"bits_{i}_b"))) for i in range(WORDS)), F.lit(0))
    most = (F.col("n_a") + F.col("n_b")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return (apart <= most) & (F.abs(F.col("n_a") - F.col("n_b")) <= most)


def side(texts: DataFrame, name: str) -> DataFrame:
    """Columns of one side of a pair: the key under `name`, all else with it as suffix."""
    return texts.select(F.col("key").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in texts.columns if c != "key"))


def likely(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of line keys whose sketches allow SIMILARITY."""
    sketches = texts.drop("line")
    return pairs.join(side(sketches, "a"), "a").join(side(sketches, "b"), "b").where(may_be_similar()).select("a", "b")


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of line keys, a and b, whose lines reach SIMILARITY."""
    lines_of = texts.select("key", "line")
    return pairs.join(side(lines_of, "a"), "a").join(side(lines_of, "b"), "b").where(similarity(F.col("line_a"), F.col("line_b")) >= SIMILARITY).select(*pairs.columns)


def candidates(found: DataFrame) -> DataFrame:
    """Distinct lines that share a band bucket with others: (band, key, leader).

    The leader is the line with most copies, as near-copies mostly derive from it.
    """
    members = documents.stored(bands(found), "line-bands")
    rank = F.least("copies", F.lit(1 << 20)) * (1 << 40) + F.col("key_a").bitwiseAND(F.lit((1 << 40) - 1))
    leaders = members.groupBy("band").agg(
        F.max_by("key_a", rank).alias("leader_a"),
        F.max_by("key_b", rank).alias("leader_b"),
        F.min("key_a").alias("low"),
        F.max("key_a").alias("high"),
    )
    leaders = documents.stored(leaders.where("low < high").drop("low", "high"), "line-leaders")

    def key(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("key_a"), F.col(b).alias("key_b"))

    shared = members.join(documents.sent_if_small(leaders), "band").select("band", key("key_a", "key_b").alias("key"), key("leader_a", "leader_b").alias("leader"))
    shared = documents.stored(shared, "line-candidates")
    discard(members)
    discard(leaders)
    return shared


def apart(rows: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """Lines of the buckets that are not yet one component: (band, key, own, lead, turn).

    `own` is a line's component and `lead` that of its bucket's leader; both
    move on with `groups` (node, component).  A bucket's lines take turns at
    random, each the number of hex digits of its place: up to 16 lines in the
    first, up to 256 by the second, and so on.  As buckets stay whole, a line
    keeps its turn.  Buckets whose last turn is before `turn` are left out.
    """
    groups = documents.sent_if_small(groups)
    for c in ("own", "lead"):
        rows = rows.join(groups.toDF(c, "moved"), c, "left").withColumn(c, F.coalesce("moved", c)).drop("moved")
    placed = documents.stored(rows.select("band", "key", "own", "lead"), "line-components")
    split = placed.groupBy("band").agg(F.count("*").alias("n"), F.max(F.col("own") != F.col("lead")).alias("any"), F.min("own").alias("low"), F.max("own").alias("high"))
    split = split.where((F.length(F.hex(F.col("n") - 1)) >= turn) & F.expr("any AND low < high")).select("band", "n")
    place = F.pmod(F.xxhash64("band", "key"), F.col("n"))
    left = documents.stored(placed.join(split, "band").withColumn("turn", F.length(F.hex(place))).drop("n"), "lines-apart")
    discard(placed)
    return left


def rare_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each line, as many as it takes for similar lines to share one: (key, shingles).

    Of n shingles a similar line has SIMILARITY * n or more, so it can't lack all
    of the n - SIMILARITY * n + 1 that come first in an order common to all lines.
    """
    every = documents.stored(texts.select("key", F.explode(shingles(F.col("line"))).alias("shingle")), "line-shingles")
    counted = every.join(every.groupBy("shingle").agg(F.count("*").alias("lines")), "shingle")
    ordered = counted.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("lines", "shingle"))).alias("all"))
    first = F.slice("all", F.lit(1), (F.size("all") - F.ceil(F.size("all") * SIMILARITY - 1e-6) + 1).cast("int"))
    return ordered.select("key", F.filter(first, lambda s: s["lines"] > 1)["shingle"].alias("shingles"))


def by_shingle(rows: DataFrame) -> DataFrame:
    """A row for each of a line's `shingles`: `shingle`, with those before it as `earlier`."""
    placed = rows.select("*", F.posexplode("shingles").alias("at", "shingle"))
    return placed.withColumn("earlier", F.slice("shingles", F.lit(1), F.col("at"))).drop("shingles", "at")


def meetings(rest: DataFrame, texts: DataFrame, turn: int, crowd: int) -> DataFrame:
    """Components (a, b) with similar lines, from the comparisons of one turn.

    In a bucket, every line apart from the leader meets the lines whose turn it
    is.  Where that takes more than `crowd` * `crowd` comparisons, only lines that
    share a rare shingle meet.  Two lines meet in one of their common buckets only,
    and at one of their common shingles.
    """
    odd, called = F.col("own") != F.col("lead"), F.col("turn") == turn
    crowded = rest.groupBy("band").agg((F.count_if(odd) * F.count_if(called)).alias("n")).where(F.col("n") > crowd * crowd).select("band")
    crowded = documents.stored(crowded, "crowded-buckets")
    buckets = [F.collect_list(F.when(role, F.col("band"))).alias(name) for role, name in ((odd, "odd_in"), (called, "called_in"))]
    roles = documents.stored(rest.where(odd | called).groupBy("key", "own").agg(*buckets), "line-roles")
    lines = documents.stored(texts.join(documents.sent_if_small(roles), "key"), "lines-to-compare")
    a, b = (lines.withColumn("band", F.explode(name)) for name in ("odd_in", "called_in"))

    once = F.array_min(F.array_intersect("odd_in_a", "called_in_b")) == F.col("band_a")
    close = (F.col("band_a") == F.col("band_b")) & (F.col("own_a") != F.col("own_b")) & may_be_similar() & once
    few = [side(rows.join(crowded, "band", "left_anti"), name) for rows, name in ((a, "a"), (b, "b"))]
    met = few[0].join(few[1], close & (similarity(F.col("line_a"), F.col("line_b")) >= SIMILARITY)).select("own_a", "own_b")
    if not crowded.isEmpty():
        many = [rows.join(crowded, "band") for rows in (a, b)]
        rare = documents.stored(rare_shingles(many[0].unionAll(many[1]).select("key", "line").distinct()), "rare-shingles")
        spread = [side(by_shingle(rows.drop("line").join(rare, "key")), name) for rows, name in zip(many, "ab", strict=True)]
        first = (F.col("shingle_a") == F.col("shingle_b")) & close & ~F.arrays_overlap("earlier_a", "earlier_b")
        pairs = documents.stored(spread[0].join(spread[1], first).select("a", "b", "own_a", "own_b"), "line-pairs")
        met = met.unionAll(similar(pairs, texts).select("own_a", "own_b"))
    return met.toDF("a", "b")


def links(shared: DataFrame, texts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between similar lines or their components, enough to connect all candidates that are similar; `texts` has (key, line).

    All lines are compared with the leader of their bucket.  Those still apart are
    compared with the rest of the bucket in turns of growing size.  What a turn
    connects needs no further comparison, so a line similar to many others is linked
    to a few of them, not to all.
    """
    texts = documents.stored(sketched(texts), "line-sketches")
    led = shared.where("key <> leader").select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct()
    groups = documents.stored(connected_components(similar(likely(led, texts), texts)), "line-links")
    rows = shared.where("key <> leader").select("band", "key", F.col("key").alias("own"), F.col("leader").alias("lead"))
    found, joined = groups.toDF("a", "b"), groups
    for turn in count(1):
        rest = apart(rows, joined, turn)
        discard(rows)
        last = rest.agg(F.max("turn")).first()[0] or 0
        if turn <= last:
            met = documents.stored(meetings(rest, texts, turn, crowd), "line-links")
            found = found.unionAll(met)
        if turn >= last:
            return found
        rows, joined = rest, documents.stored(connected_components(met), "line-links")


def repeated_lines(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Every non-blank line with the line kept for it: (doc_id, line_no, keep_doc_id, keep_line_no, kept).

    A line without a near-copy keeps itself.  Null texts have no lines, and
    documents without an id are passed over.
    """
    key = ["key_a", "key_b"]
    found = lines(docs)
    shared = candidates(found)
    wanted = documents.stored(shared.select("key.*").distinct().withColumn("wanted", F.lit(True)), "line-keys")
    marked = found.join(documents.sent_if_small(wanted), key, "left")
    placed = documents.stored(marked.select("doc_id", "line_no", *key, F.when(F.col("wanted"), F.col("line")).alias("line")), "line-places")
    texts = placed.where("line IS NOT NULL").groupBy(*key).agg(F.min("line").alias("line")).select(F.struct(*key).alias("key"), "line")
    groups = connected_components(links(shared, documents.stored(texts, "line-texts"), crowd))
    groups = documents.stored(groups.select("node.*", F.col("component.key_a").alias("group_a"), F.col("component.key_b").alias("group_b")), "line-groups")

    group = ["group_a", "group_b"]
    grouped = placed.drop("line").join(documents.sent_if_small(groups), key, "left")
    grouped = grouped.select("doc_id", "line_no", F.coalesce("group_a", "key_a").alias("group_a"), F.coalesce("group_b", "key_b").alias("group_b"))
    first_in_doc = grouped.groupBy(*group, "doc_id").agg(F.min("line_no").alias("line_no"), F.count("*").alias("lines"))
    first = first_in_doc.groupBy(*group).agg(F.min("doc_id").alias("keep_doc_id"), F.min_by("line_no", "doc_id").alias("keep_line_no"), F.sum("lines").alias("lines"))
    repeated = documents.stored(first.where("lines > 1").drop("lines"), "line-keepers")
    keep_doc, keep_line = F.coalesce("keep_doc_id", "doc_id"), F.coalesce("keep_line_no", "line_no")
    return grouped.join(documents.sent_if_small(repeated), group, "left").select(
        "doc_id",
        "line_no",
        keep_doc.alias("keep_doc_id"),
        keep_line.alias("keep_line_no"),
        ((F.col("doc_id") == keep_doc) & (F.col("line_no") == keep_line)).alias("kept"),
    )


def drop_repeated(docs: DataFrame) -> DataFrame:
    """The documents with every repeated line removed except the one that is kept.

    Blank lines stay.  A document all of whose lines are kept elsewhere stays
    with an empty text; one without an id stays as it is.
    """
    gone = documents.free_name("gone", docs.columns)
    dropped = repeated_lines(docs).where(~F.col("kept")).groupBy("doc_id").agg(F.collect_set("line_no").alias(gone))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col(gone), i))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    dropped = documents.sent_if_small(documents.stored(dropped, "dropped-lines"))
    return docs.join(dropped, "doc_id", "left").withColumn("text", text).select(*docs.columns)


def line_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept line of every line in all documents."""
    return repeated_lines(documents.read(spark, tables_dir, "documents"))
