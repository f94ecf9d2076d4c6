"""The prefix trie of conversations, with what sharing each subtree's turns would save.

Conversations that begin with the same turns share trie nodes.  Subtree figures come
from an Euler tour: every node has an arc in and an arc out, and each arc knows the
next.  Pointer jumping ranks this list: in each round an arc skips to where its
successor points, so twice as far as before, and all are placed after as many rounds
as the tour's length has binary digits.  Along the places, running totals of leaves and
savings are built, and the difference between a node's two arcs is its subtree.

No step gathers a node's children, its members or a subtree in one task, except that
the digest of a node's members reads them one after the other, as SHA-256 demands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame
from pyspark.sql.window import Window

from accesslens.llm import documents
from accesslens.llm.mixing import word_count
from accesslens.operators import ordering
from accesslens.session import discard

# Places of the tour that one task sums up, and children of a node that meet in one join key.
SLICE_PLACES = 100_000
MANY_CHILDREN = 10_000


def prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the keys of the prefix that it ends and of the one before.

    A prefix key combines hashes of (place, role, text) of all its turns, 128 bits in all.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), word_count(text).alias("words"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "a", "b")
    placed = plain.withColumn("depth", F.row_number().over(in_order).cast("bigint"))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    hashes = {n: F.xxhash64(F.col("depth"), F.col(n)) for n in ("a", "b")}
    keyed = placed.select("conv_id", "depth", "words", *(h.alias(f"own_{n}") for n, h in hashes.items()))
    keyed = keyed.select("*", *(F.bit_xor(f"own_{n}").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n in hashes), F.lead("depth").over(so_far).isNull().alias("last"))
    return keyed.select("conv_id", "depth", "words", "last", "a", "b", *(F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(f"above_{n}") for n in hashes))


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Numbered nodes: (no, conv_id, depth, n_convs, saved, a, b, above_a, above_b); siblings have consecutive numbers."""
    below = turns.groupBy("depth", "a", "b", "above_a", "above_b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"))
    everyone = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nowhere = F.lit(None).cast("bigint")
    root = everyone.select(F.lit(0).cast("bigint").alias("depth"), *(F.lit(0).cast("bigint").alias(n) for n in "ab"), nowhere.alias("above_a"), nowhere.alias("above_b"), "conv_id", "n_convs", F.lit(0).cast("bigint").alias("words"))
    nodes = below.unionByName(root).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).drop("words")
    order = [F.col(c).asc_nulls_first() for c in ("above_a", "above_b", "conv_id")]
    return documents.stored(ordering.numbered(nodes, order, "no", "trie-order"), "trie-nodes")


def tour(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """The next arc of each arc, as (arc, next); node n has arc 2n inwards and 2n + 1 outwards, and the last has no next."""
    entered = nodes.select("no").join(families.select("no", "first"), "no", "left")
    entered = entered.select((F.col("no") * 2).alias("arc"), F.coalesce(F.col("first") * 2, F.col("no") * 2 + 1).alias("next"))
    youngest = families.select(F.col("last").alias("no"), F.col("no").alias("parent"))
    left = nodes.select("no", "depth").join(youngest, "no", "left")
    onwards = F.when(F.col("depth") > 0, F.coalesce(F.col("parent") * 2 + 1, (F.col("no") + 1) * 2))
    return entered.unionAll(left.select((F.col("no") * 2 + 1).alias("arc"), onwards.alias("next")))


def ranked(arcs: DataFrame) -> DataFrame:
    """The number of arcs that follow each one, as (arc, after), by pointer jumping."""
    jumps = documents.stored(arcs.select("arc", "next", F.when(F.col("next").isNull(), 0).otherwise(1).cast("bigint").alias("after")), "tour")
    while not jumps.where("next IS NOT NULL").isEmpty():
        ahead = jumps.select(F.col("arc").alias("next"), F.col("next").alias("far"), F.col("after").alias("more"))
        further = jumps.join(ahead, "next", "left").select("arc", F.col("far").alias("next"), (F.col("after") + F.coalesce("more", F.lit(0))).alias("after"))
        done, jumps = jumps, documents.stored(further, "tour")
        discard(done)
    return jumps.select("arc", "after")


def subtree_totals(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """Leaves and savings of each node's subtree: (no, n_leaves, saved_tokens)."""
    places = ranked(tour(nodes, families))
    size = nodes.count() * 2
    leaves = nodes.join(families.select("no", "first"), "no", "left").select((F.col("no") * 2).alias("arc"), F.col("first").isNull().cast("bigint").alias("leaf"), "saved")
    placed = places.join(leaves, "arc", "left").select("arc", (F.lit(size) - F.col("after")).alias("place"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("leaf", "saved")))
    sliced = placed.withColumn(ordering.SLICE, F.expr(f"place div {SLICE_PLACES}"))
    totals = ordering.running_totals(sliced, [F.col("place")], {"leaves": F.col("leaf"), "savings": F.col("saved")})
    # Inwards, what the node itself adds is taken back, so that it counts for its subtree.
    inwards = F.col("arc") % 2 == 0

    def difference(total: str, own: str) -> Column:
        return F.sum(F.when(inwards, F.col(own) - F.col(total)).otherwise(F.col(total)))

    return totals.groupBy(F.expr("arc div 2").alias("no")).agg(difference("leaves", "leaf").alias("n_leaves"), difference("savings", "saved").alias("saved_tokens"))


def end_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, rising and joined by commas: (a, b, ends_sha256)."""
    ends = conversations.join(turns.where("last").select("conv_id", "a", "b"), "conv_id", "left")
    ends = ends.select(F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("b", F.lit(0)).alias("b"), F.col("conv_id").cast("bigint").alias("conv_id"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) == node:
                    state.update(b",%d" % conv_id)
                    continue
                if state:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(b"%d" % conv_id)
            yield rows(done)
            done = []
        if state:
            yield rows([(*node, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], k) for i, k in enumerate(kinds.values())], names=list(kinds))

    return ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of (conv_id, turn, role, text), the root without a text included.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (words that need not be stored or computed again when
    members share the subtree's turns) and ends_sha256.  `conversations` lists all
    conv_ids, for some may have no turns; it is read from `turns` if left out.

    Turns follow `turn`, null first, and equal numbers by role and a hash of the text.
    A null role or text counts as empty.  Rows without a conv_id are left out.  Without
    conversations there are no nodes.
    """
    everyone = (turns if conversations is None else conversations).select("conv_id").where("conv_id IS NOT NULL").distinct()
    found = documents.stored(prefixes(turns), "trie-prefixes")
    nodes = trie_nodes(found, everyone)
    above = nodes.where("depth > 0").groupBy("above_a", "above_b").agg(F.min("no").alias("first"), F.max("no").alias("last"), F.count("*").alias("n_children"))
    families = above.join(nodes.select("no", F.col("conv_id").alias("parent_conv_id"), F.col("a").alias("above_a"), F.col("b").alias("above_b")), ["above_a", "above_b"])
    families = documents.stored(families, "trie-families")

    # Siblings have consecutive numbers, so a block of numbers bounds how many meet one row of their parent.
    def block(number: str) -> Column:
        return F.expr(f"{number} div {MANY_CHILDREN}")

    parents = families.select("above_a", "above_b", "parent_conv_id", F.explode(F.sequence(block("first"), block("last"))).alias("block"))
    none = hashlib.sha256(b"").hexdigest()
    return (
        nodes.withColumn("block", block("no"))
        .join(parents, ["above_a", "above_b", "block"], "left")
        .join(families.select("no", "n_children"), "no", "left")
        .join(subtree_totals(nodes, families), "no")
        .join(end_digests(found, everyone), ["a", "b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
        )
    )
