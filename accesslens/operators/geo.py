"""Country lookup from a table of CIDR networks.

The networks (network, country) may overlap: a /24 can sit inside a /16 with
another country, and the longest prefix decides.  The lookup runs in three
Spark steps:

1. `network_blocks` parses and validates every network.
2. `flatten_networks` turns the nested blocks into disjoint address runs,
   each answered by its most specific block.  Nesting is found with
   equi-joins on the masked address (one candidate per distinct prefix
   length), so no step compares all pairs of networks.
3. `GeoIndex` places each run in address buckets (a hex prefix of the key)
   and joins addresses on (family, bucket) plus a range test.  Runs are
   disjoint, so an address matches at most one run and the join never
   changes the row count.  A run spanning many fine buckets is placed at a
   coarser bucket level instead, so the index stays at most
   MAX_BUCKETS_PER_RUN times the number of runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.functions import address as A
from accesslens.session import shared_dir

# Bucket levels, as hex digits of the address key, finest first.  A run is
# placed at the finest level at which it spans at most MAX_BUCKETS_PER_RUN
# buckets; level 0 is one bucket for the whole family.
LEVELS = {4: [4, 2, 0], 6: [12, 8, 4, 0]}
MAX_BUCKETS_PER_RUN = 256

# Largest index (rows) that is broadcast to every task.  Beyond it, distinct
# client addresses are looked up with a shuffle join on (family, bucket) and
# joined back.
BROADCAST_INDEX_ROWS = 500_000


def network_blocks(networks: DataFrame) -> DataFrame:
    """Valid networks with family, prefix length and first/last address keys."""
    parsed = networks.select("network", "country", A.network_parts(F.col("network")).alias("p"))
    return parsed.where(F.col("p.family").isNotNull()).select(
        "network",
        "country",
        F.col("p.family").alias("family"),
        F.col("p.length").alias("length"),
        F.col("p.first").alias("first"),
        F.col("p.last").alias("last"),
        F.col("p.before").alias("before"),
        F.col("p.after").alias("after"),
    )


def ancestors(blocks: DataFrame) -> DataFrame:
    """(family, child, child_length, ancestor, a_length) for every strict nesting.

    A block's ancestor of length L is the listed block whose first address
    equals the block's address masked to L bits.
    """
    lengths = blocks.select("family", F.col("length").alias("a_length")).distinct()
    candidates = (
        blocks.join(F.broadcast(lengths), "family")
        .where(F.col("a_length") < F.col("length"))
        .select(
            "family",
            F.col("network").alias("child"),
            F.col("length").alias("child_length"),
            "a_length",
            A.network_of(F.col("family"), F.col("first"), F.col("a_length")).alias("a_first"),
        )
    )
    parents = blocks.select(
        "family",
        F.col("length").alias("a_length"),
        F.col("first").alias("a_first"),
        F.col("network").alias("ancestor"),
    )
    return candidates.join(parents, ["family", "a_length", "a_first"]).select(
        "family", "child", "child_length", "ancestor", "a_length"
    )


def nested_networks(blocks: DataFrame) -> DataFrame:
    """Networks that lie strictly inside another listed network."""
    return ancestors(blocks).select(F.col("child").alias("network")).distinct()


def flatten_networks(blocks: DataFrame) -> DataFrame:
    """Disjoint runs (network, family, first, last, country) of the blocks.

    Every address held by some block is answered by the holding block with
    the longest prefix; each row is a maximal run of addresses with the same
    answering block: the parts of a block between its direct children.  A
    block listed twice under two spellings answers through the first
    spelling in text order.
    """
    blocks = (
        blocks.withColumn("_dup", F.row_number().over(Window.partitionBy("family", "length", "first").orderBy("network")))
        .where("_dup = 1")
        .drop("_dup")
    )
    anc = ancestors(blocks)
    # The direct parent is the ancestor with the longest prefix.
    parent = anc.groupBy("family", "child").agg(F.max_by("ancestor", "a_length").alias("parent"))
    p = blocks.select(F.col("network").alias("parent"), F.col("first").alias("p_first"), F.col("last").alias("p_last"))
    kids = parent.join(blocks.select(F.col("network").alias("child"), "first", "before", "after"), "child").join(p, "parent")
    by_parent = Window.partitionBy("parent").orderBy("first")
    kids = kids.select(
        "family",
        "parent",
        "p_first",
        "p_last",
        "first",
        "before",
        "after",
        F.lag("after").over(by_parent).alias("prev_after"),
        F.lead("first").over(by_parent).alias("next_first"),
        F.row_number().over(by_parent).alias("_i"),
    )
    # A parent's own addresses: before its first child, between children,
    # and after its last child.
    before = kids.select(
        "family",
        F.col("parent").alias("network"),
        F.when(F.col("_i") == 1, F.col("p_first")).otherwise(F.col("prev_after")).alias("first"),
        F.col("before").alias("last"),
    )
    after = kids.where(F.col("next_first").isNull()).select(
        "family",
        F.col("parent").alias("network"),
        F.col("after").alias("first"),
        F.col("p_last").alias("last"),
    )
    gaps = before.unionByName(after).where(
        F.col("first").isNotNull() & F.col("last").isNotNull() & (F.col("first") <= F.col("last"))
    )
    childless = blocks.join(parent.select(F.col("parent").alias("network")).distinct(), "network", "left_anti").select(
        "family", "network", "first", "last"
    )
    runs = gaps.unionByName(childless)
    return runs.join(blocks.select("network", "country"), "network").select(
        "network", "family", "first", "last", "country"
    )


def _bucket_number(key: Column, digits: int) -> Column:
    return F.conv(F.substring(key, 1, digits), 16, 10).cast("bigint")


def range_index(runs: DataFrame) -> DataFrame:
    """Runs placed in address buckets: (family, digits, bucket, first, last, network, country).

    One pass: each run picks its bucket level, then is exploded into the
    buckets it spans at that level (a single empty bucket at level 0).
    """
    fam = F.col("family")
    level = None
    for family, levels in LEVELS.items():
        chosen = F.lit(levels[-1])
        for digits in reversed(levels[:-1]):
            span = _bucket_number(F.col("last"), digits) - _bucket_number(F.col("first"), digits) + 1
            chosen = F.when(span <= MAX_BUCKETS_PER_RUN, F.lit(digits)).otherwise(chosen)
        level = F.when(fam == family, chosen) if level is None else level.when(fam == family, chosen)
    leveled = runs.where(fam.isin(*LEVELS)).withColumn("digits", level)
    d = F.col("digits")
    lo = F.conv(F.substring(F.col("first"), F.lit(1), d), 16, 10).cast("bigint")
    hi = F.conv(F.substring(F.col("last"), F.lit(1), d), 16, 10).cast("bigint")
    numbers = F.when(d == 0, F.array(F.lit(0).cast("bigint"))).otherwise(F.sequence(lo, hi))
    exploded = leveled.select("*", F.explode(numbers).alias("_b"))
    bucket = F.when(d == 0, F.lit("")).otherwise(F.lpad(F.lower(F.hex(F.col("_b"))), d, F.lit("0")))
    return exploded.select("family", "digits", bucket.alias("bucket"), "first", "last", "network", "country")


@dataclass
class GeoIndex:
    """A bucketed, disjoint range index over geo networks, ready for joins."""

    index: DataFrame
    levels: list[tuple[int, int]]
    broadcastable: bool

    @classmethod
    def build(cls, networks: DataFrame) -> "GeoIndex":
        """Index a (network, country) table.

        The index is bounded by the networks, not by the traffic.  It is
        checkpointed to the shared folder once; its row count per level then
        decides the join plan.
        """
        shared_dir(networks.sparkSession)
        blocks = network_blocks(networks).checkpoint()
        index = range_index(flatten_networks(blocks)).checkpoint()
        stats = index.groupBy("family", "digits").count().collect()
        rows = sum(r["count"] for r in stats)
        levels = sorted({(r["family"], r["digits"]) for r in stats}, key=lambda x: (x[0], -x[1]))
        return cls(index, levels, rows <= BROADCAST_INDEX_ROWS)

    def _join_index(self, work: DataFrame) -> tuple[DataFrame, Column, Column]:
        found = []
        for i, (family, digits) in enumerate(self.levels):
            side = self.index.where((F.col("family") == family) & (F.col("digits") == digits)).select(
                F.col("family").alias(f"_g{i}"),
                F.col("bucket").alias(f"_b{i}"),
                F.col("first").alias(f"_f{i}"),
                F.col("last").alias(f"_l{i}"),
                F.col("country").alias(f"_c{i}"),
                F.col("network").alias(f"_n{i}"),
            )
            if self.broadcastable:
                side = F.broadcast(side)
            cond = (
                (F.col("_fam") == F.col(f"_g{i}"))
                & (F.substring(F.col("_key"), 1, digits) == F.col(f"_b{i}"))
                & F.col("_key").between(F.col(f"_f{i}"), F.col(f"_l{i}"))
            )
            work = work.join(side, cond, "left").drop(f"_g{i}", f"_b{i}", f"_f{i}", f"_l{i}")
            found.append(i)
        none = F.lit(None).cast("string")
        country = F.coalesce(*[F.col(f"_c{i}") for i in found], none) if found else none
        network = F.coalesce(*[F.col(f"_n{i}") for i in found], none) if found else none
        return work, country, network

    def lookup(self, df: DataFrame, ip_col: str = "ip", out_col: str = "country", with_network: bool = False) -> DataFrame:
        """`df` plus the country of `ip_col` (null when unknown); row count unchanged.

        With `with_network`, also `_network` (the answering block, null when
        none) and `_family` (null when the text is not an address).

        A broadcast index is joined to every row directly, so `df` is never
        shuffled.  A larger index is joined with the distinct addresses only,
        and the answers are joined back on the address text.
        """
        extra_names = ["_network", "_family"] if with_network else []
        if self.broadcastable:
            work = A.with_address(df, ip_col, "_ip").withColumnsRenamed({"_ip_family": "_fam", "_ip_key": "_key"})
            work, country, network = self._join_index(work)
            extra = [network.alias("_network"), F.col("_fam").alias("_family")] if with_network else []
            return work.select(*df.columns, country.alias(out_col), *extra)
        distinct = df.select(F.col(ip_col).alias("_ip_text")).distinct()
        work = A.with_address(distinct, "_ip_text", "_ip").withColumnsRenamed({"_ip_family": "_fam", "_ip_key": "_key"})
        work, country, network = self._join_index(work)
        answers = work.select("_ip_text", country.alias(out_col), network.alias("_network"), F.col("_fam").alias("_family"))
        joined = df.join(answers, df[ip_col].eqNullSafe(answers["_ip_text"]), "left")
        return joined.select(*df.columns, out_col, *extra_names)
