"""Connected components of a link table: union-find as repeated Spark joins."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from accesslens.llm import documents
from accesslens.session import discard


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as (node, component).

    `links` has two columns of one orderable type; direction, repeats, loops
    and nulls do not matter.  Large-star and small-star steps (Kiveris et al.,
    2014) alternate until every node points at its component's smallest one.
    Each round is written to the shared folder.  Minima are combined before
    rows are exchanged, so a node with very many links is no bottleneck.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node > to").distinct()
    edges, before = documents.stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select("node", F.col("to").alias("component")).unionAll(
                edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            )
        before, done = state, edges
        edges = documents.stored(small_star(large_star(edges)), "links")
        discard(done)


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest neighbour, or to the node itself."""
    both = edges.unionAll(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("root"))
    return both.join(smallest, "node").where("to > node").select(F.col("to").alias("node"), F.col("root").alias("to")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("to").alias("root"))
    moved = edges.join(smallest, "node").where("to > root").select(F.col("to").alias("node"), F.col("root").alias("to"))
    return moved.unionAll(smallest.select("node", F.col("root").alias("to"))).distinct()
