"""Mixing sources to target weights, exactly and repeatably.

Each source owes the mix a number of words.  Its documents are dealt at random
into blocks; whole passes over the blocks and a last, partial pass make up the
quota, cut inside one block between documents.  What that block leaves open is
filled from the source's unused blocks until no document fits.  A splitting tree then
divides the drawn blocks among output shards: each node halves its shards and
draws how many blocks of every source go left, without replacement, which is a
multivariate hypergeometric draw.  So every shard holds its exact number of
blocks and a fair sample of the sources, no block is drawn twice in a pass, and
only block counts, never documents, pass through the tree.  Inside a shard
documents are shuffled by a hash.

Everything is DataFrame expressions.  Choices follow from hashes of the ids,
so reruns agree.  Sources may number a hundred thousand, not millions.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.window import Window

from accesslens.llm import documents

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
# Fewest output shards, and words in each before there are more.
SHARDS = 64
SHARD_WORDS = 250_000_000
BLOCK_WORDS = 50_000
MAX_BLOCKS = 4096
SEED = 20_11
PIECE = 250

# How many blocks of each source in `quotas` go to the left half of a node: one block after
# the other goes left with probability (open places on the left) / (blocks still waiting).
# Sources are taken in pieces, since adding to an array copies it.
LEFT_QUOTAS = f"""
flatten(aggregate(
  transform(sequence(0, size(quotas) div {PIECE}), i -> slice(quotas, i * {PIECE} + 1, {PIECE})),
  named_struct('open', room, 'waiting', total, 'pieces', CAST(array() AS ARRAY<ARRAY<BIGINT>>)),
  (nodes, piece) -> aggregate(
    piece,
    named_struct('open', nodes.open, 'waiting', nodes.waiting, 'taken', CAST(array() AS ARRAY<BIGINT>)),
    (node, quota) -> aggregate(
      array_repeat(0, CAST(quota AS INT)),
      named_struct('open', node.open, 'waiting', node.waiting, 'taken', 0L),
      (draw, _) -> named_struct(
        'open', draw.open - IF(pmod(xxhash64({SEED}, shard, width, draw.waiting), draw.waiting) < draw.open, 1L, 0L),
        'waiting', draw.waiting - 1L,
        'taken', draw.taken + IF(pmod(xxhash64({SEED}, shard, width, draw.waiting), draw.waiting) < draw.open, 1L, 0L)),
      draw -> named_struct('open', draw.open, 'waiting', draw.waiting, 'taken', array_append(node.taken, draw.taken))),
    node -> named_struct('open', node.open, 'waiting', node.waiting, 'pieces', array_append(nodes.pieces, node.taken))),
  nodes -> nodes.pieces))
"""


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words each source owes: (source, source_no, source_size, target).

    All sources together owe as many words as they have.  They share by weight,
    in order of their names with null last; none owes more than `max_passes`
    times its own words, and what it can't take goes to the others by weight.
    The common level (words per unit of weight) is found in one pass: with
    sources in the order in which they hit their ceiling, it is the highest
    level that the remaining words and weights give at any of them.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no"), F.lit(len(weights))) + 1).cast("int"))
    named = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(everything) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("ceiling", F.lit(float(max_passes)) * F.col("source_size"))
    )
    order = Window.orderBy(F.col("ceiling") / F.col("weight"), "source_no")
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    words_left = F.sum("source_size").over(whole) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = named.withColumn("level", words_left / weights_left)
    target = F.least("ceiling", F.col("weight") * F.max("level").over(whole))
    return levelled.select("source", "source_no", "source_size", target.alias("target"))


def shard_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Split block counts (source_no, blocks) among a power of two of shards: (shard, source_no, blocks)."""
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("source_no", "blocks"))).alias("all"))
    nodes = nodes.select(F.lit(0).alias("shard"), F.lit(shards).alias("width"), F.col("all.source_no").alias("sources"), F.col("all.blocks").alias("quotas"))
    width = shards
    while width > 1:
        total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda a, q: a + q)
        nodes = nodes.withColumn("total", total).withColumn("room", F.expr("(total + pmod(shard, 2)) div 2"))
        nodes = nodes.withColumn("left", F.expr(LEFT_QUOTAS))
        width //= 2
        right = F.zip_with("quotas", "left", lambda q, taken: q - taken)
        halves = F.array(F.struct(F.col("shard"), F.col("left").alias("quotas")), F.struct((F.col("shard") + width).alias("shard"), right.alias("quotas")))
        nodes = nodes.select("sources", F.inline(halves)).withColumn("width", F.lit(width))
    return nodes.select("shard", F.inline(F.arrays_zip(F.col("sources").alias("source_no"), F.col("quotas").alias("blocks"))))


def fill_cut(rows: DataFrame, rounds: int = 8) -> DataFrame:
    """Mark as `fits` the documents that fill each cut block's remaining words, `cut`.

    Documents are taken in random order while they fit.  Each further round
    goes on with those that still fit into what is left, so that one long
    document at the end leaves no gap.
    """
    block = Window.partitionBy("source_no", "block")
    shuffled = block.orderBy(F.xxhash64(F.lit(SEED + 1), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("fits", F.lit(False))
    for _ in range(rounds):
        rows = rows.withColumn("gap", F.col("cut") - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(block))
        rows = rows.withColumn("next", ~F.col("fits") & (F.col("size") <= F.col("gap")))
        so_far = F.sum(F.when(F.col("next"), F.col("size")).otherwise(0)).over(shuffled)
        rows = rows.withColumn("fits", F.col("fits") | (F.col("next") & (so_far <= F.col("gap"))))
    return rows


def fill_last_pass(rows: DataFrame) -> DataFrame:
    """Mark as `fits` the documents that fill the words, `cut`, which each source's last pass lacks.

    The blocks are tried in order, each time the first that has a document for
    what is left, until no document of the source fits.
    """
    columns = [*rows.columns, "fits"]
    rows = documents.stored(rows.withColumn("fits", F.lit(False)), "last-pass")
    while True:
        room = rows.groupBy("source_no").agg((F.max("cut") - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0))).alias("room"))
        fitting = rows.join(room, "source_no").where("NOT fits AND size > 0 AND size <= room")
        turns = documents.stored(fitting.groupBy("source_no").agg(F.min("block").alias("at"), F.max("room").alias("room")), "open-blocks")
        if turns.isEmpty():
            return rows
        placed = rows.join(turns, "source_no", "left").withColumn("turn", F.coalesce(~F.col("fits") & (F.col("block") == F.col("at")), F.lit(False)))
        filled = fill_cut(placed.where("turn").withColumn("lacking", F.col("cut")).withColumn("cut", F.col("room")))
        filled = filled.drop("cut").withColumnRenamed("lacking", "cut")
        rows = documents.stored(placed.where("NOT turn").select(*columns).unionAll(filled.select(*columns)), "last-pass")


def shards_for(words: int) -> int:
    """Shards for a corpus of so many words: a power of two that grows with it."""
    return max(SHARDS, 1 << (words // SHARD_WORDS).bit_length())


def drawn_documents(docs: DataFrame, shards: int | None = None, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """What the mix takes of every document: (doc_id, source, size, source_size, target, draws).

    `draws` lists (pass, shard) once per copy in the mix and is empty for
    documents left out.  Without `shards`, their number follows from the words.  A document's size is its number of words; a null text
    has none.  Rows that share an id are drawn alike or, at the cut, one by one.
    """
    sized = documents.stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    shards = shards or shards_for(sized.agg(F.sum("size")).first()[0] or 0)
    sources = source_targets(sized, weights, max_passes)
    blocks = F.greatest(F.lit(1), F.least(F.lit(max(MAX_BLOCKS, 4 * shards)), F.ceil(F.col("source_size") / BLOCK_WORDS)))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("n_blocks", blocks).withColumn("passes", passes.cast("int"))
    sources = documents.stored(sources.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")).withColumnRenamed("source", "name"), "source-targets")
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("block", F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), "n_blocks"))

    # A block is in every whole pass, and in the last one if its words still fit; one block per source is cut.
    in_order = Window.partitionBy("source_no").orderBy("block")
    block_words = placed.groupBy("source_no", "block", "passes", "rest").agg(F.sum("size").alias("words"))
    block_words = block_words.withColumn("left", F.col("rest") - F.sum("words").over(in_order) + F.col("words"))
    last = F.when(F.col("left") > 0, F.col("passes") + 1).otherwise(F.col("passes"))
    slots = block_words.select("source_no", "block", "left", "words", "passes", F.explode(F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).alias("pass"), last.alias("last"))
    slots = slots.where(F.col("pass") <= F.col("last"))
    slots = slots.withColumn("place", F.row_number().over(Window.partitionBy("source_no").orderBy("pass", "block")).cast("bigint"))
    slots = documents.stored(slots, "drawn-blocks")
    shares = shard_quotas(slots.groupBy("source_no").agg(F.count("*").alias("blocks")), shards)
    end = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    shares = shares.withColumn("end", end).where("blocks > 0")
    places = shares.select("source_no", "shard", F.explode(F.expr("sequence(end - blocks + 1, end)")).alias("place"))
    drawn = slots.join(places, ["source_no", "place"]).groupBy("source_no", "block").agg(
        F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("draws"),
        F.max(F.when((F.col("pass") > F.col("passes")) & (F.col("left") < F.col("words")), F.col("left"))).alias("cut"),
    )
    drawn = documents.stored(drawn, "block-draws")

    # Documents that fill the last pass from later blocks go to the shard of the cut block.
    cuts = drawn.where("cut IS NOT NULL").select("source_no", F.col("block").alias("cut_block"), "cut", F.element_at("draws", -1).alias("last_draw"))
    found = placed.join(drawn.drop("cut"), ["source_no", "block"], "left").join(cuts, "source_no", "left")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    nothing = F.expr("CAST(array() AS ARRAY<STRUCT<pass: INT, shard: INT>>)")
    draws = F.coalesce("draws", nothing)
    whole = found.where("cut IS NULL OR block < cut_block").select(*columns, draws.alias("draws"))
    cut = found.where("block >= cut_block").withColumn("draws", F.filter(draws, lambda d: d["pass"] <= F.col("passes")))
    cut = fill_last_pass(cut.select(*columns, "source_no", "block", "cut", "draws", "last_draw"))
    cut = cut.select(*columns, F.when(F.col("fits"), F.array_append("draws", F.col("last_draw"))).otherwise(F.col("draws")).alias("draws"))
    return whole.unionAll(cut)


def mix(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """The mixed corpus: one row per drawn copy, with the columns of `docs`, dealt to shards and shuffled in each.

    Partition i of the result is shard i.  Rows without an id are drawn alike,
    as rows that share an id are.
    """
    draws, copy, key = (documents.free_name(n, docs.columns) for n in ("draws", "copy", "drawn_id"))
    drawn = drawn_documents(docs, shards).where(F.size("draws") > 0).dropDuplicates(["doc_id"]).select(F.col("doc_id").alias(key), F.col("draws").alias(draws))
    drawn = documents.stored(drawn, "drawn-documents")
    last = drawn.select(F.explode(F.col(draws)["shard"]).alias("shard")).agg(F.max("shard")).first()[0]
    shards = 1 if last is None else last + 1
    drawn = documents.sent_if_small(drawn)
    copies = docs.join(drawn, F.col("doc_id").eqNullSafe(F.col(key))).select(*docs.columns, F.explode(draws).alias(copy))
    dealt = copies.repartitionById(shards, F.col(copy)["shard"])
    return dealt.sortWithinPartitions(F.xxhash64(F.lit(SEED), "doc_id", F.col(copy)["pass"])).select(*docs.columns)


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, against its source's target."""
    drawn = drawn_documents(documents.read(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.size("draws")).cast("bigint")
    return drawn.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.size("draws").alias("copies"))
