"""Shared steps of the text operators: tables, folds, bounded samples, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.types import StructField, StructType

from accesslens.session import stored

__all__ = ["fold_of", "free_name", "in_fold", "labelled_sample", "map_texts", "read", "sample_texts", "sent_if_small", "stored", "words"]

# Rows handled together inside one Arrow batch; keeps Python memory flat when texts are long.
ROWS_AT_ONCE = 1000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold_of(doc_id: Column, folds: int) -> Column:
    """A fixed fold number per document: the CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the document lies in the fold; a null id lies in none."""
    return F.coalesce(fold_of(doc_id, folds) == fold, F.lit(False))


def free_name(name: str, taken: list[str]) -> str:
    """`name`, with underscores added until it clashes with no column."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[[list], dict]],
    schema: str,
    keep: list[str],
    value: str | Column = "text",
) -> DataFrame:
    """Add columns computed from one column of each document, in Arrow batches.

    `start` runs once per task and returns a function from a list of values
    (null as None) to the new columns in `schema` order.  Only the columns in
    `keep` are carried along; a new column whose name is among them gets
    underscores added.  A column in `keep` is not sent to Python twice to be the
    value as well, and memory of finished batches is given back when a task ends,
    as idle workers stay.
    """
    kept = docs.select(*keep).schema
    added = docs.sparkSession.createDataFrame([], schema).schema
    names = [free_name(name, keep) for name in added.names]
    at_value = keep.index(value) if isinstance(value, str) and value in keep else len(keep)
    sent = [*keep] if at_value < len(keep) else [*keep, (F.col(value) if isinstance(value, str) else value).alias(free_name("value", keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                columns = function(from_arrow(batch.column(at_value)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(keep)], *(to_arrow(columns[f.name], f.dataType.simpleString()) for f in added)],
                    names=[*keep, *names],
                )
            whole = batch = columns = None
        pa.default_memory_pool().release_unused()

    renamed = [StructField(name, f.dataType) for name, f in zip(names, added, strict=True)]
    return docs.select(*sent).mapInArrow(run, StructType([*kept.fields, *renamed]))


ARROW_TYPES = {
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
}


def from_arrow(column: pa.Array) -> list:
    """Python values of a column; lists of numbers go through one flat list, which is much faster."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    ends = column.offsets.to_pylist()
    flat = column.values[ends[0] : ends[-1]].to_pylist() if column.values.null_count else column.values[ends[0] : ends[-1]].to_numpy().tolist()
    present = column.is_valid().to_pylist()
    return [flat[a - ends[0] : b - ends[0]] if valid else None for a, b, valid in zip(ends, ends[1:], present, strict=False)]


def to_arrow(values, kind: str) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, ARROW_TYPES[kind])


# Longest word taken as one, and how far its pieces overlap otherwise: one less than the longest n-gram.
WORD_CHARS, OVERLAP = 60, 4


def words(text: str) -> list[str]:
    """Words between spaces; a longer run, as in scripts written without spaces, comes in consecutive pieces.

    Pieces overlap so that every n-gram of the run lies in one of them.
    """
    found = text.split()
    if len(text) <= WORD_CHARS or max(map(len, found), default=0) <= WORD_CHARS:
        return found
    step = WORD_CHARS - OVERLAP
    return [w[i : i + WORD_CHARS] for w in found for i in range(0, max(len(w) - OVERLAP, 1), step)]


# Largest stored table that is sent to every executor: some tens of megabytes of keys.
BROADCAST_ROWS = 500_000


def sent_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of keys for broadcast if it has few rows; otherwise Spark shuffles both sides."""
    return F.broadcast(table) if table.count() <= rows else table


def sample_texts(docs: DataFrame, chosen: DataFrame, group: str, max_chars: int) -> list[Row]:
    """Whole texts (doc_id, text, group) of chosen documents (doc_id, group), within `max_chars` characters per group.

    This bounds the text that reaches the driver.  Where a group has more, its
    shorter texts are taken; it always keeps at least one.  Empty texts are left out.
    """
    sized = docs.select("doc_id", "text", F.length("text").alias("size")).where("size > 0")
    sizes = sized.select("doc_id", "size").join(F.broadcast(chosen), "doc_id").groupBy(group, "doc_id", "size").agg((F.col("size") * F.count("*")).alias("chars"))
    shortest_first = Window.partitionBy(group).orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = sizes.withColumn("so_far", F.sum("chars").over(shortest_first))
    fitting = so_far.where((F.col("so_far") <= max_chars) | (F.col("so_far") == F.col("chars"))).select("doc_id", "size", group)
    rows = sized.join(F.broadcast(fitting), ["doc_id", "size"]).select("doc_id", "text", group).collect()
    return sorted(rows, key=lambda r: (r.doc_id, r.text))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, per_class: int, max_chars: int) -> list[tuple[str, int]]:
    """A bounded training sample: at most `per_class` texts with label 1 and as many with 0.

    Rows are chosen by a hash of their id among those that `allowed` admits.
    The texts of a class hold at most `max_chars` characters together.
    """
    order = F.xxhash64("doc_id")
    usable = labels.where(F.col("doc_id").isNotNull() & allowed)
    chosen = [usable.where(F.col(label) == y).select("doc_id", F.lit(y).alias("y")).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    return [(r.text, r.y) for r in sample_texts(docs, chosen[0].unionAll(chosen[1]).distinct(), "y", max_chars)]
