"""Exact deduplication by Grace hashing.

Records are dealt by a hash of their content, and each bucket is resolved in
an open-addressing table that compares complete contents.  A bucket that
outgrows the table's memory is partitioned again into spill files by another
hash, as often as needed.

Equal texts are collapsed inside each input task first, so a text that a third
of all rows share crosses the network once per task.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyspark.sql.functions as F
import xxhash
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm import documents

TABLE_BYTES = 64 << 20
SPILL_FILES = 16
# (content, largest id or None, number of rows)
Record = tuple[bytes, int | None, int]


def normalised(text: bytes | None) -> bytes:
    """Content that decides equality: A to Z in lower case, all else as it is; null counts as empty."""
    return (text or b"").lower()


class ContentTable:
    """Open addressing with linear probing over complete contents."""

    def __init__(self, level: int = 0):
        self.level, self.bytes, self.used = level, 0, 0
        self.slots: list[list | None] = [None] * 1024

    def add(self, record: Record, may_grow: bool = True) -> bool:
        """Merge a record into its equal, or insert it; False if it is new and the table may not grow."""
        content, largest, rows = record
        code = xxhash.xxh3_64_intdigest(content, self.level)
        at, mask = code & (len(self.slots) - 1), len(self.slots) - 1
        while (slot := self.slots[at]) is not None:
            if slot[0] == code and slot[1] == content:
                if largest is not None and (slot[2] is None or largest > slot[2]):
                    slot[2] = largest
                slot[3] += rows
                return True
            at = (at + 1) & mask
        if not may_grow:
            return False
        self.slots[at] = [code, content, largest, rows]
        self.bytes += len(content) + 200
        self.used += 1
        if 2 * self.used > len(self.slots):
            self.rehash()
        return True

    def rehash(self) -> None:
        old = [slot for slot in self.slots if slot is not None]
        self.slots = [None] * (2 * len(self.slots))
        mask = len(self.slots) - 1
        for slot in old:
            at = slot[0] & mask
            while self.slots[at] is not None:
                at = (at + 1) & mask
            self.slots[at] = slot

    def records(self) -> Iterator[Record]:
        return ((slot[1], slot[2], slot[3]) for slot in self.slots if slot is not None)


def resolve(records: Iterable[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record per distinct content, with memory bounded by `table_bytes` and one record.

    Once the table is full, records that match none of its entries go to spill
    files by a hash of this level, and each file is resolved in turn.  Spill
    files belong to the running task, like Spark's own, and go when it ends.
    """
    table = ContentTable(level)
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        spills: dict[int, object] = {}
        for record in records:
            if not table.add(record, table.bytes < table_bytes):
                part = xxhash.xxh3_64_intdigest(record[0], 1000 + level) % SPILL_FILES
                if part not in spills:
                    spills[part] = open(os.path.join(folder, str(part)), "wb")
                pickle.dump(record, spills[part])
        yield from table.records()
        table = None
        for file in spills.values():
            file.close()
        for part in spills:
            yield from resolve(spilled(os.path.join(folder, str(part))), table_bytes, level + 1)


def spilled(path: str) -> Iterator[Record]:
    with open(path, "rb") as file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def collapse(records: Iterable[Record], table_bytes: int = TABLE_BYTES) -> Iterator[Record]:
    """Merge equal records that lie close together; what remains may still repeat."""
    table = ContentTable()
    for record in records:
        table.add(record)
        if table.bytes >= table_bytes:
            yield from table.records()
            table = ContentTable()
    yield from table.records()


def in_batches(rows: Iterable[tuple], schema: pa.Schema, sizes: int | None = None) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a few megabytes from rows; `sizes` is the place of a column of bytes."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += 100 + (len(row[sizes]) if sizes is not None else 0)
        if weight > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def repeated_contents(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Contents that several rows share, as (text_sha256, keep_id, group_size)."""
    dealt = pa.schema([("bucket", pa.int64()), ("content", pa.binary()), ("largest", pa.int64()), ("rows", pa.int64())])
    answer = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((normalised(text), doc_id, 1) for b in batches for doc_id, text in zip(*(c.to_pylist() for c in b.columns), strict=True))
        keyed = ((xxhash.xxh3_64_intdigest(r[0], 99) >> 1, *r) for r in collapse(rows, table_bytes))
        yield from in_batches(keyed, dealt, 1)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns[1:]), strict=True))
        groups = ((hashlib.sha256(c).hexdigest(), largest, n) for c, largest, n in resolve(rows, table_bytes) if n > 1)
        yield from in_batches(groups, answer)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    buckets = texts.mapInArrow(deal, "bucket bigint, content binary, largest bigint, rows bigint").repartition("bucket")
    return buckets.mapInArrow(settle, "text_sha256 string, keep_id bigint, group_size bigint")


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group of every document, as (doc_id, keep_id, group_size, kept, text_sha256).

    Of equal texts the row with the largest id stays.  Null texts count as
    empty.  Rows without an id never win against rows with one; rows that share
    both text and the winning id are one document and are all marked as kept.
    """

    def start():
        return lambda texts: {"text_sha256": [hashlib.sha256(normalised(t)).hexdigest() for t in texts]}

    named = documents.map_texts(docs, start, "text_sha256 string", ["doc_id"], F.col("text").cast("binary"))
    shared = documents.stored(repeated_contents(docs, table_bytes), "repeated-contents")
    found = named.join(shared, "text_sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-duplicate group of every document."""
    return exact_duplicates(documents.read(spark, tables_dir, "documents"))
