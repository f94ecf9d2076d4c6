"""A share report kept current while log text files land in a folder.

Each file is read once.  Its batch is counted on its own and added to the counts
of the batch before, which are stored per batch: a batch that runs again after a
stop replaces its own counts and adds to the same ones as the first time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators import parse
from accesslens.operators.counts import labelled_counts, raw_counts
from accesslens.operators.dimensions import Dimension, Enrichment
from accesslens.plans.rollup_store import stored_table
from accesslens.streaming.health import read_file_stream
from accesslens.streaming.running import publish, published_accounting, published_shares

COUNTS_SCHEMA = "key string, value string, count bigint, batch bigint"


def add_batch(lines: DataFrame, batch: int, dims: Sequence[Dimension], enrich: Enrichment, path: str, layout: parse.Layout) -> DataFrame:
    """Counts (key, value, count) up to and including this batch, stored under `path`."""
    spark = lines.sparkSession
    counts = labelled_counts(raw_counts(parse.parse_lines(lines, layout), dims), dims, enrich).select("key", "value", "count")
    stored = stored_table(spark, path, COUNTS_SCHEMA)
    before = None if stored is None else stored.where(F.col("batch") < batch).agg(F.max("batch")).first()[0]
    if before is not None:
        counts = counts.unionByName(stored.where(F.col("batch") == before).drop("batch"))
    total = counts.groupBy("key", "value").agg(F.sum("count").cast("bigint").alias("count"))
    total.write.mode("overwrite").parquet(f"{path}/batch={batch}")
    return stored_table(spark, path, COUNTS_SCHEMA).where(F.col("batch") == batch).drop("batch")


def start_log_report(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    checkpoint_dir: str,
    dims: Sequence[Dimension],
    enrich: Enrichment,
    top_n: int | None = None,
    other_label: str = "Other",
    layout: parse.Layout = parse.combined_layout,
    available_now: bool = False,
) -> StreamingQuery:
    """Start watching `folder`; shares and line counts appear under `out_dir` after each batch.

    Equal lines all count, as each stands at a place of its own in the files.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        publish(add_batch(batch, batch_id, dims, enrich, f"{out_dir}/counts", layout), dims, out_dir, top_n, other_label)

    writer = read_file_stream(spark, folder).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(update)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def published_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published shares with the line counts on every row."""
    rows = published_shares(spark, out_dir)
    counted = published_accounting(spark, out_dir).first()
    return rows.select(*[F.lit(n).cast("bigint").alias(name) for name, n in counted.asDict().items()], *rows.columns)
