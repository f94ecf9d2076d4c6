"""Share reports kept current while log lines stream in.

Each micro-batch is counted into a stored daily rollup (see
`accesslens.plans.rollups.apply_batch`).  The ranges of counted lines are
stored with it, so a line delivered again counts once however late it comes,
and a late line is never dropped.  No streaming state grows in memory, and
countries and agents are looked up once per distinct value in a batch.

* `start_running_report` also publishes ranked, apportioned shares and the line
  accounting after every batch.
* `start_partial_rollups` only keeps the rollup current.

Both resume from their checkpoint after a stop without double counting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators import parse
from accesslens.operators.counts import accounting_from_counts, placed_counts
from accesslens.operators.dimensions import Dimension, Enrichment
from accesslens.operators.shares import shares
from accesslens.plans.rollup_store import read_days
from accesslens.plans.rollups import apply_batch

LINES_SCHEMA = "source string, line_no bigint, value string, ingested_at timestamp"


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered log lines arriving as Parquet files in a folder; by default each batch takes all new files."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def running_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """(key, value, count) over all days of a stored rollup."""
    rollup = read_days(spark, f"{state_dir}/rollup")
    return rollup.groupBy(F.col("dimension").alias("key"), "value").agg(F.sum("count").alias("count"))


def publish(counts: DataFrame, dims: Sequence[Dimension], out_dir: str, top_n: int | None = None, other_label: str = "Other") -> None:
    """Write the shares and line accounting of the counts so far (replacing the last)."""
    rows = placed_counts(counts, dims).cache()
    shares(rows.where("dimension_position > 0"), top_n, other_label).write.mode("overwrite").parquet(f"{out_dir}/shares")
    accounting_from_counts(rows).write.mode("overwrite").parquet(f"{out_dir}/accounting")
    rows.unpersist()


def start_running_report(
    lines: DataFrame,
    dims: Sequence[Dimension],
    enrich: Enrichment,
    out_dir: str,
    checkpoint_dir: str,
    layout: parse.Layout = parse.combined_layout,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the running report; shares and accounting appear under `out_dir`, with the rollup they come from."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        apply_batch(spark, f"{out_dir}/state", batch_id, batch, dims, enrich, layout)
        publish(running_counts(spark, f"{out_dir}/state"), dims, out_dir)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(update)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def published_shares(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/shares")


def published_accounting(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/accounting")


def start_partial_rollups(
    spark: SparkSession,
    lines: DataFrame,
    dims: Sequence[Dimension],
    enrich: Enrichment,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start writing one raw rollup per micro-batch, merged per day under `state_dir`."""
    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: apply_batch(spark, state_dir, batch_id, batch, dims, enrich))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
