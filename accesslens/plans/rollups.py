"""Stored daily rollups: raw category counts per day, kept current and merged.

A rollup row is (day, dimension key, label, count), where day is the date in
the log file's path and the hidden key `lines` counts parsed and skipped
lines.  Counts are raw (no ranking, folding or percentages), so rollups of
any set of days or batches add up to one pass over their lines; reports
rank, fold and apportion only after merging.

Incremental upkeep works in batches of deliveries.  Each batch stores

* which lines it counted, as ranges of line numbers per source
  (`seen/batch=B/day=D`), so a line delivered again in a later batch is not
  counted twice; what is stored grows with gaps in the deliveries, not with lines;
* its own counts (`deltas/batch=B/day=D`).

The rollup of every day a batch touched is then rebuilt from that day's deltas
and replaced in the store of current days (see `rollup_store`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.functions import labels as L
from accesslens.operators import parse
from accesslens.operators.counts import labelled_counts, placed_counts, raw_counts
from accesslens.operators.dimensions import Dimension, Enrichment, resolve
from accesslens.operators.shares import shares
from accesslens.plans.common import LOG_LINES, Tables
from accesslens.plans.rollup_store import ROLLUP_SCHEMA, current_days, read_days, stored_table, write_days
from accesslens.session import new_work_dir, shared_dir
from accesslens.sources.lines import LINE_KEY, spread_lines

ROLLUP_KEYS = ["country", "os", "browser", "method", "status"]
SEEN_SCHEMA = "source string, block bigint, first bigint, last bigint, batch bigint, day date"
# Line numbers are compared inside blocks of this size, so that no source is one join key.
BLOCK_LINES = 10_000


def rollup_counts(
    lines: DataFrame, dims: Sequence[Dimension], enrich: Enrichment, layout: parse.Layout = parse.combined_layout
) -> DataFrame:
    """(day, dimension, value, count) of de-duplicated lines, with the `lines` key."""
    staged = parse.parse_lines(lines, layout).dropDuplicates(LINE_KEY)
    staged = staged.withColumn("day", L.day_of_source(F.col("source")))
    counted = labelled_counts(raw_counts(staged, dims, ["day"], repeated=False), dims, enrich, ["day"])
    return counted.select("day", F.col("key").alias("dimension"), "value", F.col("count").cast("bigint").alias("count"))


def build_rollup(t: Tables) -> str:
    """Path of the access logs' rollup; it is built where none is stored for the tables as they are now."""
    inputs = t.fingerprint(LOG_LINES, "geo_networks", "agent_rules")
    path = f"{shared_dir(t.spark)}/accesslens/daily-rollup/{inputs}"
    if not current_days(t.spark, path)[1]:
        dims = resolve(ROLLUP_KEYS)
        write_days(rollup_counts(spread_lines(t.table(LOG_LINES)), dims, t.enrichment(dims)), path, only=True)
    return path


def partial_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored per-day rollup of the access logs."""
    return read_days(spark, build_rollup(Tables(spark, tables_dir)))


def uncounted(lines: DataFrame, state_dir: str, batch: int) -> DataFrame:
    """The lines that no earlier batch has counted, with their day and block."""
    block = F.floor(F.col("line_no") / BLOCK_LINES).cast("bigint")
    keyed = lines.select(*LINE_KEY, "value", L.day_of_source(F.col("source")).alias("day"), block.alias("block"))
    seen = stored_table(lines.sparkSession, f"{state_dir}/seen", SEEN_SCHEMA)
    if seen is None:
        return keyed
    # Only the batch's own days are read back; a source without a date has the day null.
    arrived = [r["day"] for r in keyed.select("day").distinct().collect()]
    same_day = F.col("day").isin([d for d in arrived if d is not None]) | (F.col("day").isNull() & F.lit(None in arrived))
    ranges = seen.where((F.col("batch") < batch) & same_day).select(F.col("source").alias("_source"), F.col("block").alias("_block"), "first", "last")
    covers = (F.col("source") == F.col("_source")) & (F.col("block") == F.col("_block")) & F.col("line_no").between(F.col("first"), F.col("last"))
    return keyed.join(ranges, covers, "left_anti")


def line_ranges(keyed: DataFrame) -> DataFrame:
    """Runs of consecutive line numbers: (source, block, first, last, day), cut at block borders."""
    in_block = Window.partitionBy("source", "block").orderBy("line_no")
    lines = keyed.select("source", "block", "day", "line_no").distinct()
    runs = lines.withColumn("run", F.col("line_no") - F.row_number().over(in_block))
    return runs.groupBy("source", "block", "day", "run").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last")).drop("run")


def _replace_parts(rows: DataFrame, batch: int, path: str) -> None:
    """Store what one batch adds, by batch and day; a rerun of the batch replaces it."""
    parts = rows.withColumn("batch", F.lit(batch).cast("bigint")).repartition("day")
    parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "day").parquet(path)


def apply_batch(
    spark: SparkSession,
    state_dir: str,
    batch: int,
    lines: DataFrame,
    dims: Sequence[Dimension],
    enrich: Enrichment,
    layout: parse.Layout = parse.combined_layout,
) -> None:
    """Count one batch of deliveries into the rollup under `state_dir`.

    Lines already counted by an earlier batch are skipped; the days the
    remaining lines belong to are rebuilt from their deltas.  Rerunning the
    same batch replaces its own outputs, so a stop at any point is safe.
    No text of the lines is stored.
    """
    fresh = uncounted(lines, state_dir, batch)
    _replace_parts(line_ranges(fresh), batch, f"{state_dir}/seen")
    _replace_parts(rollup_counts(fresh.select(*LINE_KEY, "value"), dims, enrich, layout), batch, f"{state_dir}/deltas")
    seen = stored_table(spark, f"{state_dir}/seen", SEEN_SCHEMA)
    days = [] if seen is None else [r["day"] for r in seen.where(F.col("batch") == batch).select("day").distinct().collect()]
    if not days:
        return
    deltas = spark.read.schema(ROLLUP_SCHEMA + ", batch bigint").parquet(f"{state_dir}/deltas")
    touched = deltas.where(F.col("day").isin([d for d in days if d is not None]) | (F.col("day").isNull() & F.lit(None in days)))
    merged = touched.groupBy("day", "dimension", "value").agg(F.sum("count").cast("bigint").alias("count"))
    write_days(merged.where(F.col("count") > 0), f"{state_dir}/rollup", rewritten=days)


def rollup_upsert(spark: SparkSession, tables_dir: str, cutoff: str = "2024-03-18 00:00:00") -> DataFrame:
    """Build the rollup from deliveries before `cutoff` (UTC), then apply the later ones."""
    t = Tables(spark, tables_dir)
    dims = resolve(ROLLUP_KEYS)
    enrich = t.enrichment(dims)
    state_dir = new_work_dir(spark, "rollup_upsert")
    lines = t.table(LOG_LINES)
    at = F.to_timestamp(F.lit(cutoff))
    apply_batch(spark, state_dir, 1, lines.where(F.col("ingested_at") < at), dims, enrich)
    apply_batch(spark, state_dir, 2, lines.where(F.col("ingested_at") >= at), dims, enrich)
    return read_days(spark, f"{state_dir}/rollup")


def merged_report(rollup: DataFrame, dims: Sequence[Dimension], top_n: int | None = 3, other_label: str = "Other") -> DataFrame:
    """Shares over all days of a rollup."""
    wanted = rollup.where(F.col("dimension").isin([d.key for d in dims]))
    counts = wanted.groupBy(F.col("dimension").alias("key"), "value").agg(F.sum("count").alias("count"))
    return shares(placed_counts(counts, dims), top_n, other_label)


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of 2024-03-11 to 2024-03-17, merged from the stored daily rollup; only these days are read."""
    path = build_rollup(Tables(spark, tables_dir))
    return merged_report(read_days(spark, path, "2024-03-11", "2024-03-17"), resolve(ROLLUP_KEYS), 3, "Other")
