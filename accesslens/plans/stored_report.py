"""A finished report in one call: shares, line counts and rejected lines, stored together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import parse
from accesslens.operators.counts import REJECTED, accounting_from_counts, labelled_counts, placed_counts, raw_counts
from accesslens.operators.dimensions import Enrichment, resolve
from accesslens.operators.shares import shares
from accesslens.plans.common import parsed_lines
from accesslens.session import discard, stored
from accesslens.sources.lines import scan_log_files


def write_report(
    lines: DataFrame,
    out_dir: str,
    enrich: Enrichment,
    keys: Sequence[str] | None = None,
    top_n: int | None = None,
    other_label: str = "Other",
    layout: parse.Layout = parse.combined_layout,
) -> DataFrame:
    """Report on log lines (source, line_no, value) and return its shares.

    `out_dir` gets three Parquet tables, replacing those of an earlier run:
    `shares`, `accounting` (total, parsed and skipped lines) and `rejected`
    (the non-blank lines that do not parse).  `counts` holds the raw counts
    that shares and accounting are both derived from.

    The lines are read and parsed once: counts per address, agent and label, and
    the rejected lines, leave that pass as one table, which all outputs start from.
    """
    spark = lines.sparkSession
    dims = resolve(None if keys is None else list(keys))
    parsed = parsed_lines(lines, layout, dedupe=False)
    raw = stored(raw_counts(parsed, dims, with_rejected=True), "report-counts")
    rejected = F.col("kind") == REJECTED
    placed_counts(labelled_counts(raw.where(~rejected), dims, enrich), dims).write.mode("overwrite").parquet(f"{out_dir}/counts")
    counts = spark.read.parquet(f"{out_dir}/counts")
    accounting_from_counts(counts).write.mode("overwrite").parquet(f"{out_dir}/accounting")
    shares(counts.where(F.col("dimension_position") > 0), top_n, other_label).write.mode("overwrite").parquet(f"{out_dir}/shares")
    raw.where(rejected).select("line.*", F.col("raw").alias("value")).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    discard(raw)
    return spark.read.parquet(f"{out_dir}/shares")


def report_folder(spark: SparkSession, folder: str, out_dir: str, enrich: Enrichment, **options) -> DataFrame:
    """`write_report` over all text files below a folder, with the line counts on every row.

    `options` are those of `write_report`.  The counts are stored even when no line parses.
    """
    rows = write_report(scan_log_files(spark, folder), out_dir, enrich, **options)
    counted = spark.read.parquet(f"{out_dir}/accounting").first()
    return rows.select(*[F.lit(n).cast("bigint").alias(name) for name, n in counted.asDict().items()], *rows.columns)
