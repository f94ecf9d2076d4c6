"""The nested report and its CSV, JSON and text files.

The nested report folds each dimension to its top 3 categories plus Other,
so it stays a few rows per dimension however many categories the traffic
has.  Each sink writes one file with Spark and the job returns what a reader
of that file sees: its numbered lines, or its whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import sinks
from accesslens.operators.counts import accounting_from_counts, dimension_counts
from accesslens.operators.dimensions import resolve
from accesslens.operators.report import nested_report as nest
from accesslens.operators.shares import shares
from accesslens.plans.common import LOG_LINES, Tables, parsed_lines
from accesslens.session import new_work_dir

REPORT_KEYS = ["country", "os", "browser", "method", "status"]


def build_report(spark: SparkSession, tables_dir: str, keys=REPORT_KEYS, top_n: int | None = 3, other_label: str = "Other") -> DataFrame:
    """One nested report row: line accounting plus each dimension's ordered shares.

    Counts and accounting come from one pass: the `lines` rows of the counts
    carry the parsed and skipped line totals.
    """
    t = Tables(spark, tables_dir)
    dims = resolve(list(keys))
    counts = dimension_counts(parsed_lines(t.table(LOG_LINES)), dims, t.enrichment(dims), with_lines=True)
    counts = counts.checkpoint()
    accounting = accounting_from_counts(counts).selectExpr(f"'{LOG_LINES}' as source", "*")
    report_shares = shares(counts.where("dimension_position > 0"), top_n, other_label)
    return nest(accounting, report_shares, dims)


def nested_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five built-in dimensions, top 3 plus Other, with line accounting."""
    return build_report(spark, tables_dir)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report as spreadsheet-safe CSV and read the file back as lines."""
    path = f"{new_work_dir(spark, 'csv_sink')}/report.csv"
    sinks.write_lines(sinks.csv_lines(build_report(spark, tables_dir)), path, line_sep="\r\n")
    return sinks.read_lines(spark, path, line_sep="\r\n")


def json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report as one JSON document and read the file back whole."""
    path = f"{new_work_dir(spark, 'json_sink')}/report.json"
    sinks.write_lines(sinks.json_documents(build_report(spark, tables_dir)), path, column="document")
    return sinks.read_documents(spark, path)


def text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report as text blocks and read the file back as lines."""
    path = f"{new_work_dir(spark, 'text_sink')}/report.txt"
    sinks.write_lines(sinks.text_lines(build_report(spark, tables_dir)), path)
    return sinks.read_lines(spark, path)
