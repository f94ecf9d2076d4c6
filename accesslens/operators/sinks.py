"""Report sinks: CSV, JSON and text files written by Spark.

Each sink first turns the report into numbered lines (a DataFrame), then
writes them with Spark's text writer, one file per report.  Reports with a
slice column (such as a saved request's id) are written in one job, one
folder per slice value.  Reports are small (at most N+1 rows per dimension
with a top N), so each file is written by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CSV_HEADER = "dimension,value,count,percentage"
# A cell starting with one of these would be read as a formula by spreadsheets.
FORMULA_STARTS = ["=", "+", "-", "@", "\t", "\r"]


def two_decimals(pct: Column) -> Column:
    return F.format_string("%.2f", pct)


def defuse_formula(text: Column) -> Column:
    """Prefix ' to text that a spreadsheet would run as a formula."""
    return F.when(F.substring(text, 1, 1).isin(*FORMULA_STARTS), F.concat(F.lit("'"), text)).otherwise(text)


def csv_cell(text: Column) -> Column:
    """Minimal CSV quoting: wrap in quotes, doubling inner ones, only when needed."""
    needs = text.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))).otherwise(text)


def csv_lines(report: DataFrame, slices: Sequence[str] = ()) -> DataFrame:
    """(slices..., n, line) of the CSV text of a nested report's shares."""
    shares = report.select(
        *slices, F.posexplode("dimensions").alias("dpos", "d")
    ).select(*slices, "dpos", "d.name", F.posexplode("d.shares").alias("spos", "s"))
    body = shares.select(
        *slices,
        F.col("dpos"),
        F.col("spos"),
        F.concat_ws(
            ",",
            csv_cell(defuse_formula(F.col("name"))),
            csv_cell(defuse_formula(F.col("s.value"))),
            F.col("s.count").cast("string"),
            two_decimals(F.col("s.percentage")),
        ).alias("line"),
    )
    header = report.select(*slices, F.lit(-1).alias("dpos"), F.lit(-1).alias("spos"), F.lit(CSV_HEADER).alias("line"))
    return _numbered(header.unionByName(body), slices)


def text_lines(report: DataFrame, slices: Sequence[str] = ()) -> DataFrame:
    """(slices..., n, line): a block per dimension, three empty lines between blocks."""
    dims = report.select(*slices, F.posexplode("dimensions").alias("dpos", "d"))
    headings = dims.select(*slices, "dpos", F.lit(0).alias("spos"), F.concat(F.col("d.name"), F.lit(":")).alias("line"))
    gaps = dims.where(F.col("dpos") > 0).select(
        *slices, "dpos", F.explode(F.array(F.lit(-3), F.lit(-2), F.lit(-1))).alias("spos"), F.lit("").alias("line")
    )
    shares = dims.select(*slices, "dpos", F.posexplode("d.shares").alias("p", "s")).select(
        *slices,
        "dpos",
        (F.col("p") + 1).alias("spos"),
        F.concat(F.col("s.value"), F.lit(" "), two_decimals(F.col("s.percentage")), F.lit("%")).alias("line"),
    )
    return _numbered(headings.unionByName(gaps).unionByName(shares), slices)


def json_documents(report: DataFrame, slices: Sequence[str] = ()) -> DataFrame:
    """(slices..., document): the report as one JSON object, keys in schema order."""
    body = [c for c in report.columns if c not in slices]
    return report.select(*slices, F.to_json(F.struct(*body)).alias("document"))


def _numbered(lines: DataFrame, slices: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*slices).orderBy("dpos", "spos") if slices else Window.orderBy("dpos", "spos")
    return lines.select(*slices, F.row_number().over(w).cast("bigint").alias("n"), "line")


def write_lines(lines: DataFrame, path: str, line_sep: str = "\n", slices: Sequence[str] = (), column: str = "line") -> None:
    """Write ordered lines as one text file per slice value (overwriting `path`)."""
    order = [*slices, "n"] if "n" in lines.columns else list(slices)
    if slices:
        staged = lines.repartition(*slices).sortWithinPartitions(*order)
    else:
        staged = lines.repartition(1).sortWithinPartitions(*order) if order else lines.repartition(1)
    (
        staged.select(*slices, F.col(column).alias("value"))
        .write.mode("overwrite")
        .partitionBy(*slices)
        .option("lineSep", line_sep)
        .text(path)
    )


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Written files read back as (partition columns..., n, line)."""
    files = spark.read.text(path, wholetext=True)
    parts = [c for c in files.columns if c != "value"]
    body = F.when(F.col("value").endswith(line_sep), F.expr(f"substring(value, 1, length(value) - {len(line_sep)})")).otherwise(F.col("value"))
    split = F.split(body, _regex_literal(line_sep), -1)
    return files.select(*parts, F.posexplode(split).alias("i", "line")).select(
        *parts, (F.col("i") + 1).cast("bigint").alias("n"), "line"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Written JSON files read back whole as (partition columns..., document)."""
    files = spark.read.text(path, wholetext=True)
    parts = [c for c in files.columns if c != "value"]
    return files.select(*parts, F.regexp_replace("value", r"\n\z", "").alias("document"))


def _regex_literal(text: str) -> str:
    return "".join("\\r" if ch == "\r" else "\\n" if ch == "\n" else ch for ch in text)
