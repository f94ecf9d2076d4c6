"""Line sources: log text files, line columns of tables, and stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LINE_KEY = ["source", "line_no"]

# Most file splits whose line counts are sent to every task; with more, lines are shuffled to them.
BROADCAST_SPLITS = 500_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def scan_line_table(table: DataFrame, column: str = "value", source: str | None = None) -> DataFrame:
    """Lines from a text column of any table, labelled with a constant source."""
    label = F.lit(source) if source is not None else F.lit(None).cast("string")
    return table.select(label.alias("source"), F.col(column).cast("string").alias("value"))


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread lines over all cores when they come from fewer files than cores.

    Parsing is CPU-bound, and a file stored as one large block is read by one
    task, however many splits Spark plans for it.  Lines of few files are therefore
    hash-partitioned on (source, line_no) first: the parse then runs on every core,
    and the de-duplication on the same key that follows reuses this partitioning
    instead of shuffling again.  The number of partitions is left to Spark, so that
    no task's share grows with the table.  A table of many files (the usual case on
    large inputs) is left as it is, so its lines are parsed and pruned before any shuffle.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if (len(lines.inputFiles()) or lines.rdd.getNumPartitions()) >= cores:
        return lines
    enough = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= cores
    return lines.repartition(*LINE_KEY) if enough else lines.repartition(cores, *LINE_KEY)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source, line_no): repeated deliveries of a line count once.

    Copies of a line carry the same text, so any copy may stand for it.
    """
    return lines.dropDuplicates(LINE_KEY)


def source_of_file(spark: SparkSession, root: str) -> Column:
    """The path of the file a row was read from, relative to the folder `root`.

    The folder is resolved as Spark resolves it, so a path without a scheme lies
    in the cluster's default file system.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    prefix = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/") + "/"
    file_path = F.col("_metadata.file_path")
    return F.when(file_path.startswith(prefix), F.substr(file_path, F.lit(len(prefix) + 1))).otherwise(file_path)


def scan_log_files(spark: SparkSession, root: str, file_glob: str = "*") -> DataFrame:
    """Read every log file under `root` as numbered UTF-8 lines.

    One row per line: `source` is the file's path relative to `root`,
    `line_no` its 1-based position in the file and `value` its text without
    the line end (LF, CRLF or a lone CR).  Bytes that are not valid UTF-8
    become U+FFFD; the read never fails on them.  Empty lines are kept.

    Line numbers come from the file split each row was read in: every split
    is counted once, the counts are summed up per file in split order, and a
    row's number is its split's offset plus its place in the split.  Large
    files therefore stay split across tasks, no task sees a whole file, and
    the counts go to the lines rather than the lines to the counts.
    """
    rows = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .text(root)
        .select(
            source_of_file(spark, root).alias("source"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.make_valid_utf8("value").alias("value"),
        )
    )
    splits = rows.groupBy("source", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("split_lines")
    )
    in_file = Window.partitionBy("source").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("split_lines").over(in_file), F.lit(0)))
    # A cut inside a file fills at least one scan partition.
    if len(rows.inputFiles()) + rows.rdd.getNumPartitions() <= BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    return rows.join(splits, ["source", "block_start"]).select(
        "source",
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        F.col("value"),
    )
