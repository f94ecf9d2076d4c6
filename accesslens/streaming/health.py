"""Requests, server errors and bytes per server and hour while log files land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions import labels as L
from accesslens.operators import parse
from accesslens.sources.lines import source_of_file


def read_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines (source, value) of the text files that land below `folder`, each file read once."""
    files = spark.readStream.option("recursiveFileLookup", "true").text(folder)
    return files.select(source_of_file(spark, folder).alias("source"), F.make_valid_utf8("value").alias("value"))


def hourly_sums(lines: DataFrame) -> DataFrame:
    """Line counts, requests, server errors and bytes per server and UTC hour.

    Lines that do not parse are counted under the hour Unknown.
    """
    parsed = parse.parse_lines(lines)
    valid = F.col("is_valid")
    hour = F.concat(L.day_label(F.col("timestamp")), F.lit(" "), L.hour_label(F.col("timestamp")))
    return parsed.groupBy(
        L.server_of_source(F.col("source")).alias("server"),
        F.when(F.col("timestamp").isNotNull(), hour).otherwise(F.lit(L.UNKNOWN)).alias("hour"),
    ).agg(
        F.count("*").alias("total_lines"),
        F.count_if(valid).alias("requests"),
        F.count_if(valid & F.col("status").between(500, 599)).alias("server_errors"),
        F.sum(F.coalesce(F.col("size"), F.lit(0)).cast("decimal(20,0)")).cast("decimal(38,0)").alias("bytes"),
    )


def start_server_health(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Start watching `folder`; the figures so far are stored anew under `out_dir` after every batch.

    Spark keeps one row of state per server and hour, so a late file still counts
    in its own hour, and a restart from the checkpoint counts no file twice.
    """

    def publish(sums: DataFrame, batch_id: int) -> None:
        sums.write.mode("overwrite").parquet(f"{out_dir}/sums")

    writer = hourly_sums(read_file_stream(spark, folder)).writeStream.outputMode("complete")
    writer = writer.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


SUMS_SCHEMA = "server string, hour string, total_lines bigint, requests bigint, server_errors bigint, bytes decimal(38,0)"


def _sums(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored figures; no rows before the first batch."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/sums")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], SUMS_SCHEMA)
    return spark.read.schema(SUMS_SCHEMA).parquet(f"{out_dir}/sums")


def published_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests, server errors, error rate and bytes per server and hour with a request."""
    rate = F.col("server_errors") / F.col("requests")
    return _sums(spark, out_dir).where(F.col("requests") > 0).select(
        "server", "hour", "requests", "server_errors", rate.alias("error_rate"), "bytes"
    )


def published_accounting(spark: SparkSession, out_dir: str) -> DataFrame:
    """Total, parsed and skipped non-blank lines so far (one row)."""
    return _sums(spark, out_dir).agg(
        F.coalesce(F.sum("total_lines"), F.lit(0)).alias("total_lines"),
        F.coalesce(F.sum("requests"), F.lit(0)).alias("parsed_records"),
        F.coalesce(F.sum(F.col("total_lines") - F.col("requests")), F.lit(0)).alias("skipped_lines"),
    )
