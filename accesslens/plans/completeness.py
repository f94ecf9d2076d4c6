"""When the lines of a day have all arrived, and how many never did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import labels as L
from accesslens.operators.ordering import SLICE, running_totals
from accesslens.plans.common import LOG_LINES, Tables
from accesslens.sources.lines import LINE_KEY

MOSTLY = 99
# Arrivals are put in order hour by hour, so that no task sorts a whole day.
SLICE_SECONDS = 3600


def arrivals(lines: DataFrame) -> DataFrame:
    """Completeness per day: (day, lines, mostly_complete_at, complete_at, missing_lines).

    A line arrives with its first delivery.  Files number their lines from 1, so
    numbers that no line has are lines that got lost.
    """
    first = lines.groupBy(*LINE_KEY).agg(F.min("ingested_at").alias("at"))
    day = L.day_of_source(F.col("source"))
    files = first.groupBy("source").agg(F.max("line_no").alias("highest"), F.count_if(F.col("line_no") >= 1).alias("present"), F.count("*").alias("lines"), F.max("at").alias("at"))
    lost = F.greatest(F.col("highest") - F.col("present"), F.lit(0)).cast("decimal(38,0)")
    days = files.groupBy(day.alias("day")).agg(F.sum("lines").alias("lines"), F.max("at").alias("complete_at"), F.sum(lost).cast("decimal(38,0)").alias("missing_lines"))

    moments = first.groupBy(day.alias("of"), "at").agg(F.count("*").alias("n"))
    sliced = moments.withColumn(SLICE, F.floor(F.unix_seconds("at") / SLICE_SECONDS))
    arrived = running_totals(sliced, [F.col("at")], {"arrived": F.col("n")}, ["of"])
    enough = arrived.join(F.broadcast(days.select("day", "lines")), F.col("of").eqNullSafe(F.col("day"))).where(F.col("arrived") * 100 >= F.col("lines") * MOSTLY)
    mostly = enough.groupBy("of").agg(F.min("at").alias("mostly_complete_at"))
    return days.join(mostly, F.col("day").eqNullSafe(F.col("of"))).select("day", "lines", "mostly_complete_at", "complete_at", "missing_lines")


def day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each day of the access logs could be trusted."""
    return arrivals(Tables(spark, tables_dir).table(LOG_LINES))
