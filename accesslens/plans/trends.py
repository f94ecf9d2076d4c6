"""How shares move from week to week, and where the bytes go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions import labels as L
from accesslens.operators import parse
from accesslens.operators.counts import dimension_counts
from accesslens.operators.dimensions import BUILTIN, resolve
from accesslens.operators.shares import apportion, shares
from accesslens.plans.common import LOG_LINES, Tables, parsed_lines


def weekly_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's share per week (named by its Monday) beside its share of the week before.

    Every weekly share is used twice, for its own week and as the past of the
    next one, so one pass over the shares pairs the weeks without a join.
    """
    t = Tables(spark, tables_dir)
    dims = resolve(None)
    parsed = parsed_lines(t.table(LOG_LINES), dedupe=False)
    monday = F.date_trunc("week", L.utc_date(F.col("timestamp"))).cast("date")
    counts = dimension_counts(parsed.withColumn("week", monday), dims, t.enrichment(dims), ["week"], where=F.col("timestamp").isNotNull())
    weekly = shares(counts, slices=["week"])

    none = F.lit(0).cast("bigint")
    no_share = F.lit(0.0)
    own = F.struct("week", "count", "percentage", none.alias("previous_count"), no_share.alias("previous_percentage"))
    past = F.struct(
        F.date_add("week", 7).alias("week"),
        none.alias("count"),
        no_share.alias("percentage"),
        F.col("count").alias("previous_count"),
        F.col("percentage").alias("previous_percentage"),
    )
    measures = ["count", "percentage", "previous_count", "previous_percentage"]
    paired = (
        weekly.select("dimension", "value", F.explode(F.array(own, past)).alias("w"))
        .select("w.week", "dimension", "value", *[f"w.{m}" for m in measures])
        .groupBy("week", "dimension", "value")
        .agg(*[F.max(m).alias(m) for m in measures])
    )
    whole = Window.partitionBy("week", "dimension")
    known = paired.select("*", F.max("count").over(whole).alias("now"), F.max("previous_count").over(whole).alias("before"))
    previous = F.when(F.col("before") > 0, F.col("previous_percentage"))
    return known.where(F.col("now") > 0).select(
        "week",
        "dimension",
        "value",
        "count",
        "percentage",
        "previous_count",
        previous.alias("previous_percentage"),
        F.round(F.col("percentage") - previous, 2).alias("change"),
    )


def bytes_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and response bytes per country, each with shares that total exactly 100.00.

    Both are summed per client address first; only distinct addresses are looked up.
    """
    t = Tables(spark, tables_dir)
    requests = parse.requests_of(parsed_lines(t.table(LOG_LINES)))
    size = F.coalesce(F.col("size"), F.lit(0)).cast("decimal(20,0)")
    per_client = requests.groupBy("ip").agg(F.count("*").alias("requests"), F.sum(size).alias("bytes"))
    country = BUILTIN["country"].label().alias("country")
    per_country = t.geo().lookup(per_client, "ip", "country").groupBy(country).agg(
        F.sum("requests").alias("requests"), F.sum("bytes").cast("decimal(38,0)").alias("bytes")
    )
    by_requests = Window.orderBy(F.desc("requests"), "country")
    ranked = per_country.withColumn("position", F.row_number().over(by_requests).cast("bigint"))
    with_requests = apportion(ranked, "requests", [], "request_percentage")
    return apportion(with_requests, "bytes", [], "byte_percentage").select(
        "position", "country", "requests", "request_percentage", "bytes", "byte_percentage"
    )
