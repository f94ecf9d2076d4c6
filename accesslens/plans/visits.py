"""Visits: runs of one client's requests with no long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from accesslens.functions import labels as L
from accesslens.operators import parse
from accesslens.plans.common import LOG_LINES, Tables, parsed_lines
from accesslens.sources.lines import LINE_KEY, distinct_lines

PAUSE_SECONDS = 1800


def client_of_request() -> Column:
    """Digest of a request's address and User-Agent."""
    return F.unhex(F.sha2(F.concat_ws(" ", "ip", "user_agent"), 256))


def client_in_time() -> WindowSpec:
    """Each client's rows in the order of their first request."""
    return Window.partitionBy("client").orderBy("first")


def visits_of(requests: DataFrame, pause: int = PAUSE_SECONDS, client: Column | None = None) -> DataFrame:
    """(client, first, last, requests) per visit; first and last are Unix seconds.

    A client is one pair of address and User-Agent, kept only as a digest.  A
    visit ends where the next request comes more than `pause` seconds later.
    Requests without a time are left out.  `client` is that digest where the
    requests have it already.

    Requests of a client in the same slot of `pause` seconds always share a
    visit, so they are counted per slot before the shuffle.  A crawler that sends
    a third of the traffic then adds one row per slot and task, not one per request.
    """
    at = F.unix_seconds("timestamp")
    timed = requests.where(F.col("timestamp").isNotNull()).select((client_of_request() if client is None else client).alias("client"), at.alias("at"))
    slots = timed.groupBy("client", F.floor(F.col("at") / pause).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("requests")
    )
    # One sort serves all windows.  A visit's end and size follow from what came before the next one, or from the
    # client's last request and total.
    in_time = client_in_time()
    so_far = in_time.rowsBetween(Window.unboundedPreceding, -1)
    all_of_client = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = slots.select(
        "client",
        "first",
        F.lag("last").over(in_time).alias("left_off"),
        F.coalesce(F.sum("requests").over(so_far), F.lit(0)).alias("earlier"),
        F.max("last").over(all_of_client).alias("left"),
        F.sum("requests").over(all_of_client).alias("total"),
    )
    starts = running.where(F.col("left_off").isNull() | (F.col("first") - F.col("left_off") > pause))
    return starts.select(
        "client",
        "first",
        F.coalesce(F.lead("left_off").over(in_time), "left").alias("last"),
        (F.coalesce(F.lead("earlier").over(in_time), "total") - F.col("earlier")).alias("requests"),
    )


def daily_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, clients, single-request visits and time on site per UTC day of a visit's start."""
    parsed = parsed_lines(Tables(spark, tables_dir).table(LOG_LINES), dedupe=False)
    # Repeated deliveries are dropped by sorting, so each line is first reduced to its client's digest and its time.
    reduced = parsed.select(*LINE_KEY, client_of_request().alias("client"), F.when(F.col("is_valid"), F.col("timestamp")).alias("timestamp"))
    visits = visits_of(distinct_lines(reduced), client=F.col("client"))
    dated = visits.withColumn("day", L.utc_date(F.timestamp_seconds("first")))
    # Visits come in each client's order, so a client is counted at its first visit of a day, and no task holds its clients.
    first_of_day = F.coalesce(F.col("day") != F.lag("day").over(client_in_time()), F.lit(True))
    return dated.withColumn("first_of_day", first_of_day).groupBy("day").agg(
        F.count("*").alias("visits"),
        F.count_if("first_of_day").alias("clients"),
        F.sum("requests").alias("requests"),
        F.count_if(F.col("requests") == 1).alias("single_visits"),
        F.sum(F.col("last") - F.col("first")).alias("seconds"),
    )


def returning_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the clients first seen in a week come back in each later one; weeks start on Monday."""
    requests = parse.requests_of(parsed_lines(Tables(spark, tables_dir).table(LOG_LINES)))
    week = F.trunc(L.utc_date(F.col("timestamp")), "week")
    seen = requests.where(F.col("timestamp").isNotNull()).select(client_of_request().alias("client"), week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("client"))
    active = seen.withColumn("first_week", first).groupBy("first_week", "week").agg(F.count("*").alias("active_clients"))
    new = F.max(F.when(F.col("week") == F.col("first_week"), F.col("active_clients"))).over(Window.partitionBy("first_week"))
    counted = active.withColumn("new_clients", new)
    return counted.select("first_week", "week", "new_clients", "active_clients", (F.col("active_clients") / F.col("new_clients")).alias("return_rate"))
