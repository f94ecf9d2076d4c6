"""Who links to what, and clients from the user's own list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions import labels as L
from accesslens.operators import parse
from accesslens.operators.clients import ClientCountries
from accesslens.operators.dimensions import Enrichment, resolve
from accesslens.plans.common import LOG_LINES, Tables, parsed_lines, report_shares
from accesslens.sources.lines import LINE_KEY

PATHS_PER_HOST = 10


def top_referer_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paths most often linked from each referring host, with the host's total.

    Links are counted per host and path before ranking, so a host's window
    holds its distinct paths only, and Spark cuts it to the top ones early.
    """
    requests = parse.requests_of(parsed_lines(Tables(spark, tables_dir).table(LOG_LINES)))
    links = requests.select(L.referer_host(F.col("referer")).alias("referer_host"), L.empty_as_unknown(L.path_without_query(F.col("path"))).alias("path"))
    counts = links.where(F.col("referer_host") != L.UNKNOWN).groupBy("referer_host", "path").agg(F.count("*").alias("count"))
    order = Window.partitionBy("referer_host").orderBy(F.desc("count"), "path")
    top = counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= PATHS_PER_HOST)
    totals = counts.groupBy("referer_host").agg(F.sum("count").alias("total"))
    return top.join(totals, "referer_host").select("referer_host", F.col("position").cast("bigint").alias("position"), "path", "count", "total")


def custom_country_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's country from an exact list of clients; null when the client is not listed."""
    t = Tables(spark, tables_dir)
    requests = parse.requests_of(parsed_lines(t.table(LOG_LINES))).select(*LINE_KEY, "ip")
    return ClientCountries(t.table("client_countries")).lookup(requests).select(*LINE_KEY, "ip", "country")


def custom_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, OS and browser shares with countries from the user's own list of clients."""
    t = Tables(spark, tables_dir)
    enrich = Enrichment(ClientCountries(t.table("client_countries")), t.rules())
    return report_shares(parsed_lines(t.table(LOG_LINES), dedupe=False), resolve(None), enrich)
