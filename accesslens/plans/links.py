"""Links that lead to missing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions import labels as L
from accesslens.operators import parse
from accesslens.plans.common import LOG_LINES, Tables, parsed_lines

MISSING = (404, 410)


def missing_links(requests: DataFrame) -> DataFrame:
    """Every followed link to a missing path: (path, linking_page, requests, first_missing, last_missing, last_found).

    `last_found` is when the path was last served, to anyone.  Requests are summed
    up per path and page first, so a popular path is no more rows than it has links.
    """
    referer = F.col("referer")
    page = F.when(L.referer_host(referer) != L.UNKNOWN, F.regexp_extract(referer, r"(?s)\A([^?#]*)", 1))
    path = L.empty_as_unknown(L.path_without_query(F.col("path")))
    missing, found = F.col("status").isin(*MISSING), F.col("status").between(200, 399)
    linked = requests.select(path.alias("path"), page.alias("linking_page"), "status", "timestamp").groupBy("path", "linking_page").agg(
        F.count_if(missing).alias("requests"),
        F.min(F.when(missing, F.col("timestamp"))).alias("first_missing"),
        F.max(F.when(missing, F.col("timestamp"))).alias("last_missing"),
        F.max(F.when(found, F.col("timestamp"))).alias("found"),
    )
    served = F.max("found").over(Window.partitionBy("path"))
    return linked.withColumn("last_found", served).where("linking_page IS NOT NULL AND requests > 0").drop("found")


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links from other pages and sites that end at a missing page."""
    return missing_links(parse.requests_of(parsed_lines(Tables(spark, tables_dir).table(LOG_LINES))))
