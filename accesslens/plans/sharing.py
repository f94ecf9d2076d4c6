"""A request table that can be kept and shared: labels only, nothing that points to a person."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import labels as L
from accesslens.operators.dimensions import Enrichment, label_requests, resolve
from accesslens.operators import parse
from accesslens.plans.common import LOG_LINES, Tables, parsed_lines
from accesslens.session import shared_dir

ANONYMOUS_SCHEMA = (
    "day date, timestamp timestamp, server string, country string, os string, browser string, method string, "
    "path string, status bigint, size bigint, referer_host string"
)


def anonymise(requests: DataFrame, enrich: Enrichment) -> DataFrame:
    """One row of labels per request, without address, user, agent text, query string or place in a file."""
    staged = requests.select(
        "*",
        L.utc_date(F.col("timestamp")).alias("day"),
        L.server_of_source(F.col("source")).alias("server"),
        L.empty_as_unknown(L.path_without_query(F.col("path"))).alias("bare_path"),
        L.referer_host(F.col("referer")).alias("referer_host"),
    )
    keep = ["day", "timestamp", "server", "bare_path", "status", "size", "referer_host"]
    labelled = label_requests(staged, resolve(["country", "os", "browser", "method"]), enrich, keep)
    return labelled.select(
        "day", "timestamp", "server", "country", "os", "browser", "method", F.col("bare_path").alias("path"), "status", "size", "referer_host"
    )


def anonymous_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the anonymous request table, partitioned by UTC day, and return it; a rerun replaces it."""
    t = Tables(spark, tables_dir)
    enrich = t.enrichment(resolve(["country", "os", "browser", "method"]))
    rows = anonymise(parse.requests_of(parsed_lines(t.table(LOG_LINES))), enrich)
    path = f"{shared_dir(spark)}/accesslens/anonymous_requests/{hashlib.sha1(tables_dir.encode()).hexdigest()[:12]}"
    (
        rows.sortWithinPartitions("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(path)
    )
    columns = [c.split()[0] for c in ANONYMOUS_SCHEMA.split(", ")]
    return spark.read.schema(ANONYMOUS_SCHEMA).parquet(path).select(*columns)
