"""Share reports over the access logs.

Every job takes the Spark session and the folder of input tables and returns
a lazy DataFrame.  Lines are counted once per (source, line_no); blank lines
are dropped; lines that do not parse are set aside and counted as skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import labels as L
from accesslens.operators import parse
from accesslens.operators.counts import dimension_counts, labelled_counts, raw_counts
from accesslens.operators.dimensions import BUILTIN, Dimension, heading_of, position_of, resolve
from accesslens.operators.shares import many_exact_percentages, rank_many_categories, shares, top_n_fixed
from accesslens.plans.common import JSON_LINES, LOG_LINES, Tables, parsed_lines, report_shares, single_dimension_sql, folded_dimension_sql
from accesslens.plans.stored_report import write_report
from accesslens.session import new_work_dir

ALL_KEYS = ["country", "os", "browser", "method", "status"]


def _log_parsed(t: Tables) -> DataFrame:
    # Counting de-duplicates lines itself, after pruning to what it reads.
    return parsed_lines(t.table(LOG_LINES), dedupe=False)


def _json_parsed(t: Tables) -> DataFrame:
    return parsed_lines(t.table(JSON_LINES), parse.json_layout_lines, dedupe=False)


def traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, OS and browser shares of the combined-format access logs.

    Shares, line counts and rejected lines are stored under the shared folder.
    """
    t = Tables(spark, tables_dir)
    out_dir = new_work_dir(spark, "traffic_report")
    return write_report(t.table(LOG_LINES), out_dir, t.enrichment(resolve(None)))


def status_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-class shares: the smallest report, needing no lookup data."""
    t = Tables(spark, tables_dir)
    dims = resolve(["status"])
    return report_shares(_log_parsed(t), dims, t.enrichment(dims))


def json_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, OS, browser, method and status-class shares of the JSON API logs, stored like `traffic_report`."""
    t = Tables(spark, tables_dir)
    out_dir = new_work_dir(spark, "json_traffic_report")
    return write_report(t.table(JSON_LINES), out_dir, t.enrichment(resolve(ALL_KEYS)), ALL_KEYS, layout=parse.json_layout_lines)


def combined_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, method and browser shares over both log layouts, top 5 kept.

    Each layout is parsed with its own grammar and counted on its own; the
    raw counts are merged before ranking, so the result equals one report
    over the union of both tables' requests.
    """
    t = Tables(spark, tables_dir)
    dims = resolve(["status", "method", "browser"])
    enrich = t.enrichment(dims)
    both = raw_counts(_log_parsed(t), dims).unionByName(raw_counts(_json_parsed(t), dims))
    merged = both.groupBy("kind", "raw").agg(F.sum("count").alias("count"))
    counted = labelled_counts(merged, dims, enrich).where(F.col("key") != "lines")
    counts = counted.select(
        position_of(dims, F.col("key")).alias("dimension_position"),
        heading_of(dims, F.col("key")).alias("dimension"),
        "value",
        F.col("count").cast("bigint").alias("count"),
    )
    return shares(counts, 5, "Other")


def dimension_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per category for all five built-in dimensions, one pass."""
    t = Tables(spark, tables_dir)
    dims = resolve(ALL_KEYS)
    return dimension_counts(_log_parsed(t), dims, t.enrichment(dims))


def rank_categories_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five dimensions' categories with their rank."""
    return rank_many_categories(dimension_counts_report(spark, tables_dir)).select(
        "dimension_position", "dimension", "value", "count", "position"
    )


def top_n_other_report(spark: SparkSession, tables_dir: str, top_n: int = 3, other_label: str = "Other") -> DataFrame:
    """The five dimensions folded to their top N categories plus Other."""
    return top_n_fixed(dimension_counts_report(spark, tables_dir), top_n, other_label).select(
        "dimension_position", "dimension", "position", "value", "count", "is_other"
    )


def exact_percentages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five dimensions, unfolded, with exact two-decimal shares."""
    ranked = rank_many_categories(dimension_counts_report(spark, tables_dir))
    return many_exact_percentages(ranked.withColumn("is_other", F.lit(False)))


# ---------------------------------------------------------------- one-dimension breakdowns


def _single(spark: SparkSession, tables_dir: str, dim: Dimension, top_n=None, where=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    dims = [dim]
    return report_shares(_log_parsed(t), dims, t.enrichment(dims), top_n, where=where)


PATH = Dimension.of("path", "Path", lambda: L.empty_as_unknown(F.col("path")))
PATH_NO_QUERY = Dimension.of("path", "Path", lambda: L.empty_as_unknown(L.path_without_query(F.col("path"))))
# Labelled from the distinct client addresses, like the country.
ADDRESS_KIND = Dimension("address", "Address", "address", lambda: F.col("_client_kind"))
HOUR = Dimension.of("hour", "Hour", lambda: L.hour_label(F.col("timestamp")))
DAY = Dimension.of("day", "Day", lambda: L.day_label(F.col("timestamp")))
REFERER = Dimension.of("referer", "Referer", lambda: L.referer_host(F.col("referer")))
SERVER = Dimension.of("server", "Server", lambda: L.server_of_source(F.col("source")))
STATUS_CODE = Dimension.of("status_code", "Status", lambda: L.status_code_label(F.col("status")))
PROTOCOL = Dimension.of("protocol", "Protocol", lambda: L.empty_as_unknown(F.col("protocol")))
COUNTRY_BROWSER = Dimension(
    "country_browser",
    "Country / Browser",
    "label",
    lambda: F.concat(L.unknown_label(F.col("country")), F.lit(" / "), L.unknown_label(F.col("browser_family"))),
)


def custom_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-defined breakdown: the requested path as logged, top 10 kept."""
    return _single(spark, tables_dir, PATH, 10)


def top_path_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most requested paths, query strings removed, and the rest."""
    return _single(spark, tables_dir, PATH_NO_QUERY, 20)


def server_error_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path shares among requests answered with a 5xx status, top 10 kept."""
    five_xx = L.status_class_label(F.col("status")) == "5xx"
    return _single(spark, tables_dir, PATH_NO_QUERY, 10, where=five_xx)


def client_kind_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of IPv4, IPv4-mapped, IPv6 and non-address clients."""
    return _single(spark, tables_dir, ADDRESS_KIND)


def hourly_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares by UTC hour of day."""
    return _single(spark, tables_dir, HOUR)


def daily_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares by UTC calendar day."""
    return _single(spark, tables_dir, DAY)


def referer_host_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares by referring host, top 10 kept."""
    return _single(spark, tables_dir, REFERER, 10)


def server_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares by the server that logged the request."""
    return _single(spark, tables_dir, SERVER)


def status_code_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares by exact status code."""
    return _single(spark, tables_dir, STATUS_CODE)


def protocol_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares by HTTP protocol version."""
    return _single(spark, tables_dir, PROTOCOL)


def country_browser_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of (country, browser) pairs, the one crossed breakdown, top 15 kept.

    The pair needs both lookups per request, so requests are first counted
    per distinct (address, agent) and only those pairs are looked up.
    """
    t = Tables(spark, tables_dir)
    valid = F.col("is_valid")
    once = _log_parsed(t).select(
        "source", "line_no", valid.alias("_valid"), F.when(valid, F.col("ip")).alias("ip"), F.when(valid, F.col("user_agent")).alias("user_agent")
    ).distinct()
    # Counting only valid lines inside the aggregate keeps the parser out of
    # any filter ahead of the shuffle; empty pairs are dropped after it.
    pairs = once.groupBy("ip", "user_agent").agg(F.count_if(F.col("_valid")).alias("count")).where(F.col("count") > 0)
    dims = [BUILTIN["country"], BUILTIN["browser"]]
    enrich = t.enrichment(dims)
    labelled = enrich.add_families(enrich.add_country(pairs))
    counts = labelled.groupBy(COUNTRY_BROWSER.label().alias("value")).agg(F.sum("count").cast("bigint").alias("count"))
    counts = counts.select(
        F.lit(1).alias("dimension_position"), F.lit(COUNTRY_BROWSER.heading).alias("dimension"), "value", "count"
    )
    return shares(counts, 15, "Other")


# ---------------------------------------------------------------- reports per slice


def daily_status_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A status-class report per UTC day of the request time."""
    t = Tables(spark, tables_dir)
    parsed = _log_parsed(t).withColumn("day", L.utc_date(F.col("timestamp")))
    dims = resolve(["status"])
    return report_shares(parsed, dims, t.enrichment(dims), slices=["day"], where=F.col("day").isNotNull())


def per_server_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country, OS and browser report of each server."""
    t = Tables(spark, tables_dir)
    parsed = _log_parsed(t).withColumn("server", L.server_of_source(F.col("source")))
    dims = resolve(None)
    return report_shares(parsed, dims, t.enrichment(dims), slices=["server"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

STATUS_CLASS_REPORT_SQL = single_dimension_sql(
    "Status Class",
    "CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'Unknown' END",
)
SERVER_SHARES_SQL = single_dimension_sql("Server", "split_part(source, '/', 1)")
PROTOCOL_SHARES_SQL = single_dimension_sql("Protocol", "CASE WHEN protocol = '' THEN 'Unknown' ELSE protocol END")
STATUS_CODE_SHARES_SQL = single_dimension_sql("Status", "coalesce(CAST(status AS VARCHAR), 'Unknown')")

CUSTOM_DIMENSION_SQL = folded_dimension_sql("Path", "CASE WHEN path = '' THEN 'Unknown' ELSE path END", 10)
TOP_PATH_SHARES_SQL = folded_dimension_sql(
    "Path", "CASE WHEN split_part(path, '?', 1) = '' THEN 'Unknown' ELSE split_part(path, '?', 1) END", 20
)
SERVER_ERROR_PATHS_SQL = folded_dimension_sql(
    "Path",
    "CASE WHEN split_part(path, '?', 1) = '' THEN 'Unknown' ELSE split_part(path, '?', 1) END",
    10,
    "status BETWEEN 500 AND 599",
)
REFERER_HOST_SHARES_SQL = folded_dimension_sql(
    "Referer",
    "CASE WHEN regexp_extract(referer, '^(?i:https?)://([^/?#:]*)', 1) = '' THEN 'Unknown' "
    "ELSE lower(regexp_extract(referer, '^(?i:https?)://([^/?#:]*)', 1)) END",
    10,
)
