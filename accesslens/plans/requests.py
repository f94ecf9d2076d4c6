"""Per-request jobs: from raw lines to typed, enriched and labelled requests.

Each job takes the Spark session and the folder of input tables and returns
a lazy DataFrame with one row per line or request.  Lines are taken once per
(source, line_no), whatever the number of deliveries.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import labels as L
from accesslens.operators import parse
from accesslens.operators.agents import AgentLookup
from accesslens.operators.counts import line_accounting as account
from accesslens.operators.dimensions import BUILTIN, label_requests, resolve
from accesslens.plans.common import JSON_LINES, LOG_LINES, REQUESTS_SQL, Tables, parsed_lines
from accesslens.session import shared_dir
from accesslens.sources.lines import LINE_KEY, distinct_lines, scan_line_table

def _requests(t: Tables) -> DataFrame:
    return parse.requests_of(parsed_lines(t.table(LOG_LINES)))


def parse_combined_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request columns of every combined-format line that parses."""
    return _requests(Tables(spark, tables_dir)).select(*LINE_KEY, *parse.REQUEST_COLUMNS)


def split_request_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method, path and protocol of each request line."""
    return _requests(Tables(spark, tables_dir)).select(*LINE_KEY, "method", "path", "protocol")


def typed_status_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and size as 64-bit integers, null for '-' or unreadable digits."""
    return _requests(Tables(spark, tables_dir)).select(*LINE_KEY, "status", "size")


def request_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged time as text and as an instant (null when not a valid time)."""
    return _requests(Tables(spark, tables_dir)).select(*LINE_KEY, "timestamp_raw", "timestamp")


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines, each (source, line_no) once."""
    t = Tables(spark, tables_dir)
    return distinct_lines(parse.non_blank(t.table(LOG_LINES).select(*LINE_KEY, "value")))


def skip_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines that do not parse, kept apart with their text."""
    t = Tables(spark, tables_dir)
    return parse.rejected_of(parsed_lines(t.table(LOG_LINES)))


def line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the log-lines table as a line labelled with the table's name."""
    t = Tables(spark, tables_dir)
    return scan_line_table(t.table(LOG_LINES), "value", LOG_LINES)


def line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank, parsed and skipped lines of the log-lines table (one row)."""
    t = Tables(spark, tables_dir)
    return account(parsed_lines(t.table(LOG_LINES)), source_label=LOG_LINES)


def custom_log_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON-layout API log lines parsed into the request columns."""
    t = Tables(spark, tables_dir)
    parsed = parsed_lines(t.table(JSON_LINES), parse.json_layout_lines)
    return parse.requests_of(parsed).select(*LINE_KEY, *parse.REQUEST_COLUMNS)


# ---------------------------------------------------------------- enrichment


def geoip_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's client address with its country (longest matching network)."""
    t = Tables(spark, tables_dir)
    req = _requests(t).select(*LINE_KEY, "ip")
    return t.geo().lookup(req, "ip", "country")


def user_agent_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's User-Agent with OS and browser family from the rule table."""
    t = Tables(spark, tables_dir)
    req = _requests(t).select(*LINE_KEY, "user_agent")
    return t.rules().classify(req)


def custom_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OS and browser family from the user's exact User-Agent lookup table."""
    t = Tables(spark, tables_dir)
    req = _requests(t).select(*LINE_KEY, "user_agent")
    return AgentLookup(t.table("agent_lookup")).classify(req).select(*LINE_KEY, "os_family", "browser_family")


def unknown_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup families with null, '' and Other shown as Unknown."""
    t = Tables(spark, tables_dir)
    return t.table("agent_lookup").select(
        "user_agent",
        L.unknown_label(F.col("os_family")).alias("os_label"),
        L.unknown_label(F.col("browser_family")).alias("browser_label"),
    )


# ---------------------------------------------------------------- dimensions


def _dimension(spark: SparkSession, tables_dir: str, key: str, column: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    dims = [BUILTIN[key]]
    labelled = label_requests(_requests(t), dims, t.enrichment(dims))
    return labelled.select(*LINE_KEY, F.col(key).alias(column))


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country label of each request."""
    return _dimension(spark, tables_dir, "country", "country")


def dim_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OS label of each request (Mac OS X shown as Mac OS)."""
    return _dimension(spark, tables_dir, "os", "os")


def dim_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser label of each request."""
    return _dimension(spark, tables_dir, "browser", "browser")


def dim_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP method of each request as logged."""
    return _dimension(spark, tables_dir, "method", "method")


def dim_status_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status class (1xx to 5xx, else Unknown) of each request."""
    return _dimension(spark, tables_dir, "status", "status_class")


def select_dimensions(spark: SparkSession, tables_dir: str, keys: tuple[str, ...] = ("status", "os", "method", "os")) -> DataFrame:
    """Requests labelled with a chosen key list, repeats dropped, in order."""
    t = Tables(spark, tables_dir)
    dims = resolve(list(keys))
    return label_requests(_requests(t), dims, t.enrichment(dims))


# ---------------------------------------------------------------- stored request table


def write_requests_table(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Store typed requests partitioned by UTC day, and rejected lines apart.

    Writes `<out_dir>/requests` (every request column plus `day`, the UTC
    date of the request time) and `<out_dir>/rejected` (source, line_no,
    value of non-blank lines that do not parse).  Both are overwritten as a
    whole, so a rerun over the same input replaces rather than appends.
    """
    parsed = parsed_lines(lines)
    reqs = parse.requests_of(parsed).withColumn("day", L.utc_date(F.col("timestamp")))
    requests_path, rejected_path = f"{out_dir}/requests", f"{out_dir}/rejected"
    # Sorting within each task keeps one open file per task; shuffling by day
    # would send a whole day of traffic to one task.
    (
        reqs.sortWithinPartitions("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(requests_path)
    )
    parse.rejected_of(parsed).write.mode("overwrite").parquet(rejected_path)
    return requests_path, rejected_path


def read_requests_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored request table, with the day partition read as a date."""
    schema = parse.REQUESTS_SCHEMA + ", day date"
    return spark.read.schema(schema).parquet(path)


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the stored request table of the log lines and return its rows."""
    t = Tables(spark, tables_dir)
    tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    out_dir = f"{shared_dir(spark)}/accesslens/requests_table/{tag}"
    requests_path, _ = write_requests_table(t.table(LOG_LINES), out_dir)
    return read_requests_table(spark, requests_path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DIM_METHOD_SQL = f"""WITH {REQUESTS_SQL}
SELECT source, line_no, CASE WHEN method = '' THEN 'Unknown' ELSE method END AS method FROM requests"""

DIM_STATUS_CLASS_SQL = f"""WITH {REQUESTS_SQL}
SELECT source, line_no,
       CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'Unknown' END AS status_class
FROM requests"""

SPLIT_REQUEST_LINE_SQL = f"""WITH {REQUESTS_SQL}
SELECT source, line_no, method, path, protocol FROM requests"""

TYPED_STATUS_SIZE_SQL = f"""WITH {REQUESTS_SQL}
SELECT source, line_no, status, size FROM requests"""

DROP_BLANK_LINES_SQL = f"""WITH {REQUESTS_SQL}
SELECT source, line_no, value FROM nonblank"""

SKIP_MALFORMED_SQL = f"""WITH {REQUESTS_SQL}
SELECT source, line_no, value FROM parsed WHERE NOT is_valid"""

LINE_ACCOUNTING_SQL = f"""WITH {REQUESTS_SQL}
SELECT 'log_lines' AS source, count(*) AS total_lines, count(*) FILTER (WHERE is_valid) AS parsed_records,
       count(*) FILTER (WHERE NOT is_valid) AS skipped_lines
FROM parsed"""

SCAN_LINE_TABLE_SQL = "SELECT 'log_lines' AS source, value FROM log_lines"

UNKNOWN_LABELS_SQL = """SELECT user_agent,
       CASE WHEN os_family IS NULL OR os_family IN ('', 'Other') THEN 'Unknown' ELSE os_family END AS os_label,
       CASE WHEN browser_family IS NULL OR browser_family IN ('', 'Other') THEN 'Unknown' ELSE browser_family END AS browser_label
FROM agent_lookup"""

CUSTOM_LOOKUP_JOIN_SQL = f"""WITH {REQUESTS_SQL}
SELECT r.source, r.line_no, l.os_family, l.browser_family
FROM requests r LEFT JOIN agent_lookup l ON r.user_agent = l.user_agent"""
