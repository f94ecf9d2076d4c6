"""Shared building blocks of the end-to-end jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import parse
from accesslens.operators.agents import AgentLookup, AgentRules
from accesslens.operators.counts import dimension_counts
from accesslens.operators.dimensions import Dimension, Enrichment
from accesslens.operators.geo import GeoIndex
from accesslens.operators.shares import shares
from accesslens.session import configure
from accesslens.sources.lines import LINE_KEY, read_table, spread_lines

LOG_LINES = "log_lines"
JSON_LINES = "json_lines"

# Built geo indexes per application and state of the network table, so that jobs
# of one session share an index until the table is rewritten.
_GEO_INDEXES: dict[tuple[str, str], GeoIndex] = {}


@dataclass
class Tables:
    """The input tables of a deployment, stored as `<dir>/<name>.parquet`."""

    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        configure(self.spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def fingerprint(self, *names: str) -> str:
        """A name for the present contents of tables: it changes when one of them is rewritten."""
        found = [self.tables_dir]
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.tables_dir}/{name}.parquet")
            files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            found += [name, files.getFileStatus(path).getModificationTime(), files.getContentSummary(path).getLength()]
        return hashlib.sha256(repr(found).encode()).hexdigest()[:32]

    def geo(self) -> GeoIndex:
        key = (self.spark.sparkContext.applicationId, self.fingerprint("geo_networks"))
        if key not in _GEO_INDEXES:
            _GEO_INDEXES[key] = GeoIndex.build(self.table("geo_networks").select("network", "country"))
        return _GEO_INDEXES[key]

    def rules(self) -> AgentRules:
        if "rules" not in self._cache:
            self._cache["rules"] = AgentRules.from_table(self.table("agent_rules"))
        return self._cache["rules"]

    def lookup(self) -> AgentLookup:
        return AgentLookup(self.table("agent_lookup"))

    def enrichment(self, dims: Sequence[Dimension], agents: str = "rules") -> Enrichment:
        """Only the lookups the chosen dimensions need."""
        geo = self.geo() if any(d.source == "ip" for d in dims) else None
        agent = None
        if any(d.source == "agent" for d in dims):
            agent = self.rules() if agents == "rules" else self.lookup()
        return Enrichment(geo, agent)


def parsed_lines(lines: DataFrame, layout: parse.Layout = parse.combined_layout, dedupe: bool = True) -> DataFrame:
    """Non-blank lines parsed by `layout`, one row per (source, line_no).

    Lines are parsed first and de-duplicated after, so the de-duplication
    shuffle carries only the columns that later steps read (Catalyst prunes
    the rest, including their regular expressions).  With `dedupe=False`
    repeated deliveries stay, for callers that de-duplicate themselves.
    """
    parsed = parse.parse_lines(spread_lines(lines), layout)
    return parsed.dropDuplicates(LINE_KEY) if dedupe else parsed


def requests(lines: DataFrame, layout: parse.Layout = parse.combined_layout) -> DataFrame:
    """Typed requests of the lines, each (source, line_no) once."""
    return parse.requests_of(parsed_lines(lines, layout))


def report_shares(
    parsed: DataFrame,
    dims: Sequence[Dimension],
    enrich: Enrichment,
    top_n=None,
    other_label="Other",
    slices: Sequence[str] = (),
    where=None,
) -> DataFrame:
    """Shares per dimension (and slice) of the parsed requests for which `where` holds."""
    counts = dimension_counts(parsed, dims, enrich, slices, where=where)
    return shares(counts, top_n, other_label, slices)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL that states what the jobs compute, written independently of the
# Spark code, over the input tables registered as views under their names.
# Tests compare the jobs with it.

# Unicode White_Space plus U+001C..U+001F, as an RE2 class body.
_WS_CLASS = (
    r"\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
_Q_SQL = r'"((?:[^"\\]|\\.)*)"'
COMBINED_LINE_RE2 = (
    f"([^{_WS_CLASS}]+)[{_WS_CLASS}]+([^{_WS_CLASS}]+)[{_WS_CLASS}]+([^{_WS_CLASS}]+)[{_WS_CLASS}]+"
    f"\\[([^\\]]+)\\][{_WS_CLASS}]+{_Q_SQL}[{_WS_CLASS}]+(\\p{{Nd}}+|-)[{_WS_CLASS}]+(\\p{{Nd}}+|-)[{_WS_CLASS}]+"
    f"{_Q_SQL}[{_WS_CLASS}]+{_Q_SQL}[{_WS_CLASS}]*"
)

# CTEs: lines (one per source, line_no), nonblank, parsed (with is_valid),
# requests (valid lines with their raw fields and split request).
REQUESTS_SQL = f"""
lines AS (SELECT source, line_no, any_value(value) AS value FROM log_lines GROUP BY source, line_no),
nonblank AS (SELECT * FROM lines WHERE regexp_matches(value, '[^{_WS_CLASS}]')),
parsed AS (
  SELECT *, regexp_full_match(value, '{COMBINED_LINE_RE2}') AS is_valid,
         regexp_extract(value, '^{COMBINED_LINE_RE2}$',
           ['ip', 'identity', 'usr', 'timestamp_raw', 'request', 'status_raw', 'size_raw', 'referer', 'user_agent']) AS f
  FROM nonblank),
requests0 AS (
  SELECT source, line_no, f.ip AS ip, f.request AS request, f.status_raw AS status_raw, f.size_raw AS size_raw,
         f.referer AS referer, f.user_agent AS user_agent, string_split(f.request, ' ') AS tokens
  FROM parsed WHERE is_valid),
requests AS (
  SELECT source, line_no, ip, referer, user_agent,
         CASE WHEN len(tokens) >= 2 THEN tokens[1] ELSE '' END AS method,
         CASE WHEN len(tokens) >= 3 THEN array_to_string(tokens[2:len(tokens) - 1], ' ')
              WHEN len(tokens) = 2 THEN tokens[2] ELSE request END AS path,
         CASE WHEN len(tokens) >= 3 THEN tokens[len(tokens)] ELSE '' END AS protocol,
         CASE WHEN regexp_full_match(status_raw, '[0-9]+') THEN TRY_CAST(status_raw AS BIGINT) END AS status,
         CASE WHEN regexp_full_match(size_raw, '[0-9]+') THEN TRY_CAST(size_raw AS BIGINT) END AS size
  FROM requests0)"""

# Shares of a `counts (dimension_position, dimension, value, count)` CTE,
# without folding: rank, then largest-remainder hundredths.
SHARES_SQL = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dimension_position ORDER BY count DESC, value) AS position
  FROM counts),
units AS (
  SELECT *, sum(count) OVER (PARTITION BY dimension_position) AS total,
         (count * 10000) // sum(count) OVER (PARTITION BY dimension_position) AS u,
         (count * 10000) % sum(count) OVER (PARTITION BY dimension_position) AS rem
  FROM ranked),
spare AS (
  SELECT *, 10000 - sum(u) OVER (PARTITION BY dimension_position) AS lft,
         row_number() OVER (PARTITION BY dimension_position ORDER BY rem DESC, position) AS r
  FROM units)
SELECT CAST(dimension_position AS INTEGER) AS dimension_position, dimension, CAST(position AS BIGINT) AS position,
       value, CAST(count AS BIGINT) AS count, false AS is_other, CAST(total AS BIGINT) AS total,
       (u + CASE WHEN r <= lft THEN 1 ELSE 0 END) / 100.0 AS percentage
FROM spare"""


def single_dimension_sql(heading: str, label_sql: str, where_sql: str = "true") -> str:
    """Reference SQL of a one-dimension report with no top N, over `requests`."""
    return (
        "WITH " + REQUESTS_SQL + ",\n"
        + f"counts AS (SELECT 1 AS dimension_position, '{heading}' AS dimension, {label_sql} AS value, count(*) AS count "
        + f"FROM requests WHERE {where_sql} GROUP BY ALL),"
        + SHARES_SQL
    )


def folded_dimension_sql(heading: str, label_sql: str, top_n: int, where_sql: str = "true") -> str:
    """Reference SQL of a one-dimension report folded to its top N plus Other."""
    return (
        "WITH " + REQUESTS_SQL + ",\n"
        + f"counts AS (SELECT 1 AS dimension_position, '{heading}' AS dimension, {label_sql} AS value, count(*) AS count "
        + f"FROM requests WHERE {where_sql} GROUP BY ALL),"
        + f"""
ranked0 AS (
  SELECT *, row_number() OVER (PARTITION BY dimension_position ORDER BY count DESC, value) AS rk,
         count(*) OVER (PARTITION BY dimension_position) AS ncat
  FROM counts),
folded AS (
  SELECT dimension_position, dimension, ncat > {top_n} AND rk > {top_n} AS is_other,
         CASE WHEN ncat > {top_n} AND rk > {top_n} THEN {top_n + 1} ELSE rk END AS position,
         CASE WHEN ncat > {top_n} AND rk > {top_n} THEN 'Other' ELSE value END AS value, count
  FROM ranked0),
ranked AS (
  SELECT dimension_position, dimension, position, any_value(value) AS value, sum(count) AS count,
         bool_or(is_other) AS is_other
  FROM folded GROUP BY dimension_position, dimension, position),"""
        + SHARES_SQL.replace(
            "ranked AS (\n  SELECT *, row_number() OVER (PARTITION BY dimension_position ORDER BY count DESC, value) AS position\n  FROM counts),",
            "",
        ).replace("false AS is_other", "is_other")
    )
