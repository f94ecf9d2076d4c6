"""Data-quality and lookup diagnostics over the access logs.

These jobs explain the numbers of the share reports: which lines were
skipped, delivered twice or carried unreadable times, which agents the rule
table misses, why addresses got no country, and what is wrong in the
network table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import address as A
from accesslens.functions import grammar
from accesslens.functions import labels as L
from accesslens.operators import geo as G
from accesslens.operators import parse
from accesslens.operators.agents import AgentRules
from accesslens.plans.common import LOG_LINES, REQUESTS_SQL, Tables, parsed_lines
from accesslens.session import shared_dir
from accesslens.sources.lines import LINE_KEY

# Tasks per core that match distinct User-Agents with rules, so that a few long ones don't hold up the rest.
AGENT_TASKS_PER_CORE = 8


def _requests(t: Tables) -> DataFrame:
    return parse.requests_of(parsed_lines(t.table(LOG_LINES)))


# ---------------------------------------------------------------- line accounting


def _line_flags(lines: DataFrame) -> DataFrame:
    """Distinct lines with is_blank and is_valid flags (blank lines never parse); only the flags are shuffled."""
    flagged = parse.combined_layout(lines.select(*LINE_KEY, "value"))
    return flagged.select(
        *LINE_KEY, (~grammar.is_not_blank(F.col("value"))).alias("is_blank"), "is_valid"
    ).distinct()


def _accounting(flags: DataFrame, *group) -> DataFrame:
    non_blank = ~F.col("is_blank")
    return flags.groupBy(*group).agg(
        F.count_if(non_blank).alias("total_lines"),
        F.count_if(F.col("is_valid")).alias("parsed_records"),
        F.count_if(non_blank & ~F.col("is_valid")).alias("skipped_lines"),
    )


def accounting_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank, parsed and skipped lines of every log file (zeros for all-blank files)."""
    t = Tables(spark, tables_dir)
    return _accounting(_line_flags(t.table(LOG_LINES)), "source")


def accounting_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank, parsed and skipped lines per server-local day of the file path."""
    t = Tables(spark, tables_dir)
    flags = _line_flags(t.table(LOG_LINES)).withColumn("day", L.day_of_source(F.col("source")))
    return _accounting(flags, "day")


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: rows delivered, distinct lines, and lines delivered more than once."""
    t = Tables(spark, tables_dir)
    per_line = t.table(LOG_LINES).groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("source").agg(
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("copies") > 1).alias("repeated_lines"),
    )


def bad_timestamps_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, the requests whose logged time could not be read."""
    t = Tables(spark, tables_dir)
    bad = _requests(t).where(F.col("timestamp").isNull())
    return bad.groupBy("source").agg(F.count(F.lit(1)).alias("requests"))


def approx_top_paths(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Paths requested by at least `support` of all requests, with their counts.

    Counting is a distributed aggregation with map-side partial counts, so no
    task holds more than its share of distinct paths and memory stays
    bounded by spilling; the counts are exact, which is within any error
    bound.
    """
    t = Tables(spark, tables_dir)
    reqs = _requests(t)
    counts = reqs.groupBy("path").agg(F.count(F.lit(1)).alias("count"))
    # The request total is a scalar subquery, computed once and inlined.
    total = reqs.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("count") >= total * F.lit(support)).select("path", "count")


# ---------------------------------------------------------------- agents


def _agent_counts(t: Tables) -> DataFrame:
    """Each distinct User-Agent with its request count, dealt to many tasks.

    Agents are few and small next to the requests, but some are very long, and
    matching those with hundreds of rules takes far longer than their size suggests.
    Spark would put them all into one task.
    """
    counts = _requests(t).groupBy("user_agent").agg(F.count(F.lit(1)).alias("requests"))
    tasks = max(AGENT_TASKS_PER_CORE * t.spark.sparkContext.defaultParallelism, int(t.spark.conf.get("spark.sql.shuffle.partitions")))
    return counts.repartition(tasks, "user_agent")


def user_agent_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct User-Agent with its OS and browser labels and request count."""
    t = Tables(spark, tables_dir)
    classified = t.rules().classify(_agent_counts(t))
    return classified.select(
        "user_agent",
        L.os_label(F.col("os_family")).alias("os"),
        L.unknown_label(F.col("browser_family")).alias("browser"),
        "requests",
    )


def corpus_agent_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct User-Agent labelled by the large rule corpus, with its request count."""
    t = Tables(spark, tables_dir)
    classified = AgentRules.from_table(t.table("agent_corpus")).classify(_agent_counts(t))
    return classified.select(
        "user_agent",
        L.os_label(F.col("os_family")).alias("os"),
        L.unknown_label(F.col("browser_family")).alias("browser"),
        "requests",
    )


def unmatched_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-Agents that no OS rule or no browser rule matches, with request counts, most frequent first."""
    t = Tables(spark, tables_dir)
    classified = t.rules().classify(_agent_counts(t))
    return classified.where(F.col("os_family").isNull() | F.col("browser_family").isNull()).select(
        "user_agent",
        F.col("os_family").isNotNull().alias("os_matched"),
        F.col("browser_family").isNotNull().alias("browser_matched"),
        "requests",
    ).orderBy(F.desc("requests"), "user_agent")


def agent_label_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents whose exact-lookup labels differ from the rule table's labels."""
    t = Tables(spark, tables_dir)
    lookup = t.table("agent_lookup").select(
        "user_agent",
        L.os_label(F.col("os_family")).alias("lookup_os"),
        L.unknown_label(F.col("browser_family")).alias("lookup_browser"),
    )
    listed = _agent_counts(t).join(lookup, "user_agent")
    classified = t.rules().classify(listed)
    out = classified.select(
        "user_agent",
        "lookup_os",
        L.os_label(F.col("os_family")).alias("rules_os"),
        "lookup_browser",
        L.unknown_label(F.col("browser_family")).alias("rules_browser"),
        "requests",
    )
    return out.where((F.col("lookup_os") != F.col("rules_os")) | (F.col("lookup_browser") != F.col("rules_browser")))


# ---------------------------------------------------------------- geo


def unresolved_client_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why requests got no country: not an address, no network, or no country."""
    t = Tables(spark, tables_dir)
    per_ip = _requests(t).groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    found = t.geo().lookup(per_ip, "ip", "country", with_network=True).where(F.col("country").isNull())
    reason = (
        F.when(F.col("_family").isNull(), F.lit("not an address"))
        .when(F.col("_network").isNull(), F.lit("no network"))
        .otherwise(F.lit("no country"))
    )
    return found.groupBy(reason.alias("reason")).agg(F.sum("n").cast("bigint").alias("requests"))


def geo_network_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disjoint address runs of the networks, each answered by its most specific block."""
    t = Tables(spark, tables_dir)
    shared_dir(spark)
    blocks = G.network_blocks(t.table("geo_networks").select("network", "country")).checkpoint()
    runs = G.flatten_networks(blocks)
    return runs.select(
        "network",
        A.address_text(F.col("family"), F.col("first")).alias("first_address"),
        A.address_text(F.col("family"), F.col("last")).alias("last_address"),
        "country",
    )


def geo_network_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network rows that are invalid, lack a country, or lie inside another network."""
    t = Tables(spark, tables_dir)
    shared_dir(spark)
    networks = t.table("geo_networks").select("network", "country")
    parsed = networks.select("network", "country", A.network_parts(F.col("network")).alias("p")).checkpoint()
    invalid = parsed.where(F.col("p.family").isNull()).select("network", F.lit("invalid").alias("issue"))
    no_country = parsed.where(F.col("country").isNull() | (F.col("country") == "")).select(
        "network", F.lit("no country").alias("issue")
    )
    blocks = parsed.where(F.col("p.family").isNotNull()).select(
        "network",
        "country",
        F.col("p.family").alias("family"),
        F.col("p.length").alias("length"),
        F.col("p.first").alias("first"),
        F.col("p.last").alias("last"),
    )
    nested = G.nested_networks(blocks).select("network", F.lit("nested").alias("issue"))
    return invalid.unionByName(no_country).unionByName(nested)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACCOUNTING_BY_SOURCE_SQL = f"""WITH {REQUESTS_SQL},
flags AS (SELECT l.source, p.value IS NOT NULL AS non_blank, coalesce(p.is_valid, false) AS is_valid
          FROM lines l LEFT JOIN parsed p USING (source, line_no))
SELECT source, count(*) FILTER (WHERE non_blank) AS total_lines, count(*) FILTER (WHERE is_valid) AS parsed_records,
       count(*) FILTER (WHERE non_blank AND NOT is_valid) AS skipped_lines
FROM flags GROUP BY source"""

ACCOUNTING_BY_DAY_SQL = f"""WITH {REQUESTS_SQL},
flags AS (SELECT TRY_CAST(regexp_extract(l.source, '^[^/]*/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS day,
                 p.value IS NOT NULL AS non_blank, coalesce(p.is_valid, false) AS is_valid
          FROM lines l LEFT JOIN parsed p USING (source, line_no))
SELECT day, count(*) FILTER (WHERE non_blank) AS total_lines, count(*) FILTER (WHERE is_valid) AS parsed_records,
       count(*) FILTER (WHERE non_blank AND NOT is_valid) AS skipped_lines
FROM flags GROUP BY day"""

REPEATED_DELIVERIES_SQL = """WITH per_line AS (SELECT source, line_no, count(*) AS copies FROM log_lines GROUP BY source, line_no)
SELECT source, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS lines,
       count(*) FILTER (WHERE copies > 1) AS repeated_lines
FROM per_line GROUP BY source"""
