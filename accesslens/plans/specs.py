"""Saved report requests: validation and batch execution.

A saved request names dimension keys, an optional top N and fold label, an
output format and a glob over log file paths.  `spec_validation` checks and
normalises every request; `spec_reports` runs all valid ones together:

1. each log table is parsed once with its own layout and counted per
   (source file, raw key) with map-side partial aggregation;
2. these counts are labelled through the lookups, once for all requests, and
   summed per file and label;
3. distinct source files are matched against the requests' globs by an
   equi-join on the path segments that a glob spells out, and the files' counts
   are summed, ranked, folded and apportioned per request;
4. each request's report is written in its own format, one folder per
   request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import labels as L
from accesslens.operators import parse, sinks
from accesslens.operators.counts import LINES_KEY, accounting_from_counts, labelled_counts, raw_counts
from accesslens.operators.dimensions import BUILTIN, DEFAULT_KEYS, heading_of, resolve
from accesslens.operators.report import nested_report
from accesslens.operators.shares import exact_percentages, fold_top_n, rank_categories
from accesslens.plans.common import JSON_LINES, LOG_LINES, Tables, parsed_lines
from accesslens.session import new_work_dir, stored

FORMATS = ["csv", "json", "text"]
ALL_KEYS = list(BUILTIN)


def validate_specs(specs: DataFrame) -> DataFrame:
    """One row per request: valid, first failure reason, normalised settings."""
    raw_keys = F.split(F.coalesce(F.col("dimensions"), F.lit(",".join(DEFAULT_KEYS))), ",", -1)
    known = F.forall(raw_keys, lambda k: k.isin(*ALL_KEYS))
    reason = (
        F.when(~known, F.lit("unknown dimension"))
        .when(F.col("top_n") < 0, F.lit("negative top_n"))
        .when(~F.col("output_format").isin(*FORMATS), F.lit("unsupported format"))
    )
    staged = specs.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    ok = F.col("valid")
    return staged.select(
        "spec_id",
        "valid",
        "reason",
        F.when(ok, F.array_distinct(raw_keys)).alias("keys"),
        F.when(ok, F.col("top_n").cast("int")).alias("top_n"),
        F.when(ok, F.coalesce(F.col("other_label"), F.lit(L.OTHER))).alias("other_label"),
        F.when(ok, F.col("output_format")).alias("format"),
        "source_glob",
    )


def spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved request checked, with its reason when invalid."""
    t = Tables(spark, tables_dir)
    return validate_specs(t.table("report_specs")).drop("source_glob")


def glob_regex(glob: Column) -> Column:
    """A path glob as an anchored regex: * is any run of characters other than /."""
    escaped = F.regexp_replace(glob, r"([\\^$.|?+()\[\]{}])", r"\\$1")
    return F.concat(F.lit(r"\A"), F.regexp_replace(escaped, r"\*", "[^/]*"), F.lit(r"\z"))


def matching_files(files: DataFrame, globs: DataFrame) -> DataFrame:
    """(source, spec_id) of each file that a request's glob matches; `files` has source, `globs` spec_id and source_glob.

    A wildcard never crosses a slash, so a file has as many segments as its
    glob, and the same text where the glob has no wildcard.  Globs with equal
    depth and wildcard places have one shape; files join the globs of a shape
    on the fixed segments, and only such pairs are tested as a whole.
    """
    parts = F.split("source_glob", "/", -1)
    shape = F.transform(parts, lambda s: F.contains(s, F.lit("*")))
    wanted = globs.select("spec_id", glob_regex(F.col("source_glob")).alias("_re"), shape.alias("_shape"), _fixed(parts, shape).alias("_fixed"))
    shapes = wanted.select("_shape", F.size("_shape").alias("_depth")).distinct()
    path = F.split("source", "/", -1)
    placed = files.withColumn("_depth", F.size(path)).join(shapes, "_depth").withColumn("_fixed", _fixed(path, F.col("_shape")))
    return placed.join(wanted, ["_shape", "_fixed"]).where(F.rlike("source", "_re")).select("source", "spec_id")


def _fixed(segments: Column, wild: Column) -> Column:
    """Path segments without those at wildcard places."""
    return F.array_join(F.zip_with(segments, wild, lambda s, w: F.when(w, F.lit("*")).otherwise(s)), "/")


def _per_source_counts(t: Tables, dims) -> DataFrame:
    """(source, kind, raw, count) of both log layouts; each file by its extension."""
    lines = t.table(LOG_LINES).unionByName(t.table(JSON_LINES))
    log = parsed_lines(lines.where(F.col("source").endswith(".log")))
    api = parsed_lines(lines.where(F.col("source").endswith(".json")), parse.json_layout_lines)
    return raw_counts(log, dims, ["source"], repeated=False).unionByName(raw_counts(api, dims, ["source"], repeated=False))


def spec_counts(t: Tables, valid: DataFrame) -> DataFrame:
    """(spec_id, key, value, count) for every valid request, `lines` key included."""
    dims = resolve(ALL_KEYS)
    # Labelled before they meet the requests: many requests select the same files, and a file has few labels
    # but as many addresses as clients.  Stored, as both the list of files and the sums per request start from it.
    per_file = stored(labelled_counts(_per_source_counts(t, dims), dims, t.enrichment(dims), ["source"]), "file-counts")
    files = per_file.select("source").distinct()
    return per_file.join(matching_files(files, valid), "source").groupBy("spec_id", "key", "value").agg(F.sum("count").alias("count"))


def spec_shares(counts: DataFrame, valid: DataFrame) -> DataFrame:
    """Ranked, folded, apportioned shares of each request's chosen dimensions."""
    chosen = valid.select("spec_id", "top_n", "other_label", F.posexplode("keys").alias("_i", "key"))
    dims = resolve(ALL_KEYS)
    rows = counts.where(F.col("key") != LINES_KEY).join(chosen, ["spec_id", "key"]).select(
        "spec_id",
        (F.col("_i") + 1).cast("int").alias("dimension_position"),
        heading_of(dims, F.col("key")).alias("dimension"),
        "value",
        F.col("count").cast("bigint").alias("count"),
        "top_n",
        "other_label",
    )
    ranked = rank_categories(rows, ["spec_id"])
    folded = fold_top_n(ranked, F.col("top_n"), F.col("other_label"), ["spec_id"])
    return exact_percentages(folded, ["spec_id"])


def write_spec_reports(counts: DataFrame, shares_df: DataFrame, valid: DataFrame, out_dir: str) -> None:
    """Write each request's report in its own format under `<out_dir>/spec_id=<id>`."""
    accounting = accounting_from_counts(counts.withColumnRenamed("key", "dimension"), ["spec_id"])
    accounting = accounting.select("spec_id", F.lit("log_lines,json_lines").alias("source"), "total_lines", "parsed_records", "skipped_lines")
    # Every valid request has a nested report; headings follow its own key order.
    heads = valid.select(
        "spec_id",
        "format",
        F.transform("keys", lambda k, i: F.struct((i + 1).alias("dimension_position"), k.alias("key"))).alias("_k"),
    )
    skeleton = heads.select("spec_id", "format", F.inline("_k"))
    dims = resolve(ALL_KEYS)
    listed = skeleton.select("spec_id", "format", "dimension_position", heading_of(dims, F.col("key")).alias("name"))
    report = nested_report(accounting, shares_df, [], ["spec_id"], listed=listed)
    formats = valid.select("spec_id", "format")
    chosen = {fmt: report.join(formats.where(F.col("format") == fmt).select("spec_id"), "spec_id") for fmt in FORMATS}
    # CSV lines carry their CR, so one text write with LF endings gives
    # CRLF for CSV and LF for the other formats: every file in one job.
    parts = [
        sinks.csv_lines(chosen["csv"], ["spec_id"]).select("spec_id", "n", F.concat("line", F.lit("\r")).alias("line")),
        sinks.text_lines(chosen["text"], ["spec_id"]),
        sinks.json_documents(chosen["json"], ["spec_id"]).select("spec_id", F.lit(1).cast("bigint").alias("n"), F.col("document").alias("line")),
    ]
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sinks.write_lines(lines, out_dir, slices=["spec_id"])


def spec_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every valid saved request over the files its glob selects."""
    t = Tables(spark, tables_dir)
    valid = validate_specs(t.table("report_specs")).where("valid")
    counts = spec_counts(t, valid).checkpoint()
    shares_df = spec_shares(counts, valid).checkpoint()
    write_spec_reports(counts, shares_df, valid, new_work_dir(spark, "spec_reports"))
    return shares_df


# ---------------------------------------------------------------- reference SQL (DuckDB)

SPEC_VALIDATION_SQL = """WITH k AS (
  SELECT *, string_split(coalesce(dimensions, 'country,os,browser'), ',') AS raw_keys FROM report_specs),
checked AS (
  SELECT *, CASE
      WHEN NOT list_bool_and(list_transform(raw_keys, lambda x: x IN ('country', 'os', 'browser', 'method', 'status')))
        THEN 'unknown dimension'
      WHEN top_n < 0 THEN 'negative top_n'
      WHEN output_format NOT IN ('csv', 'json', 'text') THEN 'unsupported format'
    END AS reason
  FROM k)
SELECT spec_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN list_filter(raw_keys, lambda x, i: list_position(raw_keys, x) = i) END AS keys,
       CASE WHEN reason IS NULL THEN CAST(top_n AS INTEGER) END AS top_n,
       CASE WHEN reason IS NULL THEN coalesce(other_label, 'Other') END AS other_label,
       CASE WHEN reason IS NULL THEN output_format END AS format
FROM checked"""
