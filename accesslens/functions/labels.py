"""Label expressions: the one category a request falls into per dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
OTHER = "Other"

# Labels that mean "no answer" for looked-up families and countries.
_MISSING = ["", OTHER]


def unknown_label(value: Column) -> Column:
    """null, '' and exactly 'Other' become Unknown; anything else is kept as is."""
    return F.when(value.isNull() | value.isin(*_MISSING), F.lit(UNKNOWN)).otherwise(value)


def os_label(os_family: Column) -> Column:
    """OS family with Mac OS X renamed Mac OS, then missing values as Unknown."""
    renamed = F.when(os_family == "Mac OS X", F.lit("Mac OS")).otherwise(os_family)
    return unknown_label(renamed)


def method_label(method: Column) -> Column:
    """The method as logged; only '' is Unknown (a method named Other stays)."""
    return F.coalesce(F.nullif(method, F.lit("")), F.lit(UNKNOWN))


def status_class_label(status: Column) -> Column:
    """1xx..5xx for statuses 100 to 599, else Unknown."""
    return F.when(
        status.between(100, 599),
        F.concat((status / 100).cast("bigint").cast("string"), F.lit("xx")),
    ).otherwise(F.lit(UNKNOWN))


def empty_as_unknown(value: Column) -> Column:
    return F.when(value.isNull() | (value == ""), F.lit(UNKNOWN)).otherwise(value)


def path_without_query(path: Column) -> Column:
    """The path up to, not including, the first '?'."""
    return F.substring_index(path, "?", 1)


def referer_host(referer: Column) -> Column:
    """Lower-case host of an http(s) referer, Unknown for anything else."""
    host = F.regexp_extract(referer, r"(?i)\Ahttps?://([^/?#:]*)", 1)
    return F.when(host != "", F.lower(host)).otherwise(F.lit(UNKNOWN))


def status_code_label(status: Column) -> Column:
    return F.coalesce(status.cast("string"), F.lit(UNKNOWN))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0..23 of an instant in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def hour_label(ts: Column) -> Column:
    """Two-digit UTC hour of an instant, Unknown when null."""
    return F.coalesce(F.lpad(utc_hour(ts).cast("string"), 2, "0"), F.lit(UNKNOWN))


def day_label(ts: Column) -> Column:
    """UTC date of an instant as YYYY-MM-DD, Unknown when null."""
    return F.coalesce(utc_date(ts).cast("string"), F.lit(UNKNOWN))


def server_of_source(source: Column) -> Column:
    """First path segment of a log file path, such as edge-03."""
    return F.substring_index(source, "/", 1)


def day_of_source(source: Column) -> Column:
    """The YYYY-MM-DD date in the second path segment of a log file path."""
    return F.try_to_date(F.regexp_extract(source, r"\A[^/]*/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
