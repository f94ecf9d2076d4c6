"""From log lines to typed requests.

A *layout* is a function from a lines DataFrame (source, line_no, value) to
the same rows plus `is_valid` and the request columns.  Two layouts ship:
the Apache combined format and JSON access-log objects.  Any function with
that shape can be passed wherever a layout is accepted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions import grammar, json_layout

Layout = Callable[[DataFrame], DataFrame]

REQUEST_COLUMNS = [
    "ip",
    "identity",
    "user",
    "timestamp_raw",
    "method",
    "path",
    "protocol",
    "status",
    "size",
    "referer",
    "user_agent",
    "timestamp",
]

REQUESTS_SCHEMA = (
    "source string, line_no bigint, ip string, identity string, user string, "
    "timestamp_raw string, method string, path string, protocol string, status bigint, "
    "size bigint, referer string, user_agent string, timestamp timestamp"
)


def _request_parts(request: Column) -> dict[str, Column]:
    method, path, protocol = grammar.split_request(request)
    return {"method": method, "path": path, "protocol": protocol}


def combined_layout(lines: DataFrame) -> DataFrame:
    """Apache combined format: %h %l %u [%t] "%r" %>s %b "%{Referer}i" "%{User-agent}i"."""
    # The joined fields are read twice below; a column of their own is
    # evaluated once.
    joined = lines.select("*", grammar.joined_fields(F.col("value")).alias("_joined"))
    staged = joined.select(*lines.columns, grammar.combined_fields(F.col("value"), F.col("_joined")).alias("_fields"))
    fields = F.col("_fields")
    valid = fields.isNotNull()

    def field(name: str) -> Column:
        return fields.getItem(grammar.COMBINED_GROUPS[name] - 1)

    parts = _request_parts(field("request"))
    cols = {
        "ip": field("ip"),
        "identity": field("identity"),
        "user": field("user"),
        "timestamp_raw": field("timestamp_raw"),
        **parts,
        "status": grammar.logged_integer(field("status_raw")),
        "size": grammar.logged_integer(field("size_raw")),
        "referer": field("referer"),
        "user_agent": field("user_agent"),
        "timestamp": grammar.logged_time(field("timestamp_raw")),
    }
    return staged.select(
        *lines.columns, valid.alias("is_valid"), *[cols[c].alias(c) for c in REQUEST_COLUMNS]
    )


def json_layout_lines(lines: DataFrame, extra: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """JSON objects with remote_addr, remote_user, time_local, request, status,
    body_bytes_sent, http_referer and http_user_agent; other keys are ignored.

    Missing or null text fields give '' (time_local gives null), identity is
    '-', and a line that is not one complete JSON object is not valid.  `extra`
    names further columns, each computed from the parsed object.
    """
    obj = json_layout.parse_object(F.col("value"))
    staged = lines.select("*", obj.alias("_obj"))
    o = F.col("_obj")
    valid = o.isNotNull()

    def text(key: str, missing: str | None = "") -> Column:
        return F.when(valid, json_layout.text_field(o, key, missing))

    request = text("request")
    time_raw = text("time_local", None)
    cols = {
        "ip": text("remote_addr"),
        "identity": F.when(valid, F.lit("-")),
        "user": text("remote_user"),
        "timestamp_raw": time_raw,
        **_request_parts(request),
        "status": F.when(valid, json_layout.integer_field(o, "status")),
        "size": F.when(valid, json_layout.integer_field(o, "body_bytes_sent")),
        "referer": text("http_referer"),
        "user_agent": text("http_user_agent"),
        "timestamp": grammar.logged_time(time_raw),
    }
    return staged.select(
        *[c for c in lines.columns],
        valid.alias("is_valid"),
        *[cols[c].alias(c) for c in REQUEST_COLUMNS],
        *[column(o).alias(name) for name, column in (extra or {}).items()],
    )


def non_blank(lines: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines."""
    return lines.where(grammar.is_not_blank(F.col("value")))


def parse_lines(lines: DataFrame, layout: Layout = combined_layout) -> DataFrame:
    """Non-blank lines with `is_valid` and the request columns of `layout`."""
    return layout(non_blank(lines))


def requests_of(parsed: DataFrame) -> DataFrame:
    """The lines that parse, as request rows."""
    keep = [c for c in ("source", "line_no") if c in parsed.columns]
    return parsed.where("is_valid").select(*keep, *REQUEST_COLUMNS)


def rejected_of(parsed: DataFrame) -> DataFrame:
    """The non-blank lines that do not parse, unchanged."""
    keep = [c for c in ("source", "line_no") if c in parsed.columns]
    return parsed.where(~F.col("is_valid")).select(*keep, "value")
