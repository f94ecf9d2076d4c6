"""Column expressions for the Apache "combined" log grammar.

Every function here maps Columns to Columns, so the same code serves batch
and streaming plans and stays inside whole-stage code generation.

The patterns are Java regular expressions (Spark evaluates them in the JVM).
Quoted fields use possessive quantifiers: a backtracking alternation repeated
per character recurses once per character in the JVM and overflows the stack
on long User-Agents, while the possessive form runs in linear time on
megabyte-long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the log grammar understands it: every Unicode White_Space
# character plus the four information separators U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
NON_WS = r"[^\s\x1c-\x1f]"

# A quoted header or request: an unescaped double quote ends it, and a
# backslash protects the next character (both are kept in the value).
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'

# (?U): Unicode classes for \s and \d.  (?d): only LF ends a line for `.`.
COMBINED_LINE = (
    r"(?U)(?d)\A"
    + rf"({NON_WS}++){WS}++"  # 1 ip (%h)
    + rf"({NON_WS}++){WS}++"  # 2 identity (%l)
    + rf"({NON_WS}++){WS}++"  # 3 user (%u)
    + rf"\[([^\]]++)\]{WS}++"  # 4 time (%t)
    + rf"{_QUOTED}{WS}++"  # 5 request (%r)
    + rf"(\d++|-){WS}++"  # 6 status (%>s)
    + rf"(\d++|-){WS}++"  # 7 size (%b)
    + rf"{_QUOTED}{WS}++"  # 8 referer
    + rf"{_QUOTED}{WS}*+\z"  # 9 user agent
)

COMBINED_GROUPS = {
    "ip": 1,
    "identity": 2,
    "user": 3,
    "timestamp_raw": 4,
    "request": 5,
    "status_raw": 6,
    "size_raw": 7,
    "referer": 8,
    "user_agent": 9,
}

# Shape of a logged time: day/Mon/year:hour:minute:second offset.
_TIME_SHAPE = r"\A[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [+-][0-9]{2}:?[0-9]{2}\z"


def is_not_blank(value: Column) -> Column:
    """True when the text holds at least one non-whitespace character."""
    return value.rlike(rf"(?U){NON_WS}")


def combined_field(value: Column, name: str) -> Column:
    """One field of a combined-format line; '' when the line does not match."""
    return F.regexp_extract(value, COMBINED_LINE, COMBINED_GROUPS[name])


# Joins the nine captured fields in one regex pass.  U+0001 cannot be told
# apart from field text, so lines holding it take the per-field path.
_FIELD_SEP = "\u0001"
_ALL_FIELDS = _FIELD_SEP.join(f"${i}" for i in range(1, 10))


def joined_fields(value: Column) -> Column:
    """The nine captured fields of a matching line, joined by U+0001 and split.

    A line that does not match comes back whole, as an array of one element.
    """
    return F.split(F.regexp_replace(value, COMBINED_LINE, _ALL_FIELDS), _FIELD_SEP, -1)


def combined_fields(value: Column, joined: Column) -> Column:
    """The nine fields of a combined-format line as an array, null when it does not match.

    `joined` is `joined_fields(value)`, computed once in an earlier
    projection.  The usual path is that one regex replacement; the rare line
    that itself holds U+0001 is matched group by group instead.
    """
    one_pass = F.when(F.size(joined) == 9, joined)
    per_field = F.when(
        combined_field(value, "ip") != F.lit(""),
        F.array(*[F.regexp_extract(value, COMBINED_LINE, i) for i in range(1, 10)]),
    )
    return F.when(F.instr(value, _FIELD_SEP) == 0, one_pass).otherwise(per_field)


def split_request(request: Column) -> tuple[Column, Column, Column]:
    """Method, path and protocol of a request line.

    The request is split on single spaces, keeping empty tokens.  Three or
    more tokens give method, the middle tokens rejoined as path, and the last
    as protocol; two give method and path; one token is all path.
    """
    tokens = F.split(request, " ", -1)
    n = F.size(tokens)
    method = F.when(n >= 2, tokens.getItem(0)).otherwise(F.lit(""))
    protocol = F.when(n >= 3, F.element_at(tokens, -1)).otherwise(F.lit(""))
    path = (
        F.when(n >= 3, F.array_join(F.slice(tokens, 2, n - 2), " "))
        .when(n == 2, tokens.getItem(1))
        .otherwise(request)
    )
    return method, path, protocol


def logged_integer(raw: Column) -> Column:
    """ASCII digits as a 64-bit integer; '-', other text or overflow give null."""
    return F.when(raw.rlike(r"\A[0-9]+\z"), raw.try_cast("bigint"))


def logged_time(raw: Column) -> Column:
    """The instant of an Apache time such as 05/Mar/2024:10:05:59 -0500.

    Day of one or two digits, English month abbreviation, four-digit year,
    hour, minute and second, then an offset +HHMM or +HH:MM of at most 18
    hours.  Impossible dates and anything else give null.
    """
    shaped = raw.rlike(_TIME_SHAPE)
    parsed = F.coalesce(
        F.try_to_timestamp(raw, F.lit("d/MMM/yyyy:H:m:s XX")),
        F.try_to_timestamp(raw, F.lit("d/MMM/yyyy:H:m:s XXX")),
    )
    return F.when(shaped, parsed).cast("timestamp")
