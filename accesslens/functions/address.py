"""IP address and CIDR network columns.

Addresses are keyed as fixed-width lower-case hex strings: 8 digits for IPv4
and 32 for IPv6.  Within a family, string order is numeric order, so range
tests are plain comparisons and a key prefix is an address bucket.  An
IPv4-mapped IPv6 address (inside ::ffff:0:0/96) is keyed as the IPv4 address
it carries.

Client addresses are keyed by JVM expressions, so requests never pass through
Python.  CIDR blocks are read by Python's `ipaddress` in Arrow-batched pandas
UDFs, which see the network table only.
"""

from __future__ import annotations

import ipaddress
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# The return type is an object, not a DDL string: Python workers import this
# module without a session to parse DDL.
_NETWORK_TYPE = StructType(
    [
        StructField("family", IntegerType()),
        StructField("length", IntegerType()),
        StructField("first", StringType()),
        StructField("last", StringType()),
        StructField("before", StringType()),
        StructField("after", StringType()),
    ]
)

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Dotted quad: four decimal octets 0..255, no leading zeros.
IPV4_PATTERN = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"

# Eight groups of hex digits, or fewer with one '::' for the missing ones.
_GROUPS = r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4})"
IPV6_PATTERN = rf"\A(?:{_GROUPS}{{7}}|(?:{_GROUPS}{{0,6}})?::(?:{_GROUPS}{{0,6}})?)\z"
_MAPPED = "0" * 20 + "ffff"

HEX_WIDTH = {4: 8, 6: 32}
_BITS = {4: 32, 6: 128}
_CIDR_SHAPE = re.compile(r"\A[^/]+/[0-9]{1,3}\Z")


def is_ipv4(text: Column) -> Column:
    return F.coalesce(text.rlike(IPV4_PATTERN), F.lit(False))


def _quad_key(text: Column) -> Column:
    octets = F.split(text, r"\.")
    return F.concat(*[F.lpad(F.lower(F.hex(octets.getItem(i).try_cast("int"))), 2, "0") for i in range(4)])


def _full_groups(text: Column) -> Column:
    """An IPv6 literal in lower case with four digits per group, null when the text has another shape.

    A zone (`%eth0`) is left out, and a dotted quad at the end becomes two groups.
    """
    plain = F.lower(F.regexp_extract(text, r"\A([^%/]*)(?:%[^%/]+)?\z", 1))
    quad = F.substring_index(plain, ":", -1)
    quad_key = F.when(is_ipv4(quad), _quad_key(quad))
    start = F.regexp_extract(plain, r"\A(.*:)[^:]*\z", 1)
    groups = F.when(F.contains(plain, F.lit(".")), F.concat(start, F.substring(quad_key, 1, 4), F.lit(":"), F.substring(quad_key, 5, 4))).otherwise(plain)
    padded = F.regexp_replace(F.regexp_replace(groups, "([0-9a-f]+)", "000$1"), r"0*([0-9a-f]{4})(?=:|\z)", "$1")
    return F.when(groups.rlike(IPV6_PATTERN), padded)


def _ipv6_parts(text: Column) -> Column:
    def keyed(groups: Column) -> Column:
        missing = 32 - F.length(F.replace(groups, F.lit(":"), F.lit("")))
        key = F.replace(F.replace(groups, F.lit("::"), F.repeat(F.lit("0"), missing)), F.lit(":"), F.lit(""))
        # '::' stands for one group at least.
        return F.when((missing >= 4) | ~F.contains(groups, F.lit("::")), key)

    def parts(key: Column) -> Column:
        mapped = key.startswith(_MAPPED)
        return _parts(F.when(mapped, 4).when(key.isNotNull(), 6), F.when(mapped, F.substring(key, 25, 8)).otherwise(key), mapped)

    return F.transform(F.transform(F.array(_full_groups(text)), keyed), parts)[0]


def _parts(family: Column, key: Column, mapped: Column) -> Column:
    return F.struct(family.cast("int").alias("family"), key.alias("key"), mapped.alias("mapped"))


def address_parts(text: Column) -> Column:
    """struct(family, key, mapped) of an IPv4 or IPv6 address; all null when the text is neither."""
    none = F.lit(None)
    return (
        F.when(is_ipv4(text), _parts(F.lit(4), _quad_key(text), F.lit(False)))
        .when(F.contains(text, F.lit(":")), _ipv6_parts(text))
        .otherwise(_parts(none, none.cast("string"), none.cast("boolean")))
    )


def _hex(family: int, value: int) -> str:
    return format(value, f"0{HEX_WIDTH[family]}x")


def with_address(df: DataFrame, text_col: str, prefix: str = "_addr") -> DataFrame:
    """Adds `<prefix>_family` (4 or 6), `<prefix>_key` and `<prefix>_kind` for a client token.

    family 4 covers dotted quads and IPv4-mapped IPv6 literals (keyed as the
    IPv4 address they carry), 6 other IPv6 literals; both are null, and kind
    is Unknown, for host names, '-' and other text.  kind is IPv4,
    IPv4-mapped, IPv6 or Unknown.
    """
    part = f"{prefix}_part"
    # A generated row keeps the optimizer from copying the expression into every use of its fields.
    read = df.select("*", F.explode(F.array(address_parts(F.col(text_col)))).alias(part))
    family, mapped = F.col(part)["family"], F.col(part)["mapped"]
    kind = F.when(mapped, "IPv4-mapped").when(family == 4, "IPv4").when(family == 6, "IPv6").otherwise("Unknown")
    return read.withColumns({f"{prefix}_family": family, f"{prefix}_key": F.col(part)["key"], f"{prefix}_kind": kind}).drop(part)


def _read_network(text: str | None) -> tuple:
    if text is None or not _CIDR_SHAPE.match(text):
        return (None,) * 6
    try:
        net = ipaddress.ip_network(text, strict=True)
    except ValueError:
        return (None,) * 6
    v = net.version
    first, last = int(net.network_address), int(net.broadcast_address)
    return (
        v,
        net.prefixlen,
        _hex(v, first),
        _hex(v, last),
        _hex(v, first - 1) if first > 0 else None,
        _hex(v, last + 1) if last + 1 < 1 << _BITS[v] else None,
    )


@pandas_udf(_NETWORK_TYPE)
def _parse_network(texts: pd.Series) -> pd.DataFrame:
    rows = [_read_network(t) for t in texts]
    return pd.DataFrame(rows, columns=["family", "length", "first", "last", "before", "after"]).astype(
        {"family": "Int32", "length": "Int32"}
    )


def network_parts(network: Column) -> Column:
    """struct(family, length, first, last, before, after) of a CIDR block; all null when invalid.

    before and after are the addresses just outside the block (null at
    either end of the address space).

    Valid: an IPv4 or IPv6 address, a slash, a decimal prefix length within
    the family's range, and no bits set beyond the prefix.
    """
    return _parse_network(network)


def _masked(family: int | None, key: str | None, length: int | None) -> str | None:
    if family is None or key is None or length is None or pd.isna(family) or pd.isna(length):
        return None
    bits = _BITS[int(family)]
    value = int(key, 16) >> (bits - int(length)) << (bits - int(length))
    return _hex(int(family), value)


@pandas_udf(StringType())
def _mask(family: pd.Series, key: pd.Series, length: pd.Series) -> pd.Series:
    return pd.Series([_masked(f, k, n) for f, k, n in zip(family, key, length)], dtype="object")


def network_of(family: Column, key: Column, length: Column) -> Column:
    """First address key of the `length`-bit prefix holding `key`."""
    return _mask(family, key, length)


def _text(family, key) -> str | None:
    if family is None or key is None or pd.isna(family):
        return None
    value = int(key, 16)
    return str(ipaddress.IPv4Address(value) if int(family) == 4 else ipaddress.IPv6Address(value))


@pandas_udf(StringType())
def _address_text(family: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series([_text(f, k) for f, k in zip(family, key)], dtype="object")


def address_text(family: Column, key: Column) -> Column:
    """Canonical text of a keyed address.

    IPv4: dotted decimal without leading zeros.  IPv6: lower-case groups
    without leading zeros, the longest run of two or more zero groups
    written as '::'.
    """
    return _address_text(family, key)
