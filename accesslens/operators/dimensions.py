"""Dimensions: named breakdowns that give every request exactly one label.

A dimension has a key (used to choose it), a heading (shown in reports) and
a way to label a request:

* `ip` dimensions label the client address through the geo index,
* `address` dimensions label the client address by its own form,
* `agent` dimensions label the User-Agent through agent rules or a lookup,
* `label` dimensions compute the label straight from the request columns.

Users add their own with `Dimension.of(key, heading, column_fn)`, for
instance a path or hour breakdown; any Column expression (built-in or a
pandas UDF) over the request columns will do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions import address as A
from accesslens.functions import labels as L
from accesslens.operators.agents import AgentLookup, AgentRules
from accesslens.operators.clients import ClientCountries
from accesslens.operators.geo import GeoIndex

DEFAULT_KEYS = ("country", "os", "browser")


@dataclass(frozen=True)
class Dimension:
    key: str
    heading: str
    source: str  # 'ip', 'address', 'agent' or 'label'
    label: Callable[[], Column] = field(compare=False)
    # Optional step adding helper columns that `label` reads.
    prepare: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)

    @classmethod
    def of(
        cls,
        key: str,
        heading: str,
        label: Callable[[], Column],
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Dimension":
        """A user-defined dimension computed from request columns."""
        return cls(key, heading, "label", label, prepare)


def prepare_all(df: DataFrame, dims: Sequence[Dimension]) -> DataFrame:
    """Apply the dimensions' preparation steps."""
    for d in dims:
        if d.prepare is not None:
            df = d.prepare(df)
    return df


BUILTIN: dict[str, Dimension] = {
    "country": Dimension("country", "Country", "ip", lambda: L.unknown_label(F.col("country"))),
    "os": Dimension("os", "OS", "agent", lambda: L.os_label(F.col("os_family"))),
    "browser": Dimension("browser", "Browser", "agent", lambda: L.unknown_label(F.col("browser_family"))),
    "method": Dimension("method", "HTTP Method", "label", lambda: L.method_label(F.col("method"))),
    "status": Dimension("status", "Status Class", "label", lambda: L.status_class_label(F.col("status"))),
}


@dataclass
class Enrichment:
    """Lookup data that `ip` and `agent` dimensions need.

    Countries come from geo networks or from the user's own list of clients.
    """

    geo: GeoIndex | ClientCountries | None = None
    agents: AgentRules | AgentLookup | None = None

    def add_country(self, df: DataFrame, ip_col: str = "ip") -> DataFrame:
        if self.geo is None:
            raise ValueError("the country dimension needs geo networks or a client list")
        return self.geo.lookup(df, ip_col, "country")

    def add_families(self, df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
        if self.agents is None:
            raise ValueError("OS and browser dimensions need agent rules or an agent lookup")
        return self.agents.classify(df, ua_col)


def resolve(keys: Sequence[str | Dimension] | None, registry: dict[str, Dimension] | None = None) -> list[Dimension]:
    """Dimensions for a key list, in order, with repeated keys dropped.

    None means the default (country, os, browser).  An unknown key, an empty
    list or two dimensions sharing a heading is an error.
    """
    registry = BUILTIN if registry is None else registry
    keys = list(DEFAULT_KEYS if keys is None else keys)
    if not keys:
        raise ValueError("at least one dimension is required")
    out: list[Dimension] = []
    seen: set[str] = set()
    for k in keys:
        dim = k if isinstance(k, Dimension) else registry.get(k)
        if dim is None:
            raise ValueError(f"unknown dimension key: {k!r}; known keys: {', '.join(registry)}")
        if dim.key in seen:
            continue
        if any(d.heading == dim.heading for d in out):
            raise ValueError(f"two dimensions share the heading {dim.heading!r}")
        seen.add(dim.key)
        out.append(dim)
    return out


def label_requests(requests: DataFrame, dims: Sequence[Dimension], enrich: Enrichment, keep: Sequence[str] = ("source", "line_no")) -> DataFrame:
    """Requests labelled per dimension: the `keep` columns plus one column per key.

    The geo join and agent classification run only when a chosen dimension
    needs them.
    """
    df = prepare_all(requests, dims)
    if any(d.source == "ip" for d in dims):
        df = enrich.add_country(df)
    if any(d.source == "address" for d in dims):
        df = A.with_address(df, "ip", "_client")
    if any(d.source == "agent" for d in dims):
        df = enrich.add_families(df)
    return df.select(*keep, *[d.label().alias(d.key) for d in dims])


def position_of(dims: Sequence[Dimension], key: Column) -> Column:
    """dimension_position (1-based, in the order asked) of a dimension key."""
    expr = None
    for i, d in enumerate(dims, start=1):
        expr = F.when(key == d.key, F.lit(i)) if expr is None else expr.when(key == d.key, F.lit(i))
    return expr.cast("int")


def heading_of(dims: Sequence[Dimension], key: Column) -> Column:
    expr = None
    for d in dims:
        expr = F.when(key == d.key, F.lit(d.heading)) if expr is None else expr.when(key == d.key, F.lit(d.heading))
    return expr
