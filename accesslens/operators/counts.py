"""Counting requests per category, for many dimensions in one pass.

`dimension_counts` never crosses dimensions: it is GROUPING SETS over the
chosen dimensions.  It is planned so that the traffic itself is shuffled once:

1. each parsed line is reduced to the values its labels come from (client
   address, User-Agent, directly computed labels, validity) and
   de-duplicated on (source, line_no) in the same shuffle;
2. each line emits one (kind, raw key) entry per source of labels, plus
   whether it parsed (the hidden `lines` dimension, so line accounting comes
   from the same pass), counted per (slice, kind, raw key) with map-side
   partial aggregation, which also flattens hot keys such as a crawler
   address;
3. only the distinct addresses and agents, with their counts, meet the geo
   index and the agent rules; their labels are summed per category.

Geo and agent lookups therefore scale with the number of distinct keys, not
with the number of requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions import address as A
from accesslens.operators.dimensions import Dimension, Enrichment, heading_of, position_of, prepare_all
from accesslens.sources.lines import LINE_KEY

LINES_KEY = "lines"
PARSED = "parsed"
SKIPPED = "skipped"

# Kind of the raw entries that hold the lines which do not parse.
REJECTED = "rejected"


def raw_counts(
    parsed: DataFrame,
    dims: Sequence[Dimension],
    slices: Sequence[str] = (),
    with_lines: bool = True,
    where: Column | None = None,
    with_rejected: bool = False,
    repeated: bool = True,
) -> DataFrame:
    """Counts per (slices, kind, raw) from parsed lines, each (source, line_no) once.

    With `with_rejected`, lines that do not parse are entries of their own with
    their text as `raw` and a column `line` that has their source and line_no, so
    one pass over the lines serves counts and rejected lines alike.

    Each line is first reduced to the few values the dimensions read (its
    validity, client address, User-Agent and directly computed labels) and
    de-duplicated on the line key with a hash aggregation; repeated
    deliveries carry the same text, so they reduce to the same row.  Lines
    without a number can't be told apart, so each of them counts.  With
    `repeated=False`, `parsed` has each line once already and nothing is compared.

    Only requests for which `where` holds are counted, and a request whose
    direct label is null is left out of that dimension.  Both conditions are
    part of the counted values rather than filters, so the optimizer never
    copies the line parser into a filter ahead of the shuffle.
    """
    valid = F.col("is_valid") if where is None else F.col("is_valid") & F.coalesce(where, F.lit(False))
    staged = prepare_all(parsed, dims)
    cols = {"_valid": valid}
    if any(d.source in ("ip", "address") for d in dims):
        cols["_ip"] = F.when(valid, F.col("ip"))
    if any(d.source == "agent" for d in dims):
        cols["_ua"] = F.when(valid, F.col("user_agent"))
    direct = [d for d in dims if d.source == "label"]
    for i, d in enumerate(direct):
        cols[f"_l{i}"] = F.when(valid, d.label().cast("string"))
    keys = [c for c in LINE_KEY if c in staged.columns]
    if with_rejected:
        cols["_text"] = F.when(~F.col("is_valid"), F.col("value"))
    once = staged.select(*slices, *keys, *[c.alias(n) for n, c in cols.items()])
    if repeated and keys == LINE_KEY:
        once = once.distinct()
    entries = []
    if "_ip" in cols:
        entries.append(F.when(F.col("_valid"), F.struct(F.lit("ip").alias("kind"), F.col("_ip").alias("raw"))))
    if "_ua" in cols:
        entries.append(F.when(F.col("_valid"), F.struct(F.lit("agent").alias("kind"), F.col("_ua").alias("raw"))))
    for i, d in enumerate(direct):
        present = F.col("_valid") & F.col(f"_l{i}").isNotNull()
        entries.append(F.when(present, F.struct(F.lit(d.key).alias("kind"), F.col(f"_l{i}").alias("raw"))))
    if with_lines:
        entries.append(
            F.struct(
                F.lit(LINES_KEY).alias("kind"),
                F.when(F.col("_valid"), F.lit(PARSED)).otherwise(F.lit(SKIPPED)).alias("raw"),
            )
        )
    group = [*slices, "kind", "raw"]
    if with_rejected:
        nowhere = F.when(F.lit(False), F.struct(*keys))
        entries = [e.withField("line", nowhere) for e in entries]
        rejected = F.struct(F.lit(REJECTED).alias("kind"), F.col("_text").alias("raw"), F.struct(*keys).alias("line"))
        entries.append(F.when(F.col("_text").isNotNull(), rejected))
        group.append("line")
    exploded = once.select(*slices, F.explode(F.array(*entries)).alias("e")).where("e IS NOT NULL")
    return exploded.select(*slices, "e.*").groupBy(*group).agg(F.count(F.lit(1)).alias("count"))


def labelled_counts(raw: DataFrame, dims: Sequence[Dimension], enrich: Enrichment, slices: Sequence[str] = ()) -> DataFrame:
    """(slices, key, value, count) from raw counts, looking up only distinct keys.

    One pipeline over the raw counts: address rows meet the geo index,
    agent rows the agent rules, and every row is relabelled per dimension
    and summed, so the raw counts are read once.
    """
    kind = F.col("kind")
    staged = raw
    ip_dims = [d for d in dims if d.source in ("ip", "address")]
    agent_dims = [d for d in dims if d.source == "agent"]
    if any(d.source == "ip" for d in dims):
        staged = enrich.add_country(staged.withColumn("_ip", F.when(kind == "ip", F.col("raw"))), "_ip")
    if any(d.source == "address" for d in dims):
        staged = A.with_address(staged.withColumn("_ipk", F.when(kind == "ip", F.col("raw"))), "_ipk", "_client")
    if agent_dims:
        staged = enrich.add_families(staged.withColumn("_ua", F.when(kind == "agent", F.col("raw"))), "_ua")
    entries = []
    for d in ip_dims:
        entries.append(F.when(kind == "ip", F.struct(F.lit(d.key).alias("key"), d.label().alias("value"))))
    for d in agent_dims:
        entries.append(F.when(kind == "agent", F.struct(F.lit(d.key).alias("key"), d.label().alias("value"))))
    direct = [d.key for d in dims if d.source == "label"] + [LINES_KEY]
    entries.append(F.when(kind.isin(*direct), F.struct(kind.alias("key"), F.col("raw").alias("value"))))
    out = staged.select(*slices, F.explode(F.array(*entries)).alias("e"), "count").where("e IS NOT NULL")
    return out.select(*slices, "e.key", "e.value", "count").groupBy(*slices, "key", "value").agg(
        F.sum("count").alias("count")
    )


def dimension_counts(
    parsed: DataFrame,
    dims: Sequence[Dimension],
    enrich: Enrichment,
    slices: Sequence[str] = (),
    with_lines: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Requests per (slices, dimension_position, dimension, value), one pass.

    With `with_lines`, rows of key `lines` (values parsed and skipped, with
    dimension_position 0) carry the line accounting of the same pass.
    """
    counts = placed_counts(labelled_counts(raw_counts(parsed, dims, slices, with_lines=True, where=where), dims, enrich, slices), dims, slices)
    return counts if with_lines else counts.where(F.col("dimension") != LINES_KEY)


def placed_counts(counted: DataFrame, dims: Sequence[Dimension], slices: Sequence[str] = ()) -> DataFrame:
    """Labelled counts with the position and heading of their dimension."""
    key = F.col("key")
    return counted.select(
        *slices,
        F.coalesce(position_of(dims, key), F.lit(0)).alias("dimension_position"),
        F.coalesce(heading_of(dims, key), key).alias("dimension"),
        "value",
        F.col("count").cast("bigint").alias("count"),
    )


def line_accounting(parsed: DataFrame, slices: Sequence[str] = (), source_label: str | None = None) -> DataFrame:
    """Non-blank, parsed and skipped lines (total = parsed + skipped).

    Without slices the result is one row, zeros on empty input.
    """
    valid = F.col("is_valid")
    aggs = [
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(valid).alias("parsed_records"),
        F.count_if(~valid).alias("skipped_lines"),
    ]
    out = parsed.groupBy(*slices).agg(*aggs)
    if source_label is not None:
        out = out.select(F.lit(source_label).alias("source"), *out.columns)
    return out


def accounting_from_counts(counts: DataFrame, slices: Sequence[str] = ()) -> DataFrame:
    """Line accounting read from the `lines` rows of counts (zeros when absent)."""
    lines = counts.where(F.col("dimension") == LINES_KEY)
    return lines.groupBy(*slices).agg(
        F.coalesce(F.sum(F.when(F.col("value") == PARSED, F.col("count"))), F.lit(0)).cast("bigint").alias("parsed_records"),
        F.coalesce(F.sum(F.when(F.col("value") == SKIPPED, F.col("count"))), F.lit(0)).cast("bigint").alias("skipped_lines"),
    ).select(
        *slices,
        (F.col("parsed_records") + F.col("skipped_lines")).alias("total_lines"),
        "parsed_records",
        "skipped_lines",
    )


__all__ = [
    "LINES_KEY",
    "REJECTED",
    "accounting_from_counts",
    "dimension_counts",
    "labelled_counts",
    "line_accounting",
    "placed_counts",
    "raw_counts",
]
