"""Ranks and running totals of large groups, shared among many tasks.

A window over a whole group sorts it in one task.  Here rows are cut into
slices that follow the wanted order, each slice is summed up on its own, and the
totals of the slices before it are added.  Only one row per slice and group
meets in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.session import stored

SLICE = "_slice"


def in_slices(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Rows with the number of their slice in `order`, written to the shared folder.

    Slices are ranges of about equal size, found by sampling.  They are stored
    because a second sample could draw them differently.
    """
    ranged = rows.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id())
    return stored(ranged, name)


def running_totals(sliced: DataFrame, order: Sequence[Column], totals: dict[str, Column], group: Sequence[str] = ()) -> DataFrame:
    """Add to each row the totals of all rows of its group up to and including it, in `order`.

    `sliced` has a slice number in the column SLICE that never falls along the order.
    """
    parts = sliced.groupBy(*group, SLICE).agg(*(F.sum(c).alias(n) for n, c in totals.items()))
    before = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *(F.col(g).alias(f"_group_{i}") for i, g in enumerate(group)),
        F.col(SLICE).alias("_of"),
        *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_before_{n}") for n in totals),
    )
    within = Window.partitionBy(*group, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = sliced.select("*", *(F.sum(c).over(within).alias(n) for n, c in totals.items()))
    same = F.col(SLICE) == F.col("_of")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_group_{i}"))
    kept = [c for c in sliced.columns if c != SLICE]
    return counted.join(parts, same).select(*kept, *((F.col(n) + F.col(f"_before_{n}")).alias(n) for n in totals))


def numbered(rows: DataFrame, order: Sequence[Column], number: str, name: str, group: Sequence[str] = ()) -> DataFrame:
    """Add each row's place in `order`, from 1, over all rows or within its group."""
    key = [*(F.col(g).asc() for g in group), *order]
    return running_totals(in_slices(rows, key, name), order, {number: F.lit(1).cast("bigint")}, group)
