"""Ranking, top-N folding and exact two-decimal percentages.

All three work per *group*: one dimension, optionally within slices such as
a server, a day or a saved report.  They run on counted categories, never on
requests.

* rank: count descending, then label in code-point order (Spark's binary
  string order is code-point order), positions 1, 2, ... without ties;
* fold: with top N and more than N categories, positions 1..N stay and one
  row at N+1 (`is_other`) holds the sum of the rest, even when it outweighs a
  kept row.  Folding groups on position, never on label, so a kept category
  that is itself named Other stays separate;
* apportion: largest remainder over integer hundredths, so each group totals
  exactly 100.00; equal remainders go to the lower position.

With a fixed integer N the top rows are selected with a window group limit
(a per-task top-N before the shuffle) and the folded row is total minus the
kept rows, so a dimension with millions of categories never sorts in one task.
Where all categories of such a dimension are wanted, `rank_many_categories` and
`many_exact_percentages` put them in order in many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.functions.labels import OTHER
from accesslens.operators.ordering import numbered
from accesslens.session import stored

HUNDREDTHS = 10000


def _group(slices: Sequence[str]) -> list[str]:
    return [*slices, "dimension_position", "dimension"]


def rank_categories(counts: DataFrame, slices: Sequence[str] = ()) -> DataFrame:
    """Counts plus `position` (bigint), per group."""
    w = Window.partitionBy(*_group(slices)).orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("position", F.row_number().over(w).cast("bigint"))


def fold_top_n(ranked: DataFrame, top_n: int | Column | None, other_label: str | Column = OTHER, slices: Sequence[str] = ()) -> DataFrame:
    """Keep positions 1..N per group and fold the rest into one last row.

    `top_n` may be None (no folding), an int, or a Column (per-group N, null
    meaning no folding).  Adds `is_other`.
    """
    group = _group(slices)
    if top_n is None:
        return ranked.withColumn("is_other", F.lit(False))
    n = F.lit(top_n) if isinstance(top_n, int) else top_n
    label = F.lit(other_label) if isinstance(other_label, str) else other_label
    with_n = ranked.withColumn("_n", n).withColumn("_label", label)
    categories = F.count(F.lit(1)).over(Window.partitionBy(*group))
    with_n = with_n.withColumn("_folds", F.col("_n").isNotNull() & (categories > F.col("_n")))
    is_other = F.col("_folds") & (F.col("position") > F.col("_n"))
    staged = with_n.select(
        *group,
        F.when(is_other, F.col("_n") + 1).otherwise(F.col("position")).cast("bigint").alias("position"),
        F.when(is_other, F.col("_label")).otherwise(F.col("value")).alias("value"),
        "count",
        is_other.alias("is_other"),
    )
    return staged.groupBy(*group, "position").agg(
        F.first("value").alias("value"),
        F.sum("count").cast("bigint").alias("count"),
        F.max("is_other").alias("is_other"),
    )


def top_n_fixed(counts: DataFrame, top_n: int, other_label: str = OTHER, slices: Sequence[str] = ()) -> DataFrame:
    """Rank and fold with a fixed N, without sorting whole groups.

    The filter on row_number <= N becomes a window group limit, applied per
    task before the shuffle.  The folded row is the group's total minus the
    kept counts.
    """
    if top_n < 0:
        raise ValueError("top_n must be zero or more")
    group = _group(slices)
    totals = counts.groupBy(*group).agg(
        F.sum("count").cast("bigint").alias("_total"), F.count(F.lit(1)).alias("_categories")
    )
    w = Window.partitionBy(*group).orderBy(F.col("count").desc(), F.col("value").asc())
    kept = (
        counts.withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") <= top_n)
        .withColumn("is_other", F.lit(False))
    )
    kept_sum = kept.groupBy(*group).agg(F.sum("count").alias("_kept"))
    folded = (
        totals.where(F.col("_categories") > top_n)
        .join(kept_sum, group, "left")
        .select(
            *group,
            F.lit(top_n + 1).cast("bigint").alias("position"),
            F.lit(other_label).alias("value"),
            (F.col("_total") - F.coalesce(F.col("_kept"), F.lit(0))).cast("bigint").alias("count"),
            F.lit(True).alias("is_other"),
        )
    )
    return kept.select(*group, "position", "value", "count", "is_other").unionByName(folded)


def apportion(rows: DataFrame, measure: str, group: Sequence[str], out_col: str) -> DataFrame:
    """Adds `out_col`: each row's share of `measure` in its group, in percent.

    Hundredths are given by largest remainder in whole-number arithmetic, so a
    group totals exactly 100.00; equal remainders go to the lower `position`.
    Every share is 0 in a group whose total is 0.
    """
    whole = Window.partitionBy(*group)
    scaled = F.col(measure).cast("decimal(33,0)") * HUNDREDTHS
    staged = rows.withColumn("_total", F.sum(F.col(measure).cast("decimal(28,0)")).over(whole))
    staged = staged.withColumn("_total", F.when(F.col("_total") > 0, F.col("_total"))).withColumn("_scaled", scaled)
    staged = staged.withColumn("_units", F.expr("coalesce(_scaled div _total, 0)")).withColumn("_rem", F.expr("_scaled % _total"))
    by_rem = Window.partitionBy(*group).orderBy(F.col("_rem").desc(), F.col("position").asc())
    staged = staged.withColumn("_left", HUNDREDTHS - F.sum("_units").over(whole)).withColumn("_r", F.row_number().over(by_rem))
    spare = F.when(F.col("_total").isNotNull() & (F.col("_r") <= F.col("_left")), 1).otherwise(0)
    return staged.select(*rows.columns, ((F.col("_units") + spare) / F.lit(100.0)).alias(out_col))


def exact_percentages(rows: DataFrame, slices: Sequence[str] = ()) -> DataFrame:
    """Adds `total` and `percentage`: largest-remainder hundredths per group."""
    group = _group(slices)
    staged = rows.withColumn("total", F.sum("count").over(Window.partitionBy(*group)).cast("bigint"))
    return apportion(staged, "count", group, "percentage").select(
        *slices,
        F.col("dimension_position").cast("int").alias("dimension_position"),
        "dimension",
        F.col("position").cast("bigint").alias("position"),
        "value",
        F.col("count").cast("bigint").alias("count"),
        "is_other",
        "total",
        "percentage",
    )


def _beside(rows: DataFrame, per_group: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each row with the values of its group, of which there are few."""
    side = per_group.select(*(F.col(g).alias(f"_of_{i}") for i, g in enumerate(group)), *(c for c in per_group.columns if c not in group))
    same = [F.col(g).eqNullSafe(F.col(f"_of_{i}")) for i, g in enumerate(group)]
    return rows.join(side, same).drop(*(f"_of_{i}" for i in range(len(group))))


def rank_many_categories(counts: DataFrame, slices: Sequence[str] = ()) -> DataFrame:
    """`rank_categories` for dimensions of any size: many tasks share one dimension's order."""
    return numbered(counts, [F.col("count").desc(), F.col("value").asc()], "position", "category-order", _group(slices))


def many_exact_percentages(rows: DataFrame, slices: Sequence[str] = ()) -> DataFrame:
    """`exact_percentages` for dimensions of any size.

    Sums are taken per group, and the rows that get one hundredth more are found
    by their place among the remainders, which many tasks put in order.
    """
    group = _group(slices)
    rows = stored(rows, "ranked-categories")
    totals = rows.groupBy(*group).agg(F.sum("count").cast("bigint").alias("total"))
    scaled, total = F.col("count").cast("decimal(33,0)") * HUNDREDTHS, F.when(F.col("total") > 0, F.col("total"))
    staged = _beside(rows, totals, group).withColumn("_scaled", scaled).withColumn("_total", total)
    staged = staged.withColumn("_units", F.expr("coalesce(_scaled div _total, 0)")).withColumn("_rem", F.expr("_scaled % _total")).drop("_scaled")
    spare = staged.groupBy(*group).agg((HUNDREDTHS - F.sum("_units")).alias("_left"))
    placed = numbered(staged, [F.col("_rem").desc(), F.col("position").asc()], "_place", "remainder-order", group)
    more = F.when(F.col("_total").isNotNull() & (F.col("_place") <= F.col("_left")), 1).otherwise(0)
    return _beside(placed, spare, group).select(
        *slices,
        F.col("dimension_position").cast("int").alias("dimension_position"),
        "dimension",
        "position",
        "value",
        "count",
        "is_other",
        "total",
        ((F.col("_units") + more) / F.lit(100.0)).alias("percentage"),
    )


def shares(counts: DataFrame, top_n: int | Column | None = None, other_label: str | Column = OTHER, slices: Sequence[str] = ()) -> DataFrame:
    """Counted categories to ranked, folded, apportioned shares."""
    if isinstance(top_n, int):
        folded = top_n_fixed(counts, top_n, other_label if isinstance(other_label, str) else OTHER, slices)
    else:
        folded = fold_top_n(rank_categories(counts, slices), top_n, other_label, slices)
    return exact_percentages(folded, slices)
