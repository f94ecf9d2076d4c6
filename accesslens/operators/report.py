"""The nested report: line accounting plus each dimension's ordered shares.

The report is one row per slice (one row for a plain report).  It is built
from the shares table, which is already folded to at most N+1 rows per
dimension when a top N is set; large unfolded breakdowns should stay in the
shares table rather than be nested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.dimensions import Dimension


def nested_report(
    accounting: DataFrame,
    shares: DataFrame,
    dims: Sequence[Dimension],
    slices: Sequence[str] = (),
    listed: DataFrame | None = None,
) -> DataFrame:
    """One row per accounting row: every chosen dimension, in order, with its shares.

    `accounting` has (slices..., source, total_lines, parsed_records,
    skipped_lines).  A dimension without shares is listed with total = the
    parsed records (0 on empty input) and no shares.  When each slice has its
    own dimensions, `listed` gives them as (slices..., dimension_position,
    name) instead of `dims`.
    """
    acc_cols = [*slices, "source", "total_lines", "parsed_records", "skipped_lines"]
    if listed is None:
        entries = F.array(
            *[F.struct(F.lit(i).alias("dimension_position"), F.lit(d.heading).alias("name")) for i, d in enumerate(dims, start=1)]
        )
        skeleton = accounting.select(*acc_cols, F.explode(entries).alias("d")).select(
            *acc_cols, F.col("d.dimension_position").alias("dimension_position"), F.col("d.name").alias("name")
        )
    else:
        skeleton = accounting.join(listed.select(*slices, "dimension_position", "name"), list(slices))
    per_dim = shares.groupBy(*slices, "dimension_position").agg(
        F.sort_array(F.collect_list(F.struct("position", "value", "count", "percentage"))).alias("_s")
    )
    joined = skeleton.join(per_dim, [*slices, "dimension_position"], "left")
    share_list = F.coalesce(
        F.transform(
            F.col("_s"),
            lambda x: F.struct(
                x["value"].alias("value"), x["count"].alias("count"), x["percentage"].alias("percentage")
            ),
        ),
        F.array().cast("array<struct<value:string,count:bigint,percentage:double>>"),
    )
    entry = F.struct(
        F.col("dimension_position"),
        F.struct(
            F.col("name").alias("name"),
            F.col("parsed_records").cast("bigint").alias("total"),
            share_list.alias("shares"),
        ).alias("d"),
    )
    grouped = joined.groupBy(*acc_cols).agg(F.sort_array(F.collect_list(entry)).alias("_d"))
    return grouped.select(
        *slices,
        F.col("source"),
        F.col("total_lines").cast("bigint").alias("total_lines"),
        F.col("parsed_records").cast("bigint").alias("parsed_records"),
        F.col("skipped_lines").cast("bigint").alias("skipped_lines"),
        F.transform(F.col("_d"), lambda x: x["d"]).alias("dimensions"),
    )
