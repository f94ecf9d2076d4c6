"""A store of daily counts in which each day is replaced as a whole.

Every write puts its days into a folder of their own.  A list of the current
folder of each day is written last, as one small file, so readers see either all
of a write or nothing of it, and a stopped write leaves the earlier days in
place.  Days that a write does not name keep their folder.

    <path>/data/version=<id>/day=<day>/    counts
    <path>/current/number=<n>/             (day, version) of all current days

The highest number counts.  One writer at a time is expected; readers need no
lock.  Folders that are no longer current are left for readers that still use them.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ROLLUP_SCHEMA = "dimension string, value string, count bigint, day date"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
Day = datetime.date | None


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing was stored there yet."""
    try:
        table = spark.read.schema(schema).parquet(path)
        table.schema  # resolves the path now
        return table
    except AnalysisException:
        return None


def current_days(spark: SparkSession, path: str) -> tuple[int, dict[Day, str]]:
    """Number of the last list and the version of each current day."""
    lists = stored_table(spark, f"{path}/current", "day date, version string, number int")
    last = None if lists is None else lists.agg({"number": "max"}).first()[0]
    if last is None:
        return 0, {}
    return last, {r["day"]: r["version"] for r in lists.where(lists["number"] == last).collect()}


def write_days(counts: DataFrame, path: str, rewritten: Iterable[Day] = (), only: bool = False) -> None:
    """Replace the days of `counts` (day, dimension, value, count), and those `rewritten` that have no rows any more.

    With `only`, all other days leave the store as well.
    """
    spark = counts.sparkSession
    version = uuid.uuid4().hex
    folder = f"{path}/data/version={version}"
    counts.select("dimension", "value", "count", "day").repartition("day").write.partitionBy("day").parquet(folder)
    written = stored_table(spark, folder, ROLLUP_SCHEMA)
    days = [] if written is None else [r["day"] for r in written.select("day").distinct().collect()]
    number, current = current_days(spark, path)
    current = {} if only else {d: v for d, v in current.items() if d not in set(rewritten)}
    current.update(dict.fromkeys(days, version))
    listed = spark.createDataFrame(list(current.items()), "day date, version string")
    listed.coalesce(1).write.mode("append").parquet(f"{path}/current/number={number + 1}")


def read_days(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Counts (day, dimension, value, count) of all current days, or of those from `first` to `last`; no others are opened."""
    _, current = current_days(spark, path)

    def wanted(day: Day) -> bool:
        if first is None and last is None:
            return True
        return day is not None and (first or "") <= day.isoformat() <= (last or "9999")

    folders = [f"{path}/data/version={v}/day={NO_DAY if d is None else d.isoformat()}" for d, v in current.items() if wanted(d)]
    if not folders:
        return spark.createDataFrame([], ROLLUP_SCHEMA).select("day", "dimension", "value", "count")
    rows = spark.read.schema(f"{ROLLUP_SCHEMA}, version string").option("basePath", f"{path}/data").parquet(*folders)
    return rows.select("day", "dimension", "value", "count")
