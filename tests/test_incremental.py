"""Stored rollups and streaming reports equal one batch pass over the same lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from accesslens.operators.dimensions import Enrichment, resolve
from accesslens.plans import rollups
from accesslens.plans.common import Tables, parsed_lines, report_shares
from accesslens.plans.rollup_store import current_days, read_days, write_days
from accesslens.plans.rollups import apply_batch, merged_report, rollup_counts
from accesslens.session import new_work_dir
from accesslens.streaming import running
from conftest import canonical

LINE = '{ip} - - [0{d}/Mar/2024:10:00:00 +0000] "{m} /p HTTP/1.1" {s} 10 "-" "curl/8"'


def _lines(spark):
    rows = []
    n = 0
    for d in (4, 5, 6):
        for i in range(12):
            n += 1
            value = LINE.format(ip=f"10.0.0.{i}", d=d, m=["GET", "POST", "Other"][i % 3], s=[200, 404, 503, 0][i % 4])
            if i == 5:
                value = "garbage line"
            rows.append((f"edge-01/2024-03-0{d}/access.000.log", n, value, f"2024-03-0{d} 12:00:00"))
    # Repeated deliveries: the same line again, once a day later.
    rows.append(rows[0][:3] + ("2024-03-05 18:00:00",))
    rows.append(rows[13][:3] + ("2024-03-06 18:00:00",))
    return spark.createDataFrame(rows, "source string, line_no long, value string, ingested_at string").withColumn(
        "ingested_at", F.to_timestamp("ingested_at")
    )


def test_batches_with_redeliveries_equal_one_pass(spark):
    lines = _lines(spark)
    dims = resolve(["method", "status"])
    enrich = Enrichment()
    state = new_work_dir(spark, "test_rollup")
    cut = F.to_timestamp(F.lit("2024-03-05 13:00:00"))
    apply_batch(spark, state, 1, lines.where(F.col("ingested_at") < cut), dims, enrich)
    apply_batch(spark, state, 2, lines.where(F.col("ingested_at") >= cut), dims, enrich)
    apply_batch(spark, state, 2, lines.where(F.col("ingested_at") >= cut), dims, enrich)  # rerun after a stop
    want = canonical(rollup_counts(lines, dims, enrich).collect())
    assert canonical(read_days(spark, f"{state}/rollup").collect()) == want


def test_stream_restart_equals_batch(spark):
    lines = _lines(spark)
    dims = resolve(["method", "status"])
    enrich = Enrichment()
    base = new_work_dir(spark, "test_stream")
    src = f"{base}/src"
    for day in ("2024-03-04", "2024-03-05"):
        lines.where(F.to_date("ingested_at") == day).repartition(1).write.mode("append").parquet(src)

    def run():
        q = running.start_running_report(
            running.read_line_stream(spark, src), dims, enrich, f"{base}/out", f"{base}/ck", available_now=True
        )
        q.awaitTermination()

    run()
    lines.where(F.to_date("ingested_at") == "2024-03-06").repartition(1).write.mode("append").parquet(src)
    run()
    got = canonical(running.published_shares(spark, f"{base}/out").collect())
    want = canonical(report_shares(parsed_lines(lines), dims, enrich).collect())
    assert got == want
    acc = running.published_accounting(spark, f"{base}/out").collect()[0]
    assert (acc["total_lines"], acc["parsed_records"], acc["skipped_lines"]) == (36, 33, 3)


def test_late_and_undated_lines_count_once(spark):
    first = _lines(spark).limit(6)
    rows = [("server/plain.log", 1, LINE.format(ip="10.0.0.1", d=4, m="GET", s=200), "2024-03-04 12:00:00")]
    undated = spark.createDataFrame(rows, "source string, line_no long, value string, ingested_at string").withColumn("ingested_at", F.to_timestamp("ingested_at"))
    late = _lines(spark).where("line_no = 8")
    base = new_work_dir(spark, "test_late")
    dims = resolve(["method"])

    def deliver(lines, shift):
        moved = lines.withColumn("ingested_at", F.col("ingested_at") + F.expr(f"INTERVAL {shift} DAYS"))
        moved.coalesce(1).write.mode("append").parquet(f"{base}/src")
        running.start_running_report(
            running.read_line_stream(spark, f"{base}/src"), dims, Enrichment(), f"{base}/out", f"{base}/ck", available_now=True
        ).awaitTermination()
        return running.published_accounting(spark, f"{base}/out").first()["total_lines"]

    distinct = first.select("source", "line_no").distinct().count()
    assert deliver(first.unionByName(undated), 30) == distinct + 1
    assert deliver(first.unionByName(undated), 60) == distinct + 1  # delivered again a month later
    assert deliver(late, 0) == distinct + 2  # a month older than the newest line


def test_empty_log_gives_an_empty_rollup(spark):
    state = new_work_dir(spark, "test_empty")
    apply_batch(spark, state, 1, _lines(spark).where("false"), resolve(["method"]), Enrichment())
    assert read_days(spark, f"{state}/rollup").count() == 0


def test_rewriting_a_day_leaves_the_others_alone(spark, tmp_path):
    path = str(tmp_path / "store")
    table = "day string, dimension string, value string, count bigint"

    def rows(*found):
        return spark.createDataFrame(list(found), table).withColumn("day", F.to_date("day"))

    assert read_days(spark, path).count() == 0
    write_days(rows(("2024-03-04", "method", "GET", 1), ("2024-03-05", "method", "GET", 2), (None, "method", "GET", 3)), path)
    earlier = read_days(spark, path)
    write_days(rows(("2024-03-05", "method", "PUT", 5)), path)
    assert sorted((r["value"], r["count"]) for r in read_days(spark, path).collect()) == [("GET", 1), ("GET", 3), ("PUT", 5)]
    assert sorted(r["count"] for r in earlier.collect()) == [1, 2, 3], "a reader keeps the days it began with"
    assert [r["count"] for r in read_days(spark, path, "2024-03-05", "2024-03-31").collect()] == [5]
    write_days(rows(), path, rewritten=[current for current in current_days(spark, path)[1] if current])
    assert [r["count"] for r in read_days(spark, path).collect()] == [3]
    write_days(rows(("2024-03-06", "method", "GET", 6)), path, only=True)
    assert [r["count"] for r in read_days(spark, path).collect()] == [6]


def test_a_stopped_write_changes_nothing(spark, tmp_path):
    """Counts without a list of current days, as a stop before the end leaves them."""
    path = str(tmp_path / "store")
    day = spark.createDataFrame([("method", "GET", 1)], "dimension string, value string, count bigint").withColumn("day", F.to_date(F.lit("2024-03-04")))
    write_days(day, path)
    day.write.partitionBy("day").parquet(f"{path}/data/version=stopped")
    assert read_days(spark, path).count() == 1


def test_stored_keys_grow_with_gaps(spark, tmp_path):
    """Three deliveries of one file: even lines up to 40, all lines up to 25,000, then everything again."""
    state = str(tmp_path / "state")
    source = "edge-01/2024-03-04/access.000.log"

    def lines(numbers):
        value = LINE.format(ip="10.0.0.1", d=4, m="GET", s=200)
        return numbers.select(F.lit(source).alias("source"), F.col("id").alias("line_no"), F.lit(value).alias("value"))

    for batch, numbers in enumerate([spark.range(2, 41, 2), spark.range(1, 25_001), spark.range(1, 25_001)]):
        apply_batch(spark, state, batch, lines(numbers), resolve(["method"]), Enrichment())
    seen = spark.read.parquet(f"{state}/seen")
    assert seen.groupBy("batch").count().orderBy("batch").collect()[0]["count"] == 20 and seen.count() == 20 + 20 + 3 - 0
    counted = read_days(spark, f"{state}/rollup").where("dimension = 'method'").collect()
    assert [r["count"] for r in counted] == [25_000]
    assert merged_report(read_days(spark, f"{state}/rollup"), resolve(["method"])).first()["percentage"] == 100.0


def test_merged_days_are_read_from_the_store(spark, data_dir):
    """Once the rollup is stored, its report starts from those files alone."""
    rollups.partial_counts_job(spark, f"{data_dir}/sf0.001")
    report = rollups.merge_counts(spark, f"{data_dir}/sf0.001")
    assert report.inputFiles() and all("daily-rollup" in f and "day=2024-03-1" in f for f in report.inputFiles())
    lines = Tables(spark, f"{data_dir}/sf0.001").table("log_lines").where("split(source, '/')[1] between '2024-03-11' and '2024-03-17'")
    dims = resolve(rollups.ROLLUP_KEYS)
    want = report_shares(parsed_lines(lines), dims, Tables(spark, f"{data_dir}/sf0.001").enrichment(dims), 3)
    assert canonical(report.collect()) == canonical(want.collect())


def test_rollup_of_a_table_in_one_piece_is_parsed_by_many_tasks(spark, data_dir, monkeypatch):
    plans, count = [], rollups.rollup_counts

    def noted(lines, *args):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return count(lines, *args)

    monkeypatch.setattr(rollups, "rollup_counts", noted)
    monkeypatch.setattr(rollups, "current_days", lambda *_: (0, {}))  # as if none was stored yet
    rollups.build_rollup(Tables(spark, f"{data_dir}/sf0.001"))
    assert ["hashpartitioning(source" in plan for plan in plans] == [True]
