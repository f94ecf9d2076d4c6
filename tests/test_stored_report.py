"""From log text to a stored report that can be read back."""

from __future__ import annotations

from accesslens.operators.dimensions import Enrichment
from accesslens.plans import reports
from accesslens.plans.stored_report import write_report

LINE = '192.0.2.7 - - [03/Mar/2021:08:15:00 +0000] "{m} /a HTTP/1.1" {s} 512 "-" "agent"'


def test_report_is_stored_and_replaced(spark, tmp_path):
    out = str(tmp_path / "report")
    values = [LINE.format(m="GET", s=200)] * 3 + [LINE.format(m="POST", s=404), "not a log line", "  "]
    rows = [("web/2021-03-03/a.log", i, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows + rows[:2], "source string, line_no bigint, value string")
    for _ in range(2):
        shares = write_report(lines, out, Enrichment(), ["method", "status"], top_n=1)
        found = [(r.dimension, r.value, r["count"], r.percentage) for r in shares.orderBy("dimension_position", "position").collect()]
        assert found == [("HTTP Method", "GET", 3, 75.0), ("HTTP Method", "Other", 1, 25.0), ("Status Class", "2xx", 3, 75.0), ("Status Class", "Other", 1, 25.0)]
        counts = spark.read.parquet(f"{out}/accounting").first()
        assert (counts.total_lines, counts.parsed_records, counts.skipped_lines) == (5, 4, 1)
        assert [r.value for r in spark.read.parquet(f"{out}/rejected").collect()] == ["not a log line"]


def test_json_report_totals(spark, data_dir):
    shares = reports.json_traffic_report(spark, f"{data_dir}/sf0.001")
    totals = {r[0]: round(r[1], 2) for r in shares.groupBy("dimension").sum("percentage").collect()}
    assert len(totals) == 5 and set(totals.values()) == {100.0}
