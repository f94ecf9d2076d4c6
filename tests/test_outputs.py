"""Report files, stored rollups, streaming and file scans on hand-made lines."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from accesslens.operators import sinks
from accesslens.operators.dimensions import resolve
from accesslens.operators.report import nested_report
from accesslens.operators.shares import shares
from accesslens.sources.lines import scan_log_files

DIMS = resolve(["method", "status"])
SHARES_SCHEMA = "dimension_position int, dimension string, value string, count bigint"


def _report(spark, counts, accounting=(4, 3, 1)):
    df = spark.createDataFrame(counts, SHARES_SCHEMA)
    acc = spark.createDataFrame([("t",) + accounting], "source string, total_lines long, parsed_records long, skipped_lines long")
    return nested_report(acc, shares(df, 3), DIMS)


def test_csv_defuses_formulas_and_quotes(spark, tmp_path):
    # Made-up labels that a spreadsheet would read as formulas.
    counts = [(1, "HTTP Method", "=SUM(A1)", 1), (1, "HTTP Method", '-', 1), (1, "HTTP Method", 'a,"b"', 1)]
    path = str(tmp_path / "r.csv")
    sinks.write_lines(sinks.csv_lines(_report(spark, counts)), path, line_sep="\r\n")
    raw = open([os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")][0], "rb").read()
    assert raw.endswith(b"\r\n") and b"\r\n" in raw
    lines = [r["line"] for r in sinks.read_lines(spark, path, "\r\n").orderBy("n").collect()]
    assert lines == [
        "dimension,value,count,percentage",
        "HTTP Method,'-,1,33.34",
        "HTTP Method,'=SUM(A1),1,33.33",
        'HTTP Method,"a,""b""",1,33.33',
    ]


def test_text_blocks_and_empty_dimension(spark, tmp_path):
    counts = [(1, "HTTP Method", "GET", 2), (1, "HTTP Method", "POST", 1)]
    path = str(tmp_path / "r.txt")
    sinks.write_lines(sinks.text_lines(_report(spark, counts)), path)
    lines = [r["line"] for r in sinks.read_lines(spark, path).orderBy("n").collect()]
    assert lines == ["HTTP Method:", "GET 66.67%", "POST 33.33%", "", "", "", "Status Class:"]


def test_json_document_round_trip(spark, tmp_path):
    counts = [(2, "Status Class", "2xx", 3)]
    path = str(tmp_path / "r.json")
    sinks.write_lines(sinks.json_documents(_report(spark, counts)), path, column="document")
    doc = json.loads(sinks.read_documents(spark, path).collect()[0]["document"])
    assert list(doc) == ["source", "total_lines", "parsed_records", "skipped_lines", "dimensions"]
    assert doc["dimensions"] == [
        {"name": "HTTP Method", "total": 3, "shares": []},
        {"name": "Status Class", "total": 3, "shares": [{"value": "2xx", "count": 3, "percentage": 100.0}]},
    ]


def test_empty_input_lists_every_dimension(spark):
    report = _report(spark, [], (0, 0, 0)).collect()[0]
    assert [(d["name"], d["total"], d["shares"]) for d in report["dimensions"]] == [
        ("HTTP Method", 0, []),
        ("Status Class", 0, []),
    ]


def test_scan_log_files_numbers_lines_and_replaces_bad_bytes(spark, tmp_path):
    root = tmp_path / "logs"
    (root / "edge-01" / "2024-03-04").mkdir(parents=True)
    (root / "edge-01" / "2024-03-04" / "access.000.log").write_bytes(b"one\r\ntwo\xff\n\nthree\rfour\n")
    (root / "edge-02").mkdir()
    (root / "edge-02" / "b.log").write_bytes(b"x\ny")
    got = sorted(tuple(r) for r in scan_log_files(spark, str(root)).collect())
    assert got == [
        ("edge-01/2024-03-04/access.000.log", 1, "one"),
        ("edge-01/2024-03-04/access.000.log", 2, "two�"),
        ("edge-01/2024-03-04/access.000.log", 3, ""),
        ("edge-01/2024-03-04/access.000.log", 4, "three"),
        ("edge-01/2024-03-04/access.000.log", 5, "four"),
        ("edge-02/b.log", 1, "x"),
        ("edge-02/b.log", 2, "y"),
    ]
