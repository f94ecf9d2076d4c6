"""Line grammar, request split, typed fields and time parsing on hand-made lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from accesslens.functions import grammar
from accesslens.operators import parse

UA = "Mozilla/5.0 (X11; Linux x86_64)"
GOOD = f'203.0.113.9 - frank [10/Oct/2000:13:55:36 -0700] "GET /a.gif HTTP/1.0" 200 2326 "http://x/" "{UA}"'


def _parse(spark, values):
    rows = [("f.log", i + 1, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "source string, line_no bigint, value string")
    out = parse.parse_lines(lines).orderBy("line_no").collect()
    return {r["line_no"]: r for r in out}


def test_valid_line_fields(spark):
    r = _parse(spark, [GOOD])[1]
    assert r["is_valid"]
    assert (r["ip"], r["identity"], r["user"]) == ("203.0.113.9", "-", "frank")
    assert (r["method"], r["path"], r["protocol"]) == ("GET", "/a.gif", "HTTP/1.0")
    assert (r["status"], r["size"], r["referer"], r["user_agent"]) == (200, 2326, "http://x/", UA)
    assert r["timestamp"] == dt.datetime(2000, 10, 10, 20, 55, 36)


def test_malformed_and_blank_lines(spark):
    values = [
        "",  # blank: dropped, not counted
        " \t　\x1c",  # blank: Unicode and separator whitespace
        " " + GOOD,  # leading whitespace
        GOOD[:60],  # truncated
        '203.0.113.9 - - [10/Oct/2000:13:55:36 -0700] "GET / HTTP/1.0" 200 5',  # common log format
        GOOD + ' "extra"',  # extra field
        GOOD.replace(" 2326 ", " -5 "),  # negative size
        GOOD.replace("[10/Oct/2000:13:55:36 -0700]", "[]"),  # empty time
        GOOD + " \t ",  # trailing whitespace is fine
        GOOD.replace(" ", "\t"),  # tabs separate fields too
    ]
    got = _parse(spark, values)
    assert set(got) == set(range(3, 11))
    assert [got[i]["is_valid"] for i in range(3, 11)] == [False, False, False, False, False, False, True, True]


def test_quotes_escapes_and_dashes(spark):
    line = '1.2.3.4 - - [01/Jan/2024:00:00:00 +0000] "-" 304 - "" "say \\"hi\\" \\\\"'
    r = _parse(spark, [line])[1]
    assert r["is_valid"]
    assert (r["method"], r["path"], r["protocol"]) == ("", "-", "")
    assert r["size"] is None and r["status"] == 304
    assert r["referer"] == "" and r["user_agent"] == 'say \\"hi\\" \\\\'


def test_long_field_does_not_overflow(spark):
    long_ua = "A" * 1_000_000 + '\\"' * 1000
    line = GOOD.replace(UA, long_ua)
    r = _parse(spark, [line])[1]
    assert r["is_valid"] and len(r["user_agent"]) == len(long_ua)


def test_status_and_size_typing(spark):
    values = [
        GOOD.replace(" 200 2326 ", " 099 - "),
        GOOD.replace(" 200 2326 ", " 700 99999999999999999999 "),
        GOOD.replace(" 200 2326 ", " - 0 "),
        GOOD.replace(" 200 2326 ", " ٣٠٤ 12 "),  # Arabic-Indic digits
    ]
    got = _parse(spark, values)
    assert [(got[i]["status"], got[i]["size"]) for i in range(1, 5)] == [(99, None), (700, None), (None, 0), (None, 12)]
    assert all(got[i]["is_valid"] for i in range(1, 5))


def test_request_split(spark):
    df = spark.createDataFrame([(r,) for r in ["", "-", "GET /", "GET /a b HTTP/1.1", "GET  /x HTTP/1.1", "get"]], "r string")
    m, p, pr = grammar.split_request(F.col("r"))
    got = [tuple(x) for x in df.select(m, p, pr).collect()]
    assert got == [
        ("", "", ""),
        ("", "-", ""),
        ("GET", "/", ""),
        ("GET", "/a b", "HTTP/1.1"),
        ("GET", " /x", "HTTP/1.1"),
        ("", "get", ""),
    ]


def test_time_parsing(spark):
    cases = {
        "05/Mar/2024:10:05:59 -0500": dt.datetime(2024, 3, 5, 15, 5, 59),
        "5/Mar/2024:10:05:59 +05:30": dt.datetime(2024, 3, 5, 4, 35, 59),
        "31/Feb/2024:10:05:59 +0000": None,
        "2024-03-05T10:05:59Z": None,
        "05/Mar/2024:10:05:59 +2000": None,
        "05/Mar/2024:25:05:59 +0000": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = dict(df.select("raw", grammar.logged_time(F.col("raw")).alias("t")).collect())
    assert got == cases


def test_json_layout(spark):
    values = [
        '{"remote_addr": "1.2.3.4", "time_local": "05/Mar/2024:10:05:59 +0000", "request": "GET /x HTTP/1.1",'
        ' "status": 200, "body_bytes_sent": "-", "http_referer": "-", "remote_user": "-"}',
        '{"remote_addr": "1.2.3.4", "status": "404", "body_bytes_sent": 12, "time_local": null}',
        '{"remote_addr": "1.2.3.4", "status": ',
        "[1, 2]",
        "   ",
    ]
    rows = [("a.json", i + 1, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "source string, line_no bigint, value string")
    got = {r["line_no"]: r for r in parse.parse_lines(lines, parse.json_layout_lines).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert [got[i]["is_valid"] for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert (got[1]["status"], got[1]["size"], got[1]["user_agent"], got[1]["identity"]) == (200, None, "", "-")
    assert (got[2]["status"], got[2]["size"], got[2]["timestamp_raw"], got[2]["path"]) == (404, 12, None, "")
