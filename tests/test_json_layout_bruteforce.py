"""JSON-layout parsing of the real tables against Python's json module."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from accesslens.plans import requests

TEXT = {"ip": "remote_addr", "user": "remote_user", "referer": "http_referer", "user_agent": "http_user_agent"}


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        n = int(v)
        return n if n < 2**63 else None
    return None


def expected(value):
    if not value.strip(" \t\r\n"):
        return None
    try:
        obj = json.loads(value, object_pairs_hook=_no_duplicates)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    text = {k: (obj.get(src) if isinstance(obj.get(src), str) else "") for k, src in TEXT.items()}
    return (text["ip"], text["user"], text["referer"], text["user_agent"], _number(obj.get("status")), _number(obj.get("body_bytes_sent")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_json_lines_match_python(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    lines = {}
    for r in pq.read_table(os.path.join(tables_dir, "json_lines.parquet")).to_pylist():
        lines[(r["source"], r["line_no"])] = r["value"]
    want = {k: e for k, v in lines.items() if (e := expected(v)) is not None}
    got = {
        (r["source"], r["line_no"]): (r["ip"], r["user"], r["referer"], r["user_agent"], r["status"], r["size"])
        for r in requests.custom_log_format(spark, tables_dir).collect()
    }
    assert got.keys() == want.keys()
    diffs = [k for k in want if got[k] != want[k]]
    assert not diffs, [(lines[k], got[k], want[k]) for k in diffs[:3]]
