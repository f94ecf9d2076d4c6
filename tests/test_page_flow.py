"""Moves between pages against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from accesslens.plans import page_flow, requests


def moves_of(rows):
    """Moves of (ip, user_agent, seconds, source, line_no, page) rows."""
    clients = defaultdict(list)
    for ip, agent, at, source, line_no, page in rows:
        clients[ip, agent].append((at, source.encode(), line_no, page))
    moves = Counter()
    for own in clients.values():
        own.sort()
        before, last = "", None
        for at, _, _, page in own:
            if last is not None and at - last > 1800:
                moves[before, ""] += 1
                before = ""
            moves[before, page] += 1
            before, last = page, at
        moves[before, ""] += 1
    return moves


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_flow(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    timed = requests.parse_combined_log(spark, tables).withColumn("at", F.unix_seconds("timestamp")).where("at IS NOT NULL").collect()
    want = moves_of((r.ip, r.user_agent, r.at, r.source, r.line_no, (r.path or "").split("?")[0] or "Unknown") for r in timed)
    leaving = Counter()
    for (page, _), n in want.items():
        leaving[page] += n
    found = page_flow.page_flow(spark, tables).collect()
    assert {(r.from_page, r.to_page): r.moves for r in found} == want and len(found) == len(want)
    assert all(r.share == pytest.approx(r.moves / leaving[r.from_page]) for r in found)


def test_slots_of_one_visit_are_joined(spark):
    # Single requests in a slot, a visit over three slots, pauses of exactly 1800 and 1801 seconds, and a tie.
    times = [("a", t, n) for n, t in enumerate((10, 10, 1799, 3599, 5399, 7200, 7201))] + [("b", -5, 0), ("b", None, 1)]
    rows = [(ip, "x", t, "s", n, f"/{n % 3}?q={n}") for ip, t, n in times]
    table = spark.createDataFrame(rows, "ip string, user_agent string, t long, source string, line_no long, path string")
    found = page_flow.page_moves(table.withColumn("timestamp", F.timestamp_seconds("t"))).collect()
    want = moves_of((*r[:5], r[5].split("?")[0]) for r in rows if r[2] is not None)
    assert {(r.from_page, r.to_page): r.moves for r in found} == want
