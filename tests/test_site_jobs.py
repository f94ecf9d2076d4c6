"""Broken links, day completeness, returning clients, the traffic cube and client lists against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from accesslens.plans import completeness, cube, links, referrals, reports, requests, visits


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def logged(spark, tables):
    """All requests, with their time in seconds as `at`."""
    return requests.parse_combined_log(spark, tables).withColumn("at", F.unix_micros("timestamp") / 1_000_000).collect()


def in_seconds(rows, *columns):
    return rows.withColumns({c: F.unix_micros(c) / 1_000_000 for c in columns}).collect()


def test_broken_links(spark, tables, logged):
    missing, found = defaultdict(list), defaultdict(list)
    for r in logged:
        path = r.path.split("?")[0] or "Unknown"
        host = re.match(r"(?i)https?://([^/?#:]*)", r.referer)
        if r.status in (404, 410) and host and host[1]:
            missing[path, re.split("[?#]", r.referer)[0]].append(r.at)
        if r.status is not None and 200 <= r.status < 400 and r.at is not None:
            found[path].append(r.at)

    def edge(pick, times):
        return pick((t for t in times if t is not None), default=None)

    want = {k: (len(at), edge(min, at), edge(max, at), edge(max, found[k[0]])) for k, at in missing.items()}
    rows = in_seconds(links.broken_links(spark, tables), "first_missing", "last_missing", "last_found")
    assert len(rows) == len(want) > 0 and {(r.path, r.linking_page): tuple(r)[2:] for r in rows} == want


def test_day_completeness(spark, tables):
    first = {}
    for r in in_seconds(spark.read.parquet(f"{tables}/log_lines.parquet"), "ingested_at"):
        first[r.source, r.line_no] = min(first.get((r.source, r.line_no), math.inf), r.ingested_at)
    days, files = defaultdict(list), defaultdict(set)
    for (source, line_no), at in first.items():
        day = re.match(r"[^/]*/(\d{4}-\d\d-\d\d)/", source)
        days[day and day[1]].append(at)
        files[day and day[1], source].add(line_no)
    lost = Counter()
    for (day, _), numbers in files.items():
        lost[day] += len(set(range(1, max(numbers) + 1)) - numbers)
    want = {d: (len(at), sorted(at)[math.ceil(len(at) * 0.99) - 1], max(at), lost[d]) for d, at in days.items()}
    rows = in_seconds(completeness.day_completeness(spark, tables), "mostly_complete_at", "complete_at")
    assert {r.day and r.day.isoformat(): (r.lines, r.mostly_complete_at, r.complete_at, int(r.missing_lines)) for r in rows} == want


def test_returning_clients(spark, tables, logged):
    weeks = defaultdict(set)
    for r in logged:
        if r.at is not None:
            day = date(1970, 1, 1) + timedelta(days=int(r.at // 86400))
            weeks[r.ip, r.user_agent].add(day - timedelta(days=day.weekday()))
    new, active = Counter(min(w) for w in weeks.values()), Counter((min(w), own) for w in weeks.values() for own in w)
    rows = visits.returning_clients(spark, tables).collect()
    assert {(r.first_week, r.week): (r.new_clients, r.active_clients, r.return_rate) for r in rows} == {(f, w): (new[f], n, n / new[f]) for (f, w), n in active.items()}


def test_traffic_cube_adds_up(spark, tables, logged):
    rows = cube.traffic_cube(spark, tables).collect()
    assert len({tuple(r)[:7] for r in rows}) == len(rows)
    assert sum(r.requests for r in rows) == len(logged) and sum(r.bytes for r in rows) == sum(r.size or 0 for r in logged)
    counts = {(r.dimension, r.value): r["count"] for r in reports.traffic_report(spark, tables).collect()}
    for heading, key in (("Country", "country"), ("OS", "os"), ("Browser", "browser")):
        own = Counter()
        for r in rows:
            own[heading, r[key]] += r.requests
        assert own == {k: n for k, n in counts.items() if k[0] == heading}


def test_custom_country_report(spark, tables, logged):
    listed = {r.client: r.country for r in spark.read.parquet(f"{tables}/client_countries.parquet").collect()}
    want = Counter(c if (c := listed.get(r.ip)) not in (None, "", "Other") else "Unknown" for r in logged)
    rows = referrals.custom_country_report(spark, tables).collect()
    assert {r.value: r["count"] for r in rows if r.dimension == "Country"} == want
    others = {tuple(r) for r in reports.traffic_report(spark, tables).collect() if r.dimension != "Country"}
    assert {tuple(r) for r in rows if r.dimension != "Country"} == others
