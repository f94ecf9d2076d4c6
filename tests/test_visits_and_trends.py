"""Visits, weekly changes, byte shares, response times and shared tables against plain Python."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from accesslens.operators.agents import AgentRules
from accesslens.operators.shares import apportion
from accesslens.plans import diagnostics, requests, sharing, trends, visits


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def seconds_of(rows):
    return rows.withColumn("at", F.unix_seconds("timestamp")).collect()


def test_daily_visits(spark, tables):
    times = defaultdict(list)
    for r in seconds_of(requests.parse_combined_log(spark, tables)):
        if r.at is not None:
            times[r.ip, r.user_agent].append(r.at)
    days = defaultdict(lambda: [0, set(), 0, 0, 0])
    for client, at in times.items():
        at.sort()
        runs = [[at[0]]]
        for t in at[1:]:
            if t - runs[-1][-1] > 1800:
                runs.append([])
            runs[-1].append(t)
        for run in runs:
            day = days[datetime.fromtimestamp(run[0], timezone.utc).date()]
            day[0] += 1
            day[1].add(client)
            day[2] += len(run)
            day[3] += len(run) == 1
            day[4] += run[-1] - run[0]
    want = sorted((d, v, len(c), n, single, s) for d, (v, c, n, single, s) in days.items())
    assert sorted(tuple(r) for r in visits.daily_visits(spark, tables).collect()) == want


def test_pause_is_measured_between_neighbours(spark):
    # A pause of exactly 1800 s continues a visit, also across slots; 1801 s ends it.
    rows = [("a", "x", t) for t in (1799, 3599, 5399, 7200, 7200)] + [("b", "x", -5), ("b", "x", None)]
    frame = spark.createDataFrame(rows, "ip string, user_agent string, t long").withColumn("timestamp", F.timestamp_seconds("t"))
    found = sorted((r["first"], r["last"], r.requests) for r in visits.visits_of(frame).collect())
    assert found == [(-5, -5, 1), (1799, 5399, 3), (7200, 7200, 2)]


def test_clients_are_held_once(spark, data_dir):
    # Only slots are collected per client; visits and days follow from their order.
    plan = visits.daily_visits(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert len([step for step in plan.splitlines() if "Aggregate(keys=[client" in step]) == 2


def test_agents_are_matched_in_many_tasks(spark, data_dir):
    families = diagnostics.corpus_agent_families(spark, f"{data_dir}/sf0.001")
    assert families.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def hundredths(amounts):
    """Largest-remainder hundredths of amounts listed by position."""
    total = sum(amounts)
    if not total:
        return [0] * len(amounts)
    units = [a * 10000 // total for a in amounts]
    order = sorted(range(len(amounts)), key=lambda i: (-(amounts[i] * 10000 % total), i))
    for i in order[: 10000 - sum(units)]:
        units[i] += 1
    return units


def test_weekly_changes(spark, tables):
    labels = {}
    for heading, job, column in [("Country", requests.dim_country, "country"), ("OS", requests.dim_os, "os"), ("Browser", requests.dim_browser, "browser")]:
        labels[heading] = {(r.source, r.line_no): r[column] for r in job(spark, tables).collect()}
    counts = defaultdict(Counter)
    for r in seconds_of(requests.request_timestamp(spark, tables)):
        if r.at is not None:
            day = datetime.fromtimestamp(r.at, timezone.utc).date()
            for heading, label in labels.items():
                counts[day - timedelta(day.weekday()), heading][label[r.source, r.line_no]] += 1
    shares = {}
    for key, found in counts.items():
        ranked = sorted(found, key=lambda v: (-found[v], v.encode()))
        shares[key] = dict(zip(ranked, hundredths([found[v] for v in ranked])))
    want = {}
    for (week, heading), found in counts.items():
        before = (week - timedelta(7), heading)
        for value in found.keys() | counts.get(before, {}).keys():
            now = shares[week, heading].get(value, 0)
            past = shares[before].get(value, 0) if before in shares else None
            want[week, heading, value] = (found[value], now, counts[before][value] if past is not None else 0, past, None if past is None else now - past)
    to_units = lambda x: None if x is None else round(x * 100)
    got = {
        (r.week, r.dimension, r.value): (r["count"], to_units(r.percentage), r.previous_count, to_units(r.previous_percentage), to_units(r.change))
        for r in trends.weekly_changes(spark, tables).collect()
    }
    assert got == want


def test_bytes_by_country(spark, tables):
    sizes = {(r.source, r.line_no): r["size"] or 0 for r in requests.typed_status_size(spark, tables).collect()}
    count, size = Counter(), Counter()
    for r in requests.dim_country(spark, tables).collect():
        count[r.country] += 1
        size[r.country] += sizes[r.source, r.line_no]
    ranked = sorted(count, key=lambda c: (-count[c], c.encode()))
    by_requests, by_bytes = hundredths([count[c] for c in ranked]), hundredths([size[c] for c in ranked])
    want = [(i + 1, c, count[c], by_requests[i], size[c], by_bytes[i]) for i, c in enumerate(ranked)]
    got = trends.bytes_by_country(spark, tables).orderBy("position").collect()
    assert [(p, c, n, round(rp * 100), int(b), round(bp * 100)) for p, c, n, rp, b, bp in got] == want


def test_apportion_beyond_64_bits_and_without_any(spark):
    rows = [("a", i, Decimal(10**24 + i)) for i in (1, 2, 3)] + [("b", 1, Decimal(0)), ("b", 2, Decimal(0))]
    frame = spark.createDataFrame(rows, "g string, position long, amount decimal(38,0)")
    got = sorted((r.g, r.position, r.share) for r in apportion(frame, "amount", ["g"], "share").collect())
    assert got == [("a", 1, 33.33), ("a", 2, 33.33), ("a", 3, 33.34), ("b", 1, 0.0), ("b", 2, 0.0)]


def test_anonymous_requests(spark, tables):
    for _ in range(2):  # a second run replaces the stored table
        rows = sharing.anonymous_requests(spark, tables)
    sources = requests.parse_combined_log(spark, tables).collect()
    assert rows.columns == ["day", "timestamp", "server", "country", "os", "browser", "method", "path", "status", "size", "referer_host"]
    got = Counter((r.timestamp, r.server, r.path, r.status, r["size"]) for r in rows.collect())
    assert got == Counter((r.timestamp, r.source.split("/")[0], r.path.split("?")[0] or "Unknown", r.status, r["size"]) for r in sources)
    for key, job in [("country", requests.dim_country), ("os", requests.dim_os), ("browser", requests.dim_browser), ("method", requests.dim_method)]:
        assert Counter(r[0] for r in rows.select(key).collect()) == Counter(r[key] for r in job(spark, tables).collect())


def test_corpus_labels(spark, tables):
    rules = defaultdict(list)
    for r in sorted(spark.read.parquet(f"{tables}/agent_corpus.parquet").collect(), key=lambda r: (r.priority, r.rule_id)):
        rules[r.kind].append((re.compile(r.pattern), r.family))

    def label(agent, kind):
        for pattern, family in rules[kind]:
            match = pattern.search(agent)
            if match:
                group = (match[1] or "") if pattern.groups else ""
                found = (group if family is None else family.replace("$1", group)).strip()
                return "Unknown" if found in ("", "Other") else {"Mac OS X": "Mac OS"}.get(found, found) if kind == "os" else found
        return "Unknown"

    for r in diagnostics.corpus_agent_families(spark, tables).collect():
        assert (r.os, r.browser) == (label(r.user_agent, "os"), label(r.user_agent, "browser")), r.user_agent


def test_family_templates(spark):
    rules = AgentRules({"os": [("(Foo)|bar", "$1 OS"), ("baz", None)], "browser": [("(Foo)", None)]})
    agents = spark.createDataFrame([("Foo",), ("bar",), ("baz",), ("qux",)], "user_agent string")
    got = {r.user_agent: (r.os_family, r.browser_family) for r in rules.classify(agents).collect()}
    assert got == {"Foo": ("Foo OS", "Foo"), "bar": ("OS", None), "baz": ("", None), "qux": (None, None)}
