"""Geo and User-Agent enrichment of the real tables against brute-force Python."""

from __future__ import annotations

import ipaddress
import os
import re

import pyarrow.parquet as pq
import pytest

from accesslens.plans import requests


def _networks(tables_dir):
    out = []
    for row in pq.read_table(os.path.join(tables_dir, "geo_networks.parquet")).to_pylist():
        net, country = row["network"], row["country"]
        try:
            if re.fullmatch(r"[^/]+/[0-9]{1,3}", net):
                out.append((ipaddress.ip_network(net, strict=True), country))
        except ValueError:
            pass
    return out


def _country(ip, networks):
    try:
        addr = ipaddress.ip_address(ip)
    except ValueError:
        return None
    if addr.version == 6 and addr.ipv4_mapped is not None:
        addr = addr.ipv4_mapped
    best = None
    for net, country in networks:
        if net.version == addr.version and addr in net and (best is None or net.prefixlen > best[0].prefixlen):
            best = (net, country)
    return best[1] if best else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_geoip_join_matches_longest_prefix(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    networks = _networks(tables_dir)
    rows = requests.geoip_join(spark, tables_dir).collect()
    assert len(rows) == requests.parse_combined_log(spark, tables_dir).count()
    cache = {}
    for r in rows:
        if r["ip"] not in cache:
            cache[r["ip"]] = _country(r["ip"], networks)
        assert r["country"] == cache[r["ip"]], r["ip"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_user_agent_join_matches_first_rule(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    rules = sorted(pq.read_table(os.path.join(tables_dir, "agent_rules.parquet")).to_pylist(), key=lambda r: (r["priority"], r["rule_id"]))

    def family(ua, kind):
        for r in rules:
            if r["kind"] == kind and re.search(r["pattern"], ua):
                return r["family"]
        return None

    for r in requests.user_agent_join(spark, tables_dir).collect():
        assert (r["os_family"], r["browser_family"]) == (family(r["user_agent"], "os"), family(r["user_agent"], "browser"))


def _reason(ip, networks):
    try:
        addr = ipaddress.ip_address(ip)
    except ValueError:
        return "not an address"
    if addr.version == 6 and addr.ipv4_mapped is not None:
        addr = addr.ipv4_mapped
    best = None
    for net, country in networks:
        if net.version == addr.version and addr in net and (best is None or net.prefixlen > best[0].prefixlen):
            best = (net, country)
    if best is None:
        return "no network"
    return None if best[1] is not None else "no country"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unresolved_client_reasons(spark, data_dir, folder):
    from collections import Counter

    from accesslens.plans import diagnostics

    tables_dir = os.path.join(data_dir, folder)
    networks = _networks(tables_dir)
    cache = {}
    want = Counter()
    for r in requests.parse_combined_log(spark, tables_dir).select("ip").collect():
        if r["ip"] not in cache:
            cache[r["ip"]] = _reason(r["ip"], networks)
        if cache[r["ip"]] is not None:
            want[cache[r["ip"]]] += 1
    got = {r["reason"]: r["requests"] for r in diagnostics.unresolved_client_reasons(spark, tables_dir).collect()}
    assert got == dict(want)
