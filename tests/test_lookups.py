"""Geo index and agent rules on hand-made networks, addresses and agents."""

from __future__ import annotations

from pyspark.sql import functions as F

from accesslens.functions import address as A
from accesslens.operators.agents import AgentRules
from accesslens.operators.geo import GeoIndex, flatten_networks, nested_networks, network_blocks

NETWORKS = [
    ("10.0.0.0/8", "Outer"),
    ("10.1.2.0/24", "Inner"),
    ("10.1.2.128/25", None),
    ("192.0.2.0/24", "Doc"),
    ("2001:db8:1::/48", "Six"),
    ("10.1.2.3/24", "Bad"),  # host bits set: invalid
    ("300.1.2.0/24", "Bad"),
    ("0.0.0.0/0", "Everywhere"),
]


def test_address_kinds(spark):
    df = spark.createDataFrame(
        [(x,) for x in ["1.2.3.4", "::ffff:1.2.3.4", "2001:db8::1", "host.example", "-", "01.2.3.4", "1.2.3.256"]], "ip string"
    )
    got = [tuple(r) for r in A.with_address(df, "ip", "a").select("ip", "a_family", "a_key", "a_kind").collect()]
    assert got == [
        ("1.2.3.4", 4, "01020304", "IPv4"),
        ("::ffff:1.2.3.4", 4, "01020304", "IPv4-mapped"),
        ("2001:db8::1", 6, "20010db8000000000000000000000001", "IPv6"),
        ("host.example", None, None, "Unknown"),
        ("-", None, None, "Unknown"),
        ("01.2.3.4", None, None, "Unknown"),
        ("1.2.3.256", None, None, "Unknown"),
    ]


def test_longest_prefix_wins_and_rows_kept(spark):
    nets = spark.createDataFrame(NETWORKS, "network string, country string")
    index = GeoIndex.build(nets)
    ips = ["10.1.2.5", "10.1.2.200", "10.9.9.9", "192.0.2.1", "8.8.8.8", "2001:db8:1::5", "2001:db8:2::5", "x", "10.1.2.5"]
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "id int, ip string")
    got = index.lookup(df, "ip", "country", with_network=True).orderBy("id").collect()
    assert len(got) == len(ips)
    assert [r["country"] for r in got] == ["Inner", None, "Outer", "Doc", "Everywhere", "Six", None, None, "Inner"]
    assert [r["_network"] for r in got][1] == "10.1.2.128/25"


def test_flatten_and_nesting(spark):
    nets = spark.createDataFrame(NETWORKS, "network string, country string")
    blocks = network_blocks(nets)
    assert blocks.count() == 6
    nested = {r["network"] for r in nested_networks(blocks).collect()}
    assert nested == {"10.0.0.0/8", "10.1.2.0/24", "10.1.2.128/25", "192.0.2.0/24"}
    runs = flatten_networks(blocks).where("family = 4").orderBy("first").collect()
    for a, b in zip(runs, runs[1:]):
        assert a["last"] < b["first"]
    total = sum(int(r["last"], 16) - int(r["first"], 16) + 1 for r in runs)
    assert total == 2**32
    inner = [r for r in runs if r["network"] == "10.1.2.0/24"]
    assert [(r["first"], r["last"]) for r in inner] == [("0a010200", "0a01027f")]


def test_rules_first_match_by_priority(spark):
    # Made-up rules and agents for the test.
    rules = spark.createDataFrame(
        [
            (3, "browser", 20, "Chrome/", "Chrome"),
            (2, "browser", 10, "Edg/", "Edge"),
            (1, "browser", 20, "Chrome/1", "Old"),
            (4, "os", 5, "(?i)windows", "Windows"),
        ],
        "rule_id long, kind string, priority int, pattern string, family string",
    )
    agents = spark.createDataFrame([("Chrome/1 Edg/9",), ("Chrome/120",), ("Chrome/99",), ("WINDOWS x",), ("",)], "user_agent string")
    got = [tuple(r) for r in AgentRules.from_table(rules).classify(agents).collect()]
    assert got == [
        ("Chrome/1 Edg/9", None, "Edge"),
        ("Chrome/120", None, "Old"),
        ("Chrome/99", None, "Chrome"),
        ("WINDOWS x", "Windows", None),
        ("", None, None),
    ]


def _python_key(text):
    import ipaddress

    try:
        a = ipaddress.ip_address(text)
    except ValueError:
        return (None, None)
    if a.version == 6 and a.ipv4_mapped is not None:
        return (4, format(int(a.ipv4_mapped), "08x"))
    return (a.version, format(int(a), "032x" if a.version == 6 else "08x"))


def test_ipv6_keys_match_python(spark):
    import ipaddress
    import random

    rng = random.Random(7)
    texts = []
    for i in range(1500):
        v = rng.getrandbits(128) if i % 3 else rng.getrandbits(16) << rng.choice([0, 16, 64, 112])
        a = ipaddress.IPv6Address(v)
        form = i % 5
        if form == 0:
            texts.append(a.compressed)
        elif form == 1:
            texts.append(a.exploded)
        elif form == 2:
            texts.append(a.compressed.upper())
        elif form == 3:
            texts.append("::ffff:" + str(ipaddress.IPv4Address(rng.getrandbits(32))))
        else:
            texts.append(a.compressed[:-1] + rng.choice([":", "::", "g", ":1.2.3.4", "1:2", "::1"]))
    texts += [
        "::", "::1", "1::", "1:2:3:4:5:6:7::", "::1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8::", "1::2::3", "::1.2.3.4",
        "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6::1.2.3.4", "::ffff:1.2.3.04", "12345::", ":1::", "1:::2",
        "fe80::1%eth0", "fe80::1%", "fe80::1%a%b", "1.2.3.4%x",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = {r["ip"]: (r["a_family"], r["a_key"]) for r in A.with_address(df, "ip", "a").collect()}
    assert [t for t in texts if got[t] != _python_key(t)] == []
