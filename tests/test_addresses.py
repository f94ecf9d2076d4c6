"""Client addresses against Python's `ipaddress`."""

from __future__ import annotations

import ipaddress
import random

from accesslens.functions.address import with_address

ODD = """:: ::1 1:: 1::8 1:2:3:4:5:6:7:8 1:2:3:4:5:6:7:: ::2:3:4:5:6:7:8 1:2:3:4:5:6:7:8:: ::1:2:3:4:5:6:7:8 1:2:3:4::5:6:7:8
1:2:3:4:5:6:7 1:2:3:4:5:6:7:8:9 1::2::3 ::: :::1 1::: :1 1: : :1:: ::1: 12345:: g:: ABCD:ef01::F 0000:0:00::000
::1.2.3.4 ::ffff:1.2.3.4 ::FFFF:255.255.255.255 ::ffff:0102:0304 ::fffe:1.2.3.4 1:2:3:4:5:6:1.2.3.4 1:2:3:4:5:6:7:1.2.3.4 1:2:3:4:5::1.2.3.4
1:2:3:4:5:6::1.2.3.4 ::01.2.3.4 ::1.2.3 ::1.2.3.256 ::1.2.3.4: 1.2.3.4:: 1.2.3.4:80 ::1.2.3.4.5 :1.2.3.4 fe80::1%eth0 fe80::1% fe80::1%a%b ::1%a/b
::/0 ::1/128 [::1] 1.2.3.4 01.2.3.4 1.2.3 0.0.0.0 255.255.255.255 256.1.1.1 host host:80 - % %a ::%1 ::ffff:1.2.3.4%x ١::1""".split()


def expected(text: str | None) -> tuple:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return (None, None, "Unknown")
    mapped = address.ipv4_mapped if address.version == 6 else None
    if mapped is not None:
        return (4, f"{int(mapped):08x}", "IPv4-mapped")
    return (4, f"{int(address):08x}", "IPv4") if address.version == 4 else (6, f"{int(address):032x}", "IPv6")


def test_addresses_are_read_as_ipaddress_reads_them(spark):
    draw = random.Random(3)
    texts = [*ODD, None, "", " ::1", "::1\n", "\n::1", "1.2.3.4\n", "::1%a\nb"]
    for _ in range(3000):
        groups = [draw.choice(["", "0", "0", "ffff", f"{draw.getrandbits(16):x}", f"{draw.getrandbits(8):04X}"]) for _ in range(draw.randint(2, 9))]
        texts.append(":".join(groups) + draw.choice(["", "", "", ":1.2.3.4", "::", ":"]))
        texts.append(str(ipaddress.IPv6Address(draw.getrandbits(128) & draw.getrandbits(128) & -(1 << draw.randrange(128)))))
    rows = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [tuple(r) for r in with_address(rows, "ip", "a").select("ip", "a_family", "a_key", "a_kind").collect()]
    assert len(got) == len(texts)
    assert [g for g in got if g[1:] != expected(g[0])] == []


def test_requests_do_not_pass_through_python(spark):
    rows = spark.createDataFrame([("::1",)], "ip string")
    plan = with_address(rows, "ip", "a").where("a_family = 6")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
