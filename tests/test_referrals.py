"""Referral and client-list jobs against plain Python over the same requests."""

from __future__ import annotations

import re
from collections import Counter

from accesslens.plans import referrals, requests


def test_jobs_match_plain_python(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    logged = requests.parse_combined_log(spark, tables).collect()
    countries = {r.client: r.country for r in spark.read.parquet(f"{tables}/client_countries.parquet").collect()}
    found = referrals.custom_country_join(spark, tables).collect()
    assert sorted((r.source, r.line_no, r.ip, str(r.country)) for r in found) == sorted(
        (r.source, r.line_no, r.ip, str(countries.get(r.ip))) for r in logged
    )
    links = Counter()
    for r in logged:
        host = re.match(r"https?://([^/?#:]+)", r.referer, re.IGNORECASE)
        if host:
            links[host[1].lower(), r.path.split("?")[0] or "Unknown"] += 1
    want = []
    for host in {h for h, _ in links}:
        own = sorted(((-n, p.encode(), p) for (h, p), n in links.items() if h == host))
        want += [(host, i, p, -n, -sum(m for m, *_ in own)) for i, (n, _, p) in enumerate(own[:10], 1)]
    assert sorted(tuple(r) for r in referrals.top_referer_paths(spark, tables).collect()) == sorted(want)
