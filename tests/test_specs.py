"""Which log files a saved request selects."""

from __future__ import annotations

import re

from accesslens.operators.geo import GeoIndex
from accesslens.plans.common import Tables
from accesslens.plans.specs import matching_files, spec_counts, validate_specs

FILES = ["a/2025-01-01/access.log", "a/2025-01-02/access.log", "b/2025-01-01/api.json", "b/x.log", "top.log", "a//x.log", "a/b+c/(1).log", "a/*/x"]
GLOBS = ["*", "*/*", "*/*/*", "a/*/access.log", "*/2025-01-01/*", "*/2025-01-0*/a*.log", "a/2025-01-01/access.log", "none/*/*", "b/*.log", "a/b+c/(?).log", "a/b+c/(*).log", "a/*", "", "/", "a//*", "a/*/x"]


def test_globs_match_like_a_regular_expression_per_path(spark):
    files = spark.createDataFrame([(f,) for f in FILES], "source string")
    globs = spark.createDataFrame([*enumerate(GLOBS), (99, None)], "spec_id int, source_glob string")
    got = sorted(tuple(r) for r in matching_files(files, globs).collect())
    want = [(f, i) for f in FILES for i, g in enumerate(GLOBS) if re.fullmatch("[^/]*".join(map(re.escape, g.split("*"))), f)]
    assert got == sorted(want)
    assert "NestedLoop" not in matching_files(files, globs)._jdf.queryExecution().executedPlan().toString()


def test_addresses_are_looked_up_once_for_all_requests(spark, data_dir, monkeypatch):
    seen, lookup = [], GeoIndex.lookup

    def noted(self, df, *args, **kwargs):
        seen.append(df.columns)
        return lookup(self, df, *args, **kwargs)

    monkeypatch.setattr(GeoIndex, "lookup", noted)
    # Made-up requests that select the same files.
    requests = [(i, "country", None, None, "csv", "*/*/*") for i in range(3)]
    table = spark.createDataFrame(requests, "spec_id long, dimensions string, top_n int, other_label string, output_format string, source_glob string")
    counts = spec_counts(Tables(spark, f"{data_dir}/sf0.001"), validate_specs(table))
    per_request = counts.where("key = 'country'").groupBy("spec_id").agg({"count": "sum"}).collect()
    assert len(per_request) == 3 and len({n for _, n in per_request}) == 1
    assert seen and not any("spec_id" in columns for columns in seen)
