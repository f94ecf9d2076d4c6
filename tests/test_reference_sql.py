"""Jobs compared with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from accesslens.plans import diagnostics, reports, requests, specs
from conftest import canonical

TABLES = ["log_lines", "agent_lookup", "report_specs"]

CASES = {
    "status_class_report": (reports.status_class_report, reports.STATUS_CLASS_REPORT_SQL),
    "server_shares": (reports.server_shares, reports.SERVER_SHARES_SQL),
    "protocol_shares": (reports.protocol_shares, reports.PROTOCOL_SHARES_SQL),
    "status_code_shares": (reports.status_code_shares, reports.STATUS_CODE_SHARES_SQL),
    "custom_dimension": (reports.custom_dimension, reports.CUSTOM_DIMENSION_SQL),
    "top_path_shares": (reports.top_path_shares, reports.TOP_PATH_SHARES_SQL),
    "server_error_paths": (reports.server_error_paths, reports.SERVER_ERROR_PATHS_SQL),
    "referer_host_shares": (reports.referer_host_shares, reports.REFERER_HOST_SHARES_SQL),
    "dim_method": (requests.dim_method, requests.DIM_METHOD_SQL),
    "dim_status_class": (requests.dim_status_class, requests.DIM_STATUS_CLASS_SQL),
    "split_request_line": (requests.split_request_line, requests.SPLIT_REQUEST_LINE_SQL),
    "typed_status_size": (requests.typed_status_size, requests.TYPED_STATUS_SIZE_SQL),
    "drop_blank_lines": (requests.drop_blank_lines, requests.DROP_BLANK_LINES_SQL),
    "skip_malformed": (requests.skip_malformed, requests.SKIP_MALFORMED_SQL),
    "line_accounting": (requests.line_accounting, requests.LINE_ACCOUNTING_SQL),
    "scan_line_table": (requests.line_table, requests.SCAN_LINE_TABLE_SQL),
    "unknown_labels": (requests.unknown_labels, requests.UNKNOWN_LABELS_SQL),
    "custom_lookup_join": (requests.custom_lookup_join, requests.CUSTOM_LOOKUP_JOIN_SQL),
    "accounting_by_source": (diagnostics.accounting_by_source, diagnostics.ACCOUNTING_BY_SOURCE_SQL),
    "accounting_by_day": (diagnostics.accounting_by_day, diagnostics.ACCOUNTING_BY_DAY_SQL),
    "repeated_deliveries": (diagnostics.repeated_deliveries, diagnostics.REPEATED_DELIVERIES_SQL),
    "spec_validation": (specs.spec_validation, specs.SPEC_VALIDATION_SQL),
}


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    tables_dir = os.path.join(data_dir, folder)
    got = canonical(job(spark, tables_dir).collect())
    want = canonical(duck(tables_dir, sql))
    assert len(got) == len(want)
    assert got == want
