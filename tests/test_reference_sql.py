"""The Spark plans against the independent reference SQL, in DuckDB, on the test tables."""

from __future__ import annotations

import collections
import datetime
import decimal
import os

import duckdb
import pytest

from cuadra.plans import flow_sql, jobs, quality_sql, view_sql
from cuadra.plans import queries as q
from cuadra.sources import landed_sql

TABLES = ("ebra_raw", "ebrv_raw", "sctef_raw", "rdap_1172_raw", "rdap_1178_raw", "feed_lines")

CASES = {
    "incoming_eft_summary": (q.incoming_eft_summary, flow_sql.INCOMING_EFT_SUMMARY_SQL),
    "incoming_payments_summary": (q.incoming_payments_summary, flow_sql.INCOMING_PAYMENTS_SUMMARY_SQL),
    "internal_payments_summary": (q.internal_payments_summary, flow_sql.INTERNAL_PAYMENTS_SUMMARY_SQL),
    "outgoing_eft_summary": (q.outgoing_eft_summary, flow_sql.OUTGOING_EFT_SUMMARY_SQL),
    "closed_form_outcome_counts": (q.closed_form_outcome_counts, flow_sql.CLOSED_FORM_OUTCOME_COUNTS_SQL),
    "occurrence_rank": (q.occurrence_rank, flow_sql.INCOMING_EFT_OCCURRENCE_RANK_SQL),
    "net_reversals": (q.net_reversals, flow_sql.INCOMING_EFT_NET_REVERSALS_SQL),
    "match_pairs": (q.match_pairs, flow_sql.INCOMING_EFT_MATCH_PAIRS_SQL),
    "primary_only": (q.primary_only, flow_sql.INCOMING_EFT_PRIMARY_ONLY_SQL),
    "counterpart_only": (q.counterpart_only, flow_sql.INCOMING_EFT_COUNTERPART_ONLY_SQL),
    "switch_log_flow_scope": (q.switch_log_flow_scope, view_sql.SWITCH_LOG_FLOW_SCOPE_SQL),
    "route_processor_codes": (q.route_processor_codes, view_sql.ROUTE_PROCESSOR_CODES_SQL),
    "strip_zeros": (q.strip_zeros, view_sql.STRIP_ZEROS_SQL),
    "short_id": (q.short_id, view_sql.SHORT_ID_SQL),
    "extract_bin": (q.extract_bin, view_sql.EXTRACT_BIN_SQL),
    "split_timestamp": (q.split_timestamp, view_sql.SPLIT_TIMESTAMP_SQL),
    "split_purge_date": (q.split_purge_date, view_sql.SPLIT_PURGE_DATE_SQL),
    "format_rut": (q.format_rut, view_sql.FORMAT_RUT_SQL),
    "normalize_switch_log": (q.normalize_switch_log, view_sql.NORMALIZE_SWITCH_LOG_SQL),
    "normalize_processor": (q.normalize_processor, view_sql.NORMALIZE_PROCESSOR_SQL),
    "normalize_ledger": (q.normalize_ledger, view_sql.NORMALIZE_LEDGER_SQL),
    "parse_switch_log_lines": (jobs.parse_switch_log_lines, landed_sql.PARSE_SWITCH_LOG_LINES_SQL),
    "parse_ledger_lines": (jobs.parse_ledger_lines, landed_sql.PARSE_LEDGER_LINES_SQL),
    "parse_processor_csv": (jobs.parse_processor_csv, landed_sql.PARSE_PROCESSOR_CSV_SQL),
    "stamp_business_date": (jobs.stamp_business_date, landed_sql.STAMP_BUSINESS_DATE_SQL),
    "conform_csv_headers": (jobs.conform_csv_headers, landed_sql.CONFORM_CSV_HEADERS_SQL),
    "union_cycles": (jobs.union_cycles, landed_sql.UNION_CYCLES_SQL),
    "load_switch_log_files": (jobs.load_switch_log_files, landed_sql.LOAD_SWITCH_LOG_FILES_SQL),
    "internal_sender_trace_ids": (q.internal_sender_trace_ids, quality_sql.INTERNAL_SENDER_TRACE_IDS_SQL),
    "exclude_internal_senders": (q.exclude_internal_senders, quality_sql.EXCLUDE_INTERNAL_SENDERS_SQL),
    "business_dates": (q.business_dates, quality_sql.BUSINESS_DATES_SQL),
    "scan_feed_dates": (q.scan_feed_dates, quality_sql.SCAN_FEED_DATES_SQL),
    "feed_volume_profile": (q.feed_volume_profile, quality_sql.FEED_VOLUME_PROFILE_SQL),
    "late_delivered_rows": (q.late_delivered_rows, quality_sql.LATE_DELIVERED_ROWS_SQL),
    "unrouted_feed_rows": (q.unrouted_feed_rows, quality_sql.UNROUTED_FEED_ROWS_SQL),
    "quarantine_malformed_amounts": (jobs.quarantine, quality_sql.QUARANTINE_MALFORMED_AMOUNTS_SQL),
    "parse_amount_check": (q.parse_amount_check, quality_sql.PARSE_AMOUNT_CHECK_SQL),
    "summary_balance_check": (q.summary_balance_check, quality_sql.SUMMARY_BALANCE_CHECK_SQL),
    "daily_match_rates": (q.daily_match_rates, quality_sql.DAILY_MATCH_RATES_SQL),
    "monthly_control_totals": (q.monthly_control_totals, quality_sql.MONTHLY_CONTROL_TOTALS_SQL),
    "count_written": (q.count_written, quality_sql.COUNT_WRITTEN_SQL),
    "list_report_flows": (q.list_report_flows, quality_sql.LIST_REPORT_FLOWS_SQL),
    "report_label": (q.report_label, quality_sql.REPORT_LABEL_SQL),
    "amount_mismatch_candidates": (q.amount_mismatch_candidates, quality_sql.AMOUNT_MISMATCH_CANDIDATES_SQL),
    "orphan_reversals": (q.orphan_reversals, quality_sql.ORPHAN_REVERSALS_SQL),
    "sender_exclusion_impact": (q.sender_exclusion_impact, quality_sql.SENDER_EXCLUSION_IMPACT_SQL),
    "reversal_lag_profile": (q.reversal_lag_profile, quality_sql.REVERSAL_LAG_PROFILE_SQL),
}


def norm(v):
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, scale, name):
    folder, con = scale
    query, sql = CASES[name]
    df = query(spark, folder)
    got = collections.Counter(tuple(norm(v) for v in r) for r in df.collect())
    res = con.execute(sql)
    ref_cols = [d[0] for d in res.description]
    idx = [ref_cols.index(c) for c in df.columns]
    want = collections.Counter(tuple(norm(r[i]) for i in idx) for r in res.fetchall())
    assert got == want
