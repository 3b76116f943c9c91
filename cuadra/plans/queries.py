"""Query entry points: each takes a session and a folder of staged tables.

A folder holds the staged feed tables (`ebra_raw`, `ebrv_raw`, `sctef_raw`,
`rdap_1172_raw`, `rdap_1178_raw`) and, for the file-loading jobs, the
`feed_lines` table of landed file lines.  The flow queries store their results
by business date and flow and return the stored rows; the others are lazy plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cuadra.plans import aging, explain
from cuadra.plans import operator_views as V
from cuadra.plans import quality as Q
from cuadra.plans.flows import FLOWS, INCOMING_EFT, reconcile
from cuadra.plans.pipeline import replace_flow_results
from cuadra.schemas import DATE
from cuadra.session import new_work_dir
from cuadra.sinks.store import Warehouse
from cuadra.sources.staged import read_staged_tables


def _tables(spark: SparkSession, source_dir: str):
    return read_staged_tables(spark, source_dir)


def _stored(spark: SparkSession, source_dir: str, flows: list[str]) -> Warehouse:
    """A new warehouse with the stored detail and control totals of some flows over all dates."""
    warehouse = Warehouse(spark, new_work_dir(spark, "flow"))
    replace_flow_results(warehouse, Q.reconcile_all(_tables(spark, source_dir), flows=flows), flows, [])
    return warehouse


def _flow(spark: SparkSession, source_dir: str, name: str) -> Warehouse:
    return _stored(spark, source_dir, [name])


# --- the four flows ---------------------------------------------------------

def incoming_eft_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incoming transfers: switch-log originals net of reversals against processor rows."""
    return _flow(spark, source_dir, "INCOMING EFT").read_detail()


def incoming_eft_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily control totals of the incoming transfer reconciliation."""
    return _flow(spark, source_dir, "INCOMING EFT").read_summary()


def incoming_payments_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incoming payments: switch-log payment originals net of reversals against the 1172 ledger."""
    return _flow(spark, source_dir, "INCOMING PAYMENTS").read_detail()


def incoming_payments_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir, "INCOMING PAYMENTS").read_summary()


def internal_payments_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internal payments: processor payment rows against the 1178 ledger, no reversals."""
    return _flow(spark, source_dir, "INTERNAL PAYMENTS").read_detail()


def internal_payments_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir, "INTERNAL PAYMENTS").read_summary()


def outgoing_eft_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outgoing transfers without the internal sender, net of reversals, against processor rows."""
    return _flow(spark, source_dir, "OUTGOING EFT").read_detail()


def outgoing_eft_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir, "OUTGOING EFT").read_summary()


def incoming_eft_renumbered_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incoming transfers with survivors ranked again after netting, so balanced groups pair fully."""
    from dataclasses import replace
    return reconcile(replace(INCOMING_EFT, renumber_after_reversal=True), _tables(spark, source_dir)).detail


def all_flows_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail of the four flows together."""
    return Q.reconcile_all(_tables(spark, source_dir)).detail


def all_flows_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals of the four flows together."""
    return Q.reconcile_all(_tables(spark, source_dir)).summary


# --- single operators -------------------------------------------------------

def occurrence_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.occurrence_rank_view(_tables(spark, source_dir))


def net_reversals(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.net_reversals_view(_tables(spark, source_dir))


def match_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.match_pairs_view(_tables(spark, source_dir))


def primary_only(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.primary_only_view(_tables(spark, source_dir))


def counterpart_only(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.counterpart_only_view(_tables(spark, source_dir))


def internal_sender_trace_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.internal_sender_trace_ids_view(_tables(spark, source_dir))


def exclude_internal_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.exclude_internal_senders_view(_tables(spark, source_dir))


def parse_amount_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.parse_amount_check(_tables(spark, source_dir))


def switch_log_flow_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.switch_log_flow_scope(_tables(spark, source_dir))


def route_processor_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.route_processor_codes(_tables(spark, source_dir))


def normalize_switch_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.normalize_switch_log_view(_tables(spark, source_dir))


def normalize_processor(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.normalize_processor_view(_tables(spark, source_dir))


def normalize_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.normalize_ledger_view(_tables(spark, source_dir))


def strip_zeros(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.strip_zeros_view(_tables(spark, source_dir))


def short_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.short_id_view(_tables(spark, source_dir))


def extract_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.extract_bin_view(_tables(spark, source_dir))


def split_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.split_timestamp_view(_tables(spark, source_dir))


def split_purge_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.split_purge_date_view(_tables(spark, source_dir))


def format_rut(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.format_rut_view(_tables(spark, source_dir))


def scan_feed_dates(spark: SparkSession, source_dir: str, start: str = "2025-10-15",
                    end: str = "2025-10-21") -> DataFrame:
    """Staged originals of a business date range, all columns, repeats kept."""
    return V.scan_feed_dates(_tables(spark, source_dir), start, end)


def business_dates(spark: SparkSession, source_dir: str, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Every calendar day of a range; by default the span of the staged originals' dates."""
    from cuadra.functions import business_dates as days
    ebra = _tables(spark, source_dir)["ebra_raw"]
    bounds = ebra.agg(F.min(DATE).alias("start"), F.max(DATE).alias("end"))
    if start is not None:
        bounds = bounds.withColumn("start", F.lit(start).cast("date"))
    if end is not None:
        bounds = bounds.withColumn("end", F.lit(end).cast("date"))
    return days(bounds)


# --- checks and monitoring ----------------------------------------------------

def closed_form_outcome_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.closed_form_outcome_counts(_tables(spark, source_dir))


def summary_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.summary_balance_check(all_flows_summary(spark, source_dir))


def daily_match_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.daily_match_rates(all_flows_summary(spark, source_dir))


def monthly_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.monthly_control_totals(all_flows_summary(spark, source_dir))


def count_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that a run over all flows and dates has stored."""
    stored = _stored(spark, source_dir, list(FLOWS))
    return Q.count_written(stored.read_detail(), stored.read_summary())


def list_report_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flows with stored results on each business date."""
    stored = _stored(spark, source_dir, list(FLOWS))
    return Q.list_report_flows(stored.read_detail(), stored.read_summary())


def report_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """The names in report files of the flows with stored results."""
    stored = _stored(spark, source_dir, list(FLOWS))
    return Q.report_labels(stored.read_detail(), stored.read_summary())


def report_month(spark: SparkSession, source_dir: str) -> DataFrame:
    from cuadra.functions import report_month as month
    names = Q.daily_report_names(all_flows_detail(spark, source_dir))
    return names.select("file_name", month("file_name").alias("month"),
                        F.concat(F.lit("DETAIL_"), month("file_name"), F.lit(".csv")).alias("monthly_file"))


def top_unmatched_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.top_unmatched_accounts(all_flows_detail(spark, source_dir))


def amount_mismatch_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.amount_mismatch_candidates(all_flows_detail(spark, source_dir))


def cross_date_late_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.cross_date_late_matches(all_flows_detail(spark, source_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.approx_amount_quantiles(all_flows_detail(spark, source_dir))


def approx_distinct_accounts_by_flow_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.approx_distinct_accounts_by_flow_date(_tables(spark, source_dir))


def duplicate_key_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_key_groups(_tables(spark, source_dir))


def orphan_reversals(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.orphan_reversals(_tables(spark, source_dir))


def hot_match_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.hot_match_keys(_tables(spark, source_dir))


def unrouted_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.unrouted_feed_rows(_tables(spark, source_dir))


def feed_volume_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.feed_volume_profile(_tables(spark, source_dir))


def late_delivered_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.late_delivered_rows(_tables(spark, source_dir))


def sender_exclusion_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outgoing candidates per date and side, and what the internal-sender exclusion removes."""
    return Q.sender_exclusion_impact(_tables(spark, source_dir))


def reversal_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reversals with no original on their date, by days back to the latest earlier original."""
    return Q.reversal_lag_profile(_tables(spark, source_dir))


def unmatched_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many unmatched rows are still open after one, two and more business dates."""
    return aging.unmatched_aging(Q.reconcile_all(_tables(spark, source_dir)).detail)


def explain_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched rows of the four flows with their likely causes."""
    return explain.explain_unmatched(_tables(spark, source_dir))
