"""Entry points of the jobs that write: loads, reports, roll-ups and the date-range run.

Each takes a session and a folder holding the staged tables and the
`feed_lines` table of landed lines.  It works in a new folder under the
session's checkpoint root: the staged tables are copied there once, the job
writes into that copy, and the function returns what the job stored, read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cuadra.plans import delivery, refresh
from cuadra.plans import ingest as I
from cuadra.plans.pipeline import STAGES, run_date_range
from cuadra.plans.quality import quarantine_malformed_amounts, reconcile_all
from cuadra.schemas import DATE, DETAIL_COLUMNS, FLOW
from cuadra.session import new_work_dir
from cuadra.sinks import reports as R
from cuadra.sinks.store import Warehouse
from cuadra.sources import landed as L
from cuadra.sources.staged import STAGED_TABLES, read_staged_tables, read_table


def lines_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed lines table of a folder."""
    return read_table(spark, source_dir, "feed_lines").select("file_name", "line_no", "line")


def seeded_warehouse(spark: SparkSession, source_dir: str, purpose: str, names=STAGED_TABLES) -> Warehouse:
    """A new warehouse holding a copy of the folder's staged tables, or of some of them."""
    warehouse = Warehouse(spark, new_work_dir(spark, purpose))
    warehouse.import_staged(read_staged_tables(spark, source_dir, names))
    return warehouse


# --- parsing of landed lines --------------------------------------------------

def parse_switch_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.parse_switch_log_lines(lines_of(spark, source_dir))


def parse_ledger_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.parse_ledger_lines(lines_of(spark, source_dir))


def parse_processor_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.parse_processor_csv(lines_of(spark, source_dir))


def missing_token_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.missing_token_profile(lines_of(spark, source_dir))


def conform_csv_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.conform_csv_headers(lines_of(spark, source_dir))


def stamp_business_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.stamp_business_date(lines_of(spark, source_dir))


def union_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.union_cycles(lines_of(spark, source_dir))


# --- loads ----------------------------------------------------------------------

def _load(spark: SparkSession, source_dir: str, targets) -> DataFrame:
    warehouse = seeded_warehouse(spark, source_dir, "load", targets)
    I.load_landed_files(warehouse, lines_of(spark, source_dir), targets)
    return I.with_target(warehouse.staged_tables(), targets)


def load_switch_log_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged originals and reversals after loading the landed switch-log files."""
    return _load(spark, source_dir, I.SWITCH_LOG_TABLES)


def load_ledger_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both staged ledgers after loading the landed ledger files."""
    return _load(spark, source_dir, I.LEDGER_TABLES)


def load_processor_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged processor table after loading the landed processor files."""
    return _load(spark, source_dir, I.PROCESSOR_TABLES).drop("target")


# --- before a load --------------------------------------------------------------

def check_delivery(spark: SparkSession, source_dir: str, start: str = "2025-10-30", end: str = "2025-11-02") -> DataFrame:
    """Faults of the landed files of [start, end], and how many staged rows they would replace."""
    return delivery.check_delivery(read_staged_tables(spark, source_dir), lines_of(spark, source_dir), start, end)


def compare_redelivery_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The control totals that loading the landed files would change."""
    return delivery.compare_redelivery_totals(read_staged_tables(spark, source_dir), lines_of(spark, source_dir))


# --- reports --------------------------------------------------------------------

def _exported(spark: SparkSession, source_dir: str, summaries: bool = False) -> str:
    out = new_work_dir(spark, "reports")
    flows = reconcile_all(read_staged_tables(spark, source_dir))
    R.export_detail_reports(flows.detail, out)
    if summaries:
        R.export_summary_reports(flows.summary, out)
    return out


def export_daily_detail_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the daily detail reports of all flows and dates, read back from the files."""
    return R.read_daily_detail_reports(spark, _exported(spark, source_dir))


def export_daily_summary_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the daily summary reports, read back with their line numbers."""
    out = new_work_dir(spark, "reports")
    R.export_summary_reports(reconcile_all(read_staged_tables(spark, source_dir)).summary, out)
    return R.read_summary_reports(spark, out)


def consolidate_monthly_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly roll-ups of the daily detail reports, read back with their file names."""
    out = _exported(spark, source_dir)
    R.consolidate_monthly(spark, out)
    return R.read_monthly_reports(spark, out)


def consolidate_all_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """The global roll-up of every daily detail report, read back."""
    out = _exported(spark, source_dir)
    R.consolidate_all(spark, out)
    return R.read_all_report(spark, out).select(*DETAIL_COLUMNS)


# --- the date-range job ---------------------------------------------------------

def reconcile_date_range(spark: SparkSession, source_dir: str, start: str = "2025-10-30",
                         end: str = "2025-11-02", stages=STAGES, malformed: str = "quarantine") -> DataFrame:
    """Load, reconcile and report [start, end]; the stored control totals of the range.

    Each stage can be left out.  Landed rows with malformed amounts are set
    aside, or fail their flow with `malformed="keep"`.
    """
    warehouse = seeded_warehouse(spark, source_dir, "run")
    result = run_date_range(spark, warehouse, f"{warehouse.root}/reports", start, end,
                            lines=lines_of(spark, source_dir), stages=stages, malformed=malformed)
    return result.summary


def refresh_stale_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals after a load and a refresh, with the stored detail rows and whether the flow and date was stale.

    All results and reports are stored first; the load then replaces some dates. Source and survivor
    stages have no detail rows of their own, so theirs are NULL.
    """
    warehouse = seeded_warehouse(spark, source_dir, "refresh")
    reports = f"{warehouse.root}/reports"
    refresh.refresh_stale_results(warehouse, reports)
    I.load_landed_files(warehouse, lines_of(spark, source_dir), malformed="quarantine")
    stale = refresh.refresh_stale_results(warehouse, reports)
    key = [FLOW, DATE]
    renewed = spark.createDataFrame([(*place, True) for place in stale], f"{FLOW} string, {DATE} date, refreshed boolean")
    counted = warehouse.read_detail().groupBy(*key, "status").agg(F.count(F.lit(1)).alias("detail_rows"))
    table = warehouse.read_summary().join(counted, [*key, "status"], "left").join(F.broadcast(renewed), key, "left")
    return table.select(*key, "status", "total", "amount", "detail_rows", F.coalesce("refreshed", F.lit(False)).alias("refreshed"))


def quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a present but malformed amount, written apart from the staged tables and read back."""
    warehouse = Warehouse(spark, new_work_dir(spark, "quarantine"))
    rows = quarantine_malformed_amounts(read_staged_tables(spark, source_dir))
    rows.write.mode("overwrite").partitionBy("feed").parquet(warehouse.quarantine_path)
    schema = "raw_id string, raw_amount string, in_scope boolean, reconciliation_date date, feed string"
    stored = spark.read.schema(schema).parquet(warehouse.quarantine_path)
    return stored.select("feed", "reconciliation_date", "raw_id", "raw_amount", "in_scope")

