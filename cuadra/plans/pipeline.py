"""The daily reconciliation job over a range of business dates.

Three stages, each of which can be switched off:

1. load: every business date of the range must have its seven landed files
   (both switch-log cycles of originals and reversals, both ledgers and the
   processor file); the delivered dates of the staged tables are replaced;
2. reconcile: the four flows run over all dates of the range in one plan per
   flow; each flow's classified rows are persisted once, and detail and
   summary replace those of each (flow, date) of the range together;
3. report: daily detail and summary CSVs for the range, then the monthly and
   global detail roll-ups.

Dates outside the range are never touched.  The internal sender list of the
outgoing flow is read from every staged date, as a later day can use a trace
id.  Rerunning with the same inputs rewrites the same partitions and files.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from cuadra.plans.flows import FLOWS
from cuadra.plans.ingest import load_landed_files
from cuadra.plans.multiflow import MultiFlowResult
from cuadra.plans.quality import reconcile_all
from cuadra.schemas import DATE, FLOW
from cuadra.sinks import reports as R
from cuadra.sinks.store import Warehouse
from cuadra.sources.landed import missing_daily_files

STAGES = ("load", "reconcile", "report")


def date_range(start, end) -> list[datetime.date]:
    """Every calendar day from start to end, both included; empty when start is after end."""
    s, e = (datetime.date.fromisoformat(str(d)) for d in (start, end))
    return [s + datetime.timedelta(days=i) for i in range((e - s).days + 1)]


@dataclass
class RunResult:
    dates: list[datetime.date]
    summary: DataFrame
    reports: list[str]


def check_landed(lines: DataFrame, dates: list[datetime.date]) -> None:
    """Fail when a business date of the range lacks one of its daily files."""
    spark = lines.sparkSession
    wanted = spark.createDataFrame([(d,) for d in dates], f"{DATE} date")
    missing = missing_daily_files(lines, wanted).limit(20).collect()
    if missing:
        listed = ", ".join(f"{r[DATE]} {r['feed']}{'' if r['cycle'] is None else ' C' + str(r['cycle'])}"
                           for r in missing)
        raise FileNotFoundError(f"landed files missing for: {listed}")


def store_results(warehouse: Warehouse, dates: list, flows: Iterable[str] = tuple(FLOWS), start=None,
                  end=None, sources: Mapping[tuple, str] | None = None, skip_malformed: bool = False) -> None:
    """Reconcile the flows on the given business dates and replace their stored results.

    All flows are classified in one plan whose rows are persisted once, so
    storing detail and summary does not repeat the matching; a lost
    cached block is recomputed from the staged files, which gives the same rows.
    Malformed amounts in scope fail the run, or with `skip_malformed` count nowhere.
    """
    if not dates:
        return
    flows = list(flows)
    if start is None:
        results = reconcile_all(warehouse.staged_tables(), flows=flows, dates=dates, skip_malformed=skip_malformed)
    else:
        results = reconcile_all(warehouse.staged_tables(), start, end, flows, skip_malformed=skip_malformed)
    replace_flow_results(warehouse, results, flows, dates, sources)


def replace_flow_results(warehouse: Warehouse, results: MultiFlowResult, flows: Iterable[str], dates: Iterable,
                         sources: Mapping[tuple, str] | None = None) -> None:
    """Store the detail and the control totals of planned flows, classifying their rows once."""
    results.classified = results.classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outcomes = {label for f in flows for label in (
            FLOWS[f].matched_label, FLOWS[f].primary_only_label, FLOWS[f].counterpart_only_label)}
        warehouse.replace_results(results.detail, results.summary, flows, dates, outcomes, sources)
    finally:
        results.classified.unpersist()


def reconcile_range(warehouse: Warehouse, start, end, flows: Iterable[str] = tuple(FLOWS)) -> None:
    """Reconcile the flows over [start, end] and replace their stored results."""
    dates = date_range(start, end)
    if dates:
        store_results(warehouse, dates, flows, dates[0], dates[-1])


def export_range(warehouse: Warehouse, report_dir: str, start, end, flows: Iterable[str] = tuple(FLOWS)) -> list[str]:
    """Daily reports of the range from the stored results, then the roll-ups of its months and dates."""
    dates = date_range(start, end)
    written = export_dates(warehouse, report_dir, dates, flows)
    return written + roll_up_dates(warehouse.spark, report_dir, dates)


def export_dates(warehouse: Warehouse, report_dir: str, dates: list, flows: Iterable[str]) -> list[str]:
    """Daily reports of the given flows and dates from the stored results."""
    flows = list(flows)
    wanted = F.col(DATE).isin(dates) & F.col(FLOW).isin(flows)
    written = R.export_detail_reports(warehouse.read_detail().where(wanted), report_dir, flows, dates)
    return written + R.export_summary_reports(warehouse.read_summary().where(wanted), report_dir, flows, dates)


def roll_up_dates(spark: SparkSession, report_dir: str, dates: list) -> list[str]:
    """Renew what the given dates change in the roll-ups: their months, and their own parts of the global report."""
    written = R.consolidate_monthly(spark, report_dir, {f"{day:%Y-%m}" for day in dates})
    R.consolidate_all(spark, report_dir, dates)
    return written


def run_date_range(spark: SparkSession, warehouse: Warehouse, report_dir: str, start, end,
                   lines: DataFrame | None = None, stages: Iterable[str] = STAGES,
                   malformed: str = "keep") -> RunResult:
    """Load, reconcile and report a date range; returns the stored summary of the range.

    With `malformed="quarantine"` the load sets rows with malformed amounts
    aside instead of staging them, so they cannot fail a flow.
    """
    stages = set(stages)
    unknown = stages - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    dates = date_range(start, end)
    if "load" in stages and dates:
        if lines is None:
            raise ValueError("the load stage needs the landed lines")
        check_landed(lines, dates)
        in_range = lines.where(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
                               .try_cast("date").between(dates[0], dates[-1]))
        load_landed_files(warehouse, in_range, malformed=malformed)
    if "reconcile" in stages:
        reconcile_range(warehouse, start, end)
    reports = export_range(warehouse, report_dir, start, end) if "report" in stages and dates else []
    summary = warehouse.read_summary()
    if dates:
        summary = summary.where(F.col(DATE).between(F.lit(dates[0]), F.lit(dates[-1])))
    else:
        summary = summary.where(F.lit(False))
    return RunResult(dates, summary, reports)
