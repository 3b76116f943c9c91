"""Per-date replacement of stored tables and the CSV reports."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from cuadra.plans.pipeline import store_results
from cuadra.plans.quality import reconcile_all
from cuadra.schemas import DATE
from cuadra.sinks.current import CurrentSlots
from cuadra.sinks.store import Warehouse, replace_partitions
from tests.helpers import D1, D2, processor_row, switch_row, tables


def test_reload_replaces_only_delivered_dates_and_clears_empty_ones(spark, scratch):
    wh = Warehouse(spark, scratch)
    t = tables(spark, ebra=[switch_row(date=D1), switch_row(date=D2), switch_row(date=D2)])
    wh.import_staged({"ebra_raw": t["ebra_raw"]})
    empty = t["ebra_raw"].where("false")
    wh.replace_staged("ebra_raw", empty, [D2])
    assert wh.read_staged("ebra_raw").count() == 1
    wh.replace_staged("ebra_raw", t["ebra_raw"].where(f"reconciliation_date = '{D1}'"), [D1])
    wh.replace_staged("ebra_raw", t["ebra_raw"].where(f"reconciliation_date = '{D1}'"), [D1])
    assert wh.read_staged("ebra_raw").count() == 1


def test_results_rerun_does_not_duplicate(spark, scratch):
    wh = Warehouse(spark, scratch)
    t = tables(spark, ebra=[switch_row()], sctef=[processor_row(), processor_row(date=D2)])
    for _ in range(2):
        flows = reconcile_all(t, flows=["INCOMING EFT"])
        wh.replace_results(flows.detail, flows.summary, ["INCOMING EFT"], [D1, D2])
    assert wh.read_detail().count() == 2
    assert wh.read_summary().where("status = 'SCTEF'").count() == 2


def test_a_stopped_write_changes_nothing_for_readers(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    first = reconcile_all(tables(spark, ebra=[switch_row(), switch_row(date=D2)], sctef=[processor_row()]), flows=["INCOMING EFT"])
    after = reconcile_all(tables(spark, ebra=[switch_row()] * 3, sctef=[processor_row()] * 3), flows=["INCOMING EFT"])

    def stored():
        return sorted(r["status"] for r in wh.read_detail().collect()), {r["status"]: r["total"] for r in wh.read_summary().where(F.col(DATE) == D1).collect()}

    wh.replace_results(first.detail, first.summary, ["INCOMING EFT"], [D1, D2])
    before = stored()
    assert before[0] == ["EBRA NOT MATCHED SCTEF", "SCTEF MATCHED EBRA"]
    for part in ("replace_partitions", "CurrentSlots.publish"):  # stops before either table, after the detail, and before publishing
        for calls in range(2 if part == "replace_partitions" else 1):
            with monkeypatch.context() as patch:
                patch.setattr(f"cuadra.sinks.store.{part}", stop_after(calls, replace_partitions if part == "replace_partitions" else None))
                with pytest.raises(InterruptedError):
                    wh.replace_results(after.detail, after.summary, ["INCOMING EFT"], [D1, D2])
            assert stored() == before
    wh.replace_results(after.detail, after.summary, ["INCOMING EFT"], [D1, D2])
    assert stored()[0] == ["SCTEF MATCHED EBRA"] * 3 and stored()[1]["EBRA"] == 3
    assert wh.read_summary().where(F.col(DATE) == D2).count() == 0


def stop_after(calls: int, then):
    """A stand-in that works a few times, then fails like a run that is stopped."""
    left = [calls]

    def act(*args, **kwargs):
        if not left[0]:
            raise InterruptedError
        left[0] -= 1
        return then(*args, **kwargs)
    return act


def test_old_detail_of_a_slot_never_returns(spark, scratch):
    """The third run has totals but no detail for the date, whose place held the first run's detail."""
    wh = Warehouse(spark, scratch)
    reversed_row = tables(spark, ebra=[switch_row()], ebrv=[switch_row(message_type="0430")])
    for staged in (tables(spark, ebra=[switch_row()]), tables(spark, sctef=[processor_row()]), reversed_row):
        flows = reconcile_all(staged, flows=["INCOMING EFT"])
        wh.replace_results(flows.detail, flows.summary, ["INCOMING EFT"], [D1])
    assert wh.read_detail().count() == 0 and wh.read_summary().count() == 2


def test_two_runs_that_publish_at_once(spark, scratch):
    ours, theirs = CurrentSlots(spark, scratch), CurrentSlots(spark, scratch)
    theirs.publish([("INCOMING EFT", D1)], [])
    with pytest.raises(Exception, match="exists"):
        ours.publish([("INCOMING EFT", D2)], [])
    assert CurrentSlots(spark, scratch).slots == {("INCOMING EFT", D1): "a"}


def test_few_files_per_flow_and_date(spark, scratch):
    """Many shuffle tasks must not each leave a file in every partition."""
    wh = Warehouse(spark, scratch)
    rows = [processor_row(rrn=f"{i:012d}", date=day) for i in range(1, 400) for day in (D1, D2)]
    wh.import_staged(tables(spark, ebra=[switch_row()], sctef=rows))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        store_results(wh, [D1, D2], ["INCOMING EFT"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    files = glob.glob(f"{wh.detail_path}/*/*/*/part-*")
    assert wh.read_detail().count() == 798 and 2 <= len(files) <= 8
