"""Repeated and dominant match keys, a custom flow and the job's stages, with results worked out by hand."""

from __future__ import annotations

import pytest

from cuadra.plans import quality as Q
from cuadra.plans.custom import PAYMENTS_TO_PROCESSOR
from cuadra.plans.flows import reconcile
from cuadra.plans.pipeline import run_date_range
from cuadra.sinks.store import Warehouse
from tests.helpers import D1, D2, processor_row, switch_row, tables

PAYMENT = dict(reference="PAGO", destination_account="00000000000094573201", trace_id="000012345678")


def test_repeated_keys(spark):
    copies = [processor_row(), processor_row(), processor_row(purge_date="01/10/2025 09:00:00"), processor_row(txn_amt="1")]
    found = Q.duplicate_key_groups(tables(spark, sctef=copies)).collect()
    assert [(r["reconciliation"], r["side"], r["id"], r["amount"], r["rows"], r["distinct_rows"], r["exact_repeats"]) for r in found] == [
        ("INCOMING EFT", "counterpart", "123", 15000, 3, 2, 1)]


def test_dominant_ids(spark):
    rows = [processor_row(rrn="000000000000", txn_amt=str(i % 3)) for i in range(6)]
    rows += [processor_row(rrn=f"{i:012d}") for i in range(1, 5)] + [processor_row(date=D2)]
    found = Q.hot_match_keys(tables(spark, sctef=rows), min_share=0.5).collect()
    assert sorted((r["reconciliation_date"], r["id"], r["rows"], r["distinct_amounts"], r["share"]) for r in found) == [(D1, "", 6, 3, 0.6), (D2, "123", 1, 1, 1.0)]


def test_custom_flow(spark):
    t = tables(
        spark, ebra=[switch_row(**PAYMENT), switch_row(**PAYMENT), switch_row(**PAYMENT)],
        ebrv=[switch_row(**PAYMENT, message_type="0430")],
        sctef=[processor_row(rrn="000012345678", proc_code="333123"), processor_row(rrn="000012345678", proc_code="333123")])
    totals = {r["status"]: r["total"] for r in reconcile(PAYMENTS_TO_PROCESSOR, t).summary.collect()}
    # Of originals 1 to 3 the reversal cancels the first; the second meets counterpart 2, the first counterpart stays alone.
    assert (totals["APPROVED EBRA TOTAL"], totals["SCTEF MATCHED EBRA"], totals["EBRA NOT MATCHED SCTEF"], totals["SCTEF NOT MATCHED EBRA"]) == (2, 1, 1, 1)


def test_each_stage_alone(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    warehouse.import_staged(tables(spark, ebra=[switch_row()], sctef=[processor_row()]))
    lines = spark.createDataFrame([("SCTEF/SCTEF_2025-10-01.csv", 0, "RRN")], "file_name string, line_no bigint, line string")
    run = lambda *stages: run_date_range(spark, warehouse, f"{scratch}/reports", D1, D1, lines=lines, stages=stages)
    with pytest.raises(FileNotFoundError, match="2025-10-01 EBRA C1"):
        run("load")
    assert run("reconcile").reports == [] and warehouse.read_detail().count() == 1
    warehouse.import_staged({"sctef_raw": warehouse.read_staged("sctef_raw").where("false").cache()})
    assert "DETAIL_INCOMING_EFT_2025-10-01.csv" in run("report").reports
    assert warehouse.read_detail().count() == 1
