"""Each cause of an unmatched row by hand, and all of them against a search through the detail."""

from __future__ import annotations

from collections import Counter

from tests.helpers import D1, D2, processor_row, switch_row, tables

from cuadra.plans.explain import explain_unmatched
from cuadra.plans.quality import reconcile_all, unmatched
from cuadra.schemas import SENDER_ACCOUNT, SENDER_NAME, SENDER_RUT
from cuadra.sources.staged import read_staged_tables


def switch(i: int, amount: int = 100, **more):
    return switch_row(trace_id=f"{i:012d}", amount=f"{amount:012d}", **more)


def processor(i: int, amount: str = "100", **more):
    return processor_row(rrn=f"{i:012d}", txn_amt=amount, **more)


def test_every_reason_by_hand(spark):
    reversal = {"message_type": "0430"}
    staged = tables(
        spark,
        ebra=[switch(0, date=D1), switch(1), switch(2), switch(2), switch(3), switch(4), switch(5), switch(6), switch(7), switch(8), switch(8, response_code="051"), switch(9)],
        ebrv=[switch(1, **reversal)],
        sctef=[processor(1), processor(2), processor(3, proc_code="999999"), processor(4, "101"), processor(5, date=D2), processor(6, "1.5", proc_code="999999"),
               processor(7, None), processor(9), processor(9), processor(10)])
    found = {(r["status"][:5], r["id"], r["amount"], r["reconciliation_date"].day): (r["rows"], r["reason"]) for r in explain_unmatched(staged).collect()}
    assert found == {
        ("EBRA ", "", 100, 1): (1, "NO KEY"), ("EBRA ", "2", 100, 1): (1, "REPEATED"), ("EBRA ", "3", 100, 1): (1, "OUT OF SCOPE"),
        ("EBRA ", "4", 100, 1): (1, "OTHER AMOUNT"), ("EBRA ", "5", 100, 1): (1, "OTHER DATE"), ("EBRA ", "6", 100, 1): (1, "NOT FOUND"),
        ("EBRA ", "7", 100, 1): (1, "OTHER AMOUNT"), ("EBRA ", "8", 100, 1): (1, "NOT FOUND"),
        ("SCTEF", "1", 100, 1): (1, "REVERSED"), ("SCTEF", "4", 101, 1): (1, "OTHER AMOUNT"), ("SCTEF", "5", 100, 2): (1, "OTHER DATE"),
        ("SCTEF", "7", None, 1): (1, "NO KEY"), ("SCTEF", "9", 100, 1): (1, "REPEATED"), ("SCTEF", "10", 100, 1): (1, "NOT FOUND"),
    }


def test_rows_of_the_internal_sender_are_out_of_scope(spark):
    sender = {"origin_rut": SENDER_RUT, "origin_account": SENDER_ACCOUNT, "origin_name": SENDER_NAME, "destination_bank": "0012"}
    staged = tables(spark, ebra=[switch(1, **sender)], sctef=[processor(1, proc_code="111123")])
    assert [(r["reconciliation"], r["reason"]) for r in explain_unmatched(staged).collect()] == [("OUTGOING EFT", "OUT OF SCOPE")]


def test_rows_add_up_to_the_detail(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        staged = read_staged_tables(spark, f"{data_dir}/{folder}")
        key = ("reconciliation", "reconciliation_date", "status", "id", "amount")
        detail = Counter(tuple(r) for r in unmatched(reconcile_all(staged).detail).select(*key).collect())
        found = explain_unmatched(staged).collect()
        assert {tuple(r[c] for c in key): r["rows"] for r in found} == detail and len(found) == len(detail)
        # The neighbours of each open row, looked up among all open rows of the other side.
        other = {(k[0], "EBRA NOT" in k[2] or "SCTEF NOT MATCHED RDAP" in k[2], *k[1:2], *k[3:]) for k in detail}
        by_id, by_amount = {(f, p, d, i) for f, p, d, i, _ in other}, {(f, p, i, a) for f, p, _, i, a in other}
        for r in found:
            side = "EBRA NOT" in r["status"] or "SCTEF NOT MATCHED RDAP" in r["status"]
            same_id = (r["reconciliation"], not side, r["reconciliation_date"], r["id"]) in by_id
            same_amount = (r["reconciliation"], not side, r["id"], r["amount"]) in by_amount
            if r["reason"] in ("OTHER AMOUNT", "OTHER DATE", "NOT FOUND"):
                assert r["reason"] == ("OTHER AMOUNT" if same_id else "OTHER DATE" if same_amount else "NOT FOUND")
