"""The four flows on hand-built feeds: the matching rule, scopes and edge cases."""

from __future__ import annotations

import collections
import random
from dataclasses import replace

import pytest

from cuadra.plans.flows import INCOMING_EFT, INCOMING_PAYMENTS, INTERNAL_PAYMENTS, OUTGOING_EFT, reconcile
from tests.helpers import D1, D2, ledger_row, processor_row, switch_row, tables


def statuses(df):
    return collections.Counter(r["status"] for r in df.collect())


def summary_of(df):
    return {r["status"]: (r["total"], None if r["amount"] is None else int(r["amount"]), r["ord"])
            for r in df.collect()}


def eft_case(spark, n, r, m, renumber=False, partitions=1):
    ebra = [switch_row(timestamp=f"20251001123{i}") for i in range(n)]
    ebrv = [switch_row(message_type="0430") for _ in range(r)]
    sctef = [processor_row() for _ in range(m)]
    spec = replace(INCOMING_EFT, renumber_after_reversal=renumber)
    return reconcile(spec, tables(spark, ebra=ebra, ebrv=ebrv, sctef=sctef, partitions=partitions))


def test_single_match_detail_row(spark):
    res = eft_case(spark, 1, 0, 1)
    rows = [tuple(r) for r in res.detail.collect()]
    assert rows == [("123", 15000, "1234567890", "11122201", "12345678-5", "9876543-K", "20251001", "1230", D1,
                     "SCTEF MATCHED EBRA", "INCOMING EFT")]
    assert summary_of(res.summary) == {
        "EBRA": (1, 15000, 1), "APPROVED EBRA TOTAL": (1, 15000, 3), "SCTEF": (1, 15000, 4),
        "SCTEF MATCHED EBRA": (1, 15000, 5)}


@pytest.mark.parametrize("n,r,m,expected", [
    (2, 1, 1, {"SCTEF NOT MATCHED EBRA": 1, "EBRA NOT MATCHED SCTEF": 1}),
    (3, 1, 2, {"SCTEF MATCHED EBRA": 1, "SCTEF NOT MATCHED EBRA": 1, "EBRA NOT MATCHED SCTEF": 1}),
    (1, 1, 1, {"SCTEF NOT MATCHED EBRA": 1}),
    (1, 2, 0, {}),
])
def test_rank_gap_cases(spark, n, r, m, expected):
    res = eft_case(spark, n, r, m)
    assert statuses(res.detail) == expected


def test_reversals_without_original_only_counted(spark):
    res = eft_case(spark, 1, 2, 0)
    assert summary_of(res.summary) == {"EBRA": (1, 15000, 1), "EBRV": (2, 30000, 2)}


def test_renumbering_pairs_balanced_groups(spark):
    res = eft_case(spark, 2, 1, 1, renumber=True)
    assert statuses(res.detail) == {"SCTEF MATCHED EBRA": 1}


def test_zero_ids_match_and_null_ids_never(spark):
    ebra = [switch_row(trace_id="000000000000"), switch_row(trace_id=None, amount="000000000077")]
    sctef = [processor_row(rrn="000000000000"), processor_row(rrn=None, txn_amt="77")]
    res = reconcile(INCOMING_EFT, tables(spark, ebra=ebra, sctef=sctef))
    got = collections.Counter((r["id"], r["status"]) for r in res.detail.collect())
    assert got == {("", "SCTEF MATCHED EBRA"): 1, (None, "SCTEF NOT MATCHED EBRA"): 1,
                   (None, "EBRA NOT MATCHED SCTEF"): 1}


def test_all_null_amounts_give_null_amount_total(spark):
    ebra = [switch_row(amount=None)]
    sctef = [processor_row(txn_amt=None)]
    res = reconcile(INCOMING_EFT, tables(spark, ebra=ebra, sctef=sctef))
    s = summary_of(res.summary)
    assert s["EBRA NOT MATCHED SCTEF"] == (1, None, 7)
    assert s["SCTEF NOT MATCHED EBRA"] == (1, None, 6)


def test_malformed_amount_in_scope_fails_out_of_scope_ignored(spark):
    ok = tables(spark, ebra=[switch_row(), switch_row(amount="12.5", response_code="051")], sctef=[processor_row()])
    assert statuses(reconcile(INCOMING_EFT, ok).detail) == {"SCTEF MATCHED EBRA": 1}
    bad = tables(spark, ebra=[switch_row(amount="12.5")], sctef=[processor_row()])
    with pytest.raises(Exception, match="malformed"):
        reconcile(INCOMING_EFT, bad).detail.collect()


def test_bin_routing(spark):
    payment = "00000000" + "0" + "000945732" + "01"
    ebra = [switch_row(destination_account=payment), switch_row(trace_id="000000000124")]
    sctef = [processor_row(), processor_row(rrn="000000000124")]
    res = reconcile(INCOMING_EFT, tables(spark, ebra=ebra, sctef=sctef))
    assert statuses(res.detail) == {"SCTEF MATCHED EBRA": 1, "SCTEF NOT MATCHED EBRA": 1}
    null_acct = tables(spark, ebra=[switch_row(destination_account=None), switch_row(destination_account="12345")])
    got = reconcile(INCOMING_EFT, null_acct).detail.collect()
    assert [r["destination_account"] for r in got] == ["12345"]


def test_process_codes_route(spark):
    sctef = [processor_row(proc_code=c, rrn=f"0000000001{i:02d}") for i, c in
             enumerate(["222123", "222234", "222345", "111345", " 222123"])]
    res = reconcile(INCOMING_EFT, tables(spark, sctef=sctef))
    assert res.detail.count() == 3


def test_incoming_payments_short_id_and_ledger_response_code(spark):
    pay = "00000000" + "0" + "000913765" + "01"
    ebra = [switch_row(trace_id="770000001234", reference="PAGO", destination_account=pay)]
    ledger = [ledger_row(sequence="00001234", response_code="051")]
    res = reconcile(INCOMING_PAYMENTS, tables(spark, ebra=ebra, rdap_1172=ledger))
    rows = res.detail.collect()
    assert [(r["id"], r["status"]) for r in rows] == [("1234", "RDAP 1172 MATCHED EBRA")]


def test_internal_payments_take_rut_from_ledger(spark):
    sctef = [processor_row(rrn="770000001234", proc_code="333123"), processor_row(rrn="770000009999",
                                                                                   proc_code="333234")]
    ledger = [ledger_row(merchant_code="1178", sequence="00001234", rut="00000000000011111111"),
              ledger_row(merchant_code="1178", sequence="00005555", rut="00000000000022222222")]
    res = reconcile(INTERNAL_PAYMENTS, tables(spark, sctef=sctef, rdap_1178=ledger))
    got = sorted(tuple(r) for r in res.detail.collect())
    assert got == sorted([
        ("1234", 15000, "1234567890", None, "1111111-1", None, "20251001", "123005", D1,
         "RDAP 1178 MATCHED SCTEF", "INTERNAL PAYMENTS"),
        ("5555", 15000, None, None, None, None, "20251001", "123005", D1,
         "RDAP 1178 NOT MATCHED SCTEF", "INTERNAL PAYMENTS"),
        ("9999", 15000, "1234567890", None, None, None, "20251001", "123005", D1,
         "SCTEF NOT MATCHED RDAP 1178", "INTERNAL PAYMENTS"),
    ])


def _outgoing(spark, ebra, ebrv=(), sctef=()):
    return reconcile(OUTGOING_EFT, tables(spark, ebra=ebra, ebrv=ebrv, sctef=sctef))


def test_sender_exclusion_across_dates(spark):
    sender = switch_row(trace_id="000000000555", origin_rut="254568785", origin_account="645459783214",
                        origin_name="CMT", destination_bank="0012", message_type="0999", date=D2)
    ebra = [switch_row(trace_id="000000000555", destination_bank="0012"),
            switch_row(trace_id="000000000556", destination_bank="0012"), sender]
    ebrv = [switch_row(trace_id="000000000555", destination_bank="0012", message_type="0430")]
    res = _outgoing(spark, ebra, ebrv, [processor_row(rrn="000000000556", proc_code="111123")])
    assert statuses(res.detail) == {"SCTEF MATCHED EBRA": 1}
    assert "EBRV" not in summary_of(res.summary)


def test_sender_null_trace_id_removes_every_switch_log_row(spark):
    sender = switch_row(trace_id=None, origin_rut="254568785", origin_account="645459783214", origin_name="CMT")
    ebra = [switch_row(trace_id="000000000556", destination_bank="0012"), sender]
    res = _outgoing(spark, ebra, sctef=[processor_row(rrn="000000000556", proc_code="111123")])
    assert statuses(res.detail) == {"SCTEF NOT MATCHED EBRA": 1}


def test_padded_sender_rut_not_excluded(spark):
    sender = switch_row(trace_id="000000000556", origin_rut="000254568785", origin_account="645459783214",
                        origin_name="CMT", destination_bank="0012")
    res = _outgoing(spark, [sender], sctef=[processor_row(rrn="000000000556", proc_code="111123")])
    assert statuses(res.detail) == {"SCTEF MATCHED EBRA": 1}


def test_outgoing_reversal_with_payment_bin_does_not_cancel(spark):
    pay = "00000000" + "0" + "000375654" + "01"
    ebra = [switch_row(destination_bank="0012", destination_account=pay)]
    ebrv = [switch_row(destination_bank="0012", destination_account=pay, message_type="0430")]
    res = _outgoing(spark, ebra, ebrv)
    assert statuses(res.detail) == {"EBRA NOT MATCHED SCTEF": 1}


# --- the matching rule against a brute-force rank-and-join ---------------------------------------

def brute_force(primary, reversals, counterpart):
    """Rank each side within (date, id, amount), anti-join reversals, then pair on rank."""
    def ranked(rows):
        groups = collections.defaultdict(list)
        for row in rows:
            groups[row].append(row)
        out = []
        for key, items in groups.items():
            out += [(key, i + 1) for i in range(len(items))]
        return out

    rev = {(k, rn) for k, rn in ranked(reversals) if None not in k}
    surv = [(k, rn) for k, rn in ranked(primary) if None in k or (k, rn) not in rev]
    cset = {(k, rn) for k, rn in ranked(counterpart) if None not in k}
    sset = {(k, rn) for k, rn in surv if None not in k}
    out = collections.Counter()
    for k, rn in surv:
        out[(k, "EBRA NOT MATCHED SCTEF" if None in k or (k, rn) not in cset else "SCTEF MATCHED EBRA")] += 1
    for k, rn in ranked(counterpart):
        if None in k or (k, rn) not in sset:
            out[(k, "SCTEF NOT MATCHED EBRA")] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matching_rule_against_brute_force(spark, seed):
    rng = random.Random(seed)
    ids = ["000000000001", "000000000002", "000000000000", None]
    amounts = ["000000000010", "000000000020", None]
    def pick():
        return rng.choice(ids), rng.choice(amounts), rng.choice([D1, D2])
    p = [pick() for _ in range(60)]
    r = [pick() for _ in range(15)]
    c = [pick() for _ in range(50)]
    ebra = [switch_row(trace_id=i, amount=a, date=d, timestamp=f"2025100{rng.randint(1, 9)}1200") for i, a, d in p]
    ebrv = [switch_row(trace_id=i, amount=a, date=d, message_type="0430") for i, a, d in r]
    sctef = [processor_row(rrn=i, txn_amt=None if a is None else str(int(a)), date=d) for i, a, d in c]
    res = reconcile(INCOMING_EFT, tables(spark, ebra=ebra, ebrv=ebrv, sctef=sctef, partitions=3))

    def norm(i, a, d):
        return (d, None if i is None else i.lstrip("0"), None if a is None else int(a))
    expected = brute_force([norm(*x) for x in p], [norm(*x) for x in r], [norm(*x) for x in c])
    got = collections.Counter(((row["reconciliation_date"], row["id"], row["amount"]), row["status"])
                              for row in res.detail.collect())
    assert got == expected


def test_hot_key_spread_over_partitions_ranks_each_row_once(spark):
    from cuadra.plans.operator_views import occurrence_rank_view
    ebra = [switch_row(trace_id="000000000000", timestamp=f"2025100112{i % 60:02d}") for i in range(500)]
    t = tables(spark, ebra=ebra, partitions=7)
    ranks = sorted(r["rn"] for r in occurrence_rank_view(t).where("side = 'EBRA'").collect())
    assert ranks == list(range(1, 501))
