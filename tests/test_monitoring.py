"""Monitoring queries without reference SQL, against brute-force versions and exact values."""

from __future__ import annotations

import collections
import datetime
import random

from cuadra.plans import quality as Q
from cuadra.schemas import DETAIL_SCHEMA

FLOWS = ("INCOMING EFT", "INTERNAL PAYMENTS")
UNMATCHED = {"INCOMING EFT": ("EBRA NOT MATCHED SCTEF", "SCTEF NOT MATCHED EBRA"),
             "INTERNAL PAYMENTS": ("SCTEF NOT MATCHED RDAP 1178", "RDAP 1178 NOT MATCHED SCTEF")}
MATCHED = {"INCOMING EFT": "SCTEF MATCHED EBRA", "INTERNAL PAYMENTS": "RDAP 1178 MATCHED SCTEF"}


def detail_rows(seed: int, n: int = 400):
    # Made-up detail rows for the test: a few hot accounts and ids, NULL accounts and amounts, three dates.
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        flow = rng.choice(FLOWS)
        status = rng.choice(UNMATCHED[flow] + (MATCHED[flow],))
        account = rng.choice([None, "1", "2"] + [str(100 + i) for i in range(40)])
        amount = rng.choice([None, 10, 20, 30, 40, 1000])
        day = datetime.date(2025, 10, rng.choice([1, 2, 3, 5, 9]))
        rows.append((rng.choice(["", "7", "8", "9"]), amount, account, None, None, None, "20251001", "1200", day,
                     status, flow))
    return rows


def test_top_unmatched_accounts_equals_brute_force(spark):
    rows = detail_rows(1)
    df = spark.createDataFrame(rows, DETAIL_SCHEMA)
    got = [tuple(r) for r in Q.top_unmatched_accounts(df, k=5, buckets=4).collect()]
    totals = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        if r[9] in UNMATCHED[r[10]] and r[2] is not None and r[1] is not None:
            totals[(r[10], r[2])][0] += 1
            totals[(r[10], r[2])][1] += r[1]
    want = []
    for flow in FLOWS:
        ranked = sorted(((acct, c, a) for (f, acct), (c, a) in totals.items() if f == flow), key=lambda t: (-t[2], t[0]))
        want += [(flow, i + 1, acct, c, a) for i, (acct, c, a) in enumerate(ranked[:5])]
    assert sorted(got) == sorted(want)


def test_cross_date_late_matches_equals_brute_force(spark):
    rows = detail_rows(2)
    df = spark.createDataFrame(rows, DETAIL_SCHEMA)
    got = collections.Counter(tuple(r) for r in Q.cross_date_late_matches(df).collect())
    sides = collections.defaultdict(lambda: {"P": [], "C": []})
    for r in rows:
        if r[0] is None or r[1] is None or r[9] not in UNMATCHED[r[10]]:
            continue
        side = "P" if r[9] == UNMATCHED[r[10]][0] else "C"
        sides[(r[10], r[0], r[1])][side].append(r[8])
    want = collections.Counter()
    for (flow, id_, amount), s in sides.items():
        for p_day, c_day in zip(sorted(s["P"]), sorted(s["C"])):
            days = (c_day - p_day).days
            if 1 <= abs(days) <= 3:
                want[(flow, id_, amount, p_day, c_day, days)] += 1
    assert got == want


def test_approximate_quantiles_within_one_percent_of_rank(spark):
    rng = random.Random(3)
    amounts = [rng.randint(1, 100000) for _ in range(5000)]
    rows = [("1", a, None, None, None, None, None, None, datetime.date(2025, 10, 1), "SCTEF MATCHED EBRA",
             "INCOMING EFT") for a in amounts]
    got = Q.approx_amount_quantiles(spark.createDataFrame(rows, DETAIL_SCHEMA)).first()
    ordered = sorted(amounts)
    for q, value in ((0.5, got["p50"]), (0.95, got["p95"])):
        lo = sum(1 for a in ordered if a < value)
        hi = sum(1 for a in ordered if a <= value)
        target = q * len(ordered)
        assert lo - 0.01 * len(ordered) <= target <= hi + 0.01 * len(ordered)
    assert got["rows"] == len(amounts)


def test_approximate_distinct_accounts_within_five_percent(spark):
    from tests.helpers import processor_row, tables
    sctef = [processor_row(rrn=f"7700{i:08d}", proc_code="333123", from_acc=f"{i % 700:012d}") for i in range(3000)]
    got = Q.approx_distinct_accounts_by_flow_date(tables(spark, sctef=sctef, partitions=3)).collect()
    exact = len({str(i % 700).lstrip("0") or "" for i in range(3000)})
    assert len(got) == 1 and abs(got[0]["accounts"] - exact) <= 0.05 * exact
