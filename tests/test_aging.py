"""Open rows by age against a plain pairing of single rows."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

from cuadra.plans.aging import unmatched_aging
from cuadra.plans.flows import FLOWS

DAYS = [datetime.date(2025, 10, d) for d in (1, 2, 3, 6, 7)]
SCHEMA = "reconciliation string, id string, amount bigint, status string, reconciliation_date date"


def made_rows() -> list[tuple]:
    chance = random.Random(4)
    rows = []
    for name, spec in FLOWS.items():
        labels = [spec.primary_only_label, spec.counterpart_only_label, spec.matched_label]
        rows += [(name, chance.choice(["1", "2", "", None]), chance.choice([5, 7, None]), chance.choice(labels), chance.choice(DAYS)) for _ in range(150)]
    return rows


def plain_aging(rows: list[tuple]) -> dict:
    runs = {day: i for i, day in enumerate(sorted({r[4] for r in rows}))}
    sides, unmatched = defaultdict(lambda: ([], [])), []
    for name, key, amount, status, day in rows:
        spec = FLOWS[name]
        if status != spec.matched_label:
            item = [name, status, runs[day], amount or 0, None]
            unmatched.append(item)
            if key is not None and amount is not None:
                sides[name, key, amount][status == spec.counterpart_only_label].append(item)
    for primary, counterpart in sides.values():
        for a, b in zip(sorted(primary, key=lambda x: x[2]), sorted(counterpart, key=lambda x: x[2]), strict=False):
            a[4] = b[4] = max(a[2], b[2])
    observed, still, value = Counter(), Counter(), Counter()
    for name, status, run, amount, cleared in unmatched:
        for age in range(1, len(runs) - run):
            is_open = cleared is None or cleared > run + age
            observed[name, status, age] += 1
            still[name, status, age] += is_open
            value[name, status, age] += amount * is_open
    return {k: (n, still[k], value[k]) for k, n in observed.items()}


def test_open_rows_by_age(spark):
    rows = made_rows()
    found = unmatched_aging(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["reconciliation"], r["status"], r["age"]): (r["observed_rows"], r["open_rows"], int(r["open_amount"])) for r in found} == plain_aging(rows)


def test_no_detail(spark):
    assert unmatched_aging(spark.createDataFrame([], SCHEMA)).count() == 0
