"""All flows planned together give the results of each flow planned alone."""

from __future__ import annotations

import collections
import os
import threading

import pytest

from cuadra.plans.flows import FLOWS, reconcile
from cuadra.plans.multiflow import reconcile_many
from cuadra.sources.staged import read_staged_tables

KEY_COLUMNS = ("id", "amount", "reconciliation_date", "status", "reconciliation")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_multiflow_equals_single_flows(spark, data_dir, scale):
    tables = read_staged_tables(spark, os.path.join(data_dir, scale))
    many = reconcile_many(tables)
    singles = [reconcile(spec, tables) for spec in FLOWS.values()]
    want_summary = sorted(tuple(r) for res in singles for r in res.summary.collect())
    assert sorted(tuple(r) for r in many.summary.collect()) == want_summary
    want = collections.Counter(tuple(r[c] for c in KEY_COLUMNS) for res in singles for r in res.detail.collect())
    got = collections.Counter(tuple(r[c] for c in KEY_COLUMNS) for r in many.detail.collect())
    assert got == want
    # Both plans number duplicates from the same input splits, so whole rows agree, payloads included.
    full_want = collections.Counter(tuple(r) for res in singles for r in res.detail.collect())
    assert collections.Counter(tuple(r) for r in many.detail.collect()) == full_want


def test_no_row_is_lost_while_parallelism_changes(spark, data_dir):
    """Executors that join or leave change how scans are divided, also between two scans of one plan."""
    tables = read_staged_tables(spark, os.path.join(data_dir, "sf0.001"))
    setting, size = "spark.sql.leafNodeDefaultParallelism", "spark.sql.files.maxPartitionBytes"
    want = reconcile(FLOWS["INCOMING EFT"], tables).detail.count(), reconcile_many(tables).detail.count()
    done = threading.Event()

    def disturb():
        while not done.is_set():
            for parts in (1, 7, 64):
                spark.conf.set(setting, parts)
                spark.conf.set(size, f"{512 // parts}k")

    other = threading.Thread(target=disturb)
    other.start()
    try:
        found = [(reconcile(FLOWS["INCOMING EFT"], tables).detail.count(), reconcile_many(tables).detail.count()) for _ in range(3)]
    finally:
        done.set()
        other.join()
        spark.conf.unset(setting)
        spark.conf.unset(size)
    assert found == [want] * 3
