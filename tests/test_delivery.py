"""Faults of landed files by hand, and restated totals against a real load."""

from __future__ import annotations

import datetime

from cuadra.plans.delivery import check_delivery, compare_redelivery_totals, control_totals
from cuadra.plans.jobs import lines_of
from cuadra.plans.quality import reconcile_all
from cuadra.schemas import LEDGER_LAYOUT, SWITCH_LOG_LAYOUT
from cuadra.sources.staged import read_staged_tables
from tests.helpers import D1, ledger_row, switch_row, tables

HEADER = "RRN;TXN AMT;PROC_CODE;FROM_ACC;PURGE DATE;TRANSDTIME"


def fixed(row: tuple, layout) -> str:
    return "".join(f"{value:<{width}}"[:width] for value, (_, _, width) in zip(row, layout, strict=False))


def checked(spark, files: dict[str, list[str]], day: str = "2025-10-01", **staged) -> dict[str, tuple]:
    lines = spark.createDataFrame([(name, 10 * i, line) for name, found in files.items() for i, line in enumerate(found)], "file_name string, line_no long, line string")
    rows = check_delivery(tables(spark, **staged), lines, day, day).collect()
    assert len(rows) == 5 and {r["reconciliation_date"] for r in rows} == {datetime.date.fromisoformat(day)}
    return {r["target"]: tuple(r)[2:] for r in rows}


def test_every_kind_of_fault(spark):
    good = fixed(switch_row(), SWITCH_LOG_LAYOUT)
    found = checked(spark, {
        "EBRA/EBRA_C1_2025-10-01.txt": ["﻿" + good, "  ", good + "x", fixed(switch_row(timestamp="202509301230"), SWITCH_LOG_LAYOUT), fixed(switch_row(timestamp="N/A"), SWITCH_LOG_LAYOUT)],
        "EBRA/EBRA_C2_2025-10-01.txt": [fixed(switch_row(amount="12.5"), SWITCH_LOG_LAYOUT), fixed(switch_row(amount="12.5", response_code="051"), SWITCH_LOG_LAYOUT)],
        "EBRA/EBRV_C1_2025-10-01.txt": [""],
        "EBRA/EBRV_C1_2025-10-02.txt": [good],
        "RDAP/RDAP1172_2025-10-01.txt": [fixed(ledger_row(), LEDGER_LAYOUT), "1172"],
        "SCTEF/SCTEF_2025-10-01.csv": [HEADER, "1;900;222123;1;01/10/2025 12:30:05;1", "", "2;n/a;000000;1;02/10/2025 12:30:05", "3;1.5;222123;1;;;;"],
        "other.txt": ["x"],
    }, ebra=[switch_row(), switch_row()], rdap_1178=[ledger_row()])
    # missing files, staged rows, landed rows, off layout, other date, malformed amounts, accepted
    assert found == {
        "ebra_raw": (0, 2, 6, 1, 1, 1, False), "ebrv_raw": (1, 0, 0, 0, 0, 0, False), "rdap_1172_raw": (0, 0, 2, 1, 0, 0, True),
        "rdap_1178_raw": (1, 1, 0, 0, 0, 0, False), "sctef_raw": (0, 0, 3, 2, 1, 1, False),
    }


def test_unknown_header_names_and_long_lines_are_refused_without_failing(spark):
    for lines, accepted in (([HEADER], True), ([HEADER + ";NEW"], False), ([HEADER, "1;2;3;4"], True), ([HEADER, "1;2;3;4;;;7"], False)):
        assert checked(spark, {"SCTEF/SCTEF_2025-10-01.csv": lines})["sctef_raw"][-1] is accepted


def test_counted_totals_equal_ranked_ones(spark, data_dir):
    staged = read_staged_tables(spark, f"{data_dir}/odd")
    ranked = reconcile_all(staged).summary
    assert sorted(map(tuple, control_totals(staged).collect())) == sorted(map(tuple, ranked.collect()))


def test_a_new_sender_id_changes_other_dates(spark):
    from cuadra.schemas import SENDER_ACCOUNT, SENDER_NAME, SENDER_RUT
    staged = tables(spark, ebra=[switch_row(trace_id="000000000007", destination_bank="0012", date=D1)])
    sent = fixed(switch_row(trace_id="000000000007", origin_rut=SENDER_RUT, origin_account=SENDER_ACCOUNT, origin_name=SENDER_NAME), SWITCH_LOG_LAYOUT)
    lines = spark.createDataFrame([("EBRA/EBRA_C1_2025-11-05.txt", 0, sent)], "file_name string, line_no long, line string")
    rows = compare_redelivery_totals(staged, lines).where("reconciliation = 'OUTGOING EFT'").collect()
    assert {(r["reconciliation_date"], r["total_before"], r["total_after"]) for r in rows} == {(D1, 1, 0)}
