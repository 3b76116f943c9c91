"""Parsing of landed lines: fixed width, processor CSV by header name, stamping."""

from __future__ import annotations

import datetime

import pytest

from cuadra.schemas import SENDER_ACCOUNT, SENDER_NAME, SENDER_RUT, SWITCH_LOG_LAYOUT
from cuadra.sinks.store import Warehouse
from cuadra.sources import landed as L
from cuadra.streaming.landing import LandingOptions, LandingStream

FIELDS = {
    "trace_id": "000000000123", "amount": "000000015000", "timestamp": "202510011230", "response_code": "000",
    "origin_account": "00000000001234567890", "destination_account": "00000000000011122201",
    "reference": "TEF ENT", "origin_bank": "0012", "destination_bank": "0051", "origin_rut": "000123456785",
    "destination_rut": "00009876543K", "origin_name": "CUST 1", "message_type": "0210", "reference_2": "00000001",
}


def fixed_line(fields: dict) -> str:
    return "".join(fields.get(name, "").ljust(width) for name, _, width in SWITCH_LOG_LAYOUT)


SWITCH = fixed_line(FIELDS)


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_switch_log_layout_round_trip(spark):
    assert len(SWITCH) == 158
    got = L.parse_switch_log_lines(lines(spark, [("EBRA/EBRA_C1_2025-10-01.txt", 1, SWITCH)])).first()
    assert got["trace_id"] == "000000000123" and got["amount"] == "000000015000"
    assert got["reference"] == "TEF ENT" and got["destination_bank"] == "0051"
    assert got["origin_name"] == "CUST 1" and got["message_type"] == "0210" and got["reference_2"] == "00000001"


def test_fixed_width_blanks_tokens_short_and_long_lines(spark):
    # Made-up lines for the test: a BOM, a tab-only line, a token field, a short and a long line.
    bom_line = "\ufeff" + SWITCH
    token_line = "NULL        " + SWITCH[12:]
    short = SWITCH[:30]
    long = SWITCH + "EXTRA"
    rows = [("EBRA/EBRA_C1_2025-10-01.txt", i, v) for i, v in enumerate([bom_line, " \t ", token_line, short, long])]
    got = L.parse_switch_log_lines(lines(spark, rows)).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == [0, 2, 3, 4]
    assert got[0]["trace_id"] == "000000000123"
    assert got[1]["trace_id"] is None
    assert got[2]["timestamp"] == "202510" and got[2]["response_code"] is None
    assert got[3]["reference_2"] == "00000001"


def test_unicode_names_count_characters(spark):
    name_line = fixed_line({**FIELDS, "origin_name": "ÑUÑOA ÁRBOL"})
    got = L.parse_switch_log_lines(lines(spark, [("EBRA/EBRV_C2_2025-10-01.txt", 1, name_line)])).first()
    assert got["origin_name"] == "ÑUÑOA ÁRBOL" and got["message_type"] == "0210"


def test_ledger_layout(spark):
    line = "1172" + "20251001" + "123005" + "00000123" + "00000000000123456785" + "000000000015000" + \
           "20251001" + "051"
    assert len(line) == 72
    got = L.parse_ledger_lines(lines(spark, [("RDAP/RDAP1172_2025-10-01.txt", 1, line)])).first()
    assert (got["sequence"], got["amount"], got["response_code"]) == ("00000123", "000000000015000", "051")


def test_processor_csv_binds_by_header_name(spark):
    rows = [
        ("SCTEF/SCTEF_2025-10-01.csv", 0, "\ufeffRRN;TXN AMT;PROC_CODE;FROM_ACC;PURGE DATE;TRANSDTIME"),
        ("SCTEF/SCTEF_2025-10-01.csv", 1, '000000000123;"15000";222123;001234567890;01/10/2025 12:30:05;x'),
        ("SCTEF/SCTEF_2025-10-01.csv", 2, "   "),
        ("SCTEF/SCTEF_2025-10-02.csv", 5, "TXN AMT;RRN;PROC_CODE"),
        ("SCTEF/SCTEF_2025-10-02.csv", 9, "  900;n/a;111123"),
        ("SCTEF/SCTEF_2025-10-02.csv", 11, "7"),
    ]
    got = {(r["file_name"], r["line_no"]): r for r in L.parse_processor_csv(lines(spark, rows)).collect()}
    assert len(got) == 3
    first = got[("SCTEF/SCTEF_2025-10-01.csv", 1)]
    assert (first["rrn"], first["txn_amt"], first["transdtime"]) == ("000000000123", "15000", "x")
    second = got[("SCTEF/SCTEF_2025-10-02.csv", 9)]
    assert (second["txn_amt"], second["rrn"], second["proc_code"], second["from_acc"]) == ("  900", None, "111123", None)
    assert got[("SCTEF/SCTEF_2025-10-02.csv", 11)]["rrn"] is None


def test_processor_unknown_header_or_long_line_fails(spark):
    bad_header = [("SCTEF/SCTEF_2025-10-01.csv", 0, "RRN;AMOUNT"), ("SCTEF/SCTEF_2025-10-01.csv", 1, "1;2")]
    with pytest.raises(Exception, match="unknown processor header"):
        L.parse_processor_csv(lines(spark, bad_header)).collect()
    long_line = [("SCTEF/SCTEF_2025-10-01.csv", 0, "RRN;TXN AMT"), ("SCTEF/SCTEF_2025-10-01.csv", 1, "1;2;3")]
    with pytest.raises(Exception, match="more fields"):
        L.parse_processor_csv(lines(spark, long_line)).collect()


def test_only_files_without_a_header_wait(spark):
    late = [("SCTEF/SCTEF_2025-10-01.csv", 4, "1;2"), ("SCTEF/SCTEF_2025-10-02.csv", 0, "RRN"), ("EBRA/EBRA_C1_2025-10-01.txt", 9, "x")]
    ready = L.without_waiting_files(lines(spark, late)).collect()
    assert sorted(r["file_name"] for r in ready) == ["EBRA/EBRA_C1_2025-10-01.txt", "SCTEF/SCTEF_2025-10-02.csv"]


@pytest.mark.parametrize("fault", ["RRN;AMOUNT", "RRN;TXN AMT\n1;2;3"])
def test_stream_fails_on_a_bad_file_and_keeps_staged_rows(spark, scratch, fault):
    """A processor file that a load would reject stops the stream; one without its header waits."""
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    stream = LandingStream(spark, f"{scratch}/in/*", warehouse, f"{scratch}/progress", LandingOptions(totals=False))
    name = "SCTEF/SCTEF_2025-10-01.csv"

    def land(part, rows):
        lines(spark, rows).write.parquet(f"{scratch}/in/{part}")
        stream.run_available()

    land("late", [(name, 1, "1;2")])
    assert warehouse.read_staged("sctef_raw").count() == 0
    land("header", [(name, 0, "RRN;TXN AMT")])
    assert warehouse.read_staged("sctef_raw").count() == 1
    bad = [(name.replace("01.csv", "02.csv"), i, text) for i, text in enumerate(fault.split("\n"))]
    with pytest.raises(Exception, match="unknown processor header|more fields"):
        land("bad", [*bad, (bad[0][0], 5, "1"), (name, 2, "3;4")])
    assert warehouse.read_staged("sctef_raw").count() == 1


def test_stream_reconciles_around_a_malformed_amount(spark, scratch):
    """Such a row stays staged and counts in no result; its trace id still counts as the internal sender's."""
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    options = LandingOptions(totals=False, reconcile=True, malformed="skip")
    stream = LandingStream(spark, f"{scratch}/in/*", warehouse, f"{scratch}/progress", options)
    # Made-up lines for the test: two outgoing transfers, and one of the internal sender with a malformed amount.
    outgoing = {**FIELDS, "destination_bank": "0012"}
    sender = {**outgoing, "amount": "1,500", "origin_rut": SENDER_RUT, "origin_account": SENDER_ACCOUNT, "origin_name": SENDER_NAME}
    landed = [outgoing, {**outgoing, "trace_id": "000000000777"}, sender]
    lines(spark, [("EBRA/EBRA_C1_2025-10-01.txt", i, fixed_line(f)) for i, f in enumerate(landed)]).write.parquet(f"{scratch}/in/first")
    stream.run_available()
    assert warehouse.read_staged("ebra_raw").count() == 3
    assert [(r["id"], r["amount"]) for r in warehouse.read_detail().collect()] == [("777", 15000)]


def test_other_files_are_no_cycle(spark):
    rows = [("EBRA/OTHER.txt", 1, SWITCH), ("EBRA/EBRA_C1_2025-10-01.txt", 1, SWITCH)]
    assert [(r["feed"], r["rows"]) for r in L.union_cycles(lines(spark, rows)).collect()] == [("EBRA", 1)]


def test_conform_headers_and_stamping(spark):
    rows = [("SCTEF/SCTEF_2025-10-01.csv", 0, "RRN;TXN AMT;Extra Col"), ("EBRA/EBRV_C2_2025-10-31.txt", 3, "x"),
            ("junk/file.txt", 1, "y")]
    heads = L.conform_csv_headers(lines(spark, rows)).orderBy("position").collect()
    assert [(h["column_name"], h["known"]) for h in heads] == [("rrn", True), ("txn_amt", True), ("extra_col", False)]
    stamps = {r["file_name"]: r for r in L.stamp_business_date(lines(spark, rows)).collect()}
    assert (stamps["EBRA/EBRV_C2_2025-10-31.txt"]["feed"], stamps["EBRA/EBRV_C2_2025-10-31.txt"]["cycle"]) == ("EBRV", 2)
    assert stamps["EBRA/EBRV_C2_2025-10-31.txt"]["reconciliation_date"] == datetime.date(2025, 10, 31)
    assert stamps["junk/file.txt"]["feed"] is None


def test_missing_token_profile_counts_tokens(spark):
    token_line = "NULL        " + SWITCH[12:]
    empty_field = "            " + SWITCH[12:]
    rows = [("EBRA/EBRA_C1_2025-10-01.txt", 1, token_line), ("EBRA/EBRA_C1_2025-10-01.txt", 2, empty_field)]
    prof = {r["field"]: r for r in L.missing_token_profile(lines(spark, rows)).collect()}
    assert (prof["trace_id"]["rows"], prof["trace_id"]["nulls"], prof["trace_id"]["tokens"]) == (2, 2, 1)


def test_read_landed_files_numbers_lines(spark, scratch):
    import os
    os.makedirs(f"{scratch}/EBRA")
    with open(f"{scratch}/EBRA/EBRA_C1_2025-10-01.txt", "w", encoding="utf-8") as f:
        f.write("a\nb\n\nc\n")
    got = L.read_landed_files(spark, scratch).orderBy("line_no").collect()
    assert [r["line"] for r in got] == ["a", "b", "", "c"]
    assert [r["file_name"] for r in got] == ["EBRA/EBRA_C1_2025-10-01.txt"] * 4
    assert len({r["line_no"] for r in got}) == 4
