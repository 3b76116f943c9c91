"""Builders of small staged tables for tests."""

from __future__ import annotations

import datetime
import tempfile

from cuadra.schemas import LEDGER_COLUMNS, PROCESSOR_COLUMNS, SWITCH_LOG_COLUMNS, staged_schema

D1 = datetime.date(2025, 10, 1)
D2 = datetime.date(2025, 10, 2)


def switch_row(trace_id="000000000123", amount="000000015000", timestamp="202510011230", response_code="000",
               origin_account="00000000001234567890", destination_account="00000000000011122201",
               reference="TEF ENT", origin_bank="0012", destination_bank="0051", origin_rut="000123456785",
               destination_rut="00009876543K", origin_name="CUST 1", message_type="0210",
               reference_2="00000001", date=D1):
    return (trace_id, amount, timestamp, response_code, origin_account, destination_account, reference,
            origin_bank, destination_bank, origin_rut, destination_rut, origin_name, message_type, reference_2,
            date)


def processor_row(rrn="000000000123", txn_amt="15000", proc_code="222123", from_acc="001234567890",
                  purge_date="01/10/2025 12:30:05", transdtime="1001123005", date=D1):
    return (rrn, txn_amt, proc_code, from_acc, purge_date, transdtime, date)


def ledger_row(merchant_code="1172", transaction_date="20251001", transaction_time="123005", sequence="00000123",
               rut="00000000000123456785", amount="000000000015000", accounting_date="20251001",
               response_code="000", date=D1):
    return (merchant_code, transaction_date, transaction_time, sequence, rut, amount, accounting_date,
            response_code, date)


def tables(spark, ebra=(), ebrv=(), sctef=(), rdap_1172=(), rdap_1178=(), partitions=1):
    """Staged tables written to Parquet (one file per partition) and read back, as flows expect."""
    folder = tempfile.mkdtemp(prefix="cuadra-test-tables-")

    def make(name, rows):
        path = f"{folder}/{name}"
        spark.createDataFrame(list(rows), staged_schema(name)).repartition(partitions).write.parquet(path)
        return spark.read.schema(staged_schema(name)).parquet(path)
    return {
        "ebra_raw": make("ebra_raw", ebra),
        "ebrv_raw": make("ebrv_raw", ebrv),
        "sctef_raw": make("sctef_raw", sctef),
        "rdap_1172_raw": make("rdap_1172_raw", rdap_1172),
        "rdap_1178_raw": make("rdap_1178_raw", rdap_1178),
    }


assert len(SWITCH_LOG_COLUMNS) == 14 and len(PROCESSOR_COLUMNS) == 6 and len(LEDGER_COLUMNS) == 8
