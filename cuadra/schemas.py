"""Layouts, table schemas and the business constants of the bank feeds.

Every staged column is a nullable string exactly as delivered; only the
business date is typed.  Results use a canonical transaction record.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Business date column carried by every staged and result table.
DATE = "reconciliation_date"
# Flow name column of the result tables.
FLOW = "reconciliation"

# Bank code of this bank: a switch-log row whose destination bank equals it is incoming.
OWN_BANK = "0051"

# Card BINs that mark a switch-log row as a payment (characters 10-18 of the raw
# destination account).
PAYMENT_BINS = ("000945732", "000913765", "000375654")

# Processor process codes routing a processor row to each flow.
INCOMING_EFT_CODES = ("222123", "222234", "222345")
INTERNAL_PAYMENT_CODES = ("333123", "333234", "333345")
OUTGOING_EFT_CODES = ("111123", "111234", "111456")

# The bank's own internal sender, whose trace ids the outgoing flow excludes.
# Raw values are compared exactly, so padded variants do not match.
SENDER_RUT = "254568785"
SENDER_ACCOUNT = "645459783214"
SENDER_NAME = "CMT"

# Switch-log message types and the approved response code.
ORIGINAL_MESSAGE = "0210"
REVERSAL_MESSAGE = "0430"
APPROVED = "000"

# References that select transfers and payments.
TRANSFER_REFERENCE = "TEF ENT"
PAYMENT_REFERENCE = "PAGO"

# Missing-value tokens: an empty field or one of these exact values is NULL when
# a landed file is parsed (the default missing-value list of common CSV readers).
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Fixed-width switch-log record (158 characters): field, 1-based start, width.
SWITCH_LOG_LAYOUT = (
    ("trace_id", 1, 12),
    ("amount", 13, 12),
    ("timestamp", 25, 12),
    ("response_code", 37, 3),
    ("origin_account", 40, 20),
    ("destination_account", 60, 20),
    ("reference", 80, 17),
    ("origin_bank", 97, 4),
    ("destination_bank", 101, 4),
    ("origin_rut", 105, 12),
    ("destination_rut", 117, 12),
    ("origin_name", 129, 18),
    ("message_type", 147, 4),
    ("reference_2", 151, 8),
)

# Fixed-width ledger record (72 characters): field, 1-based start, width.
LEDGER_LAYOUT = (
    ("merchant_code", 1, 4),
    ("transaction_date", 5, 8),
    ("transaction_time", 13, 6),
    ("sequence", 19, 8),
    ("rut", 27, 20),
    ("amount", 47, 15),
    ("accounting_date", 62, 8),
    ("response_code", 70, 3),
)

# Processor CSV columns after header names are conformed.
PROCESSOR_COLUMNS = ("rrn", "txn_amt", "proc_code", "from_acc", "purge_date", "transdtime")

SWITCH_LOG_COLUMNS = tuple(name for name, _, _ in SWITCH_LOG_LAYOUT)
LEDGER_COLUMNS = tuple(name for name, _, _ in LEDGER_LAYOUT)

# Staged tables and their text columns (each also has the business date).
STAGED_COLUMNS = {
    "ebra_raw": SWITCH_LOG_COLUMNS,
    "ebrv_raw": SWITCH_LOG_COLUMNS,
    "sctef_raw": PROCESSOR_COLUMNS,
    "rdap_1172_raw": LEDGER_COLUMNS,
    "rdap_1178_raw": LEDGER_COLUMNS,
}

# Column holding each staged table's id and amount.
ID_COLUMN = {
    "ebra_raw": "trace_id", "ebrv_raw": "trace_id", "sctef_raw": "rrn",
    "rdap_1172_raw": "sequence", "rdap_1178_raw": "sequence",
}
AMOUNT_COLUMN = {
    "ebra_raw": "amount", "ebrv_raw": "amount", "sctef_raw": "txn_amt",
    "rdap_1172_raw": "amount", "rdap_1178_raw": "amount",
}


def staged_schema(table: str) -> T.StructType:
    """All-string schema of a staged table plus its date column."""
    fields = [T.StructField(c, T.StringType(), True) for c in STAGED_COLUMNS[table]]
    return T.StructType(fields + [T.StructField(DATE, T.DateType(), True)])


# The canonical transaction record every normaliser produces.
CANONICAL_COLUMNS = (
    "id", "amount", "origin_account", "destination_account", "origin_rut",
    "destination_rut", "transaction_date", "transaction_time", DATE,
)

DETAIL_COLUMNS = CANONICAL_COLUMNS + ("status", FLOW)
DETAIL_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("origin_account", T.StringType()),
    T.StructField("destination_account", T.StringType()),
    T.StructField("origin_rut", T.StringType()),
    T.StructField("destination_rut", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("transaction_time", T.StringType()),
    T.StructField(DATE, T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField(FLOW, T.StringType()),
])

SUMMARY_COLUMNS = (FLOW, DATE, "status", "total", "amount", "ord")
SUMMARY_SCHEMA = T.StructType([
    T.StructField(FLOW, T.StringType()),
    T.StructField(DATE, T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("amount", T.DecimalType(38, 0)),
    T.StructField("ord", T.IntegerType()),
])

AMOUNT_TOTAL = T.DecimalType(38, 0)
