"""Reference SQL of the row-level operator views, for DuckDB over the staged tables.

Written from the rules, independently of the Spark expressions, and compared
with them in tests.  DuckDB's `||` propagates NULL as Spark's concat does.
"""

from __future__ import annotations

from cuadra.schemas import MISSING_TOKENS

PAYMENT_BINS_SQL = "('000945732', '000913765', '000375654')"


def _rut(col: str) -> str:
    s = f"ltrim({col}, '0')"
    return (f"CASE WHEN {col} IS NULL OR trim({col}) = '' THEN NULL WHEN length({s}) < 2 THEN {s} "
            f"ELSE left({s}, length({s}) - 1) || '-' || right({s}, 1) END")


def switch_log_flow_sql(side: str) -> str:
    """SQL text of the flow whose scope a switch-log row falls in, or NULL."""
    message = "0210" if side == "EBRA" else "0430"
    approved = f"message_type = '{message}' AND response_code = '000'"
    bin_ = "substring(destination_account, 10, 9)"
    outgoing = "destination_bank <> '0051'" if side == "EBRA" else \
        f"destination_bank <> '0051' AND {bin_} NOT IN {PAYMENT_BINS_SQL}"
    return (f"CASE WHEN coalesce({approved} AND destination_bank = '0051' AND reference = 'TEF ENT' "
            f"AND {bin_} NOT IN {PAYMENT_BINS_SQL}, false) THEN 'INCOMING EFT' "
            f"WHEN coalesce({approved} AND destination_bank = '0051' AND reference = 'PAGO' "
            f"AND {bin_} IN {PAYMENT_BINS_SQL}, false) THEN 'INCOMING PAYMENTS' "
            f"WHEN coalesce({approved} AND {outgoing}, false) THEN 'OUTGOING EFT' END")


PROCESSOR_FLOW = ("CASE WHEN proc_code IN ('222123', '222234', '222345') THEN 'INCOMING EFT' "
                  "WHEN proc_code IN ('333123', '333234', '333345') THEN 'INTERNAL PAYMENTS' "
                  "WHEN proc_code IN ('111123', '111234', '111456') THEN 'OUTGOING EFT' END")

# Flow of each switch-log row, or NULL.
SWITCH_LOG_FLOW_SCOPE_SQL = (
    f"SELECT 'EBRA' AS side, trace_id, amount, reconciliation_date, {switch_log_flow_sql('EBRA')} AS flow FROM ebra_raw "
    f"UNION ALL SELECT 'EBRV', trace_id, amount, reconciliation_date, {switch_log_flow_sql('EBRV')} FROM ebrv_raw")

# Flow of each processor row by its process code, or NULL.
ROUTE_PROCESSOR_CODES_SQL = f"SELECT rrn, txn_amt, proc_code, reconciliation_date, {PROCESSOR_FLOW} AS flow FROM sctef_raw"

# Leading zeros removed from trace ids and accounts.
STRIP_ZEROS_SQL = ("SELECT trace_id, origin_account, ltrim(trace_id, '0') AS id, ltrim(origin_account, '0') AS account "
                   "FROM ebra_raw")

# Payment ids: characters 5 to 12, leading zeros removed.
SHORT_ID_SQL = ("SELECT 'EBRA' AS source, trace_id AS raw, ltrim(substring(trace_id, 5, 8), '0') AS payment_id "
                "FROM ebra_raw UNION ALL SELECT 'SCTEF', rrn, ltrim(substring(rrn, 5, 8), '0') FROM sctef_raw")

# BIN of the raw destination account and whether it is a payment BIN.
EXTRACT_BIN_SQL = (
    f"SELECT side, destination_account, substring(destination_account, 10, 9) AS bin, "
    f"substring(destination_account, 10, 9) IN {PAYMENT_BINS_SQL} AS payment_bin FROM "
    f"(SELECT 'EBRA' AS side, destination_account FROM ebra_raw "
    f"UNION ALL SELECT 'EBRV', destination_account FROM ebrv_raw) t")

# Transaction date and time sliced from the switch-log timestamp.
SPLIT_TIMESTAMP_SQL = ("SELECT timestamp, substring(timestamp, 1, 8) AS transaction_date, "
                       "substring(timestamp, 9, 4) AS transaction_time FROM ebra_raw")

# Purge date rearranged by position.
SPLIT_PURGE_DATE_SQL = (
    "SELECT purge_date, substring(purge_date, 7, 4) || substring(purge_date, 4, 2) || substring(purge_date, 1, 2) "
    "AS transaction_date, substring(purge_date, 12, 2) || substring(purge_date, 15, 2) || substring(purge_date, 18, 2) "
    "AS transaction_time FROM sctef_raw")

# Tax ids formatted as body, hyphen and check character.
FORMAT_RUT_SQL = (f"SELECT 'EBRA' AS source, origin_rut AS raw, {_rut('origin_rut')} AS rut FROM ebra_raw "
                  f"UNION ALL SELECT 'RDAP 1172', rut, {_rut('rut')} FROM rdap_1172_raw")

# Approved switch-log rows as canonical records, with the payment id.
NORMALIZE_SWITCH_LOG_SQL = " UNION ALL ".join(
    f"SELECT '{side}' AS side, ltrim(trace_id, '0') AS id, CAST(amount AS BIGINT) AS amount, "
    f"ltrim(origin_account, '0') AS origin_account, ltrim(destination_account, '0') AS destination_account, "
    f"{_rut('origin_rut')} AS origin_rut, {_rut('destination_rut')} AS destination_rut, "
    f"substring(timestamp, 1, 8) AS transaction_date, substring(timestamp, 9, 4) AS transaction_time, "
    f"reconciliation_date, ltrim(substring(trace_id, 5, 8), '0') AS payment_id "
    f"FROM {table} WHERE message_type = '{message}' AND response_code = '000'"
    for side, table, message in (("EBRA", "ebra_raw", "0210"), ("EBRV", "ebrv_raw", "0430")))

# Routed processor rows as canonical records.
NORMALIZE_PROCESSOR_SQL = (
    f"SELECT flow, CASE WHEN flow = 'INTERNAL PAYMENTS' THEN ltrim(substring(rrn, 5, 8), '0') "
    f"ELSE ltrim(rrn, '0') END AS id, CAST(txn_amt AS BIGINT) AS amount, ltrim(from_acc, '0') AS origin_account, "
    f"substring(purge_date, 7, 4) || substring(purge_date, 4, 2) || substring(purge_date, 1, 2) AS transaction_date, "
    f"substring(purge_date, 12, 2) || substring(purge_date, 15, 2) || substring(purge_date, 18, 2) "
    f"AS transaction_time, reconciliation_date "
    f"FROM (SELECT *, {PROCESSOR_FLOW} AS flow FROM sctef_raw) t WHERE flow IS NOT NULL")

# Both ledgers as canonical records.
NORMALIZE_LEDGER_SQL = " UNION ALL ".join(
    f"SELECT '{side}' AS side, ltrim(sequence, '0') AS id, CAST(amount AS BIGINT) AS amount, {_rut('rut')} AS origin_rut, "
    f"transaction_date, transaction_time, reconciliation_date FROM {table}"
    for side, table in (("RDAP 1172", "rdap_1172_raw"), ("RDAP 1178", "rdap_1178_raw")))

TOKENS_SQL = "(" + ", ".join("'" + t + "'" for t in MISSING_TOKENS) + ")"
