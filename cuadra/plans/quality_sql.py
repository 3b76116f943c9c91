"""Reference SQL of the monitoring and data-quality queries, for DuckDB.

Written from the rules over views named like the staged tables; summary-based
checks start from the closed-form control totals of `flow_sql`.  Tests compare
each statement with its Spark query.
"""

from __future__ import annotations

from cuadra.plans import flow_sql
from cuadra.plans.view_sql import PROCESSOR_FLOW, switch_log_flow_sql as _flow

SENDER = "origin_rut = '254568785' AND origin_account = '645459783214' AND origin_name = 'CMT'"
WELL_FORMED = "(regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL)"
ID_COLUMN = {"ebra_raw": "trace_id", "ebrv_raw": "trace_id", "sctef_raw": "rrn", "rdap_1172_raw": "sequence",
             "rdap_1178_raw": "sequence"}
AMOUNT_COLUMN = {"ebra_raw": "amount", "ebrv_raw": "amount", "sctef_raw": "txn_amt", "rdap_1172_raw": "amount",
                 "rdap_1178_raw": "amount"}


def _well(c: str) -> str:
    return WELL_FORMED.format(c=c)


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT coalesce({_well(c)}, false))"


def _amount(c: str) -> str:
    return f"CASE WHEN {_well(c)} THEN CAST(trim({c}) AS DECIMAL(38,0)) END"


# Raw trace ids of the internal sender, with how often and on how many dates.
INTERNAL_SENDER_TRACE_IDS_SQL = (
    f"SELECT trace_id, count(*) AS rows, count(DISTINCT reconciliation_date) AS dates FROM ebra_raw "
    f"WHERE {SENDER} GROUP BY trace_id")

# Outgoing approved candidates that pass NOT IN (sender trace ids).
EXCLUDE_INTERNAL_SENDERS_SQL = " UNION ALL ".join(
    f"SELECT '{side}' AS side, trace_id, amount, reconciliation_date FROM {table} "
    f"WHERE message_type = '{message}' AND response_code = '000' AND destination_bank <> '0051' "
    f"AND trace_id NOT IN (SELECT trace_id FROM ebra_raw WHERE {SENDER})"
    for side, table, message in (("EBRA", "ebra_raw", "0210"), ("EBRV", "ebrv_raw", "0430")))

# Every calendar day between the first and last business date of the originals.
BUSINESS_DATES_SQL = (
    "SELECT CAST(d AS DATE) AS business_date FROM (SELECT min(reconciliation_date) AS s, max(reconciliation_date) "
    "AS e FROM ebra_raw) b, LATERAL unnest(generate_series(CAST(b.s AS TIMESTAMP), CAST(b.e AS TIMESTAMP), "
    "INTERVAL 1 DAY)) AS t(d)")

# Staged originals of 2025-10-15 to 2025-10-21.
SCAN_FEED_DATES_SQL = "SELECT * FROM ebra_raw WHERE reconciliation_date BETWEEN DATE '2025-10-15' AND DATE '2025-10-21'"


def _profile(table: str) -> str:
    from cuadra.schemas import STAGED_COLUMNS
    cols = ", ".join(STAGED_COLUMNS[table])
    id_, amt = ID_COLUMN[table], AMOUNT_COLUMN[table]
    return (
        f"SELECT '{table}' AS feed, reconciliation_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, "
        f"CAST(sum(CASE WHEN {id_} IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_ids, "
        f"CAST(sum(CASE WHEN regexp_full_match({id_}, '0+') THEN n ELSE 0 END) AS BIGINT) AS zero_ids, "
        f"CAST(sum({_amount(amt)} * n) AS DECIMAL(38,0)) AS amount_sum, "
        f"CAST(sum(CASE WHEN {_bad(amt)} THEN n ELSE 0 END) AS BIGINT) AS bad_amounts "
        f"FROM (SELECT {cols}, reconciliation_date, count(*) AS n FROM {table} GROUP BY ALL) g "
        f"GROUP BY reconciliation_date")


# Daily rows, repeated rows, NULL and unset ids and amounts of each staged feed.
FEED_VOLUME_PROFILE_SQL = " UNION ALL ".join(_profile(t) for t in ID_COLUMN)

# Rows whose transaction date lies before the business date of their file.
LATE_DELIVERED_ROWS_SQL = """
SELECT feed, reconciliation_date, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS rows FROM (
  SELECT feed, reconciliation_date, date_diff('day', tx, reconciliation_date) AS lag_days FROM (
    SELECT 'ebra_raw' AS feed, reconciliation_date,
           CAST(try_strptime(substring(timestamp, 1, 8), '%Y%m%d') AS DATE) AS tx FROM ebra_raw
    UNION ALL SELECT 'rdap_1172_raw', reconciliation_date,
           CAST(try_strptime(transaction_date, '%Y%m%d') AS DATE) FROM rdap_1172_raw
    UNION ALL SELECT 'rdap_1178_raw', reconciliation_date,
           CAST(try_strptime(transaction_date, '%Y%m%d') AS DATE) FROM rdap_1178_raw) t
  WHERE tx IS NOT NULL) l
WHERE lag_days >= 1 GROUP BY feed, reconciliation_date, lag_days"""


def _unrouted(side: str, table: str, message: str) -> str:
    bin_ = "substring(destination_account, 10, 9)"
    reason = (
        "CASE WHEN destination_bank IS NULL THEN 'NULL BANK' "
        f"WHEN {bin_} IS NULL THEN 'NULL ACCOUNT' "
        "WHEN destination_bank = '0051' AND reference = 'TEF ENT' THEN 'TRANSFER WITH PAYMENT BIN' "
        "WHEN destination_bank = '0051' AND reference = 'PAGO' THEN 'PAYMENT WITHOUT PAYMENT BIN' "
        + (f"WHEN destination_bank <> '0051' THEN 'OUTGOING REVERSAL WITH PAYMENT BIN' " if side == "EBRV" else "")
        + "ELSE 'OTHER REFERENCE' END")
    return (f"SELECT '{side}' AS side, reconciliation_date, {reason} AS reason, amount AS a FROM {table} "
            f"WHERE message_type = '{message}' AND response_code = '000' AND ({_flow(side)}) IS NULL")


# Approved rows that belong to no flow, by reason.
UNROUTED_FEED_ROWS_SQL = f"""
SELECT side, reconciliation_date, reason, count(*) AS rows, CAST(sum({_amount('a')}) AS DECIMAL(38,0)) AS amount_text_sum
FROM ({_unrouted('EBRA', 'ebra_raw', '0210')} UNION ALL {_unrouted('EBRV', 'ebrv_raw', '0430')}
      UNION ALL SELECT 'SCTEF', reconciliation_date, 'UNKNOWN PROCESS CODE', txn_amt FROM sctef_raw
      WHERE ({PROCESSOR_FLOW}) IS NULL) u
GROUP BY side, reconciliation_date, reason"""

# Staged rows whose amount is present but not a whole number.
QUARANTINE_MALFORMED_AMOUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, reconciliation_date, {ID_COLUMN[t]} AS raw_id, {AMOUNT_COLUMN[t]} AS raw_amount, "
    f"{scope} AS in_scope FROM {t} WHERE {_bad(AMOUNT_COLUMN[t])}"
    for t, scope in (("ebra_raw", f"({_flow('EBRA')}) IS NOT NULL"), ("ebrv_raw", f"({_flow('EBRV')}) IS NOT NULL"),
                     ("sctef_raw", f"({PROCESSOR_FLOW}) IS NOT NULL"), ("rdap_1172_raw", "true"),
                     ("rdap_1178_raw", "true")))


def _in_scope_amounts() -> str:
    parts = []
    sides = {
        "INCOMING EFT": [("EBRA", "ebra_raw", "amount", f"message_type = '0210' AND response_code = '000' AND {flow_sql.INCOMING_EFT_SCOPE}"),
                         ("EBRV", "ebrv_raw", "amount", f"message_type = '0430' AND response_code = '000' AND {flow_sql.INCOMING_EFT_SCOPE}"),
                         ("SCTEF", "sctef_raw", "txn_amt", "proc_code IN ('222123', '222234', '222345')")],
        "INCOMING PAYMENTS": [("EBRA", "ebra_raw", "amount", f"message_type = '0210' AND response_code = '000' AND {flow_sql.INCOMING_PAYMENTS_SCOPE}"),
                              ("EBRV", "ebrv_raw", "amount", f"message_type = '0430' AND response_code = '000' AND {flow_sql.INCOMING_PAYMENTS_SCOPE}"),
                              ("RDAP 1172", "rdap_1172_raw", "amount", "true")],
        "INTERNAL PAYMENTS": [("SCTEF", "sctef_raw", "txn_amt", "proc_code IN ('333123', '333234', '333345')"),
                              ("RDAP 1178", "rdap_1178_raw", "amount", "true")],
        "OUTGOING EFT": [("EBRA", "ebra_raw", "amount", f"message_type = '0210' AND response_code = '000' AND {flow_sql.OUTGOING_ORIGINAL_SCOPE}"),
                         ("EBRV", "ebrv_raw", "amount", f"message_type = '0430' AND response_code = '000' AND {flow_sql.OUTGOING_REVERSAL_SCOPE}"),
                         ("SCTEF", "sctef_raw", "txn_amt", "proc_code IN ('111123', '111234', '111456')")],
    }
    for flow, entries in sides.items():
        for label, table, col, cond in entries:
            parts.append(f"SELECT '{flow}' AS reconciliation, '{label}' AS side, reconciliation_date, {col} AS a "
                         f"FROM {table} WHERE {cond}")
    return " UNION ALL ".join(parts)


# In-scope rows per flow, side and date, with NULL and malformed amounts.
PARSE_AMOUNT_CHECK_SQL = f"""
SELECT reconciliation, side, reconciliation_date, count(*) AS rows, count(*) FILTER (WHERE a IS NULL) AS null_amounts,
       count(*) FILTER (WHERE {_bad('a')}) AS malformed, count(*) FILTER (WHERE {_bad('a')}) > 0 AS fails
FROM ({_in_scope_amounts()}) s GROUP BY reconciliation, side, reconciliation_date"""

ALL_SUMMARIES = " UNION ALL ".join(f"SELECT * FROM ({flow_sql.summary_sql(f)})" for f in flow_sql.FLOW_SIDES)


def _roles() -> str:
    whens = []
    for flow, (_, rev, _, labels) in flow_sql.FLOW_SIDES.items():
        names = ("primary", "reversal", "survivors", "counterpart", "matched", "counterpart_only", "primary_only")
        for role, label in zip(names, labels):
            if label is not None:
                whens.append(f"WHEN reconciliation = '{flow}' AND status = '{label}' THEN '{role}'")
    return "CASE " + " ".join(whens) + " END"


_TOTALS = f"""
t AS (
  SELECT reconciliation, reconciliation_date,
         {", ".join(f"coalesce(sum(total) FILTER (WHERE role = '{r}'), 0) AS {r}_t, "
                    f"coalesce(sum(amount) FILTER (WHERE role = '{r}'), 0) AS {r}_a"
                    for r in ("primary", "reversal", "survivors", "counterpart", "matched", "counterpart_only",
                              "primary_only"))}
  FROM (SELECT *, {_roles()} AS role FROM s) x GROUP BY reconciliation, reconciliation_date
)"""

_PRIMARY_ROWS = "CASE WHEN reconciliation = 'INTERNAL PAYMENTS' THEN primary_t ELSE survivors_t END"

# Balance of each flow's daily control totals.
SUMMARY_BALANCE_CHECK_SQL = f"""
WITH s AS ({ALL_SUMMARIES}), {_TOTALS}
SELECT reconciliation, reconciliation_date,
       CAST({_PRIMARY_ROWS} - matched_t - primary_only_t AS BIGINT) AS primary_gap,
       CAST(counterpart_t - matched_t - counterpart_only_t AS BIGINT) AS counterpart_gap,
       CAST(CASE WHEN reconciliation <> 'INTERNAL PAYMENTS' THEN primary_t - reversal_t - survivors_t END AS BIGINT)
         AS reversal_gap,
       ({_PRIMARY_ROWS} - matched_t - primary_only_t = 0) AND (counterpart_t - matched_t - counterpart_only_t = 0)
         AS balanced
FROM t"""

# Daily share of rows that matched, per flow.
DAILY_MATCH_RATES_SQL = f"""
WITH s AS ({ALL_SUMMARIES}), {_TOTALS}
SELECT reconciliation, reconciliation_date, CAST({_PRIMARY_ROWS} AS BIGINT) AS primary_rows,
       CAST(counterpart_t AS BIGINT) AS counterpart_rows, CAST(matched_t AS BIGINT) AS matched_rows,
       CASE WHEN {_PRIMARY_ROWS} <> 0 THEN matched_t / {_PRIMARY_ROWS} END AS primary_match_rate,
       CASE WHEN counterpart_t <> 0 THEN matched_t / counterpart_t END AS counterpart_match_rate,
       CAST(counterpart_only_a + primary_only_a AS DECIMAL(38,0)) AS unmatched_amount
FROM t"""

# Daily control totals rolled up per month.
MONTHLY_CONTROL_TOTALS_SQL = f"""
WITH s AS ({ALL_SUMMARIES})
SELECT reconciliation, strftime(reconciliation_date, '%Y-%m') AS month, status, CAST(sum(total) AS BIGINT) AS total,
       CAST(sum(amount) AS DECIMAL(38,0)) AS amount, count(DISTINCT reconciliation_date) AS days,
       CAST(min(ord) AS INTEGER) AS ord
FROM s GROUP BY ALL"""

# Detail and summary rows written per flow and date.
COUNT_WRITTEN_SQL = f"""
WITH s AS ({ALL_SUMMARIES})
SELECT reconciliation, reconciliation_date,
       CAST(coalesce(sum(total) FILTER (WHERE status LIKE '%MATCHED%'), 0) AS BIGINT) AS inserted_detail,
       count(*) AS inserted_summary
FROM s GROUP BY reconciliation, reconciliation_date"""

# Flows with stored rows on each date.
LIST_REPORT_FLOWS_SQL = f"WITH s AS ({ALL_SUMMARIES}) SELECT DISTINCT reconciliation_date, reconciliation FROM s"

# Each flow name with its report label.
REPORT_LABEL_SQL = (f"WITH s AS ({ALL_SUMMARIES}) SELECT DISTINCT reconciliation, "
                    "upper(translate(trim(reconciliation), ' /-', '___')) AS label FROM s")


def _keyed_outcomes() -> str:
    return " UNION ALL ".join(f"SELECT * FROM ({flow_sql.closed_form_counts_sql(f)})" for f in flow_sql.FLOW_SIDES)


# Unmatched rows of both sides sharing flow, date and id but no amount, from the closed form per key.
AMOUNT_MISMATCH_CANDIDATES_SQL = f"""
WITH k AS ({_keyed_outcomes()})
SELECT reconciliation, reconciliation_date, id, CAST(sum(primary_only) AS BIGINT) AS primary_rows,
       CAST(sum(counterpart_only) AS BIGINT) AS counterpart_rows,
       CAST(sum(CAST(amount AS DECIMAL(38,0)) * primary_only) AS DECIMAL(38,0)) AS primary_amount,
       CAST(sum(CAST(amount AS DECIMAL(38,0)) * counterpart_only) AS DECIMAL(38,0)) AS counterpart_amount,
       CAST(sum(CAST(amount AS DECIMAL(38,0)) * counterpart_only) - sum(CAST(amount AS DECIMAL(38,0)) * primary_only)
            AS DECIMAL(38,0)) AS difference
FROM k GROUP BY reconciliation, reconciliation_date, id
HAVING sum(primary_only) > 0 AND sum(counterpart_only) > 0
   AND NOT bool_or(primary_only > 0 AND counterpart_only > 0)"""


def _orphans(flow: str) -> str:
    p, r, _, _ = flow_sql.FLOW_SIDES[flow]
    return f"""SELECT '{flow}' AS reconciliation, rr.reconciliation_date, rr.id, rr.amount, rr.rn,
       coalesce(a.n_all, 0) - coalesce(o.n_date, 0) > 0 AS original_elsewhere
FROM (SELECT reconciliation_date, id, amount, CAST(row_number() OVER (PARTITION BY reconciliation_date, id, amount)
             AS INTEGER) AS rn FROM ({r}) x) rr
LEFT JOIN (SELECT reconciliation_date, id, amount, count(*) AS n_date FROM ({p}) y
           WHERE id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL) o
  ON o.reconciliation_date = rr.reconciliation_date AND o.id = rr.id AND o.amount = rr.amount
LEFT JOIN (SELECT id, amount, count(*) AS n_all FROM ({p}) z WHERE id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL) a
  ON a.id = rr.id AND a.amount = rr.amount
WHERE rr.id IS NULL OR rr.amount IS NULL OR rr.rn > coalesce(o.n_date, 0)"""


# Reversals that cancel no original on their date: ranks above the key's original count.
ORPHAN_REVERSALS_SQL = " UNION ALL ".join(
    _orphans(f) for f, sides in flow_sql.FLOW_SIDES.items() if sides[1] is not None)

# Outgoing candidates per date and side, and what the internal-sender list removes.
SENDER_EXCLUSION_IMPACT_SQL = " UNION ALL ".join(
    f"SELECT '{side}' AS side, reconciliation_date, count(*) AS candidates, "
    f"count(*) FILTER (WHERE removed) AS removed, "
    f"CAST(sum(CASE WHEN removed THEN {_amount('amount')} END) AS DECIMAL(38,0)) AS removed_amount "
    f"FROM (SELECT reconciliation_date, amount, NOT coalesce(trace_id NOT IN (SELECT trace_id FROM ebra_raw "
    f"WHERE {SENDER}), false) AS removed FROM {table} WHERE message_type = '{message}' AND response_code = '000' "
    f"AND destination_bank <> '0051') c GROUP BY reconciliation_date"
    for side, table, message in (("EBRA", "ebra_raw", "0210"), ("EBRV", "ebrv_raw", "0430")))


def _lags(flow: str) -> str:
    p, r, _, _ = flow_sql.FLOW_SIDES[flow]
    return f"""SELECT '{flow}' AS reconciliation, o.id, o.amount, o.reconciliation_date, o.orphans,
       (SELECT max(y.reconciliation_date) FROM ({p}) y WHERE y.id = o.id AND y.amount = o.amount
          AND y.reconciliation_date < o.reconciliation_date) AS latest
FROM (SELECT x.id, x.amount, x.reconciliation_date, count(*) - coalesce(max(n.k), 0) AS orphans
      FROM ({r}) x LEFT JOIN (SELECT id, amount, reconciliation_date, count(*) AS k FROM ({p}) z GROUP BY ALL) n
        ON n.id = x.id AND n.amount = x.amount AND n.reconciliation_date = x.reconciliation_date
      WHERE x.id IS NOT NULL AND x.amount IS NOT NULL GROUP BY x.id, x.amount, x.reconciliation_date) o
WHERE o.orphans > 0"""


# Reversals without an original on their date, by days back to the latest earlier original.
REVERSAL_LAG_PROFILE_SQL = f"""
SELECT reconciliation, CAST(date_diff('day', latest, reconciliation_date) AS INTEGER) AS lag_days,
       CAST(sum(orphans) AS BIGINT) AS reversals
FROM ({" UNION ALL ".join(_lags(f) for f, s in flow_sql.FLOW_SIDES.items() if s[1] is not None)}) l
GROUP BY ALL"""
