"""Reference SQL of the flows, written independently of the Spark plans.

The statements run in DuckDB over views named like the staged tables.  They
state the matching rule in closed form per key (no ranking), so they check
the ranked Spark plan rather than repeat it.  Tests compare the two.
"""

from __future__ import annotations

PAYMENT_BIN_LIST = "('000945732', '000913765', '000375654')"

SENDER_IDS = (
    "(SELECT trace_id FROM ebra_raw WHERE origin_rut = '254568785' "
    "AND origin_account = '645459783214' AND origin_name = 'CMT')"
)


def _switch_log(table: str, message: str, scope: str, id_expr: str) -> str:
    return (
        f"SELECT {id_expr} AS id, CAST(amount AS BIGINT) AS amount, reconciliation_date "
        f"FROM {table} WHERE message_type = '{message}' AND response_code = '000' AND {scope}"
    )


def _processor(codes: str, id_expr: str) -> str:
    return (
        f"SELECT {id_expr} AS id, CAST(txn_amt AS BIGINT) AS amount, reconciliation_date "
        f"FROM sctef_raw WHERE proc_code IN {codes}"
    )


def _ledger(table: str) -> str:
    return f"SELECT ltrim(sequence, '0') AS id, CAST(amount AS BIGINT) AS amount, reconciliation_date FROM {table}"


STRIP_TRACE = "ltrim(trace_id, '0')"
SHORT_TRACE = "ltrim(substring(trace_id, 5, 8), '0')"
INCOMING_EFT_SCOPE = (f"destination_bank = '0051' AND reference = 'TEF ENT' "
                      f"AND substring(destination_account, 10, 9) NOT IN {PAYMENT_BIN_LIST}")
INCOMING_PAYMENTS_SCOPE = (f"destination_bank = '0051' AND reference = 'PAGO' "
                           f"AND substring(destination_account, 10, 9) IN {PAYMENT_BIN_LIST}")
OUTGOING_ORIGINAL_SCOPE = f"destination_bank <> '0051' AND trace_id NOT IN {SENDER_IDS}"
OUTGOING_REVERSAL_SCOPE = (f"destination_bank <> '0051' AND trace_id NOT IN {SENDER_IDS} "
                           f"AND substring(destination_account, 10, 9) NOT IN {PAYMENT_BIN_LIST}")

# name -> (primary SQL, reversal SQL or None, counterpart SQL, stage labels in order)
FLOW_SIDES = {
    "INCOMING EFT": (
        _switch_log("ebra_raw", "0210", INCOMING_EFT_SCOPE, STRIP_TRACE),
        _switch_log("ebrv_raw", "0430", INCOMING_EFT_SCOPE, STRIP_TRACE),
        _processor("('222123', '222234', '222345')", "ltrim(rrn, '0')"),
        ("EBRA", "EBRV", "APPROVED EBRA TOTAL", "SCTEF", "SCTEF MATCHED EBRA",
         "SCTEF NOT MATCHED EBRA", "EBRA NOT MATCHED SCTEF"),
    ),
    "INCOMING PAYMENTS": (
        _switch_log("ebra_raw", "0210", INCOMING_PAYMENTS_SCOPE, SHORT_TRACE),
        _switch_log("ebrv_raw", "0430", INCOMING_PAYMENTS_SCOPE, SHORT_TRACE),
        _ledger("rdap_1172_raw"),
        ("EBRA", "EBRV", "APPROVED EBRA TOTAL", "RDAP 1172", "RDAP 1172 MATCHED EBRA",
         "RDAP 1172 NOT MATCHED EBRA", "EBRA NOT MATCHED RDAP 1172"),
    ),
    "INTERNAL PAYMENTS": (
        _processor("('333123', '333234', '333345')", "ltrim(substring(rrn, 5, 8), '0')"),
        None,
        _ledger("rdap_1178_raw"),
        ("SCTEF", None, None, "RDAP 1178", "RDAP 1178 MATCHED SCTEF",
         "RDAP 1178 NOT MATCHED SCTEF", "SCTEF NOT MATCHED RDAP 1178"),
    ),
    "OUTGOING EFT": (
        _switch_log("ebra_raw", "0210", OUTGOING_ORIGINAL_SCOPE, STRIP_TRACE),
        _switch_log("ebrv_raw", "0430", OUTGOING_REVERSAL_SCOPE, STRIP_TRACE),
        _processor("('111123', '111234', '111456')", "ltrim(rrn, '0')"),
        ("EBRA", "EBRV", "APPROVED EBRA TOTAL", "SCTEF", "SCTEF MATCHED EBRA",
         "SCTEF NOT MATCHED EBRA", "EBRA NOT MATCHED SCTEF"),
    ),
}

_EMPTY_SIDE = "SELECT CAST(NULL AS VARCHAR) AS id, CAST(NULL AS BIGINT) AS amount, " \
              "CAST(NULL AS DATE) AS reconciliation_date WHERE false"


def _sides(flow: str) -> str:
    p, r, c, _ = FLOW_SIDES[flow]
    return f"p AS ({p}), r AS ({r or _EMPTY_SIDE}), c AS ({c})"


def _keys_cte(flow: str) -> str:
    """Sides of a flow and the per-key counts n, r, m (keys with NULL parts left out)."""
    return f"""WITH {_sides(flow)},
k AS (
  SELECT reconciliation_date, id, amount,
         CAST(sum(np) AS BIGINT) AS n, CAST(sum(nr) AS BIGINT) AS r, CAST(sum(nc) AS BIGINT) AS m
  FROM (SELECT reconciliation_date, id, amount, 1 AS np, 0 AS nr, 0 AS nc FROM p
        UNION ALL SELECT reconciliation_date, id, amount, 0, 1, 0 FROM r
        UNION ALL SELECT reconciliation_date, id, amount, 0, 0, 1 FROM c) u
  WHERE id IS NOT NULL AND amount IS NOT NULL
  GROUP BY reconciliation_date, id, amount
),
f AS (
  SELECT reconciliation_date, id, amount, n, r, m,
         greatest(n - r, 0) AS survivors,
         greatest(least(n, m) - r, 0) AS matched,
         greatest(n - r, 0) - greatest(least(n, m) - r, 0) AS primary_only,
         m - greatest(least(n, m) - r, 0) AS counterpart_only
  FROM k
)"""


def closed_form_counts_sql(flow: str) -> str:
    """Per-key outcome counts of one flow from the closed form."""
    return f"""{_keys_cte(flow)}
SELECT '{flow}' AS reconciliation, reconciliation_date, id, amount, n, r, m,
       survivors, matched, primary_only, counterpart_only
FROM f"""


def summary_sql(flow: str) -> str:
    """Daily control totals of one flow from the closed form."""
    labels = FLOW_SIDES[flow][3]
    primary, reversal, survivors, counterpart, matched, c_only, p_only = labels
    ords = {}
    for label in labels:
        if label is not None:
            ords[label] = len(ords) + 1
    dec = "CAST(amount AS DECIMAL(38,0))"
    null_key = "WHERE id IS NULL OR amount IS NULL"
    parts = [f"SELECT reconciliation_date, '{primary}' AS status, {ords[primary]} AS ord, 1 AS cnt, {dec} AS amt FROM p"]
    if reversal is not None:
        parts += [
            f"SELECT reconciliation_date, '{reversal}', {ords[reversal]}, 1, {dec} FROM r",
            f"SELECT reconciliation_date, '{survivors}', {ords[survivors]}, survivors, {dec} * survivors FROM f",
            f"SELECT reconciliation_date, '{survivors}', {ords[survivors]}, 1, {dec} FROM p {null_key}",
        ]
    parts += [
        f"SELECT reconciliation_date, '{counterpart}', {ords[counterpart]}, 1, {dec} FROM c",
        f"SELECT reconciliation_date, '{matched}', {ords[matched]}, matched, {dec} * matched FROM f",
        f"SELECT reconciliation_date, '{c_only}', {ords[c_only]}, counterpart_only, {dec} * counterpart_only FROM f",
        f"SELECT reconciliation_date, '{c_only}', {ords[c_only]}, 1, {dec} FROM c {null_key}",
        f"SELECT reconciliation_date, '{p_only}', {ords[p_only]}, primary_only, {dec} * primary_only FROM f",
        f"SELECT reconciliation_date, '{p_only}', {ords[p_only]}, 1, {dec} FROM p {null_key}",
    ]
    union = "\n  UNION ALL ".join(parts)
    return f"""{_keys_cte(flow)},
s AS (
  {union}
)
SELECT '{flow}' AS reconciliation, reconciliation_date, status,
       CAST(sum(cnt) AS BIGINT) AS total, CAST(sum(amt) AS DECIMAL(38,0)) AS amount, CAST(ord AS INTEGER) AS ord
FROM s WHERE cnt > 0
GROUP BY reconciliation_date, status, ord"""


def _ranked_sides_sql() -> str:
    return (
        f"{_sides('INCOMING EFT')},\n"
        "pr AS (SELECT reconciliation_date, id, amount, CAST(row_number() OVER "
        "(PARTITION BY reconciliation_date, id, amount) AS INTEGER) AS rn FROM p),\n"
        "rr AS (SELECT reconciliation_date, id, amount, CAST(row_number() OVER "
        "(PARTITION BY reconciliation_date, id, amount) AS INTEGER) AS rn FROM r),\n"
        "cr AS (SELECT reconciliation_date, id, amount, CAST(row_number() OVER "
        "(PARTITION BY reconciliation_date, id, amount) AS INTEGER) AS rn FROM c),\n"
        "sv AS (SELECT * FROM pr WHERE NOT EXISTS (SELECT 1 FROM rr WHERE rr.reconciliation_date = pr.reconciliation_date "
        "AND rr.id = pr.id AND rr.amount = pr.amount AND rr.rn = pr.rn))"
    )


# Incoming transfer rows ranked per side; ranks hold no payload, so they are exact.
INCOMING_EFT_OCCURRENCE_RANK_SQL = f"""
WITH {_sides('INCOMING EFT')}
SELECT side, reconciliation_date, id, amount,
       CAST(row_number() OVER (PARTITION BY side, reconciliation_date, id, amount) AS INTEGER) AS rn,
       count(*) OVER (PARTITION BY side, reconciliation_date, id, amount) AS group_size
FROM (SELECT 'EBRA' AS side, * FROM p UNION ALL SELECT 'EBRV', * FROM r UNION ALL SELECT 'SCTEF', * FROM c) u"""

# Survivors of reversal netting in the incoming transfer flow, with their ranks.
INCOMING_EFT_NET_REVERSALS_SQL = f"WITH {_ranked_sides_sql()}\nSELECT * FROM sv"

# Pairs of survivors and processor rows with equal date, id, amount and rank.
INCOMING_EFT_MATCH_PAIRS_SQL = (
    f"WITH {_ranked_sides_sql()}\nSELECT sv.* FROM sv JOIN cr ON sv.reconciliation_date = cr.reconciliation_date "
    "AND sv.id = cr.id AND sv.amount = cr.amount AND sv.rn = cr.rn")

# Survivors without a processor row of equal key and rank.
INCOMING_EFT_PRIMARY_ONLY_SQL = (
    f"WITH {_ranked_sides_sql()}\nSELECT * FROM sv WHERE NOT EXISTS (SELECT 1 FROM cr WHERE "
    "sv.reconciliation_date = cr.reconciliation_date AND sv.id = cr.id AND sv.amount = cr.amount AND sv.rn = cr.rn)")

# Processor rows without a survivor of equal key and rank.
INCOMING_EFT_COUNTERPART_ONLY_SQL = (
    f"WITH {_ranked_sides_sql()}\nSELECT * FROM cr WHERE NOT EXISTS (SELECT 1 FROM sv WHERE "
    "sv.reconciliation_date = cr.reconciliation_date AND sv.id = cr.id AND sv.amount = cr.amount AND sv.rn = cr.rn)")

INCOMING_EFT_SUMMARY_SQL = summary_sql("INCOMING EFT")
INCOMING_PAYMENTS_SUMMARY_SQL = summary_sql("INCOMING PAYMENTS")
INTERNAL_PAYMENTS_SUMMARY_SQL = summary_sql("INTERNAL PAYMENTS")
OUTGOING_EFT_SUMMARY_SQL = summary_sql("OUTGOING EFT")

# Closed-form outcome counts of all four flows.
CLOSED_FORM_OUTCOME_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({closed_form_counts_sql(flow)})" for flow in FLOW_SIDES)
