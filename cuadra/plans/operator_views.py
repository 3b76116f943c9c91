"""Row-level views of single operators, for inspection and data-quality checks.

Each function takes staged tables (DataFrames) and returns a DataFrame; none
collects rows.  They expose one step of a flow on its own: scope labels,
normalised records, ranks, netting and pairing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from cuadra.functions import (
    amount_is_malformed,
    extract_bin,
    format_rut,
    is_payment_bin,
    parse_amount,
    short_id,
    split_purge_date,
    split_timestamp,
    strip_zeros,
)
from cuadra.operators import scope as S
from cuadra.operators.matching import KEY, classify, counterpart_only, matched_pairs, primary_only, survivors
from cuadra.operators.normalize import normalize_ledger, normalize_switch_log
from cuadra.operators.ranking import occurrence_rank
from cuadra.operators.senders import SenderList, internal_sender_trace_ids
from cuadra.plans.flows import FLOWS, INCOMING_EFT, flow_sides
from cuadra.schemas import DATE, ORIGINAL_MESSAGE, REVERSAL_MESSAGE

RANK_COLUMNS = (DATE, "id", "amount", "rn")


def switch_log_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Both switch-log tables with a `side` column (EBRA, EBRV), repeats kept."""
    return (tables["ebra_raw"].withColumn("side", F.lit("EBRA"))
            .unionByName(tables["ebrv_raw"].withColumn("side", F.lit("EBRV"))))


def switch_log_flow_scope(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each switch-log row with the flow whose scope it falls in, or NULL."""
    ebra = tables["ebra_raw"].select(F.lit("EBRA").alias("side"), "trace_id", "amount", DATE,
                                     S.switch_log_flow("EBRA").alias("flow"))
    ebrv = tables["ebrv_raw"].select(F.lit("EBRV").alias("side"), "trace_id", "amount", DATE,
                                     S.switch_log_flow("EBRV").alias("flow"))
    return ebra.unionByName(ebrv)


def route_processor_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each processor row with the flow its process code routes it to, or NULL."""
    return tables["sctef_raw"].select("rrn", "txn_amt", "proc_code", DATE, S.processor_flow().alias("flow"))


def normalize_switch_log_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Approved switch-log rows (both tables) as canonical records plus the payment id."""
    def side(name: str, label: str, message: str) -> DataFrame:
        df = tables[name]
        scope = S.approved(message)
        norm = normalize_switch_log(df.withColumn("_pid", short_id("trace_id")), scope, "strip",
                                    what=f"{label} amount", keep=("_pid",))
        return norm.select(F.lit(label).alias("side"), *[c for c in norm.columns if c != "_pid"],
                           F.col("_pid").alias("payment_id"))
    return side("ebra_raw", "EBRA", ORIGINAL_MESSAGE).unionByName(side("ebrv_raw", "EBRV", REVERSAL_MESSAGE))


def normalize_processor_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Routed processor rows as canonical records, with their flow."""
    df = tables["sctef_raw"].withColumn("flow", S.processor_flow()).where(F.col("flow").isNotNull())
    tx_date, tx_time = split_purge_date("purge_date")
    return df.select(
        "flow",
        F.when(F.col("flow") == S.INTERNAL_PAYMENTS, short_id("rrn")).otherwise(strip_zeros("rrn")).alias("id"),
        parse_amount("txn_amt", "processor amount").alias("amount"),
        strip_zeros("from_acc").alias("origin_account"),
        tx_date.alias("transaction_date"), tx_time.alias("transaction_time"), DATE,
    )


def normalize_ledger_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Both ledgers as canonical records, with their side."""
    cols = ["id", "amount", "origin_rut", "transaction_date", "transaction_time", DATE]
    return (
        normalize_ledger(tables["rdap_1172_raw"], keep=()).select(F.lit("RDAP 1172").alias("side"), *cols)
        .unionByName(normalize_ledger(tables["rdap_1178_raw"], keep=()).select(F.lit("RDAP 1178").alias("side"), *cols))
    )


def strip_zeros_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    return tables["ebra_raw"].select("trace_id", "origin_account", strip_zeros("trace_id").alias("id"),
                                     strip_zeros("origin_account").alias("account"))


def short_id_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    return (
        tables["ebra_raw"].select(F.lit("EBRA").alias("source"), F.col("trace_id").alias("raw"))
        .unionByName(tables["sctef_raw"].select(F.lit("SCTEF").alias("source"), F.col("rrn").alias("raw")))
        .withColumn("payment_id", short_id("raw"))
    )


def extract_bin_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    rows = switch_log_rows(tables).select("side", "destination_account")
    return rows.withColumn("bin", extract_bin("destination_account")).withColumn(
        "payment_bin", is_payment_bin(F.col("bin")))


def split_timestamp_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    d, t = split_timestamp("timestamp")
    return tables["ebra_raw"].select("timestamp", d.alias("transaction_date"), t.alias("transaction_time"))


def split_purge_date_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    d, t = split_purge_date("purge_date")
    return tables["sctef_raw"].select("purge_date", d.alias("transaction_date"), t.alias("transaction_time"))


def format_rut_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    return (
        tables["ebra_raw"].select(F.lit("EBRA").alias("source"), F.col("origin_rut").alias("raw"))
        .unionByName(tables["rdap_1172_raw"].select(F.lit("RDAP 1172").alias("source"), F.col("rut").alias("raw")))
        .withColumn("rut", format_rut("raw"))
    )


def incoming_eft_sides(tables: Mapping[str, DataFrame]):
    return flow_sides(INCOMING_EFT, tables)


def occurrence_rank_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ranks 1..k of the incoming transfer rows within (side, date, id, amount)."""
    p, r, c = incoming_eft_sides(tables)
    rows = (p.withColumn("side", F.lit("EBRA")).unionByName(r.withColumn("side", F.lit("EBRV")))
            .unionByName(c.withColumn("side", F.lit("SCTEF"))))
    ranked = occurrence_rank(rows, ["side", *KEY])
    return ranked.select("side", *KEY, "rn", F.col("group_size").cast("long"))


def incoming_eft_classified(tables: Mapping[str, DataFrame]) -> DataFrame:
    p, r, c = incoming_eft_sides(tables)
    return classify(p, c, r)


def net_reversals_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    return survivors(incoming_eft_classified(tables)).select(*RANK_COLUMNS)


def match_pairs_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    return matched_pairs(incoming_eft_classified(tables)).select(*RANK_COLUMNS)


def primary_only_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    return primary_only(incoming_eft_classified(tables)).select(*RANK_COLUMNS)


def counterpart_only_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    return counterpart_only(incoming_eft_classified(tables)).select(*RANK_COLUMNS)


def internal_sender_trace_ids_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    return internal_sender_trace_ids(tables["ebra_raw"])


def exclude_internal_senders_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Outgoing approved switch-log candidates that pass the sender `NOT IN` list."""
    senders = SenderList.from_switch_log(tables["ebra_raw"])
    cand = (
        tables["ebra_raw"].where(S.approved_original() & S.outgoing()).select(F.lit("EBRA").alias("side"), "trace_id",
                                                                              "amount", DATE)
        .unionByName(tables["ebrv_raw"].where(S.approved_reversal() & S.outgoing())
                     .select(F.lit("EBRV").alias("side"), "trace_id", "amount", DATE))
    )
    return senders.exclude(cand)


def in_scope_raw_sides(tables: Mapping[str, DataFrame]):
    """(flow, side label, staged rows in scope, amount column) for every flow side."""
    senders = None
    out = []
    for spec in FLOWS.values():
        sides = [("primary", spec.primary), ("counterpart", spec.counterpart)]
        if spec.reversal:
            sides.insert(1, ("reversal", spec.reversal))
        for role, side in sides:
            df = tables[side.table]
            if side.scope is not None:
                df = df.where(side.scope())
            if side.exclude_internal_sender:
                senders = senders or SenderList.from_switch_log(tables["ebra_raw"])
                df = senders.exclude(df)
            amount = "txn_amt" if side.feed == "processor" else "amount"
            out.append((spec.name, side.label, role, df, amount))
    return out


def parse_amount_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per flow, side and date: in-scope rows, NULL and malformed amounts, and whether the flow fails."""
    parts = []
    for flow, label, _role, df, amount in in_scope_raw_sides(tables):
        parts.append(df.select(F.lit(flow).alias("reconciliation"), F.lit(label).alias("side"), DATE,
                               F.col(amount).alias("_amount")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.groupBy("reconciliation", "side", DATE)
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count(F.when(F.col("_amount").isNull(), 1)).alias("null_amounts"),
             F.count(F.when(amount_is_malformed("_amount"), 1)).alias("malformed"))
        .withColumn("fails", F.col("malformed") > 0)
    )


def scan_feed_dates(tables: Mapping[str, DataFrame], start, end) -> DataFrame:
    from cuadra.sources.staged import scan_by_date
    return scan_by_date(tables["ebra_raw"], start, end)
