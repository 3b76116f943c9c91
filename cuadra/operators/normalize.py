"""Normalisers: staged feed rows to the canonical transaction record.

Each normaliser filters a staged table to a flow's scope and projects the
canonical columns.  The strict amount cast is guarded by the same scope test,
so a malformed amount on an out-of-scope row can never fail the job, whatever
order the optimizer evaluates predicates in.

`CHUNK` names the stretch of a file a row was read from.  The duplicate
ranking uses it to split a hot key into bounded pieces (see `ranking`).  It
depends on the stored file alone, so every scan of a plan, and any repeated
task, gives a row the same chunk however the work is divided.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F

from cuadra.functions import format_rut, parse_amount, short_id, split_purge_date, split_timestamp, strip_zeros
from cuadra.schemas import CANONICAL_COLUMNS, DATE

CHUNK = "_chunk"

# Rows of a file in one chunk, and chunks of rows that come from no file.
CHUNK_ROWS = 1_000_000
CONTENT_CHUNKS = 256

ID_RULES = {"strip": strip_zeros, "short": short_id}


def _scoped(df: DataFrame, scope: Column | None) -> tuple[DataFrame, Column]:
    guard = F.coalesce(scope, F.lit(False)) if scope is not None else F.lit(True)
    return (df.where(scope) if scope is not None else df), guard


def with_chunk(df: DataFrame) -> DataFrame:
    """Tag rows with their stretch of the file they are stored in (kept by later projections).

    Rows that come from no file are divided by a hash of their values instead.
    """
    if CHUNK in df.columns:
        return df
    stretch = F.floor(F.col("_metadata.row_index") / CHUNK_ROWS)
    try:
        return df.select("*", F.xxhash64("_metadata.file_path", stretch).alias(CHUNK))
    except AnalysisException:
        return df.select("*", F.pmod(F.xxhash64(*df.columns), F.lit(CONTENT_CHUNKS)).alias(CHUNK))


def _keep(df: DataFrame, extra: tuple[str, ...]) -> list[str]:
    return [c for c in extra if c in df.columns]


def normalize_switch_log(df: DataFrame, scope: Column | None, id_rule: str = "strip",
                         what: str = "switch-log amount", keep: tuple[str, ...] = (CHUNK,)) -> DataFrame:
    """Approved switch-log rows in scope as canonical records."""
    df, guard = _scoped(df, scope)
    tx_date, tx_time = split_timestamp("timestamp")
    return df.select(
        ID_RULES[id_rule]("trace_id").alias("id"),
        F.when(guard, parse_amount("amount", what)).alias("amount"),
        strip_zeros("origin_account").alias("origin_account"),
        strip_zeros("destination_account").alias("destination_account"),
        format_rut("origin_rut").alias("origin_rut"),
        format_rut("destination_rut").alias("destination_rut"),
        tx_date.alias("transaction_date"),
        tx_time.alias("transaction_time"),
        F.col(DATE),
        *_keep(df, keep),
    )


def normalize_processor(df: DataFrame, scope: Column | None, id_rule: str = "strip",
                        what: str = "processor amount", keep: tuple[str, ...] = (CHUNK,)) -> DataFrame:
    """Routed processor rows as canonical records."""
    df, guard = _scoped(df, scope)
    tx_date, tx_time = split_purge_date("purge_date")
    return df.select(
        ID_RULES[id_rule]("rrn").alias("id"),
        F.when(guard, parse_amount("txn_amt", what)).alias("amount"),
        strip_zeros("from_acc").alias("origin_account"),
        F.lit(None).cast("string").alias("destination_account"),
        F.lit(None).cast("string").alias("origin_rut"),
        F.lit(None).cast("string").alias("destination_rut"),
        tx_date.alias("transaction_date"),
        tx_time.alias("transaction_time"),
        F.col(DATE),
        *_keep(df, keep),
    )


def normalize_ledger(df: DataFrame, scope: Column | None = None, id_rule: str = "strip",
                     what: str = "ledger amount", keep: tuple[str, ...] = (CHUNK,)) -> DataFrame:
    """Ledger rows as canonical records; every row counts, whatever its codes."""
    df, guard = _scoped(df, scope)
    return df.select(
        ID_RULES[id_rule]("sequence").alias("id"),
        F.when(guard, parse_amount("amount", what)).alias("amount"),
        F.lit(None).cast("string").alias("origin_account"),
        F.lit(None).cast("string").alias("destination_account"),
        format_rut("rut").alias("origin_rut"),
        F.lit(None).cast("string").alias("destination_rut"),
        F.col("transaction_date"),
        F.col("transaction_time"),
        F.col(DATE),
        *_keep(df, keep),
    )


NORMALIZERS = {
    "switch_log": normalize_switch_log,
    "processor": normalize_processor,
    "ledger": normalize_ledger,
}

__all__ = ["CANONICAL_COLUMNS", "CHUNK", "NORMALIZERS", "normalize_ledger", "normalize_processor",
           "normalize_switch_log", "with_chunk"]
