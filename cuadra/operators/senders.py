"""Exclusion of the bank's internal sender from the outgoing flow.

The outgoing flow drops every switch-log row whose raw trace id the internal
sender ever used, on any date, with the NULL semantics of SQL `NOT IN`:

* an empty list keeps every row, NULL trace ids included;
* a list holding NULL keeps no row;
* otherwise a row is kept when its trace id is non-NULL and not listed.

Spark would plan `NOT IN` as a broadcast, whatever the list size.  Here the
list is reduced to distinct ids and measured in one small job; it is broadcast
only when that count is under a limit, and otherwise joined with a shuffled
anti join, whose skewed partitions adaptive execution can split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from cuadra.schemas import DATE, SENDER_ACCOUNT, SENDER_NAME, SENDER_RUT

# Broadcast the sender list only up to this many distinct trace ids.
BROADCAST_LIMIT = 1_000_000


def sender_rows(ebra: DataFrame) -> DataFrame:
    """Switch-log originals sent by the internal sender, on any date, any type."""
    return ebra.where(
        (F.col("origin_rut") == SENDER_RUT)
        & (F.col("origin_account") == SENDER_ACCOUNT)
        & (F.col("origin_name") == SENDER_NAME)
    )


def internal_sender_trace_ids(ebra: DataFrame) -> DataFrame:
    """Distinct raw trace ids of the internal sender (NULL as one row), with use counts."""
    return (
        sender_rows(ebra)
        .groupBy("trace_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(DATE).alias("dates"))
    )


@dataclass(frozen=True)
class SenderList:
    """The distinct sender trace ids with the two facts `NOT IN` depends on."""

    ids: DataFrame
    size: int
    has_null: bool

    @classmethod
    def from_switch_log(cls, ebra: DataFrame) -> "SenderList":
        ids = sender_rows(ebra).select("trace_id").distinct()
        stats = ids.agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.col("trace_id").isNull().cast("int")).alias("has_null"),
        ).first()
        return cls(ids=ids, size=int(stats["n"] or 0), has_null=bool(stats["has_null"] or 0))

    def exclude(self, rows: DataFrame, column: str = "trace_id") -> DataFrame:
        """Rows whose raw trace id passes `NOT IN (list)`."""
        if self.size == 0:
            return rows
        if self.has_null:
            return rows.where(F.lit(False))
        listed = self.ids.where(F.col("trace_id").isNotNull()).withColumnRenamed("trace_id", "_sender_id")
        if self.size <= BROADCAST_LIMIT:
            listed = F.broadcast(listed)
        return rows.where(F.col(column).isNotNull()).join(
            listed, F.col(column) == F.col("_sender_id"), "left_anti"
        )

    def rejected(self, rows: DataFrame, column: str = "trace_id") -> tuple[DataFrame, Column]:
        """Rows with a flag telling whether `NOT IN (list)` rejects their trace id.

        One left join with the (broadcast when small) list, so callers can keep
        or count rejected rows without planning the rows twice.
        """
        if self.size == 0:
            return rows, F.lit(False)
        if self.has_null:
            return rows, F.lit(True)
        listed = self.ids.where(F.col("trace_id").isNotNull()).select(F.col("trace_id").alias("_sender_id"))
        if self.size <= BROADCAST_LIMIT:
            listed = F.broadcast(listed)
        joined = rows.join(listed, F.col(column) == F.col("_sender_id"), "left")
        return joined, F.col(column).isNull() | F.col("_sender_id").isNotNull()
