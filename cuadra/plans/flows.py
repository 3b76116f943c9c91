"""Flow specifications and the generic reconciliation plan.

The four reconciliations are one algorithm with different settings: which
staged rows form the primary, reversal and counterpart sides, how ids are cut,
which labels the stages carry and which side each detail column comes from.
`reconcile` turns a `FlowSpec` and the staged tables into detail and summary
DataFrames over all requested business dates in one plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, functions as F

from cuadra.operators import scope as S
from cuadra.operators.matching import COUNTERPART, COUNTERPART_ONLY, MATCHED, PRIMARY, PRIMARY_ONLY, classify, pair_key
from cuadra.operators.normalize import NORMALIZERS, with_chunk
from cuadra.operators.senders import SenderList
from cuadra.operators.summary import stage_plan, stage_totals, summarize
from cuadra.sources.staged import LazyTables
from cuadra.schemas import (
    DATE,
    DETAIL_COLUMNS,
    FLOW,
    INCOMING_EFT_CODES,
    INTERNAL_PAYMENT_CODES,
    OUTGOING_EFT_CODES,
)

PAYLOAD = ("origin_account", "destination_account", "origin_rut", "destination_rut")


@dataclass(frozen=True)
class SideSpec:
    """One side of a flow: a staged table, its scope, id rule and stage label."""

    table: str
    feed: str
    scope: Callable[[], Column] | None
    id_rule: str
    label: str
    exclude_internal_sender: bool = False

    def rows(self, tables: Mapping[str, DataFrame], flow: str, senders: SenderList | None) -> DataFrame:
        df = tables[self.table]
        where = self.scope() if self.scope is not None else None
        if where is not None:
            df = df.where(where)
        df = with_chunk(df)
        if self.exclude_internal_sender:
            df = senders.exclude(df)
        return NORMALIZERS[self.feed](df, where, self.id_rule, what=f"{flow} {self.label} amount")


@dataclass(frozen=True)
class FlowSpec:
    """A reconciliation flow.

    `matched_columns`, `primary_only_columns` and `counterpart_only_columns`
    give, for each payload column, the side it is taken from ('P' or 'C') or
    None for NULL.  Id, amount, transaction date and time always come from the
    primary row of a pair and from the row itself otherwise.
    """

    name: str
    primary: SideSpec
    counterpart: SideSpec
    reversal: SideSpec | None
    survivors_label: str | None
    matched_label: str
    counterpart_only_label: str
    primary_only_label: str
    matched_columns: Mapping[str, str | None] = field(default_factory=lambda: {c: "P" for c in PAYLOAD})
    primary_only_columns: Mapping[str, str | None] = field(default_factory=lambda: {c: "P" for c in PAYLOAD})
    counterpart_only_columns: Mapping[str, str | None] = field(
        default_factory=lambda: {"origin_account": "C", "destination_account": None,
                                 "origin_rut": None, "destination_rut": None})
    renumber_after_reversal: bool = False

    @property
    def needs_sender_list(self) -> bool:
        sides = [self.primary, self.counterpart] + ([self.reversal] if self.reversal else [])
        return any(s.exclude_internal_sender for s in sides)

    @property
    def stages(self):
        return stage_plan(
            self.primary.label, self.counterpart.label, self.matched_label,
            self.counterpart_only_label, self.primary_only_label,
            self.reversal.label if self.reversal else None, self.survivors_label)


def _switch(table: str, scope, id_rule: str, label: str, exclude: bool = False) -> SideSpec:
    return SideSpec(table, "switch_log", scope, id_rule, label, exclude)


INCOMING_EFT = FlowSpec(
    name=S.INCOMING_EFT,
    primary=_switch("ebra_raw", lambda: S.approved_original() & S.incoming_eft_scope(), "strip", "EBRA"),
    reversal=_switch("ebrv_raw", lambda: S.approved_reversal() & S.incoming_eft_scope(), "strip", "EBRV"),
    counterpart=SideSpec("sctef_raw", "processor", lambda: S.process_code_in(INCOMING_EFT_CODES), "strip", "SCTEF"),
    survivors_label="APPROVED EBRA TOTAL",
    matched_label="SCTEF MATCHED EBRA",
    counterpart_only_label="SCTEF NOT MATCHED EBRA",
    primary_only_label="EBRA NOT MATCHED SCTEF",
)

INCOMING_PAYMENTS = FlowSpec(
    name=S.INCOMING_PAYMENTS,
    primary=_switch("ebra_raw", lambda: S.approved_original() & S.incoming_payments_scope(), "short", "EBRA"),
    reversal=_switch("ebrv_raw", lambda: S.approved_reversal() & S.incoming_payments_scope(), "short", "EBRV"),
    counterpart=SideSpec("rdap_1172_raw", "ledger", None, "strip", "RDAP 1172"),
    survivors_label="APPROVED EBRA TOTAL",
    matched_label="RDAP 1172 MATCHED EBRA",
    counterpart_only_label="RDAP 1172 NOT MATCHED EBRA",
    primary_only_label="EBRA NOT MATCHED RDAP 1172",
    counterpart_only_columns={c: None for c in PAYLOAD},
)

INTERNAL_PAYMENTS = FlowSpec(
    name=S.INTERNAL_PAYMENTS,
    primary=SideSpec("sctef_raw", "processor", lambda: S.process_code_in(INTERNAL_PAYMENT_CODES), "short", "SCTEF"),
    reversal=None,
    counterpart=SideSpec("rdap_1178_raw", "ledger", None, "strip", "RDAP 1178"),
    survivors_label=None,
    matched_label="RDAP 1178 MATCHED SCTEF",
    counterpart_only_label="RDAP 1178 NOT MATCHED SCTEF",
    primary_only_label="SCTEF NOT MATCHED RDAP 1178",
    matched_columns={"origin_account": "P", "destination_account": None, "origin_rut": "C", "destination_rut": None},
    primary_only_columns={"origin_account": "P", "destination_account": None, "origin_rut": None,
                          "destination_rut": None},
    counterpart_only_columns={c: None for c in PAYLOAD},
)

OUTGOING_EFT = FlowSpec(
    name=S.OUTGOING_EFT,
    primary=_switch("ebra_raw", lambda: S.approved_original() & S.outgoing_original_scope(), "strip", "EBRA",
                    exclude=True),
    reversal=_switch("ebrv_raw", lambda: S.approved_reversal() & S.outgoing_reversal_scope(), "strip", "EBRV",
                     exclude=True),
    counterpart=SideSpec("sctef_raw", "processor", lambda: S.process_code_in(OUTGOING_EFT_CODES), "strip", "SCTEF"),
    survivors_label="APPROVED EBRA TOTAL",
    matched_label="SCTEF MATCHED EBRA",
    counterpart_only_label="SCTEF NOT MATCHED EBRA",
    primary_only_label="EBRA NOT MATCHED SCTEF",
)

FLOWS = {f.name: f for f in (INCOMING_EFT, INCOMING_PAYMENTS, INTERNAL_PAYMENTS, OUTGOING_EFT)}


class FlowResult:
    """The plans of one reconciliation: classified rows, then detail and summary on demand."""

    def __init__(self, spec: FlowSpec, primary: DataFrame, reversals: DataFrame | None,
                 counterpart: DataFrame, classified: DataFrame):
        self.spec = spec
        self.primary = primary
        self.reversals = reversals
        self.counterpart = counterpart
        self.classified = classified

    @cached_property
    def detail(self) -> DataFrame:
        return _detail(self.spec, self.classified)

    @cached_property
    def summary(self) -> DataFrame:
        return summarize(stage_totals(self.classified, self.reversals), self.spec.name, self.spec.stages)


def restrict_dates(tables: Mapping[str, DataFrame], start=None, end=None, dates=None) -> Mapping[str, DataFrame]:
    """Staged tables limited to a business date range or list (pruned at the scan)."""
    if start is None and end is None and dates is None:
        return tables
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(DATE) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(DATE) <= F.lit(end).cast("date"))
    if dates is not None:
        cond = cond & F.col(DATE).isin(*[F.lit(d).cast("date") for d in dates])
    return LazyTables(list(tables), lambda name: tables[name].where(cond))


def flow_sides(spec: FlowSpec, tables: Mapping[str, DataFrame], senders: SenderList | None = None):
    """The normalised primary, reversal and counterpart rows of a flow."""
    primary = spec.primary.rows(tables, spec.name, senders)
    reversals = spec.reversal.rows(tables, spec.name, senders) if spec.reversal else None
    counterpart = spec.counterpart.rows(tables, spec.name, senders)
    return primary, reversals, counterpart


def _detail(spec: FlowSpec, classified: DataFrame) -> DataFrame:
    """Detail rows: one per pair, per unpaired survivor and per unpaired counterpart."""
    outcome, side = F.col("outcome"), F.col("side")
    rows = classified.where(
        ((side == PRIMARY) & outcome.isin(MATCHED, PRIMARY_ONLY))
        | ((side == COUNTERPART) & outcome.isin(MATCHED, COUNTERPART_ONLY)))
    own = ("id", "amount", "transaction_date", "transaction_time", DATE)
    needs_counterpart = any(src == COUNTERPART for src in spec.matched_columns.values())
    if needs_counterpart:
        # Pair each matched primary row with its counterpart in one grouping.
        def from_side(col: str, s: str):
            return F.max(F.when(side == s, F.col(col))).alias(f"{s}_{col}")
        payload = [from_side(c, s) for c in PAYLOAD for s in (PRIMARY, COUNTERPART)]
        rows = rows.groupBy(*pair_key()).agg(
            *[F.first(F.when((side == PRIMARY) | (outcome != MATCHED), F.col(c)), ignorenulls=True).alias(c)
              for c in ("transaction_date", "transaction_time")],
            F.max("outcome").alias("outcome"), *payload)
    else:
        rows = rows.where(~((side == COUNTERPART) & (outcome == MATCHED)))

    def pick(col: str) -> Column:
        def source(src: str | None) -> Column:
            if src is None:
                return F.lit(None).cast("string")
            return F.col(f"{src}_{col}") if needs_counterpart else F.col(col)
        return (
            F.when(outcome == MATCHED, source(spec.matched_columns.get(col)))
            .when(outcome == PRIMARY_ONLY, source(spec.primary_only_columns.get(col)))
            .otherwise(source(spec.counterpart_only_columns.get(col)))
            .alias(col)
        )

    status = (
        F.when(outcome == MATCHED, F.lit(spec.matched_label))
        .when(outcome == PRIMARY_ONLY, F.lit(spec.primary_only_label))
        .otherwise(F.lit(spec.counterpart_only_label))
    )
    return rows.select(
        *[F.col(c) for c in own[:2]], *[pick(c) for c in PAYLOAD], *[F.col(c) for c in own[2:]],
        status.alias("status"), F.lit(spec.name).alias(FLOW),
    ).select(*DETAIL_COLUMNS)


def reconcile(spec: FlowSpec, tables: Mapping[str, DataFrame], start=None, end=None,
              senders: SenderList | None = None, dates=None) -> FlowResult:
    """Plan one flow over the staged tables for the dates in [start, end] (or in `dates`).

    The internal sender list is always taken from the whole `ebra_raw` table,
    never pruned to the run's dates, because a later day can use a trace id.
    """
    if spec.needs_sender_list and senders is None:
        senders = SenderList.from_switch_log(tables["ebra_raw"])
    dated = restrict_dates(tables, start, end, dates)
    primary, reversals, counterpart = flow_sides(spec, dated, senders)
    classified = classify(primary, counterpart, reversals, spec.renumber_after_reversal)
    return FlowResult(spec, primary, reversals, counterpart, classified)
