"""All reconciliation flows in one plan.

Flows read the same staged tables: the switch log feeds three flows and the
processor file three.  Planning each flow alone scans those tables once per
flow and shuffles once per flow.  Here every staged table is scanned once for each of two kinds of flow:
each row is routed to every (flow, side) whose scope it meets, normalised
with that side's id rule, and flows are ranked and classified together with
the flow as part of the match key, in a single shuffle of the rows.  Flows
whose matched rows take columns from the counterpart are classified apart from
the others, so only their rows are shuffled again to bring pairs together.

Detail and summary then follow each flow's specification through column
expressions keyed on the flow.  Results equal the per-flow plans of `flows`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from cuadra.functions import amount_is_malformed, format_rut, short_id, split_purge_date, split_timestamp, sql_literal, strip_zeros
from cuadra.operators.matching import (
    COUNTERPART,
    COUNTERPART_ONLY,
    MATCHED,
    PRIMARY,
    PRIMARY_ONLY,
    REVERSAL,
    classify_sides,
    pair_key,
)
from cuadra.operators.normalize import CHUNK, with_chunk
from cuadra.operators.senders import SenderList
from cuadra.operators.summary import summarize_many
from cuadra.plans.flows import FLOWS, PAYLOAD, FlowSpec, restrict_dates
from cuadra.schemas import AMOUNT_COLUMN, DATE, DETAIL_COLUMNS, FLOW
from cuadra.sources.staged import LazyTables

#: Marks classified rows of flows whose matched rows take columns from the counterpart.
PAIRED = "_paired"

ROLES = ((PRIMARY, "primary"), (REVERSAL, "reversal"), (COUNTERPART, "counterpart"))


def sides_by_table(specs: Sequence[FlowSpec]) -> dict[str, list[tuple[str, str, object]]]:
    out: dict[str, list] = {}
    for spec in specs:
        for role, attr in ROLES:
            side = getattr(spec, attr)
            if side is not None:
                out.setdefault(side.table, []).append((spec.name, role, side))
    return out


def _normalised(feed: str, raw_id: Column, guard: Column, what: Column) -> list[Column]:
    if feed == "switch_log":
        tx_date, tx_time = split_timestamp("timestamp")
        amount, account, dest = "amount", strip_zeros("origin_account"), strip_zeros("destination_account")
        o_rut, d_rut = format_rut("origin_rut"), format_rut("destination_rut")
    elif feed == "processor":
        tx_date, tx_time = split_purge_date("purge_date")
        amount, account, dest = "txn_amt", strip_zeros("from_acc"), F.lit(None).cast("string")
        o_rut, d_rut = F.lit(None).cast("string"), F.lit(None).cast("string")
    else:
        tx_date, tx_time = F.col("transaction_date"), F.col("transaction_time")
        amount, account, dest = "amount", F.lit(None).cast("string"), F.lit(None).cast("string")
        o_rut, d_rut = format_rut("rut"), F.lit(None).cast("string")
    value = F.col(amount)
    strict = (F.when(value.isNull(), F.lit(None).cast("long"))
              .when(value.rlike(r"^\s*[+-]?[0-9]+\s*$"), value.cast("long"))
              .otherwise(F.raise_error(F.concat(F.lit("malformed "), what, F.lit(" amount: '"), value, F.lit("'")))
                         .cast("long")))
    return [
        raw_id.alias("id"), F.when(guard, strict).alias("amount"), account.alias("origin_account"),
        dest.alias("destination_account"), o_rut.alias("origin_rut"), d_rut.alias("destination_rut"),
        tx_date.alias("transaction_date"), tx_time.alias("transaction_time"), F.col(DATE),
    ]


def routed_rows(tables: Mapping[str, DataFrame], specs: Sequence[FlowSpec], senders: SenderList | None,
                roles: Sequence[str] = (PRIMARY, COUNTERPART)) -> DataFrame:
    """Staged rows once per (flow, side) whose scope they meet, normalised, with `CHUNK`.

    Only sides of the given roles are routed, so each table is scanned by the
    plans that need it and nowhere else.
    """
    id_columns = {"switch_log": "trace_id", "processor": "rrn", "ledger": "sequence"}
    frames = []
    for table, sides in sides_by_table(specs).items():
        sides = [s for s in sides if s[1] in roles]
        if not sides:
            continue
        df = with_chunk(tables[table])
        if all(side.scope is not None for _, _, side in sides):  # reaches the Parquet scan
            df = df.where(reduce(or_, (side.scope() for _, _, side in sides)))
        feed = sides[0][2].feed
        routes = F.array(*[
            F.when(F.coalesce(side.scope(), F.lit(False)) if side.scope is not None else F.lit(True), F.expr(
                f"named_struct('flow', {sql_literal(flow)}, 'side', {sql_literal(role)}, 'id_rule', {sql_literal(side.id_rule)}, "
                f"'exclude', {str(side.exclude_internal_sender).lower()}, 'what', {sql_literal(flow + ' ' + side.label)})"))
            for flow, role, side in sides
        ])
        excluded = F.lit(False)
        if any(side.exclude_internal_sender for _, _, side in sides):
            df, excluded = senders.rejected(df)
        routed = df.select("*", F.explode(routes).alias("_route")).where(
            F.col("_route").isNotNull() & ~(F.col("_route.exclude") & excluded))
        raw_id = F.col(id_columns[feed])
        norm_id = F.when(F.col("_route.id_rule") == "short", short_id(raw_id)).otherwise(strip_zeros(raw_id))
        frames.append(routed.select(
            F.col("_route.flow").alias(FLOW), F.col("_route.side").alias("side"),
            *_normalised(feed, norm_id, F.col("_route").isNotNull(), F.col("_route.what")), CHUNK))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def takes_from_counterpart(spec: FlowSpec) -> bool:
    return COUNTERPART in spec.matched_columns.values()


class MultiFlowResult:
    """Classified rows of several flows, with detail and summary on demand."""

    def __init__(self, specs: Sequence[FlowSpec], classified: DataFrame, reversals: DataFrame):
        self.specs = list(specs)
        self.classified = classified
        self.reversals = reversals

    def _by_flow(self, pick) -> str:
        """SQL text choosing `pick(spec)` (SQL text) by the row's flow."""
        cases = " ".join(f"WHEN {FLOW} = {sql_literal(spec.name)} THEN {pick(spec)}" for spec in self.specs)
        return f"CASE {cases} END"

    @cached_property
    def detail(self) -> DataFrame:
        outcome, side = F.col("outcome"), F.col("side")
        rows = self.classified.where(
            ((side == PRIMARY) & outcome.isin(MATCHED, PRIMARY_ONLY))
            | ((side == COUNTERPART) & outcome.isin(MATCHED, COUNTERPART_ONLY)))
        sources = (
            (MATCHED, lambda s, c: s.matched_columns.get(c)),
            (PRIMARY_ONLY, lambda s, c: s.primary_only_columns.get(c)),
            (COUNTERPART_ONLY, lambda s, c: s.counterpart_only_columns.get(c)),
        )

        def pick(col: str, grouped: bool) -> Column:
            def value(spec, getter):
                src = getter(spec, col)
                if src is None:
                    return "CAST(NULL AS STRING)"
                return f"{src}_{col}" if grouped else col
            cases = " ".join(f"WHEN outcome = {sql_literal(out)} THEN {self._by_flow(lambda s: value(s, getter))}"
                             for out, getter in sources)
            return F.expr(f"CASE {cases} END").alias(col)

        status = F.expr(
            f"CASE WHEN outcome = {sql_literal(MATCHED)} THEN {self._by_flow(lambda s: sql_literal(s.matched_label))} "
            f"WHEN outcome = {sql_literal(PRIMARY_ONLY)} THEN {self._by_flow(lambda s: sql_literal(s.primary_only_label))} "
            f"ELSE {self._by_flow(lambda s: sql_literal(s.counterpart_only_label))} END").alias("status")

        def finish(df: DataFrame, grouped: bool) -> DataFrame:
            return df.select("id", "amount", *[pick(c, grouped) for c in PAYLOAD], "transaction_date",
                             "transaction_time", DATE, status, F.col(FLOW)).select(*DETAIL_COLUMNS)

        single = finish(rows.where(~F.col(PAIRED) & ~((side == COUNTERPART) & (outcome == MATCHED))), grouped=False)
        if not any(map(takes_from_counterpart, self.specs)):
            return single
        # One grouping pairs matched rows; every other row is a group of its own, so no row is classified
        # twice. Rows of the other flows are marked by a constant, so Spark plans neither part for both.
        members = F.collect_list(F.struct(
            "side", "outcome", "transaction_date", "transaction_time", *PAYLOAD)).alias("_members")
        grouped = rows.where(F.col(PAIRED)).groupBy(F.col(FLOW), *pair_key()).agg(members)
        p_row = F.get(F.filter("_members", lambda m: m["side"] == PRIMARY), 0)
        c_row = F.get(F.filter("_members", lambda m: m["side"] == COUNTERPART), 0)
        own = F.coalesce(p_row, c_row)
        paired = grouped.select(
            FLOW, DATE, "id", "amount", own["outcome"].alias("outcome"),
            own["transaction_date"].alias("transaction_date"), own["transaction_time"].alias("transaction_time"),
            *[p_row[c].alias(f"{PRIMARY}_{c}") for c in PAYLOAD], *[c_row[c].alias(f"{COUNTERPART}_{c}") for c in PAYLOAD])
        return single.unionByName(finish(paired, grouped=True))

    @cached_property
    def summary(self) -> DataFrame:
        return summarize_many(self.classified, self.reversals, self.specs)


def reconcile_many(tables: Mapping[str, DataFrame], specs: Sequence[FlowSpec] | None = None, start=None, end=None,
                   dates=None, senders: SenderList | None = None, skip_malformed: bool = False) -> MultiFlowResult:
    """Plan several flows together over the staged tables, for a date range or list.

    A malformed amount in scope fails the plan; with `skip_malformed` such rows count nowhere. The
    internal sender's trace ids still come from all rows.
    """
    specs = list(specs or FLOWS.values())
    if senders is None and any(s.needs_sender_list for s in specs):
        senders = SenderList.from_switch_log(tables["ebra_raw"])
    dated = restrict_dates(tables, start, end, dates)
    if skip_malformed:
        dated = LazyTables(list(dated), lambda name, all_rows=dated: all_rows[name].where(~amount_is_malformed(AMOUNT_COLUMN[name])))
    renumber = F.col(FLOW).isin(*[s.name for s in specs if s.renumber_after_reversal])

    def reversed_rows(some: Sequence[FlowSpec]) -> DataFrame | None:
        return routed_rows(dated, some, senders, (REVERSAL,)).drop("side") if any(s.reversal for s in some) else None

    parts = []
    for paired in (False, True):
        if some := [s for s in specs if takes_from_counterpart(s) == paired]:
            rows = routed_rows(dated, some, senders, (PRIMARY, COUNTERPART))
            parts.append(classify_sides(rows, reversed_rows(some), renumber, group=(FLOW,)).withColumn(PAIRED, F.lit(paired)))
    return MultiFlowResult(specs, reduce(DataFrame.unionByName, parts), reversed_rows(specs))
