"""Why rows stayed unmatched: the worklist for the people who clear exceptions.

Everything follows from counts per flow, business date, id and amount: the in-scope rows of each
side, the reversals, and rows of the same staged tables outside the flow's scope. So the staged
rows are combined before the only large shuffle, and nothing is ranked or paired.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from cuadra.functions import try_amount
from cuadra.operators.matching import COUNTERPART, COUNTERPART_ONLY, KEY, PRIMARY, PRIMARY_ONLY, REVERSAL, outcome_counts
from cuadra.operators.normalize import ID_RULES
from cuadra.operators.senders import SenderList
from cuadra.plans.flows import FLOWS
from cuadra.plans.multiflow import routed_rows, sides_by_table
from cuadra.schemas import AMOUNT_COLUMN, DATE, FLOW, ID_COLUMN

#: Rows of a side's staged table that the flow doesn't take.
OUTSIDE = {PRIMARY: "outside P", COUNTERPART: "outside C"}


def out_of_scope_rows(tables: Mapping[str, DataFrame], senders: SenderList) -> DataFrame:
    """(flow, side, id, amount, date) of staged rows once for each flow side whose table has them but whose scope doesn't.

    Rows of the internal sender are outside the outgoing flow. Rows without an id, or without a whole
    number as amount, equal no other row and are left out.
    """
    frames = []
    for table, sides in sides_by_table(list(FLOWS.values())).items():
        sides = [(flow, role, side) for flow, role, side in sides if role in OUTSIDE and side.scope is not None]
        if not sides:
            continue
        df, rejected = senders.rejected(tables[table]) if any(s.exclude_internal_sender for *_, s in sides) else (tables[table], F.lit(False))
        places = []
        for flow, role, side in sides:
            taken = F.coalesce(side.scope(), F.lit(False)) & ~(rejected if side.exclude_internal_sender else F.lit(False))
            place = F.struct(F.lit(flow).alias(FLOW), F.lit(OUTSIDE[role]).alias("side"), ID_RULES[side.id_rule](ID_COLUMN[table]).alias("id"))
            places.append(F.when(~taken, place))
        rows = df.select(DATE, try_amount(AMOUNT_COLUMN[table]).alias("amount"), F.explode(F.array(*places)).alias("place"))
        frames.append(rows.where("place.id <> '' AND amount IS NOT NULL").select("place.*", "amount", DATE))
    return reduce(DataFrame.unionByName, frames)


def _label(pick) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for spec in FLOWS.values() for x in (spec.name, pick(spec)))), F.col(FLOW))


def explain_unmatched(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unmatched rows per flow, date, status, id and amount, with the first reason that applies.

    NO KEY: the id is missing or unset, or the amount is missing. REVERSED: the other side has such
    rows, and so have the reversals. REPEATED: the other side has such rows, but fewer. OUT OF SCOPE:
    the other side's table has one that the flow doesn't take. OTHER AMOUNT and OTHER DATE: the other
    side has an unmatched row that differs in just that. NOT FOUND: none of these.
    """
    senders = SenderList.from_switch_log(tables["ebra_raw"])
    columns = [FLOW, "side", *KEY]
    rows = routed_rows(tables, list(FLOWS.values()), senders, (PRIMARY, REVERSAL, COUNTERPART)).select(*columns)
    rows = rows.unionByName(out_of_scope_rows(tables, senders).select(*columns))
    counted = {"n": PRIMARY, "r": REVERSAL, "m": COUNTERPART, "outside_p": OUTSIDE[PRIMARY], "outside_c": OUTSIDE[COUNTERPART]}
    counts = rows.groupBy(FLOW, *KEY).agg(*(F.count(F.when(F.col("side") == side, 1)).alias(name) for name, side in counted.items()))

    outcomes = outcome_counts()
    no_id = F.coalesce(F.col("id") == "", F.lit(True))
    no_key = no_id | F.col("amount").isNull()
    # Rows without an id have no neighbours; they are spread, so that the unset id isn't one group.
    spread = F.when(no_id, F.xxhash64(DATE, "amount")).otherwise(0)
    still_open = counts.select("*", outcomes[PRIMARY, PRIMARY_ONLY].alias("open_p"), outcomes[COUNTERPART, COUNTERPART_ONLY].alias("open_c"), no_key.alias("no_key"), spread.alias("spread"))
    still_open = still_open.where("open_p + open_c > 0")
    same_id, same_amount = Window.partitionBy(FLOW, DATE, "id", "spread"), Window.partitionBy(FLOW, "id", "amount", "spread")
    near = still_open.select("*", *(F.sum(f"open_{s}").over(w).alias(f"{name}_{s}") for name, w in (("id", same_id), ("amount", same_amount)) for s in "pc"))

    def found(status: Column, mine: str, other: str, rows: str) -> Column:
        reason = (F.when(F.col("no_key"), "NO KEY").when((F.col(rows) > 0) & (F.col("r") > 0), "REVERSED").when(F.col(rows) > 0, "REPEATED")
                  .when(F.col(f"outside_{other}") > 0, "OUT OF SCOPE").when(F.col(f"id_{other}") > 0, "OTHER AMOUNT")
                  .when(F.col(f"amount_{other}") > 0, "OTHER DATE").otherwise("NOT FOUND"))
        return F.struct(status.alias("status"), F.col(f"open_{mine}").alias("rows"), reason.alias("reason"))

    both = F.array(found(_label(lambda s: s.primary_only_label), "p", "c", "m"), found(_label(lambda s: s.counterpart_only_label), "c", "p", "n"))
    return near.select(FLOW, *KEY, F.inline(both)).where("rows > 0").select(FLOW, DATE, "status", "id", "amount", "rows", "reason")
