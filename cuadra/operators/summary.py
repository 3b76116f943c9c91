"""Control totals: row count and exact amount per flow, date and stage.

The classified rows are first reduced to (date, side, outcome) totals with a
partial aggregate; the stage totals are then sums of those few rows, so the
only shuffle carries a handful of rows per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cuadra.functions import sql_literal
from cuadra.operators.matching import CANCELLED, COUNTERPART, COUNTERPART_ONLY, MATCHED, PRIMARY, PRIMARY_ONLY, REVERSAL
from cuadra.schemas import AMOUNT_TOTAL, DATE, FLOW


def stage_totals(classified: DataFrame, reversals: DataFrame | None) -> DataFrame:
    """Count and amount per (date, side, outcome); reversals as side 'R'."""
    totals = classified.groupBy(DATE, "side", "outcome").agg(
        F.count(F.lit(1)).alias("total"), F.sum(F.col("amount").cast(AMOUNT_TOTAL)).alias("amount"))
    if reversals is not None:
        rev = reversals.groupBy(DATE).agg(
            F.count(F.lit(1)).alias("total"), F.sum(F.col("amount").cast(AMOUNT_TOTAL)).alias("amount"))
        totals = totals.unionByName(
            rev.withColumn("side", F.lit(REVERSAL)).withColumn("outcome", F.lit("reversal")))
    return totals


def summarize(totals: DataFrame, flow: str, stages: list[tuple[str, int, list[tuple[str, str]]]]) -> DataFrame:
    """Summary rows from stage totals.

    `stages` lists (status, ord, [(side, outcome), ...]): a stage's total is the
    sum over the listed side and outcome totals.  A stage with no rows is
    absent, and its amount is NULL when every amount is NULL.
    """
    entries = []
    for status, ord_, parts in stages:
        for side, outcome in parts:
            entries.append(f"CASE WHEN side = {sql_literal(side)} AND outcome = {sql_literal(outcome)} "
                           f"THEN named_struct('status', {sql_literal(status)}, 'ord', {ord_}) END")
    mapping = F.expr(f"explode(array({', '.join(entries)}))").alias("stage")
    exploded = totals.select(DATE, "total", "amount", mapping).where(F.col("stage").isNotNull())
    return (
        exploded.groupBy(DATE, "stage.status", "stage.ord")
        .agg(F.sum("total").alias("total"), F.sum("amount").alias("amount"))
        .select(
            F.lit(flow).alias(FLOW), F.col(DATE), F.col("status"),
            F.col("total").cast("long").alias("total"), F.col("amount").cast(AMOUNT_TOTAL).alias("amount"),
            F.col("ord").cast("int").alias("ord"),
        )
    )


def stage_plan(primary_label: str, counterpart_label: str, matched_label: str,
               counterpart_only_label: str, primary_only_label: str,
               reversal_label: str | None = None, survivors_label: str | None = None):
    """Ordered summary stages of a flow, with the (side, outcome) totals each one sums."""
    p_all = [(PRIMARY, CANCELLED), (PRIMARY, MATCHED), (PRIMARY, PRIMARY_ONLY)]
    stages = [(primary_label, p_all)]
    if reversal_label:
        stages.append((reversal_label, [(REVERSAL, "reversal")]))
    if survivors_label:
        stages.append((survivors_label, [(PRIMARY, MATCHED), (PRIMARY, PRIMARY_ONLY)]))
    stages += [
        (counterpart_label, [(COUNTERPART, MATCHED), (COUNTERPART, COUNTERPART_ONLY)]),
        (matched_label, [(PRIMARY, MATCHED)]),
        (counterpart_only_label, [(COUNTERPART, COUNTERPART_ONLY)]),
        (primary_only_label, [(PRIMARY, PRIMARY_ONLY)]),
    ]
    return [(status, i + 1, parts) for i, (status, parts) in enumerate(stages)]


def summarize_many(classified: DataFrame, reversals: DataFrame | None, specs) -> DataFrame:
    """Control totals of several flows classified together (rows carry the flow)."""
    totals = classified.groupBy(FLOW, DATE, "side", "outcome").agg(
        F.count(F.lit(1)).alias("total"), F.sum(F.col("amount").cast(AMOUNT_TOTAL)).alias("amount"))
    if reversals is not None:
        rev = reversals.groupBy(FLOW, DATE).agg(
            F.count(F.lit(1)).alias("total"), F.sum(F.col("amount").cast(AMOUNT_TOTAL)).alias("amount"))
        totals = totals.unionByName(
            rev.withColumn("side", F.lit(REVERSAL)).withColumn("outcome", F.lit("reversal")))
    return stages_of_totals(totals, specs)


def stages_of_totals(totals: DataFrame, specs) -> DataFrame:
    """Summary rows of several flows from their totals by (flow, date, side, outcome); reversals as side 'R'."""
    entries = []
    for spec in specs:
        for status, ord_, parts in spec.stages:
            for side, outcome in parts:
                entries.append(f"CASE WHEN {FLOW} = {sql_literal(spec.name)} AND side = {sql_literal(side)} AND outcome = "
                               f"{sql_literal(outcome)} THEN named_struct('status', {sql_literal(status)}, 'ord', {ord_}) END")
    mapping = F.expr(f"explode(array({', '.join(entries)}))").alias("stage")
    exploded = totals.select(FLOW, DATE, "total", "amount", mapping).where(F.col("stage").isNotNull())
    return (
        exploded.groupBy(FLOW, DATE, "stage.status", "stage.ord")
        .agg(F.sum("total").alias("total"), F.sum("amount").alias("amount"))
        .select(FLOW, DATE, "status", F.col("total").cast("long").alias("total"),
                F.col("amount").cast(AMOUNT_TOTAL).alias("amount"), F.col("ord").cast("int").alias("ord"))
    )
