"""Landed files before they are loaded: what is wrong with them, and which reported totals they change.

Nothing here writes. The delivery is laid over the staged tables as the load would do it: every
business date with a landed file is replaced by that file's rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from cuadra.functions import amount_is_malformed, split_purge_date, split_timestamp
from cuadra.operators.matching import COUNTERPART, KEY, PRIMARY, REVERSAL, outcome_counts
from cuadra.operators.senders import SenderList
from cuadra.operators.summary import stages_of_totals
from cuadra.plans.flows import FLOWS
from cuadra.plans.ingest import delivered_by_target
from cuadra.plans.multiflow import routed_rows
from cuadra.plans.quality import in_scope_of_a_flow
from cuadra.schemas import AMOUNT_COLUMN, AMOUNT_TOTAL, DATE, FLOW, LEDGER_LAYOUT, STAGED_COLUMNS, SWITCH_LOG_LAYOUT
from cuadra.sources import landed as L
from cuadra.sources.staged import LazyTables


def after_delivery(tables: Mapping[str, DataFrame], lines: DataFrame) -> LazyTables:
    """The staged tables as they would be after loading the landed lines."""
    delivered, parsed = delivered_by_target(lines), L.staged_from_lines(lines)

    def overlaid(name: str) -> DataFrame:
        dates = delivered.get(name, [])
        return tables[name].where(~F.col(DATE).isin(dates)).unionByName(parsed[name].where(F.col(DATE).isin(dates)))

    return LazyTables(list(tables), overlaid)


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The control totals of all flows from counts per key, without ranking rows.

    Rows with a malformed amount are left out. The internal sender's trace ids still come from all rows.
    """
    senders = SenderList.from_switch_log(tables["ebra_raw"])
    whole = LazyTables(list(tables), lambda name: tables[name].where(~amount_is_malformed(AMOUNT_COLUMN[name])))
    rows = routed_rows(whole, list(FLOWS.values()), senders, (PRIMARY, REVERSAL, COUNTERPART)).select(FLOW, "side", *KEY)
    counts = rows.groupBy(FLOW, *KEY).agg(*(F.count(F.when(F.col("side") == side, 1)).alias(name) for name, side in (("n", PRIMARY), ("r", REVERSAL), ("m", COUNTERPART))))
    cells = {**outcome_counts(), (REVERSAL, "reversal"): F.col("r")}
    found = F.inline(F.array(*(F.struct(F.lit(side).alias("side"), F.lit(outcome).alias("outcome"), total.alias("total")) for (side, outcome), total in cells.items())))
    value = F.col("amount").cast(AMOUNT_TOTAL) * F.col("total")
    totals = counts.select(FLOW, DATE, "amount", found).where("total > 0").groupBy(FLOW, DATE, "side", "outcome").agg(
        F.sum("total").alias("total"), F.sum(value.cast(AMOUNT_TOTAL)).alias("amount"))
    return stages_of_totals(totals, list(FLOWS.values()))


def compare_redelivery_totals(tables: Mapping[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Control totals that differ before and after loading the landed lines; absent ones and NULL amounts count as 0.

    All dates are compared, because new trace ids of the internal sender change outgoing transfers
    of any date.
    """
    both = control_totals(tables).withColumn("when", F.lit("before")).unionByName(control_totals(after_delivery(tables, lines)).withColumn("when", F.lit("after")))
    values = [F.coalesce(F.sum(F.when(F.col("when") == when, F.col(c))), F.lit(0)).cast(kind).alias(f"{c}_{when}")
              for c, kind in (("total", "long"), ("amount", AMOUNT_TOTAL)) for when in ("before", "after")]
    table = both.groupBy(FLOW, DATE, "status").agg(*values)
    return table.where("total_before <> total_after OR amount_before <> amount_after")


def _inspected(lines: DataFrame) -> DataFrame:
    """(target, date, off_layout, other_date, malformed, refused) for every landed data line."""
    switch = L.inspect_fixed_width(lines, "EBRA/", SWITCH_LOG_LAYOUT).withColumn("refused", F.lit(False))
    ledger = L.inspect_fixed_width(lines, "RDAP/", LEDGER_LAYOUT).withColumn("refused", F.lit(False))
    kinds = {"ebra_raw": (switch, split_timestamp("timestamp")[0]), "ebrv_raw": (switch, split_timestamp("timestamp")[0]),
             "rdap_1172_raw": (ledger, F.col("transaction_date")), "rdap_1178_raw": (ledger, F.col("transaction_date")),
             "sctef_raw": (L.inspect_processor_csv(lines), split_purge_date("purge_date")[0])}
    frames = []
    for table, (rows, own_date) in kinds.items():
        other = F.coalesce(own_date != F.date_format(DATE, "yyyyMMdd"), F.lit(False))
        malformed = amount_is_malformed(AMOUNT_COLUMN[table]) & in_scope_of_a_flow(table)
        frames.append(L.with_file_info(rows).where(F.col("target") == table).select(
            "target", DATE, "off_layout", other.alias("other_date"), malformed.alias("malformed"), "refused"))
    return reduce(DataFrame.unionByName, frames)


def check_delivery(tables: Mapping[str, DataFrame], lines: DataFrame, start, end) -> DataFrame:
    """One row per business date from start to end and staged table: the faults of the landed files.

    A date is accepted for a table if no file is missing and the load and the flows would take every
    line. Lines off their layout, or with another transaction date, are counted but not refused.
    """
    spark = lines.sparkSession
    days = spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end}')) AS {DATE}")
    grid = days.select(DATE, F.explode(F.array(*map(F.lit, STAGED_COLUMNS))).alias("target"))
    in_range = F.col(DATE).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    lines = lines.where(L.file_date().between(F.lit(start).cast("date"), F.lit(end).cast("date")))

    missing = L.missing_daily_files(lines, days).groupBy(DATE, L.file_target_of_feed(F.col("feed")).alias("target")).agg(F.count(F.lit(1)).alias("missing_files"))
    staged = reduce(DataFrame.unionByName, [tables[t].where(in_range).groupBy(DATE).agg(F.count(F.lit(1)).alias("staged_rows")).withColumn("target", F.lit(t)) for t in STAGED_COLUMNS])
    faults = {"off_layout_rows": "off_layout", "other_date_rows": "other_date", "malformed_amounts": "malformed", "refused": "refused"}
    landed = _inspected(lines).groupBy(DATE, "target").agg(F.count(F.lit(1)).alias("landed_rows"), *(F.count_if(F.col(flag)).alias(name) for name, flag in faults.items()))
    headers = L.stamp_business_date(L.conform_csv_headers(lines).where("NOT known")).select(DATE, F.lit("sctef_raw").alias("target"), F.lit(1).alias("unknown")).distinct()

    table = grid
    for part in (missing, staged, landed, headers):
        table = table.join(part, [DATE, "target"], "left")
    counts = ["missing_files", "staged_rows", "landed_rows", "off_layout_rows", "other_date_rows", "malformed_amounts"]
    table = table.fillna(0, [*counts, "refused", "unknown"])
    accepted = F.expr("missing_files + malformed_amounts + refused + unknown = 0")
    return table.select(DATE, "target", *(F.col(c).cast("long") for c in counts), accepted.alias("accepted"))
