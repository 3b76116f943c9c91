"""How long unmatched rows stay open, from the detail of consecutive business dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cuadra.plans.quality import unmatched_side
from cuadra.schemas import AMOUNT_TOTAL, DATE, FLOW
from cuadra.session import stored

KEY = (FLOW, "id", "amount")


def unmatched_aging(detail: DataFrame) -> DataFrame:
    """Per flow, unmatched status and age in business dates: rows observed that long, and those still open.

    Within one flow, id and amount, the k-th unmatched rows of both sides by date clear each other
    on the later of their dates.  Rows with a NULL id or amount stay open.  A key's rows are counted
    per date first, so a key with very many rows costs no more than its dates.  The counts are stored,
    so the detail is read once.
    """
    side = unmatched_side()
    key = [F.when(side.isNotNull(), F.col(c)).alias(c) for c in KEY[1:]]  # matched rows only tell which dates there are
    counts = stored(detail.groupBy(FLOW, *key, "status", side.alias("side"), DATE).agg(F.count(F.lit(1)).alias("n")), "aging")
    runs = counts.select(DATE).distinct()
    number = runs.sparkSession.createDataFrame(
        [(r[DATE], i) for i, r in enumerate(runs.orderBy(DATE).collect())], f"{DATE} date, run int")
    counted = counts.where(F.col("side").isNotNull()).join(F.broadcast(number), DATE)
    by_date = Window.partitionBy(*KEY, "side").orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.withColumn("last", F.sum("n").over(by_date)).withColumn("first", F.col("last") - F.col("n"))

    other = placed.select(*(F.col(c).alias(f"o_{c}") for c in (*KEY, "side", "run", "first", "last")))
    same_key = (F.col(FLOW) == F.col(f"o_{FLOW}")) & (F.col("id") == F.col("o_id")) & (F.col("amount") == F.col("o_amount"))
    facing = (F.col("side") != F.col("o_side")) & (F.col("first") < F.col("o_last")) & (F.col("o_first") < F.col("last"))
    cleared = placed.join(other, same_key & facing).select(
        FLOW, "status", "run", F.greatest("run", "o_run").alias("cleared"), F.col("amount"),
        (F.least("last", "o_last") - F.greatest("first", "o_first")).alias("n"))

    value = F.sum(F.coalesce(F.col("amount"), F.lit(0)).cast(AMOUNT_TOTAL) * F.col("n")).cast(AMOUNT_TOTAL)
    total = placed.groupBy(FLOW, "status", "run").agg(F.sum("n").alias("n"), value.alias("value"))
    gone = cleared.groupBy(FLOW, "status", "run", "cleared").agg(F.sum("n").alias("n"), value.alias("value"))
    changes = total.select("*", F.lit(None).cast("int").alias("cleared")).unionByName(gone)
    last_run = number.count() - 1
    aged = changes.where(F.col("run") < last_run).withColumn("age", F.explode(F.sequence(F.lit(1), last_run - F.col("run"))))
    observed, out = F.col("cleared").isNull(), F.col("cleared") <= F.col("run") + F.col("age")

    def still_open(c: str):
        return F.sum(F.when(observed, F.col(c)).when(out, -F.col(c)).otherwise(0))

    return aged.groupBy(FLOW, "status", "age").agg(
        F.sum(F.when(observed, F.col("n")).otherwise(0)).cast("long").alias("observed_rows"),
        still_open("n").cast("long").alias("open_rows"), still_open("value").cast(AMOUNT_TOTAL).alias("open_amount"))
