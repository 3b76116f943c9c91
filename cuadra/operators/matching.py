"""Reversal netting and one-to-one matching on (business date, id, amount, rank).

For one key with `n` primary rows, `r` reversals and `m` counterpart rows, and
ranks 1..n and 1..m on each side:

* a reversal cancels the primary row of equal rank, so survivors hold ranks
  r+1..n and keep them (no renumbering by default);
* a survivor and a counterpart pair when their ranks are equal;
* rows with a NULL id or amount never cancel or pair.

Hence a primary row of rank k is cancelled when k <= r, matched when
r < k <= m + shift and primary-only otherwise, and a counterpart of rank k is
matched when r < k + shift <= n, where shift = r when survivors are ranked
again after netting and 0 otherwise.  Every row's outcome follows from its
rank and its key's three counts, so no join between the sides is needed to
classify; only the counts are shuffled by key.  Reversals are only counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cuadra.operators.normalize import CHUNK
from cuadra.operators.ranking import PAYLOAD_ORDER, null_safe_key, payload_order
from cuadra.schemas import DATE

KEY = (DATE, "id", "amount")

PRIMARY, COUNTERPART, REVERSAL = "P", "C", "R"
CANCELLED, MATCHED, PRIMARY_ONLY, COUNTERPART_ONLY = "cancelled", "matched", "primary_only", "counterpart_only"


def classify(primary: DataFrame, counterpart: DataFrame, reversals: DataFrame | None = None,
             renumber_after_reversal: bool | Column = False, group: tuple[str, ...] = ()) -> DataFrame:
    """Rank both sides, net reversals and decide each row's outcome.

    Inputs are canonical records with `CHUNK`.  The result holds every primary
    and counterpart row with `side` ('P' or 'C'), `rn`, `match_rank` (the rank
    its partner would carry), the key counts `n`, `r`, `m` and `outcome`
    ('cancelled', 'matched', 'primary_only' or 'counterpart_only').

    Only the rows themselves are shuffled in full, once, by (side, key, chunk)
    for the local numbering; piece counts and offsets are small tables that
    join back on exactly those columns.

    The chunk follows from where a row is stored, so both branches of the plan,
    and any recomputed task, see it alike.

    `group` names extra key columns (such as the flow) that partition the
    matching, so several reconciliations run in one plan; `renumber_after_reversal`
    may then be a boolean column of those rows.
    """
    rows = (primary.withColumn("side", F.lit(PRIMARY))
            .unionByName(counterpart.withColumn("side", F.lit(COUNTERPART)), allowMissingColumns=True))
    return classify_sides(rows, reversals, renumber_after_reversal, group)


def classify_sides(rows: DataFrame, reversals: DataFrame | None = None,
                   renumber_after_reversal: bool | Column = False, group: tuple[str, ...] = ()) -> DataFrame:
    """`classify` for primary and counterpart rows given together, told apart by `side`."""
    full_key = (*group, *KEY)
    key_exprs, key = null_safe_key(rows, full_key)
    payload = [c for c in rows.columns if c != "side"]
    # Key columns travel once, as their NULL-free surrogates, and are restored after the shuffles.
    rows = rows.select(*[c for c in rows.columns if c not in full_key], *key_exprs)
    counts = rows.groupBy("side", *key, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    if reversals is not None:
        rev_exprs, _ = null_safe_key(reversals, full_key)
        counts = counts.unionByName(
            reversals.select(*rev_exprs).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
            .select(F.lit(REVERSAL).alias("side"), *key, F.lit(0).alias(CHUNK), "_n"))

    per_key = Window.partitionBy(*key)
    per_side = Window.partitionBy(*key, "side").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)

    def side_total(side: str):
        return F.sum(F.when(F.col("side") == side, F.col("_n")).otherwise(0)).over(per_key)

    offsets = counts.select(
        "side", *key, CHUNK, F.coalesce(F.sum("_n").over(per_side), F.lit(0)).alias("_offset"),
        side_total(PRIMARY).alias("n"), side_total(REVERSAL).alias("r"), side_total(COUNTERPART).alias("m"),
    ).where(F.col("side") != REVERSAL)

    order = payload_order([c for c in PAYLOAD_ORDER if c in rows.columns])
    local = rows.select(
        "*", F.row_number().over(Window.partitionBy("side", *key, CHUNK).orderBy(*order)).alias("_local"))
    restored = [F.when(~F.col(f"_n_{c}"), F.col(f"_k_{c}")).alias(c) for c in full_key]
    ranked = local.join(offsets, ["side", *key, CHUNK]).select("*", *restored)

    rn = (F.col("_offset") + F.col("_local")).cast("int")
    n, r, m = F.col("n"), F.col("r"), F.col("m")
    if isinstance(renumber_after_reversal, Column):
        shift = F.when(renumber_after_reversal, r).otherwise(F.lit(0))
    else:
        shift = r if renumber_after_reversal else F.lit(0)
    keyed = F.col("id").isNotNull() & F.col("amount").isNotNull()
    is_p = F.col("side") == PRIMARY
    outcome = (
        F.when(is_p & ~keyed, F.lit(PRIMARY_ONLY))
        .when(is_p & (rn <= r), F.lit(CANCELLED))
        .when(is_p & (rn <= m + shift), F.lit(MATCHED))
        .when(is_p, F.lit(PRIMARY_ONLY))
        .when(keyed & (rn + shift > r) & (rn + shift <= n), F.lit(MATCHED))
        .otherwise(F.lit(COUNTERPART_ONLY))
    )
    return ranked.select(
        "side", *payload, rn.alias("rn"), F.when(is_p, rn - shift).otherwise(rn).cast("int").alias("match_rank"),
        n.alias("n"), r.alias("r"), m.alias("m"), outcome.alias("outcome"))


def outcome_counts() -> dict[tuple[str, str], Column]:
    """How many rows of each (side, outcome) a key has, from the columns n, r and m that count its rows.

    These are the totals of `classify` without ranks, for survivors that keep theirs.
    """
    n, r, m = F.col("n"), F.col("r"), F.col("m")
    keyed = F.col("id").isNotNull() & F.col("amount").isNotNull()
    matched = F.when(keyed, F.greatest(F.least(n, m) - r, F.lit(0))).otherwise(0)
    cancelled = F.when(keyed, F.least(n, r)).otherwise(0)
    return {(PRIMARY, CANCELLED): cancelled, (PRIMARY, MATCHED): matched, (PRIMARY, PRIMARY_ONLY): n - cancelled - matched,
            (COUNTERPART, MATCHED): matched, (COUNTERPART, COUNTERPART_ONLY): m - matched}


def survivors(classified: DataFrame) -> DataFrame:
    """Primary rows not cancelled by a reversal, with their ranks."""
    return classified.where((F.col("side") == PRIMARY) & (F.col("outcome") != CANCELLED))


def matched_pairs(classified: DataFrame) -> DataFrame:
    """One row per pair, keyed by (date, id, amount, partner rank)."""
    return classified.where((F.col("side") == PRIMARY) & (F.col("outcome") == MATCHED))


def primary_only(classified: DataFrame) -> DataFrame:
    return classified.where((F.col("side") == PRIMARY) & (F.col("outcome") == PRIMARY_ONLY))


def counterpart_only(classified: DataFrame) -> DataFrame:
    return classified.where((F.col("side") == COUNTERPART) & (F.col("outcome") == COUNTERPART_ONLY))


def pair_key() -> list[Column]:
    """Grouping key that puts each matched primary row with its counterpart.

    Matched rows of both sides group on (date, id, amount, pair rank); every
    other row forms a group of its own.  Groups hold at most two rows, so the
    grouping spreads evenly however skewed the ids are.
    """
    matched = F.col("outcome") == MATCHED
    return [F.col(DATE), F.col("id"), F.col("amount"),
            F.when(matched, F.lit("M")).otherwise(F.col("side")).alias("_pair_side"),
            F.when(matched, F.col("match_rank")).otherwise(F.col("rn")).alias("_pair_rank")]
