"""Occurrence ranking: number the rows of each match-key group 1..k.

A plain `row_number()` over `Window.partitionBy(key)` sorts a whole group in
one task.  Feeds hold hot keys (the unset trace id, a busy account, repeated
copies), so one group may hold a large share of all rows.  The rank is
therefore computed in two levels:

1. every row carries the stretch of the file it is stored in (`CHUNK`); a
   `(key, chunk)` piece is never larger than one stretch;
2. rows are numbered inside their piece, ordered by payload;
3. piece sizes are counted with a partial aggregate (map-side combine), and a
   window over the small count table turns them into each piece's offset;
4. rank = offset + local number, joined back on `(key, chunk)`.

Key parts that may be NULL are replaced by a value and a NULL flag, so NULL
parts group together (as SQL windows do) and the join back is a plain
equi-join on exactly the columns the rows are already partitioned by: the
large side is shuffled once, for step 2, and never again.

The local order uses every payload column, so rows that tie are identical
and a recomputed task assigns the same output rows to the same ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cuadra.operators.normalize import CHUNK

# Payload order of duplicates: earliest transaction first, NULLs last.
PAYLOAD_ORDER = (
    "transaction_date", "transaction_time", "origin_account", "destination_account",
    "origin_rut", "destination_rut",
)


def payload_order(columns: Sequence[str] = PAYLOAD_ORDER) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def null_safe_key(df: DataFrame, columns: Sequence[str]) -> tuple[list[Column], list[str]]:
    """Projections and names of NULL-free surrogates for grouping columns.

    Each column becomes (value with NULL replaced, is-NULL flag), whatever its
    declared nullability, so every input produces the same surrogate columns.
    """
    exprs, names = [], []
    types = dict(df.dtypes)
    for c in columns:
        if types[c] == "string":
            filler = F.lit("")
        elif types[c] in ("date", "timestamp"):
            filler = F.lit("1970-01-01").cast(types[c])
        else:
            filler = F.lit(0).cast(types[c])
        exprs += [F.coalesce(F.col(c), filler).alias(f"_k_{c}"), F.col(c).isNull().alias(f"_n_{c}")]
        names += [f"_k_{c}", f"_n_{c}"]
    return exprs, names


def occurrence_rank(rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column] | None = None,
                    chunk: str = CHUNK, rank_col: str = "rn", size_col: str | None = "group_size") -> DataFrame:
    """Rank rows 1..k within each group (NULL key values form their own groups).

    `rows` must carry `chunk` (see `normalize.with_chunk`).  Adds `rank_col` and,
    when `size_col` is given, the group size k.
    """
    order = list(order) if order is not None else payload_order(
        [c for c in PAYLOAD_ORDER if c in rows.columns])
    key_exprs, key = null_safe_key(rows, group_cols)
    keyed = rows.select("*", *key_exprs)
    counts = keyed.groupBy(*key, chunk).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*key)
    before = group.orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *key, chunk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *([F.sum("_n").over(group).alias(size_col)] if size_col else []))
    local = keyed.select("*", F.row_number().over(Window.partitionBy(*key, chunk).orderBy(*order)).alias("_local"))
    ranked = local.join(offsets, [*key, chunk])
    return ranked.select(
        *rows.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col),
        *([F.col(size_col)] if size_col else []))
