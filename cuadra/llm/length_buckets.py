"""Packs texts into batches of like length, with bucket lengths that need the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.byte_pairs import count_tokens
from cuadra.llm.scratch import stored

#: Longest sequence in tokens (longer texts become several), number of buckets, and tokens of a
#: batch with its padding.
LONGEST, BUCKETS, BUDGET = 4096, 16, 16_384
#: Batches that one group of rows forms; a large bucket has many such groups.
GROUP_BATCHES = 8


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> tuple[list[int], int]:
    """The bucket lengths that minimise the padding of all sequences, and that padding.

    lengths are distinct and ascending. With k buckets, the best split of the first j lengths has
    a last bucket from some i to j and the best split of the first i into k - 1 before it.
    """
    n, buckets = len(lengths), min(buckets, len(lengths))
    rows, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * lengths))
    least = np.append(0.0, np.full(n, np.inf))
    choices = []
    for _ in range(buckets):
        longer, choice = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            padding = least[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            choice[j] = padding.argmin()
            longer[j] = padding[choice[j]]
        least = longer
        choices.append(choice)
    found, j = [], n
    for choice in reversed(choices):
        found.append(int(lengths[j - 1]))
        j = choice[j]
    return found[::-1], int(least[n]) if n else 0


def pack_by_length(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: (id, part, first_token, n_tokens, bucket_length, group, batch, slot).

    Tokens are those of the byte-level vocabulary in the rank file `vocabulary`. bucket_length, group and
    batch together name a batch; bucket_length times its slots never exceeds BUDGET. Every row of docs has
    a sequence: a NULL or empty text has one of no tokens, and a text over LONGEST tokens has several,
    each from token first_token (from 0) on. Rows with equal ids stay apart. The driver gets the number of
    sequences of each length, LONGEST + 1 rows at most.
    """
    sizes = stored(count_tokens(docs, vocabulary, id_col, text_col).select(F.col(id_col).alias("id"), F.col("n_tokens").alias("size")), "lengths")
    last = F.greatest(F.ceil(F.col("size") / LONGEST).cast("int") - 1, F.lit(0))
    parts = sizes.withColumn("part", F.explode(F.sequence(F.lit(0), last)))
    first = F.col("part") * LONGEST
    sequences = parts.select("id", "part", first.alias("first_token"), F.least(F.col("size") - first, F.lit(LONGEST)).cast("int").alias("n_tokens"))

    histogram = np.array(sorted(map(tuple, sequences.groupBy("n_tokens").count().collect())), np.int64).reshape(-1, 2)
    lengths, _ = best_lengths(histogram[:, 0], histogram[:, 1], BUCKETS)
    table, below = [], -1
    for length in lengths:
        held = int(histogram[(histogram[:, 0] > below) & (histogram[:, 0] <= length), 1].sum())
        capacity = BUDGET // max(length, 1)
        table += [(n, length, capacity, -(-held // (capacity * GROUP_BATCHES))) for n in range(below + 1, length + 1)]
        below = length
    buckets = docs.sparkSession.createDataFrame(table, "n_tokens int, bucket_length int, capacity int, groups int")
    placed = sequences.join(F.broadcast(buckets), "n_tokens").withColumn("chance", F.xxhash64("id", "part", F.lit("batch")))
    placed = placed.withColumn("group", F.pmod("chance", "groups").cast("int"))
    place = F.row_number().over(Window.partitionBy("bucket_length", "group").orderBy("chance", "part")) - 1
    return placed.withColumn("place", place).select(
        F.col("id").alias(id_col), "part", "first_token", "n_tokens", "bucket_length", "group",
        F.floor(F.col("place") / F.col("capacity")).cast("int").alias("batch"), (F.col("place") % F.col("capacity")).alias("slot"),
    )
