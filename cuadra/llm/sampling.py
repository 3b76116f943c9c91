"""Bounded samples of labelled rows, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 30


def fold(id_col: str, folds: int) -> Column:
    """The fold that a row belongs to: the CRC-32 of its id as text, modulo `folds` (NULL ids: fold 0)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About `size` rows, or all where there are no more, chosen by a hash of their key.

    The choice depends on the keys alone, so that a repeated task sees the same rows.
    """
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(SCALE)) < int(SCALE * size / total))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A bounded sample of the labelled documents as (id, text, label); of repeated labels the largest counts."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull()).groupBy(id_col).agg(F.max(label).cast("int").alias("label"))
    chosen = bounded_sample(known, id_col, size)  # so few ids that they may be broadcast
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
