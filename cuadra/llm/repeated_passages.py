"""Removes passages that stand in several documents, or twice in one, except where they come first.

A text is cut at the ends of phrases, and inside them where a hash of the last few letters says so.
The same passage is therefore cut at the same places whatever stands around it, with or without
spaces. From every cut on, the shortest stretch that is long enough is compared by a 64-bit hash of
its letters and digits, in lower case. Stock phrases and short boilerplate are shorter, and stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.spans import BYTE_VALUES, IS_CODE_POINT, Block, blocks, mix, range_hash, rolling_prefix

#: A stretch is long enough with so many words, or so many bytes of letters and digits.
RUN_WORDS, RUN_BYTES = 20, 150
#: Bytes of letters and digits before a place that decide whether it is a cut.
CONTEXT = 12
#: One in so many words begins with a cut. In a run of LONG_WORD bytes or more without a space, one in
#: so many characters does.
WORDS_APART, CHARACTERS_APART, LONG_WORD = 8, 16, 48

ENDS_PHRASE = np.zeros(256, bool)
ENDS_PHRASE[list(b"\n.!?,;:|")] = True
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
COUNTS = np.zeros(256, bool)
COUNTS[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")] = True
COUNTS[128:] = True

#: A place is start * 2**32 + size * 2, plus 1 where the text had the stretch before. Every stretch is
#: shuffled once, so each takes as few bytes as it can.
SCHEMA = "text_key int, place long, digest long"


def stretches(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the stretches from every cut of all texts, and their hashes."""
    word_starts, word_ends = block.words
    counted = COUNTS[block.data]
    before = np.append(0, np.cumsum(counted))
    prefix = rolling_prefix(BYTE_VALUES[LOWER_CASE[block.data[counted]]])

    def chosen(places: np.ndarray, apart: int) -> np.ndarray:
        first = np.maximum(before[places] - CONTEXT, before[block.offsets[block.text_of(places)]])
        return places[range_hash(prefix, first, before[places]) % np.uint64(apart) == 0]

    long = word_ends - word_starts >= LONG_WORD
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[word_starts[long]], inside[word_ends[long]] = 1, -1
    characters = np.flatnonzero((np.cumsum(inside[:-1], dtype=np.int8) > 0) & IS_CODE_POINT[block.data])
    phrases = np.flatnonzero(ENDS_PHRASE[block.data]) + 1
    cuts = np.unique(np.concatenate([block.offsets, phrases, chosen(word_starts, WORDS_APART), chosen(characters, CHARACTERS_APART)]))
    cuts = cuts[(np.diff(before[cuts], prepend=-1) > 0) | np.isin(cuts, block.offsets)]

    words, size = np.searchsorted(word_starts, cuts), before[cuts]
    last = np.minimum(np.searchsorted(words, words + RUN_WORDS), np.searchsorted(size, size + RUN_BYTES))
    first = np.flatnonzero(last < len(cuts))
    starts, ends = cuts[first], cuts[last[first]]
    whole = ends <= block.offsets[np.minimum(block.text_of(starts) + 1, len(block))]
    starts, ends = starts[whole], ends[whole]
    return starts, ends, range_hash(prefix, before[starts], before[ends])


def stands_before(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Whether a stretch equals an earlier one of its text that has ended where it begins."""
    _, first, same = np.unique(mix(digests ^ mix(text.astype(np.uint64) + np.uint64(1))), return_index=True, return_inverse=True)
    return starts >= ends[first[same]]


def stretch_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per stretch: its document, place in characters, and hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch.column(2)):
                starts, ends, digests = stretches(block)
                text = block.text_of(starts)
                chars = np.append(0, np.cumsum(IS_CODE_POINT[block.data]))
                rows = pa.array(text + done)
                start, size = chars[starts] - chars[block.offsets[text]], chars[ends] - chars[starts]
                place = (start.astype(np.int64) << 32) + 2 * size + stands_before(text, starts, ends, digests)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place), pa.array(digests.view(np.int64))],
                    ["id", *(c.split()[0] for c in SCHEMA.split(", "))],
                )
                done += len(block)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("text_key"), text_col).mapInArrow(run, f"id {id_type}, {SCHEMA}")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, removed): for each text that repeats passages, their ranges as (start, size) in characters from 0.

    Of equal stretches the one in the document of the least id is kept, and the first of several there.
    Among texts of one id, a hash of the text decides. NULL ids come last.
    """
    found = stretch_table(docs, id_col, text_col)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).over(Window.partitionBy("digest"))
    later = found.withColumn("first", first).where("place % 2 = 1 OR NOT (id <=> first.id AND text_key = first.text_key)")
    start, size = F.shiftright("place", 32).cast("int"), F.shiftright(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)), 1).cast("int")
    text = Window.partitionBy("id", "text_key").orderBy("start", "end")
    ranges = later.select("id", "text_key", start.alias("start"), (start + size).alias("end")).distinct()
    apart = F.col("start") > F.coalesce(F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    runs = ranges.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("id", "text_key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy("id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("size")))).alias("removed"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges_col: str = "removed") -> DataFrame:
    """docs with repeated passages cut out of the text, and their former ranges in the new column `ranges_col`.

    Ranges count characters from 0 in the original text. A NULL or empty text stays as it is. Rows
    that are equal in id and text are one document, so neither is cut for the other. A column
    of docs that is named like the new one is replaced; all others stay.
    """
    text, removed = F.col(f"docs.`{text_col}`"), F.col("runs.removed")
    same = F.col(f"docs.`{id_col}`").eqNullSafe(F.col("runs.id")) & (F.hash(text) == F.col("runs.text_key"))
    joined = docs.alias("docs").join(repeated_runs(docs, id_col, text_col).alias("runs"), same, "left")
    begins = F.concat(F.array(F.lit(0)), F.transform(removed, lambda r: r["start"] + r["size"]))
    ends = F.concat(F.transform(removed, lambda r: r["start"]), F.array(F.char_length(text)))
    kept = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(text, a + 1, b - a)), "")
    columns = [F.when(removed.isNull(), text).otherwise(kept).alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns if c != ranges_col]
    return joined.select(*columns, F.coalesce(removed, F.array().cast("array<struct<start:int,size:int>>")).alias(ranges_col))
