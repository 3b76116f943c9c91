"""Repetition coverage: how much of a text lies in word sequences and lines that it repeats."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuadra.llm.spans import IS_CODE_POINT, IS_SEPARATOR, Block, blocks, covered, range_hash, repeated

#: Largest share of a text's word characters that may lie in repeats, by the number of words in
#: the repeated sequence. The first occurrence doesn't count as a repeat.
SEQUENCE_LIMITS = {5: 0.15, 7: 0.13, 10: 0.10}
#: The same for whole lines.
LINE_LIMIT = 0.20

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COVERAGES = [*(f"repeat_chars_{n}" for n in SEQUENCE_LIMITS), "repeat_line_chars"]
SCHEMA = ", ".join([*(f"{c} long" for c in [*MEASURES, *COVERAGES]), "base_failed boolean", "kept boolean"])


def measure(block: Block) -> dict[str, np.ndarray]:
    """The repetition measures of each text of a block.

    n_repeat_words counts words in five-word windows that occur twice or more, the first
    occurrence included. The repeat_chars measures count characters, without the first occurrence.
    """
    n_texts, n_words = len(block), len(block.words[0])
    letters = IS_CODE_POINT[block.data] & ~IS_SEPARATOR[block.data]
    before = np.zeros(len(letters) + 1, np.int64)
    np.cumsum(letters, out=before[1:])
    word_chars = before[block.words[1]] - before[block.words[0]]
    in_text = lambda words, weights=None: np.bincount(block.word_text[words], weights, n_texts).astype(np.int64)
    out = {
        "n_words": np.diff(block.word_offsets),
        "word_chars": before[block.offsets[1:]] - before[block.offsets[:-1]],
        "n_symbols": block.per_text(IS_SYMBOL[block.data]),
    }

    starts, ends = block.lines
    text = block.text_of(starts)
    later, _ = repeated(text, range_hash(block.byte_prefix, starts, ends))
    out["n_dup_lines"] = np.bincount(text[later], minlength=n_texts)
    line_chars = before[ends[later]] - before[starts[later]]
    out["repeat_line_chars"] = np.bincount(text[later], line_chars, n_texts).astype(np.int64)

    for n in SEQUENCE_LIMITS:
        first, hashes = block.windows(n)
        later, shared = repeated(block.word_text[first], hashes)
        inside = covered(n_words, first[later], n)
        out[f"repeat_chars_{n}"] = in_text(inside, word_chars[inside])
        if n == 5:
            out["n_repeat_words"] = in_text(covered(n_words, first[shared], n))
    return out


def verdicts(measures: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the base rule (too short, or repeated words above a fifth), and which are kept."""
    failed = (measures["n_words"] < 10) | (100 * measures["n_repeat_words"] > 20 * measures["n_words"])
    chars = np.maximum(measures["word_chars"], 1)
    kept = ~failed & (measures["repeat_line_chars"] <= LINE_LIMIT * chars)
    for n, limit in SEQUENCE_LIMITS.items():
        kept &= measures[f"repeat_chars_{n}"] <= limit * chars
    return failed, kept


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs with its repetition measures and verdict, without a shuffle.

    A NULL text counts as empty, and texts under ten words fail the base rule. Ids are passed
    through, NULL and repeated ones too; other columns of docs are neither read nor returned.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1)):
                found = measure(block)
                failed, kept = verdicts(found)
                columns = [batch.column(0).slice(done, len(block)), *(pa.array(found[c], pa.int64()) for c in [*MEASURES, *COVERAGES]), pa.array(failed), pa.array(kept)]
                yield pa.RecordBatch.from_arrays(columns, [id_col, *MEASURES, *COVERAGES, "base_failed", "kept"])
                done += len(block)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, {SCHEMA}")
