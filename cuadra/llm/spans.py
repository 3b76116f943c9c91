"""Words, lines and their hashes for a batch of texts, computed on the UTF-8 bytes with numpy.

A batch is cut into blocks of a quarter of a megabyte, so that memory stays bounded however many
texts a task reads. One text is never cut: it needs about 60 bytes of memory for each of its own.
Texts must be separated, not joined: no word, line or window reaches from one text into the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 18

#: The bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"
IS_SEPARATOR = np.zeros(256, bool)
IS_SEPARATOR[list(SEPARATORS)] = True
#: Bytes that begin a code point, that is all but UTF-8 continuation bytes.
IS_CODE_POINT = (np.arange(256) & 0xC0) != 0x80

BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, as many as were needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", BASE), ("down", BASE_INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def rolling_prefix(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any range of values follows (see range_hash)."""
    up, _ = _POWERS.first(len(values))
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=out[1:], dtype=np.uint64)
    return out


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end); equal sequences have equal hashes wherever they stand."""
    _, down = _POWERS.first(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Some whole texts: their bytes end to end, and where each begins (one more offset ends the last)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte ranges of the words of all texts, in order."""
        inside = np.zeros(len(self.data) + 2, bool)  # with one byte outside at either end
        inside[1:-1] = ~IS_SEPARATOR[self.data]
        border = np.zeros(len(self.data) + 1, bool)
        border[self.offsets] = True
        starts = inside[1:] & (~inside[:-1] | border)
        ends = inside[:-1] & (~inside[1:] | border)
        return np.flatnonzero(starts), np.flatnonzero(ends)

    @cached_property
    def word_text(self) -> np.ndarray:
        """For each word, the index of its text."""
        return self.text_of(self.words[0])

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """For each text, the index of its first word (one more ends the last)."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def byte_prefix(self) -> np.ndarray:
        return rolling_prefix(BYTE_VALUES[self.data])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return range_hash(self.byte_prefix, *self.words)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte ranges of the lines that hold a word, without their line feeds."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.union1d(self.offsets[:-1], breaks + 1)
        ends = np.append(starts[1:], len(self.data))
        ends -= np.isin(ends - 1, breaks)
        worded = np.searchsorted(self.words[0], ends) > np.searchsorted(self.words[0], starts)
        return starts[worded], ends[worded]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged, or the sum of their values."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of the windows of n words inside one text, and the windows' hashes."""
        count = len(self.word_hashes)
        if count < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.word_text[: count - n + 1] == self.word_text[n - 1 :])
        return first, range_hash(self.word_prefix, first, first + n)

    @cached_property
    def word_prefix(self) -> np.ndarray:
        return rolling_prefix(self.word_hashes)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow column in blocks of about `size` bytes; a NULL counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(column))
        yield Block(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def keep_texts(docs: DataFrame, keep: Callable[[Block], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of docs whose texts keep() accepts, with all their columns and without a shuffle."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            accepted = [keep(block) for block in blocks(batch.column(docs_columns.index(text_col)))]
            if accepted:
                yield batch.filter(pa.array(np.concatenate(accepted)))

    docs_columns = docs.columns
    return docs.mapInArrow(run, docs.schema)


def repeated(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item: whether an earlier item of its group has its hash, and whether any other has."""
    keys = mix(hashes ^ mix(groups.astype(np.uint64) + np.uint64(1)))
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):  # the slow stable order is only needed for keys that occur again
        shared = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
        items = np.flatnonzero(shared)
        order = np.argsort(keys[items], kind="stable")
        later[items[order[1:]]] = keys[items[order[1:]]] == keys[items[order[:-1]]]
    return later, shared


def covered(length: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of `length` items lie inside a window of `width` items that begins at one of `starts`."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(np.minimum(starts + width, length), minlength=length + 1)
    return np.cumsum(steps[:length]) > 0
