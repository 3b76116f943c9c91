"""Byte-level BPE as a tree reduction: halves are encoded on their own and joined at their border.

A sequence of tokens is the encoding of its bytes if and only if every two neighbours in it are
the encoding of theirs: merges go by rank, and a merge over a border would already show in the
two tokens at that border. So two encodings join by encoding anew a few tokens on either side of
the border, more and more of them, until the result fits its neighbours outside. This makes
encoding associative: any way of halving a text gives the same tokens, and a very long run of
letters costs time in proportion to its length.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

#: The pieces of a text that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of white space on which the tokenizer library may run out of stack.
LONG_SPACE = regex.compile(r"\s{5000}")

#: Up to this many bytes a piece is merged directly.
LEAF = 24
#: Pieces and pairs whose encodings a task remembers before it begins anew.
REMEMBERED = 300_000

Tokens = tuple[bytes, ...]


def load_ranks(text: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: on each line a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in text.splitlines() if line)}


class _Remembered(dict):
    """Values made on first use and kept, except for long keys, until there are too many."""

    def __init__(self, make: Callable[[str], object]) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> object:
        value = self.make(key)
        if len(key) <= 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class BytePairs:
    """Encodes and decodes texts by the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = _Remembered(lambda piece: " ".join([str(ranks[t]) for t in self.encode_piece(piece.encode())]))
        self.decoded = _Remembered(lambda ids: self.decode(map(int, ids.split())))
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    @cached_property
    def library(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=self.split.pattern, mergeable_ranks=self.ranks, special_tokens={})

    def merge(self, data: bytes) -> Tokens:
        """Merge the neighbours of lowest rank, the leftmost first, until no two of them form a token."""
        parts = [data[i : i + 1] for i in range(len(data))]
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], never)
        return tuple(parts)

    def fits(self, left: Tokens, right: Tokens) -> bool:
        """Whether the last token of left and the first of right stay as they are side by side."""
        if not left or not right:
            return True
        pair = (left[-1], right[0])
        if pair not in self.pairs:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            self.pairs[pair] = self.merge(pair[0] + pair[1]) == pair
        return self.pairs[pair]

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """The encoding of the bytes of left and right, from the encodings of both."""
        if self.fits(left, right):
            return left + right
        a = b = 1
        while True:
            middle = self.merge(b"".join(left[len(left) - a :] + right[:b]))
            before, after = self.fits(left[: len(left) - a], middle), self.fits(middle, right[b:])
            if before and after:
                return left[: len(left) - a] + middle + right[b:]
            a, b = min(a + a * (not before), len(left)), min(b + b * (not after), len(right))

    def encode_piece(self, data: bytes) -> Tokens:
        """The tokens of one piece: leaves of a few bytes are merged, then joined pair by pair."""
        if data in self.ranks:
            return (data,)
        level = [self.merge(data[i : i + LEAF]) for i in range(0, len(data), LEAF)]
        while len(level) > 1:
            level = [self.join(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        return level[0]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; special tokens in it are ordinary text."""
        return [int(i) for ids in self.encode_pieces(text) for i in ids.split()]

    def encode_pieces(self, text: str) -> list[str]:
        """For each piece of a text its ids, written as decimal numbers with spaces between."""
        return list(map(self.pieces.__getitem__, self.split.findall(text)))

    def count(self, text: str) -> int:
        """The number of tokens of a text, from the tokenizer library where that can take the text."""
        return len(self.encode(text) if LONG_SPACE.search(text) else self.library.encode_ordinary(text))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that ids stand for; concatenation is the whole join, so it is done at once."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _coder(vocabulary: str) -> BytePairs:
    """A worker's coder, which remembers pieces from one task to the next."""
    return BytePairs(load_ranks(vocabulary))


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids) for each row of docs, without a shuffle; NULL counts as an empty text.

    vocabulary is the path of a rank file, which only the driver needs to read.
    """
    def rows(coder: BytePairs, batch: pa.RecordBatch) -> list[pa.Array]:
        ids = [coder.encode(text or "") for text in batch.column(1).to_pylist()]
        return [pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32()))]

    return _over_batches(docs, vocabulary, id_col, text_col, rows, ["n_tokens long", "ids array<int>"])


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens) for each row of docs; NULL counts as an empty text."""
    def rows(coder: BytePairs, batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([coder.count(text or "") for text in batch.column(1).to_pylist()], pa.int64())]

    return _over_batches(docs, vocabulary, id_col, text_col, rows, ["n_tokens long"])


def round_trip_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) for each row: digests of its ids and of the bytes they decode to.

    The ids are hashed as decimal numbers joined by one space. NULL counts as an empty text.
    """
    def rows(coder: BytePairs, batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, ids_hex, text_hex = [], [], []
        for text in batch.column(1).to_pylist():
            pieces = coder.encode_pieces(text or "")
            ids = " ".join(pieces)
            sizes.append(ids.count(" ") + bool(ids))
            ids_hex.append(hashlib.sha256(ids.encode()).hexdigest())
            text_hex.append(hashlib.sha256(b"".join(map(coder.decoded.__getitem__, pieces))).hexdigest())
        return [pa.array(sizes, pa.int64()), pa.array(ids_hex), pa.array(text_hex)]

    return _over_batches(docs, vocabulary, id_col, text_col, rows, ["n_tokens long", "ids_sha256 string", "decoded_sha256 string"])


def _over_batches(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, rows, columns: list[str]) -> DataFrame:
    with open(vocabulary, encoding="ascii") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [id_col, *(c.split()[0] for c in columns)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                yield pa.RecordBatch.from_arrays([part.column(0), *rows(coder, part)], names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, ", ".join([f"`{id_col}` {id_type}", *columns]))
