"""Aligns the tokens of two tokenizers on the same text: a byte-level one and one of word pieces.

Both libraries tell which characters a token stands for. These spans are coarse: several tokens may
share one character, and all but the last byte-fallback token of a character have an empty span.
There the tokens' own bytes tell where each ends. Between two places where tokens of both end lies
a group, and inside it tokens whose bytes overlap are linked.

No token of either reaches from a word into the punctuation or the spaces after it. So a text is cut
there, and a stretch that occurs again is aligned only once by a worker.
"""

from __future__ import annotations

import itertools
import re
import string
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuadra.llm.scratch import stored

#: Letters of the Latin, Greek and Cyrillic alphabets, after which punctuation begins a new stretch.
LETTER = re.compile("[A-Za-z\u00C0-\u052F]")
#: Stretches whose alignments a worker remembers, and their greatest length.
REMEMBERED, LONGEST = 300_000, 40
#: So many counts of linked ids are broadcast at most, of about 40 bytes each.
BROADCAST_PAIRS = 2_000_000

Alignment = tuple[str, bytes, int, int]
NOTHING: Alignment = ("", b"", 0, 0)


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, all other bytes in order for those from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def stretch_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text where no piece reaches over and where the byte-level pattern always cuts.

    A stretch is white space and what follows, up to the next space, line feed or tab, or to
    punctuation after a letter. White space that ends a text belongs to its last stretch.
    """
    joined = {pair for piece in pieces for pair in zip(piece, piece[1:], strict=False)}
    gaps = "".join(c for c in " \n\t" if not any(b == c and not a.isspace() for a, b in joined))
    if " " not in gaps or any("\n" in pair for pair in joined):
        raise ValueError("some pieces reach from a word into the space after it, or over a line feed")
    stops = re.escape("".join(c for c in string.punctuation if c != "_" and not any(b == c and LETTER.match(a) for a, b in joined)))
    more = rf"(?!(?<={LETTER.pattern})[{stops}])" if stops else ""
    other = rf"(?:[^\w\s]|_|[^\S{gaps}]\s*+)"
    return re.compile(rf"(?=[\s\S])\s*+{other}*+(?:[^\W_]++(?:{more}{other}++)?+)*+(?:\s++\Z)?")


class Aligner:
    """Aligns texts, and remembers the stretches that it has met lately."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        table = byte_level_bytes()
        self.a_bytes = [bytes(table.get(c, 0x3F) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        raw, names = self.b.is_byte, {i: self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.vocab_size())}
        self.b_bytes = [bytes([int(name[3:5], 16)]) if raw(i) else name.encode() for i, name in names.items()]
        self.stretches = stretch_pattern(name for i, name in names.items() if not raw(i))
        self.young: dict[str, Alignment | None] = {}
        self.old: dict[str, Alignment | None] = {}

    def stretch(self, text: str) -> Alignment | None:
        """The alignment of a stretch; those not asked for during a whole generation are forgotten."""
        found = self.old[text] if text in self.old else self.align(text)
        if len(text) <= LONGEST:
            if len(self.young) >= REMEMBERED // 2:
                self.old, self.young = self.young, {}
            self.young[text] = found
        return found

    def align(self, text: str) -> Alignment | None:
        """The ids in groups, as `a1,a2|b1;a3|b2,b3`, the links and the numbers of tokens of both kinds.

        A link is a * 2**32 + b in 8 bytes. None if the tokens don't give back the text. Word pieces
        put a space before every text; where this one begins without, a line feed keeps it apart.
        """
        data, found = text.encode(), self.a.encode(text, add_special_tokens=False)
        a, a_spans = found.ids, found.offsets
        pieces = self.b.encode_as_offset_mapping(text[1:] if text[0] == " " else "\n" + text)
        extra, shift = (0, 1) if text[0] == " " else (2, -1)
        b, b_spans = pieces["ids"][extra:], pieces["offsets"][extra:]
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_parts) != data or b"".join(b_parts) != data:
            return None
        if len(data) == len(text):
            a_ends, b_ends = [end for _, end in a_spans], [end + shift for _, end in b_spans]
        else:
            at = [0, *itertools.accumulate(len(c.encode()) for c in text)]
            a_ends, b_ends = token_ends(a_parts, a_spans, at, 0), token_ends(b_parts, b_spans, at, shift)
        groups, links, i, j, first_i, first_j = [], [], 0, 0, 0, 0
        while i < len(a):
            links.append(a[i] << 32 | b[j])
            end_a, end_b = a_ends[i], b_ends[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                groups.append(f"{','.join(map(str, a[first_i:i]))}|{','.join(map(str, b[first_j:j]))}")
                first_i, first_j = i, j
        return ";".join(groups), struct.pack(f"={len(links)}q", *links), len(a), len(b)

    def document(self, text: str | None) -> Alignment:
        """The alignment of a whole text with a space before it; nothing if its tokens don't give it back."""
        if not text:
            return NOTHING
        parts = self.stretches.findall(f" {text}")
        found = list(map(self.young.get, parts))
        if None in found:  # new, forgotten or without an alignment
            found = [known or self.young.get(part) or self.stretch(part) for known, part in zip(found, parts, strict=True)]
            if None in found:
                return NOTHING
        groups, links, a, b = (map(itemgetter(k), found) for k in range(4))
        return ";".join(groups), b"".join(links), sum(a), sum(b)


def token_ends(parts: list[bytes], spans: list[tuple[int, int]], at: list[int], shift: int) -> list[int]:
    """Where each token ends in the bytes of a text, whose characters begin at the offsets `at`.

    A token ends with its last character, unless its span is empty or the next token shares that
    character; then its own bytes count from where the token before it ended. Spans count from
    `shift` on.
    """
    ends, here = [], 0
    for part, (start, end), (following, _) in zip(parts, spans, [*spans[1:], (len(at), 0)], strict=True):
        here = at[end + shift] if start < end <= following else here + len(part)
        ends.append(here)
    return ends


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """A worker's aligner, which remembers stretches from one task to the next."""
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, groups, pairs, times) for each row of docs, without a shuffle.

    byte_level and pieces are the paths of the tokenizers' files, which only the driver reads.
    groups holds the ids between common ends, as `a1,a2|b1;a3|b2,b3`. pairs are the distinct linked
    ids, as a * 2**32 + b, and times how many links of the text hold each. A text that is NULL or
    empty, or that the tokens of either kind don't give back, has no tokens.
    """
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                groups, links, n_a, n_b = zip(*map(aligner.document, part.column(1).to_pylist()), strict=True)
                pairs, times = zip(*(np.unique(np.frombuffer(x, np.int64), return_counts=True) for x in links), strict=True)
                columns = [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups), pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], [id_col, "n_a", "n_b", "groups", "pairs", "times"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, n_a long, n_b long, groups string, pairs array<long>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best) for all linked ids: how many links hold the pair, and whether no pair of its b has more."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("link.*")
    counts = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))))  # no more rows than ids of a
    return counts.withColumn("best", F.col("n") == most)


def weigh_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """aligned with n_groups, n_links, n_best and count_sum instead of pairs and times.

    n_best counts a text's links whose pair is the most frequent of its b in all texts, ties
    included, and count_sum adds up how many links hold each link's pair. Rows are told apart by a
    number of their own, so that repeated and NULL ids do no harm.
    """
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(link_counts(aligned), "link-counts")
    small = counts.count() <= broadcast_pairs
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(F.broadcast(counts) if small else counts, "pair").groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda x, y: x + y)
    table = aligned.withColumn("n_links", n_links).withColumn("n_groups", F.col("n_a") + F.col("n_b") - F.col("n_links"))
    return table.drop("pairs", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
