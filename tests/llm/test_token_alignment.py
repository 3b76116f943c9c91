"""Token alignment against a plain version that encodes whole texts and compares byte ranges."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuadra.llm.token_alignment import align_tokens, byte_level_bytes, stretch_pattern, weigh_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up for the test: accents, emoji, rare characters, odd white space and strings of special tokens.
TEXTS = [
    "The cat sat. The cat, the hat!", "The cat sat. The cat, the hat!", "don't  you're\n\n x\r\n\ty  ", "  ", " a", "a ", "\t", ".", "héllo 你𠀀  wörld\n x \x00 q",
    "👩‍👩‍👧 𠀀𠀁 é. ½. ². x1.5", "a▁b", "<|endoftext|> <s> </s> <unk>", "", None, "\u0085 a\u0085 b　c", "x" * 5000 + " y", "a_b._c (d.e) f();\r\n g",
]


def token_ranges(ids: list[int], parts: list[bytes]) -> list[tuple[int, int, int]]:
    found, here = [], 0
    for i, part in zip(ids, parts, strict=True):
        found.append((i, here, here + len(part)))
        here += len(part)
    return found


def plain_alignments(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens, table = True, byte_level_bytes()
    links, groups, sizes = [], [], []
    for text in texts:
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        parts_a = [bytes(map(table.__getitem__, a.id_to_token(i))) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if text and {b"".join(parts_a), b"".join(parts_b)} != {f" {text}".encode()}:
            ids_a, ids_b, parts_a, parts_b = [], [], [], []
        all_a, all_b = token_ranges(ids_a, parts_a), token_ranges(ids_b, parts_b)
        links.append([(i, j) for i, s, e in all_a for j, t, f in all_b if max(s, t) < min(e, f)] if len(all_a) < 500 else None)
        cuts = sorted({e for _, _, e in all_a} & {e for _, _, e in all_b})
        inside = [[[i for i, s, e in side if start <= s < end] for side in (all_a, all_b)] for start, end in zip([0, *cuts], cuts, strict=False)]
        groups.append(";".join("|".join(",".join(map(str, ids)) for ids in group) for group in inside))
        sizes.append((len(ids_a), len(ids_b), len(cuts)))
    counts = Counter(pair for found in links if found for pair in found)
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    return [(*size, len(found), sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), group) for size, found, group in zip(sizes, links, groups, strict=True) if found is not None]


@pytest.mark.parametrize("broadcast_pairs", [0, 1_000_000])
def test_alignments_and_counts_equal_a_plain_version(spark, broadcast_pairs):
    texts = [t for t in TEXTS if not t or len(t) < 5000]
    docs = spark.createDataFrame([(i // 2 or None, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, groups string, _row int")
    rows = weigh_links(align_tokens(docs, *FILES), broadcast_pairs).select("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    assert Counter(map(tuple, rows)) == Counter(plain_alignments(texts))
    assert sum(r.n_a == 0 for r in rows) == 3  # NULL, empty, and the sign that pieces use for a space


def test_long_run_without_spaces_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "x" * 5000 + " y")], "doc_id int, text string")
    [row] = align_tokens(docs, *FILES).collect()
    ids = [int(i) for group in row.groups.split(";") for i in group.split("|")[0].split(",")]
    a = Tokenizer.from_file(FILES[0])
    assert ids == a.encode(" " + "x" * 5000 + " y", add_special_tokens=False).ids
    assert weigh_links(align_tokens(docs.where("false"), *FILES)).count() == 0


def test_pieces_that_reach_over_a_space_are_refused():
    with pytest.raises(ValueError, match="reach"):
        stretch_pattern(["of the"])
