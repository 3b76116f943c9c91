"""Repetition measures against a plain count over small texts, odd ones included."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from cuadra.llm import repetition
from cuadra.llm.spans import blocks

TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d e a b c d e",
    "a b c d e f a b c d e\na b c d e f a b c d e\n\n",
    "été déjà vu # * | <x> été déjà vu encore une fois été déjà vu encore une",
    "same line here\nsame line here\n same line here\nsame line here",
    "x " * 3000,
    "a b c\x1cd e",
    "a b c d e",
    "a b c d e",
]


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


@pytest.mark.parametrize("size", [1, 40, 1 << 20])
def test_measures_match_a_plain_count(size):
    found = [row for block in blocks(pa.array(TEXTS), size) for row in zip(*(repetition.measure(block)[c] for c in repetition.MEASURES), strict=True)]
    assert [tuple(map(int, row)) for row in found] == [plain(t) for t in TEXTS]


def test_report_keeps_varied_text_and_rejects_repeats(spark):
    varied = " ".join(f"word{i}" for i in range(200))
    repeats_lines = "\n".join(["these nine words stand on every line of this"] * 3 + [varied])
    docs = spark.createDataFrame(
        [(1, varied, 0), (2, "too short", 0), (3, "again and " * 40, 0), (4, None, 0), (None, varied, 0), (1, varied, 0), (5, repeats_lines, 0)],
        T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("kept", T.IntegerType())]),
    )
    found = sorted(((r.doc_id or 0, r.base_failed, r.kept) for r in repetition.repetition_report(docs).collect()))
    assert found == [(0, False, True), (1, False, True), (1, False, True), (2, True, False), (3, True, False), (4, True, False), (5, False, True)]
    assert repetition.repetition_report(docs.limit(0)).count() == 0
