"""Spelling variants against a plain version that compares every two words."""

from __future__ import annotations

import random

import pytest

from cuadra.llm.spelling_variants import Entries, count_words, group_variants, near_words


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def made_up_words() -> dict[str, int]:
    """Words of few letters, so that many are alike, with very different counts."""
    chance = random.Random(3)
    words = {"".join(chance.choices("abé", k=chance.randint(5, 8))) for _ in range(300)} | {"a" * n for n in range(5, 12)}
    return {word: chance.choice([3, 3, 4, 9, 20, 100]) for word in sorted(words)}


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda w: (-counts[w], w)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 2 * counts[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_entries_find_all_strings_one_edit_away():
    words = sorted({word[k:] for word in made_up_words() for k in range(6)} | {""})
    entries = Entries(words)
    for text in ["", "a", "ab", "é", "aaaa", "abéab", "zzzz", *words[::7]]:
        assert [words[i] for i in entries.one_edit_from(text)] == [w for w in words if one_edit(text, w)]


@pytest.mark.parametrize("crowded", [3, 2_000])
def test_variants_equal_a_plain_version_however_often_blocks_are_divided(spark, crowded):
    counts = made_up_words()
    rows = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), crowded).collect()
    assert len(rows) == len(counts) and set(map(tuple, rows)) == plain_variants(counts)


def test_counts_leave_out_short_rare_and_missing_words(spark):
    words = spark.createDataFrame([(w, 1) for w in ["abcde"] * 3 + ["abcd"] * 9 + ["abcdef"] * 2 + [None] * 4], "word string, n int")
    assert [tuple(r) for r in count_words(words).collect()] == [("abcde", 3)]
    empty = count_words(words.limit(0))
    assert near_words(empty).count() == 0 and group_variants(empty).count() == 0
