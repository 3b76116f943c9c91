"""Groups spelling variants: words one edit apart, each under its clearly more frequent neighbour.

Two words that are one edit apart agree before the edit or after it on half of their letters. So
words are dealt into blocks by either half, crowded blocks again by half of what is left, and only
words of one block are compared. There the rest of each word is looked up in the sorted list of all
rests: rows of the edit matrix, three cells wide, are kept for the letters shared with the entry
before, and all entries that share a beginning already two edits away are skipped at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.scratch import stored

#: Blocks of more words are dealt again, as long as there are letters left to divide.
CROWDED = 2_000


def count_words(words: DataFrame, word_col: str = "word", shortest: int = 5, rarest: int = 3) -> DataFrame:
    """(word, n) for the words of at least `shortest` characters that occur `rarest` times or more."""
    counts = words.select(F.col(word_col).alias("word")).where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= rarest)


def _halved(items: DataFrame) -> DataFrame:
    """Each word twice: in the block of those that share half of what is left before the edit, or after it."""
    half = F.expr("(longest - 1) div 2").cast("int")
    left, right, longest = F.col("left"), F.col("right"), (F.col("longest") - half).alias("longest")
    sides = F.array(F.struct((left + half).alias("left"), right.alias("right"), longest), F.struct(left.alias("left"), (right + half).alias("right"), longest))
    return items.select("word", "n", F.inline(sides))


def _block() -> Column:
    """What the words of a block share: the lengths, and the letters cut off at both ends."""
    return F.concat_ws(" ", "longest", "left", "right", F.substring("word", F.lit(1), F.col("left")), F.expr("right(word, right)"))


def _dealt(vocabulary: DataFrame, crowded: int) -> DataFrame:
    """(block, longest, left, right, word, n): a pair whose longer word has m letters meets in a block for m."""
    size = F.char_length("word")
    lengths = F.explode(F.array(size, size + 1)).alias("longest")
    items = _halved(vocabulary.select("word", "n", lengths, F.lit(0).alias("left"), F.lit(0).alias("right"))).withColumn("block", _block())
    done = None
    while True:
        large = stored(items.where("longest > 2").groupBy("block").count().where(F.col("count") > crowded).select("block"), "crowded-blocks")
        if large.isEmpty():
            return done.unionByName(items) if done else items
        items = stored(items, "blocks")
        small = items.join(large, "block", "left_anti")
        done = done.unionByName(small) if done else small
        items = _halved(items.join(large, "block", "left_semi")).withColumn("block", _block())


class Entries:
    """Sorted strings with the number of letters that each shares with the one before."""

    def __init__(self, strings: list[str]) -> None:
        self.strings = strings
        self.shared = [0, *(sum(1 for _ in takewhile(lambda x: x[0] == x[1], zip(a, b, strict=False))) for a, b in zip(strings, strings[1:], strict=False))]
        self.next = [len(strings)] * len(strings)  # the next entry that shares fewer
        waiting: list[int] = []
        for i, shared in enumerate(self.shared):
            while waiting and self.shared[waiting[-1]] > shared:
                self.next[waiting.pop()] = i
            waiting.append(i)

    def one_edit_from(self, text: str) -> list[int]:
        """The entries that differ from text by one inserted, deleted or replaced letter."""
        found, rows, size, i = [], [(2, 0, 1)], len(text), 0
        padded, strings, shared, count = text + "\0\0\0", self.strings, self.shared, len(self.strings)
        while i < count:
            entry = strings[i]
            del rows[shared[i] + 1 :]
            depth = len(rows) - 1
            low, same, high = rows[-1]  # edits to the text's first depth - 1, depth and depth + 1 letters
            for letter in entry[depth:]:
                low = min(low + (padded[depth - 1] != letter), same + 1)
                same = min(same + (padded[depth] != letter), high + 1, low + 1)
                high = min(high + (padded[depth + 1] != letter), same + 1)
                if low > 1 and same > 1 and high > 1:
                    i += 1
                    while i < count and shared[i] > depth:
                        i = self.next[i]
                    break
                depth += 1
                rows.append((low, same, high))
            else:
                if -1 <= size - depth <= 1 and (low, same, high)[size - depth + 1] == 1:
                    found.append(i)
                i += 1
        return found


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of all blocks; rows arrive block by block, and only one block is held at a time."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    pairs: list[tuple[str, str, int]] = []
    for _, block in groupby(rows, key=lambda row: row[0]):
        members = sorted((word[left : len(word) - right], word, n, longest) for _, longest, left, right, word, n in block)
        if len(members) > 1:
            entries = Entries([rest for rest, *_ in members])
            for rest, word, n, longest in members:
                if len(rest) == longest:  # two shorter words meet in the block for their length
                    for i in entries.one_edit_from(rest):
                        other, near, near_n, _ = members[i]
                        pairs.append((word, near, near_n))
                        if len(other) < longest:
                            pairs.append((near, word, n))
        if len(pairs) > 20_000:
            yield _batch(pairs)
            pairs = []
    yield _batch(pairs)


def _batch(pairs: list[tuple[str, str, int]]) -> pa.RecordBatch:
    columns = list(zip(*pairs, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["word", "near", "near_n"])


def near_words(vocabulary: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(word, near, near_n) for all ordered pairs of words one edit apart, some of them repeatedly."""
    items = _dealt(vocabulary, crowded).select("block", "longest", "left", "right", "word", "n")
    return items.repartition("block").sortWithinPartitions("block").mapInArrow(_pairs, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form on the way from each word; each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "variant-roots")
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            return roots


def group_variants(vocabulary: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of vocabulary(word, n), whose words are distinct.

    n_near counts the words one edit apart. The most frequent of them, the first in code-point order
    of equal ones, is the word's form if it occurs at least twice as often, else form is NULL. root is
    where the way from form to form ends.
    """
    vocabulary = stored(vocabulary, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near"))).alias("best")
    near = near_words(vocabulary, crowded).repartition("word").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    found = stored(vocabulary.join(near, "word", "left"), "near-words")
    clear = -F.col("best.n") >= 2 * F.col("n")
    found = found.select("word", F.when(clear, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(clear, -F.col("best.n")).alias("form_n"))
    table = found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
    return table.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
