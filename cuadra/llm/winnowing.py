"""Document fingerprints by winnowing, as plain column expressions.

A text is read as a row of characters without white space. From every character on, a run of GRAM
has a hash, so that a shared passage has the same hashes wherever it stands in a text. Of every WINDOW hashes in a row the smallest is kept, the rightmost of equal ones, with its
position. Two texts that share a run of GRAM + WINDOW - 1 characters therefore share at least one
hash, and a text keeps about 2 / (WINDOW + 1) of its hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters in a run.
GRAM = 12
#: A power of two: the smallest hash of a window comes from those of its two halves.
WINDOW = 32

#: A kept hash and its position in one number, the hash first. Later positions give smaller
#: numbers, so that the least number is the least hash at its rightmost position.
POSITION_BITS = 31
LAST_POSITION = (1 << POSITION_BITS) - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it occurs there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def winnow(text: Column) -> Column:
    """The kept hashes of a text in order of position, as packed numbers (see hashes and positions).

    NULL counts as an empty text. A text of GRAM characters or fewer has one hash, that of all.
    """
    return _once(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", ""), lambda solid: _once(_runs(solid), _winnow_runs))


def _runs(solid: Column) -> Column:
    """The run from every character on: the pattern looks ahead for it and moves on by one."""
    found = F.regexp_extract_all(solid, F.lit(f"(?s)(?=(.{{{GRAM}}}))."), F.lit(1))
    return F.when(F.char_length(solid) > GRAM, found).otherwise(F.array(solid))


def _winnow_runs(runs: Column) -> Column:
    grams = F.size(runs)

    def pack(run: Column, i: Column) -> Column:
        low = F.hash(run).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
        return F.shiftleft(low, POSITION_BITS) + (LAST_POSITION - 1 - i)

    least, width = F.transform(runs, pack), 1
    while width < WINDOW:  # the last windows reach over the end and are cut off below
        least = _least_of_two(least, width)
        width *= 2
    return F.array_distinct(F.slice(least, F.lit(1), F.greatest(grams - WINDOW + 1, F.lit(1))))


def _least_of_two(numbers: Column, apart: int) -> Column:
    """Each number or the one so many places after it, whichever is smaller."""
    return _once(numbers, lambda m: F.zip_with(m, F.slice(m, apart + 1, F.size(m)), lambda a, b: F.least(a, b)))


def hashes(kept: Column) -> Column:
    """The distinct 32-bit hashes of what winnow kept."""
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, POSITION_BITS)))


def positions(kept: Column) -> Column:
    """For each kept hash, the number of its first character, from 1, white space left out."""
    return F.transform(kept, lambda x: (LAST_POSITION - x.bitwiseAND(F.lit(LAST_POSITION))).cast("int"))


def as_text(found: Column) -> Column:
    """Distinct hashes as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of two sets of hashes that both hold, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
