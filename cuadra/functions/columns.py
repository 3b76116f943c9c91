"""Column expressions shared by the normalisers, the reports and the checks.

Each function takes and returns a `Column`, so it runs inside whole-stage
code generation on the executors; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cuadra.schemas import MISSING_TOKENS, PAYMENT_BINS

# An amount is well formed when it is an optional sign and decimal digits,
# surrounded by white space at most.
WELL_FORMED_AMOUNT = r"^\s*[+-]?[0-9]+\s*$"


def sql_literal(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_zeros(c) -> Column:
    """Remove leading '0' characters; all zeros give '' and NULL stays NULL."""
    return F.ltrim(_col(c), F.lit("0"))


def short_id(c) -> Column:
    """Characters 5 to 12 of a trace id or reference number, zeros stripped.

    The 8 characters fit the ledger's sequence, so ids that differ only in their
    first four characters share a payment id.
    """
    return strip_zeros(F.substring(_col(c), 5, 8))


def amount_is_well_formed(c) -> Column:
    """True when a present amount text is a whole number within 64 bits."""
    c = _col(c)
    return c.rlike(WELL_FORMED_AMOUNT) & c.try_cast("long").isNotNull()


def amount_is_malformed(c) -> Column:
    """True when an amount text is present but not a whole number."""
    c = _col(c)
    return c.isNotNull() & ~F.coalesce(amount_is_well_formed(c), F.lit(False))


def try_amount(c) -> Column:
    """The amount as a 64-bit integer, or NULL when absent or malformed."""
    c = _col(c)
    return F.when(amount_is_well_formed(c), c.try_cast("long"))


def parse_amount(c, what: str = "amount") -> Column:
    """Strict amount cast: NULL stays NULL and a malformed value fails the job."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("long"))
        .when(c.rlike(WELL_FORMED_AMOUNT), c.cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: '"), c, F.lit("'"))).cast("long"))
    )


def extract_bin(c) -> Column:
    """The BIN: nine characters from position 10 of the raw destination account."""
    return F.substring(_col(c), 10, 9)


def is_payment_bin(c) -> Column:
    """Whether a BIN is one of the payment BINs (NULL when the BIN is NULL)."""
    return _col(c).isin(*PAYMENT_BINS)


def split_timestamp(c) -> tuple[Column, Column]:
    """Transaction date (characters 1-8) and time (9-12) of a switch-log timestamp."""
    c = _col(c)
    return F.substring(c, 1, 8), F.substring(c, 9, 4)


def split_purge_date(c) -> tuple[Column, Column]:
    """Rearrange 'dd/MM/yyyy HH:mm:ss' by position into 'yyyyMMdd' and 'HHmmss'."""
    c = _col(c)
    date = F.concat(F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    time = F.concat(F.substring(c, 12, 2), F.substring(c, 15, 2), F.substring(c, 18, 2))
    return date, time


# A tax id without its leading zeros: everything but the last character, and the last one.
RUT_PARTS, RUT_SHOWN = "(?s)^(.+)(.)$", "$1-$2"


def format_rut(c) -> Column:
    """Tax id as body, '-', check character.

    NULL, empty or blank gives NULL.  Otherwise leading zeros are removed and,
    when two or more characters remain, a hyphen goes before the last one.
    There is no checksum, trimming or case change.
    """
    c = _col(c)
    return F.when(F.btrim(c) != "", F.regexp_replace(strip_zeros(c), RUT_PARTS, RUT_SHOWN))


# format_rut as the body of an SQL function of `value`.
FORMAT_RUT_SQL = f"""
CASE WHEN btrim(value) <> '' THEN regexp_replace(trim(LEADING '0' FROM value), '{RUT_PARTS}', '{RUT_SHOWN}') END
"""


def report_label(c) -> Column:
    """Flow name as used in report file names: trimmed, ' /-' to '_', upper case."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.upper(F.translate(trimmed, " /-", "___"))


def report_month(c) -> Column:
    """yyyy-MM of the first full yyyy-MM-dd date in a report name ('' when none)."""
    return F.regexp_extract(_col(c), r"([0-9]{4}-[0-9]{2})-[0-9]{2}", 1)


def null_missing(c) -> Column:
    """NULL for an empty value or an exact missing-value token, else the value."""
    c = _col(c)
    return F.when((c == "") | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_missing_token(c) -> Column:
    """Whether a value is exactly one of the missing-value tokens."""
    return _col(c).isin(*MISSING_TOKENS)


def trim_blanks(c) -> Column:
    """Remove leading and trailing spaces and tabs only."""
    return F.btrim(_col(c), F.lit(" \t"))


def business_dates(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Every calendar day between two date columns of each bounds row, both included.

    Empty when start is after end (a plain `sequence` would count down).
    """
    s, e = F.col(start).cast("date"), F.col(end).cast("date")
    return (
        bounds.where(s <= e)
        .select(F.explode(F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).alias("business_date"))
    )
