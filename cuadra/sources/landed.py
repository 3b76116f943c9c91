"""Landed feed files: name stamping, line parsing and header conformance.

A landed file is represented by its lines: `file_name`, `line_no` (the
position of the line in its file; increasing, not necessarily dense) and
`line` (the text without its line break).  `read_landed_files` builds that
table from files on any Hadoop file system; the parsers below work on it, so
every step is a column expression or an aggregate and no file is read on the
driver.

Layouts:

* switch log (`EBRA/EBRA_C<c>_<date>.txt`, `EBRA/EBRV_C<c>_<date>.txt`) and
  ledger (`RDAP/RDAP1172_<date>.txt`, `RDAP/RDAP1178_<date>.txt`) are fixed
  width; fields count characters, lose surrounding spaces and tabs, and an
  empty value or a missing-value token is NULL;
* processor files (`SCTEF/SCTEF_<date>.csv`) are ';'-separated with a header
  that binds columns by name, so files with other column orders load alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cuadra.functions import is_missing_token, null_missing, trim_blanks
from cuadra.schemas import DATE, LEDGER_LAYOUT, PROCESSOR_COLUMNS, SWITCH_LOG_LAYOUT

# Byte-order mark that may precede the first line of a landed file.
BOM = "\ufeff"

# Landed file name patterns: feed, regular expression (cycle, date groups), target table.
FILE_PATTERNS = (
    ("EBRA", r"^EBRA/EBRA_C([12])_([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$", "ebra_raw"),
    ("EBRV", r"^EBRA/EBRV_C([12])_([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$", "ebrv_raw"),
    ("RDAP1172", r"^RDAP/RDAP1172_()([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$", "rdap_1172_raw"),
    ("RDAP1178", r"^RDAP/RDAP1178_()([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$", "rdap_1178_raw"),
    ("SCTEF", r"^SCTEF/SCTEF_()([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", "sctef_raw"),
)

# The files every business date must deliver, by feed and cycle.
DAILY_FILES = (("EBRA", 1), ("EBRA", 2), ("EBRV", 1), ("EBRV", 2), ("RDAP1172", None), ("RDAP1178", None),
               ("SCTEF", None))


def _first_match(pick) -> Column:
    expr = None
    for feed, pattern, target in FILE_PATTERNS:
        cond = F.col("file_name").rlike(pattern)
        value = pick(feed, pattern, target)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def file_feed() -> Column:
    return _first_match(lambda feed, pattern, target: F.lit(feed))


def file_target() -> Column:
    return _first_match(lambda feed, pattern, target: F.lit(target))


def file_cycle() -> Column:
    return _first_match(lambda feed, pattern, target: F.regexp_extract("file_name", pattern, 1)).try_cast("int")


def file_date() -> Column:
    return _first_match(lambda feed, pattern, target: F.regexp_extract("file_name", pattern, 2)).try_cast("date")


def with_file_info(lines: DataFrame) -> DataFrame:
    """Lines with the feed, cycle, business date and target table of their file."""
    return lines.select("*", file_feed().alias("feed"), file_cycle().alias("cycle"),
                        file_date().alias(DATE), file_target().alias("target"))


def stamp_business_date(lines: DataFrame) -> DataFrame:
    """One row per landed file: feed, cycle, business date and line count."""
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    return files.select("file_name", file_feed().alias("feed"), file_cycle().alias("cycle"),
                        file_date().alias(DATE), "lines")


def read_landed_files(spark: SparkSession, root: str, pattern: str = "*/*") -> DataFrame:
    """Lines of the files under `root` as (file_name, line_no, line).

    `file_name` is the path relative to `root`.  `line_no` is the byte offset of
    the line's split plus its position inside the split, so it increases
    through each file and is unique, without a pass over the whole file.
    """
    base = root.rstrip("/")
    raw = spark.read.text(f"{base}/{pattern}").select(
        "value", F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos"))
    lines = raw.withColumn("_first", F.min("_pos").over(Window.partitionBy("_path", "_block")))
    rel = F.regexp_replace("_path", r"^.*?/([^/]+/[^/]+)$", "$1")
    return lines.select(rel.alias("file_name"), (F.col("_block") + F.col("_pos") - F.col("_first")).alias("line_no"),
                        F.col("value").alias("line"))


# ----------------------------------------------------------------------------
# Fixed-width files
# ----------------------------------------------------------------------------

def _data_lines(lines: DataFrame, prefix: str) -> DataFrame:
    text = F.regexp_replace("line", f"^{BOM}", "")
    return (lines.where(F.col("file_name").startswith(prefix))
            .select("*", text.alias("_text"))
            .where(trim_blanks(F.col("_text")) != ""))


def _fixed_fields(layout, raw: bool = False) -> list[Column]:
    out = []
    for name, start, width in layout:
        value = trim_blanks(F.substring(F.col("_text"), start, width))
        out.append(null_missing(value).alias(name))
        if raw:
            out.append(value.alias(f"_raw_{name}"))
    return out


def parse_fixed_width(lines: DataFrame, prefix: str, layout, raw: bool = False) -> DataFrame:
    """Parse lines of files whose name starts with `prefix` by a fixed-width layout.

    With `raw`, each field's trimmed text before nulling is kept as `_raw_<name>`.
    """
    data = _data_lines(lines, prefix)
    return data.select("file_name", "line_no", *_fixed_fields(layout, raw))


def inspect_fixed_width(lines: DataFrame, prefix: str, layout) -> DataFrame:
    """The parsed lines with `off_layout`: whether a line is shorter or longer than its layout."""
    width = max(start + size - 1 for _, start, size in layout)
    data = _data_lines(lines, prefix)
    return data.select("file_name", "line_no", *_fixed_fields(layout), (F.char_length("_text") != width).alias("off_layout"))


def parse_switch_log_lines(lines: DataFrame, raw: bool = False) -> DataFrame:
    return parse_fixed_width(lines, "EBRA/", SWITCH_LOG_LAYOUT, raw)


def parse_ledger_lines(lines: DataFrame, raw: bool = False) -> DataFrame:
    return parse_fixed_width(lines, "RDAP/", LEDGER_LAYOUT, raw)


# ----------------------------------------------------------------------------
# Processor CSV files
# ----------------------------------------------------------------------------

def conform_name(c: Column) -> Column:
    """Header name as a staged column name: lower case, spaces as underscores."""
    return F.regexp_replace(F.lower(c), " ", "_")


def processor_headers(lines: DataFrame) -> DataFrame:
    """Per processor file: the header line (lowest line_no), its line_no and conformed names."""
    csv = lines.where(F.col("file_name").startswith("SCTEF/"))
    heads = csv.groupBy("file_name").agg(F.min_by("line", "line_no").alias("header_line"),
                                         F.min("line_no").alias("header_no"))
    names = F.split(F.regexp_replace("header_line", f"^{BOM}", ""), ";", -1)
    return heads.select("file_name", "header_no", names.alias("headers"),
                        F.transform(names, conform_name).alias("columns"))


def conform_csv_headers(lines: DataFrame) -> DataFrame:
    """One row per header field of each processor file, with its staged name and whether it is known."""
    heads = processor_headers(lines)
    fields = heads.select("file_name", F.posexplode("headers").alias("_pos", "header"))
    return fields.select("file_name", (F.col("_pos") + 1).cast("int").alias("position"), "header",
                         conform_name(F.col("header")).alias("column_name"),
                         conform_name(F.col("header")).isin(*PROCESSOR_COLUMNS).alias("known"))


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def without_waiting_files(lines: DataFrame) -> DataFrame:
    """Lines without those of processor files whose header, at line 0, has not arrived yet."""
    files = lines.where(F.col("file_name").startswith("SCTEF/")).groupBy("file_name").agg(F.min("line_no").alias("first"))
    waiting = [r["file_name"] for r in files.where("first > 0").collect()]
    return lines.where(~F.col("file_name").isin(*waiting)) if waiting else lines


def _processor_fields(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """(file_name, line_no, columns, _fields) of each data line: its file's column names and its values in their order."""
    csv = lines.where(F.col("file_name").startswith("SCTEF/"))
    # One header row per landed file: bounded by the number of files, so it is broadcast and a very
    # large file never gathers its lines into one join task.
    data = csv.join(F.broadcast(heads), "file_name").where(F.col("line_no") != F.col("header_no"))
    data = data.where(trim_blanks(F.col("line")) != "")
    return data.select("file_name", "line_no", "columns", F.split("line", ";", -1).alias("_fields"))


def _bound_by_name(raw: bool = False) -> list[Column]:
    out = []
    for name in PROCESSOR_COLUMNS:
        pos = F.array_position("columns", name)
        value = F.when(pos > 0, _unquote(F.try_element_at("_fields", pos.cast("int"))))
        out.append(null_missing(value).alias(name))
        if raw:
            out.append(value.alias(f"_raw_{name}"))
    return out


def _has_unknown_column() -> Column:
    return F.exists("columns", lambda c: ~c.isin(*PROCESSOR_COLUMNS))


def parse_processor_csv(lines: DataFrame, raw: bool = False) -> DataFrame:
    """Parse processor lines into the six staged columns, bound to each file's header by name.

    A header naming an unknown column, or a line with more fields than its
    header, fails the query; a column absent from a header is NULL.
    """
    heads = processor_headers(lines).withColumn(
        "columns", F.when(_has_unknown_column(), F.raise_error(F.concat(
            F.lit("unknown processor header column in "), F.col("file_name"))).cast("array<string>"))
        .otherwise(F.col("columns")))
    data = _processor_fields(lines, heads)
    checked = F.when(F.size("_fields") <= F.size("columns"), F.col("_fields")).otherwise(F.raise_error(F.concat(
        F.lit("processor line with more fields than its header in "), F.col("file_name"))).cast("array<string>"))
    return data.withColumn("_fields", checked).select("file_name", "line_no", *_bound_by_name(raw))


def inspect_processor_csv(lines: DataFrame) -> DataFrame:
    """The parsed lines with their faults, none of which fails the query.

    `off_layout` is true for a line with fewer or more fields than its header, and `refused` where
    `parse_processor_csv` would fail.
    """
    data = _processor_fields(lines, processor_headers(lines))
    fields, named = F.size("_fields"), F.size("columns")
    return data.select("file_name", "line_no", *_bound_by_name(), (fields != named).alias("off_layout"), ((fields > named) | _has_unknown_column()).alias("refused"))


# ----------------------------------------------------------------------------
# Profiles of landed files
# ----------------------------------------------------------------------------

def _profile(parsed: DataFrame, fields) -> DataFrame:
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).isNull().alias("is_null"),
                 F.coalesce(is_missing_token(F.col(f"_raw_{f}")), F.lit(False)).alias("is_token"))
        for f in fields])).alias("cell")
    return parsed.select("file_name", cells).groupBy("file_name", "cell.field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("cell.is_null"), 1)).alias("nulls"),
        F.count(F.when(F.col("cell.is_token"), 1)).alias("tokens"))


def missing_token_profile(lines: DataFrame) -> DataFrame:
    """Per landed file and field: parsed rows, NULL values, and how many NULLs were missing tokens."""
    switch = _profile(parse_switch_log_lines(lines, raw=True), [n for n, _, _ in SWITCH_LOG_LAYOUT])
    ledger = _profile(parse_ledger_lines(lines, raw=True), [n for n, _, _ in LEDGER_LAYOUT])
    csv = _profile(parse_processor_csv(lines, raw=True), PROCESSOR_COLUMNS)
    return switch.unionByName(ledger).unionByName(csv).select(
        "file_name", "field", *[F.col(c).cast("long") for c in ("rows", "nulls", "tokens")])


def union_cycles(lines: DataFrame) -> DataFrame:
    """Per switch-log feed and date: rows of each cycle, their sum and distinct rows."""
    fields = [n for n, _, _ in SWITCH_LOG_LAYOUT]
    parsed = with_file_info(parse_switch_log_lines(lines)).where(F.col("feed").isNotNull() & F.col(DATE).isNotNull())
    copies = parsed.groupBy("feed", DATE, *fields).agg(
        F.count(F.when(F.col("cycle") == 1, 1)).alias("_c1"), F.count(F.when(F.col("cycle") == 2, 1)).alias("_c2"))
    return copies.groupBy("feed", DATE).agg(
        F.sum("_c1").cast("long").alias("c1_rows"), F.sum("_c2").cast("long").alias("c2_rows"),
        (F.sum("_c1") + F.sum("_c2")).cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows"))


# ----------------------------------------------------------------------------
# Staged rows from landed lines
# ----------------------------------------------------------------------------

def staged_from_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Parsed landed rows per target staged table, with the business date of their file."""
    from cuadra.schemas import STAGED_COLUMNS
    parsed = {
        "switch": with_file_info(parse_switch_log_lines(lines)),
        "ledger": with_file_info(parse_ledger_lines(lines)),
        "processor": with_file_info(parse_processor_csv(lines)),
    }
    kinds = {"ebra_raw": "switch", "ebrv_raw": "switch", "rdap_1172_raw": "ledger",
             "rdap_1178_raw": "ledger", "sctef_raw": "processor"}
    return {
        table: parsed[kind].where(F.col("target") == table).select(*STAGED_COLUMNS[table], DATE)
        for table, kind in kinds.items()
    }


def delivered_dates(lines: DataFrame) -> DataFrame:
    """(target, business date) of every landed file, data lines or not."""
    files = stamp_business_date(lines)
    return files.select(file_target_of_feed(F.col("feed")).alias("target"), DATE).where(
        F.col("target").isNotNull() & F.col(DATE).isNotNull()).distinct()


def file_target_of_feed(feed: Column) -> Column:
    expr = None
    for f, _, target in FILE_PATTERNS:
        expr = F.when(feed == f, F.lit(target)) if expr is None else expr.when(feed == f, F.lit(target))
    return expr


def missing_daily_files(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """(business date, feed, cycle) of the expected daily files that did not land.

    `dates` holds the business dates to check in its first column.
    """
    landed = stamp_business_date(lines).select(
        F.col("feed").alias("_feed"), F.col("cycle").alias("_cycle"), F.col(DATE).alias("_date"))
    expected = F.explode(F.array(*[
        F.struct(F.lit(feed).alias("feed"), F.lit(cycle).cast("int").alias("cycle")) for feed, cycle in DAILY_FILES
    ])).alias("e")
    wanted = dates.select(F.col(dates.columns[0]).cast("date").alias(DATE), expected).select(DATE, "e.feed", "e.cycle")
    cond = ((F.col(DATE) == F.col("_date")) & (F.col("feed") == F.col("_feed"))
            & F.col("cycle").eqNullSafe(F.col("_cycle")))
    return wanted.join(landed, cond, "left_anti")
