"""Reference SQL of the landed-line parsers and the switch-log load, for DuckDB.

Written from the file layouts, independently of the Spark expressions, over a
`feed_lines` view (and the staged views for the load); tests compare them.
"""

from __future__ import annotations

from cuadra.schemas import LEDGER_LAYOUT, MISSING_TOKENS, PROCESSOR_COLUMNS, SWITCH_LOG_LAYOUT, SWITCH_LOG_COLUMNS

TOKENS = "(" + ", ".join("'" + t + "'" for t in MISSING_TOKENS) + ")"
NO_BOM = "CASE WHEN starts_with(line, chr(65279)) THEN substring(line, 2) ELSE line END"
DATE_RE = "([0-9]{4}-[0-9]{2}-[0-9]{2})"
PATTERNS = (
    ("EBRA", f"^EBRA/EBRA_C([12])_{DATE_RE}\\.txt$", "ebra_raw"),
    ("EBRV", f"^EBRA/EBRV_C([12])_{DATE_RE}\\.txt$", "ebrv_raw"),
    ("RDAP1172", f"^RDAP/RDAP1172_(){DATE_RE}\\.txt$", "rdap_1172_raw"),
    ("RDAP1178", f"^RDAP/RDAP1178_(){DATE_RE}\\.txt$", "rdap_1178_raw"),
    ("SCTEF", f"^SCTEF/SCTEF_(){DATE_RE}\\.csv$", "sctef_raw"),
)


def _nulled(v: str) -> str:
    return f"CASE WHEN {v} = '' OR {v} IN {TOKENS} THEN NULL ELSE {v} END"


def _fixed(prefix: str, layout) -> str:
    fields = ", ".join(
        f"{_nulled(f'trim(substring(t, {start}, {width}), chr(32) || chr(9))')} AS {name}"
        for name, start, width in layout)
    return (f"SELECT file_name, line_no, {fields} FROM (SELECT file_name, line_no, {NO_BOM} AS t FROM feed_lines "
            f"WHERE starts_with(file_name, '{prefix}')) l WHERE trim(t, chr(32) || chr(9)) <> ''")


def _file_case(group: int | None, value=None) -> str:
    whens = []
    for feed, pattern, target in PATTERNS:
        v = {"feed": f"'{feed}'", "target": f"'{target}'"}.get(value) if value else \
            f"regexp_extract(file_name, '{pattern}', {group})"
        whens.append(f"WHEN regexp_matches(file_name, '{pattern}') THEN {v}")
    return "CASE " + " ".join(whens) + " END"


FILE_FEED = _file_case(None, "feed")
FILE_TARGET = _file_case(None, "target")
FILE_CYCLE = f"TRY_CAST(NULLIF({_file_case(1)}, '') AS INTEGER)"
FILE_DATE = f"TRY_CAST({_file_case(2)} AS DATE)"

# Fixed-width switch-log lines as fourteen text fields.
PARSE_SWITCH_LOG_LINES_SQL = _fixed("EBRA/", SWITCH_LOG_LAYOUT)

# Fixed-width ledger lines as eight text fields.
PARSE_LEDGER_LINES_SQL = _fixed("RDAP/", LEDGER_LAYOUT)

_HEADERS = (
    "SELECT file_name, min(line_no) AS header_no, arg_min(line, line_no) AS header_line FROM feed_lines "
    "WHERE starts_with(file_name, 'SCTEF/') GROUP BY file_name"
)
_NAMES = (
    "SELECT file_name, header_no, string_split(CASE WHEN starts_with(header_line, chr(65279)) "
    "THEN substring(header_line, 2) ELSE header_line END, ';') AS headers FROM h"
)

# Processor lines as six text fields bound to their file's header by name.
PARSE_PROCESSOR_CSV_SQL = f"""
WITH h AS ({_HEADERS}), n AS ({_NAMES}),
c AS (SELECT file_name, header_no, list_transform(headers, lambda x: replace(lower(x), ' ', '_')) AS cols FROM n),
d AS (SELECT l.file_name, l.line_no, c.cols, string_split(l.line, ';') AS f FROM feed_lines l
      JOIN c ON l.file_name = c.file_name WHERE l.line_no <> c.header_no AND trim(l.line, chr(32) || chr(9)) <> '')
SELECT file_name, line_no, {", ".join(
    _nulled(f"regexp_replace(f[list_position(cols, '{c}')], '^\"(.*)\"$', '\\1')") + f" AS {c}"
    for c in PROCESSOR_COLUMNS)}
FROM d"""

# One row per landed file: feed, cycle, business date and line count.
STAMP_BUSINESS_DATE_SQL = (
    f"SELECT file_name, {FILE_FEED} AS feed, {FILE_CYCLE} AS cycle, {FILE_DATE} AS reconciliation_date, "
    f"count(*) AS lines FROM feed_lines GROUP BY file_name")

# Header fields of each processor file with their staged names.
CONFORM_CSV_HEADERS_SQL = f"""
WITH h AS ({_HEADERS}), n AS ({_NAMES}),
u AS (SELECT file_name, generate_subscripts(headers, 1) AS position, unnest(headers) AS header FROM n)
SELECT file_name, CAST(position AS INTEGER) AS position, header, replace(lower(header), ' ', '_') AS column_name,
       replace(lower(header), ' ', '_') IN ({", ".join("'" + c + "'" for c in PROCESSOR_COLUMNS)}) AS known
FROM u"""

_FIELDS = ", ".join(SWITCH_LOG_COLUMNS)

# Cycle files of each switch-log feed and date combined, repeats kept.
UNION_CYCLES_SQL = f"""
WITH p AS ({PARSE_SWITCH_LOG_LINES_SQL}),
i AS (SELECT *, {FILE_FEED} AS feed, {FILE_CYCLE} AS cycle, {FILE_DATE} AS reconciliation_date FROM p),
g AS (SELECT feed, reconciliation_date, {_FIELDS}, count(*) FILTER (WHERE cycle = 1) AS c1,
             count(*) FILTER (WHERE cycle = 2) AS c2 FROM i GROUP BY ALL)
SELECT feed, reconciliation_date, CAST(sum(c1) AS BIGINT) AS c1_rows, CAST(sum(c2) AS BIGINT) AS c2_rows,
       CAST(sum(c1) + sum(c2) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM g GROUP BY feed, reconciliation_date"""

# Staged originals and reversals after loading the landed switch-log files.
LOAD_SWITCH_LOG_FILES_SQL = f"""
WITH p AS ({PARSE_SWITCH_LOG_LINES_SQL}),
i AS (SELECT *, {FILE_TARGET} AS target, {FILE_DATE} AS reconciliation_date FROM p),
delivered AS (SELECT DISTINCT {FILE_TARGET} AS target, {FILE_DATE} AS reconciliation_date FROM feed_lines)
SELECT target, {_FIELDS}, reconciliation_date FROM i WHERE target IN ('ebra_raw', 'ebrv_raw')
UNION ALL
SELECT 'ebra_raw', {_FIELDS}, reconciliation_date FROM ebra_raw
WHERE reconciliation_date NOT IN (SELECT reconciliation_date FROM delivered WHERE target = 'ebra_raw')
UNION ALL
SELECT 'ebrv_raw', {_FIELDS}, reconciliation_date FROM ebrv_raw
WHERE reconciliation_date NOT IN (SELECT reconciliation_date FROM delivered WHERE target = 'ebrv_raw')"""
