"""Column functions of the reconciliation engine and their SQL registration."""

from cuadra.functions.columns import (
    FORMAT_RUT_SQL,
    amount_is_malformed,
    amount_is_well_formed,
    business_dates,
    extract_bin,
    format_rut,
    is_missing_token,
    is_payment_bin,
    null_missing,
    parse_amount,
    report_label,
    report_month,
    short_id,
    split_purge_date,
    split_timestamp,
    sql_literal,
    strip_zeros,
    trim_blanks,
    try_amount,
)


def register_sql_functions(spark) -> None:
    """Register `format_chilean_rut(text)` as a temporary SQL function of the session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION format_chilean_rut(value STRING) "
        f"RETURNS STRING RETURN {FORMAT_RUT_SQL}"
    )


__all__ = [
    "FORMAT_RUT_SQL", "amount_is_malformed", "amount_is_well_formed", "business_dates",
    "extract_bin", "format_rut", "is_missing_token", "is_payment_bin", "null_missing",
    "parse_amount", "register_sql_functions", "report_label", "report_month", "short_id",
    "split_purge_date", "split_timestamp", "sql_literal", "strip_zeros", "trim_blanks", "try_amount",
]
