"""Column functions on hand-computed values."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cuadra import functions as X


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_format_rut(spark):
    cases = {
        None: None, "": None, "   ": None, "0000": "", "0007": "7", "0019": "1-9",
        "000123456785": "12345678-5", "00009876543k": "9876543-k", "12345678-5": "12345678--5",
    }
    assert one_col(spark, list(cases), X.format_rut) == list(cases.values())


def test_format_rut_sql_function(spark):
    X.register_sql_functions(spark)
    got = spark.sql("SELECT format_chilean_rut(v) FROM VALUES ('000123456785'), ('0019'), ('0000'), (NULL) AS t(v)")
    assert [r[0] for r in got.collect()] == ["12345678-5", "1-9", "", None]


def test_strip_zeros(spark):
    values = ["00120", "0000", None, " 012", "a00", ""]
    assert one_col(spark, values, X.strip_zeros) == ["120", "", None, " 012", "a00", ""]
    twice = one_col(spark, values, lambda c: X.strip_zeros(X.strip_zeros(c)))
    assert twice == one_col(spark, values, X.strip_zeros)


def test_short_id(spark):
    values = ["770000001234", "123400001234", "1234", "12345", None, "00000000"]
    assert one_col(spark, values, X.short_id) == ["1234", "1234", "", "5", None, ""]


def test_extract_bin_and_payment_bin(spark):
    values = ["00000000000094573201", "0000000000009457320", "12345", None]
    assert one_col(spark, values, X.extract_bin) == ["000945732", "000945732", "", None]
    assert one_col(spark, values, lambda c: X.is_payment_bin(X.extract_bin(c))) == [True, True, False, None]


def test_split_timestamp_and_purge_date(spark):
    assert one_col(spark, ["202510011230", "20251001", None], lambda c: X.split_timestamp(c)[0]) == [
        "20251001", "20251001", None]
    assert one_col(spark, ["202510011230", "20251001", None], lambda c: X.split_timestamp(c)[1]) == [
        "1230", "", None]
    purge = ["01/10/2025 12:30:05", "2025-10-01T12:30", None]
    assert one_col(spark, purge, lambda c: X.split_purge_date(c)[0]) == ["20251001", "0-015-20", None]
    assert one_col(spark, purge, lambda c: X.split_purge_date(c)[1]) == ["123005", "1230", None]


def test_amount_parsing(spark):
    values = ["15000", "  900", "+5", "-3", "12.5", "1,500", "ABC", "9e3", "", None, "99999999999999999999"]
    assert one_col(spark, values, X.try_amount) == [15000, 900, 5, -3, None, None, None, None, None, None, None]
    assert one_col(spark, values, X.amount_is_malformed) == [
        False, False, False, False, True, True, True, True, True, False, True]
    with pytest.raises(Exception, match="malformed"):
        one_col(spark, ["12.5"], X.parse_amount)
    assert one_col(spark, ["0012", None], X.parse_amount) == [12, None]


def test_report_label_and_month(spark):
    assert one_col(spark, [" incoming eft ", "A/B-C D"], X.report_label) == ["INCOMING EFT".replace(" ", "_"), "A_B_C_D"]
    names = ["DETAIL_INCOMING_EFT_2025-10-30.csv", "DETAIL_X_2025-11-02_2025-12-01.csv", "DETAIL_ALL.csv"]
    assert one_col(spark, names, X.report_month) == ["2025-10", "2025-11", ""]


def test_null_missing_tokens(spark):
    values = ["NULL", "null", "Null", "", "nan", " NA", "x"]
    assert one_col(spark, values, X.null_missing) == [None, None, "Null", None, None, " NA", "x"]


def test_business_dates(spark):
    bounds = spark.createDataFrame([("2025-10-30", "2025-11-02")], "start string, end string")
    days = [r[0] for r in X.business_dates(bounds).collect()]
    assert days == [datetime.date(2025, 10, 30) + datetime.timedelta(days=i) for i in range(4)]
    empty = spark.createDataFrame([("2025-11-02", "2025-10-30")], "start string, end string")
    assert X.business_dates(empty).count() == 0
