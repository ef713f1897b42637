"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from licita.functions.dates import serial_day
from licita.functions.text import (
    blank_to_null, parse_count, parse_decimal, python_float, round_money, strip_ws, to_local_timestamp,
    yes_no_flag,
)
from licita.operators import base


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_and_blank(spark):
    vals = ["  a ", " b\t", "", "   ", None, "NaN", "NaT", "x y"]
    assert one_column(spark, vals, strip_ws) == ["a", "b", "", "", None, "NaN", "NaT", "x y"]
    assert one_column(spark, vals, blank_to_null) == ["a", "b", None, None, None, None, None, "x y"]


def test_parse_decimal_reads_commas_as_points(spark):
    vals = ["12,5", " 7 ", "1.234,56", "n/d", "", None, "-3.005"]
    got = one_column(spark, vals, parse_decimal)
    assert got == [Decimal("12.50"), Decimal("7.00"), None, None, None, None, Decimal("-3.01")]


def test_parse_count_truncates(spark):
    assert one_column(spark, ["3", "3.7", " 4 ", "x", None, "-2.9"], parse_count) == [3, 3, 4, None, None, -2]


def test_python_float_rejects_spark_only_suffixes(spark):
    vals = ["1.5", "1d", "1_000", "nan", " 2e3 ", "abc", "inf"]
    got = one_column(spark, vals, python_float)
    assert got[0] == 1.5 and got[1] is None and got[2] == 1000.0
    assert got[3] != got[3]  # NaN
    assert got[4] == 2000.0 and got[5] is None and got[6] == float("inf")


def test_round_money_half_up(spark):
    got = one_column(spark, [0.125, 2.675, float("nan"), None, 1e30], round_money, "double")
    assert got[0] == Decimal("0.13") and got[2] is None and got[3] is None and got[4] is None


def test_local_timestamp_ignores_offset(spark):
    vals = ["2024-03-01T10:20:30+02:00", "2024-03-01", "2024-03-01T10:20:30.123Z", "junk", None]
    got = one_column(spark, vals, to_local_timestamp)
    assert got[0] == dt.datetime(2024, 3, 1, 10, 20, 30)
    assert got[1] == dt.datetime(2024, 3, 1)
    assert got[2] == dt.datetime(2024, 3, 1, 10, 20, 30)
    assert got[3] is None and got[4] is None


def test_yes_no(spark):
    assert one_column(spark, ["SÍ", " NO ", "SI", None], yes_no_flag) == [True, False, None, None]


def test_serial_day(spark):
    got = one_column(spark, ["45292", "45292.0", "0", "", None, "x"], serial_day)
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), None, None, None, None]


def test_base_party_lines(spark):
    # Made-up awardee lists in the sheet's 'id - name' form.
    rows = [("1 - Alfa SA\n\n - Beta\nGamma Lda\n- - Delta",), (None,), ("  \n ",)]
    df = spark.createDataFrame(rows, "x string")
    got = df.select(base.split_parties("x").alias("p")).collect()
    assert got[0].p.names == "Alfa SA | Beta | Gamma Lda | Delta"
    assert got[0].p.ids == "1"
    assert got[1].p.names is None and got[2].p.names is None


def test_base_cpvs_and_bidders(spark):
    rows = [("50750000-7 - Lifts\nn/a\n 45000000-7 x\n50750000-7 - again", "a\n\n b \n"), (None, None)]
    df = spark.createDataFrame(rows, "cpv string, bidders string")
    got = df.select(base.cpv_codes("cpv").alias("c"), base.count_bidders("bidders").alias("n")).collect()
    assert got[0].c == ["50750000-7", "45000000-7", "50750000-7"] and got[0].n == 2
    assert got[1].c == [] and got[1].n is None
