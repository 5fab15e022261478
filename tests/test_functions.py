"""Column functions on hand-made edge values, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadastra.functions import (
    AGE_BAND_DEFAULT,
    AGE_BAND_LABELS,
    COMPANY_SIZE_DEFAULT,
    COMPANY_SIZE_LABELS,
    PARTNER_TYPE_DEFAULT,
    PARTNER_TYPE_LABELS,
    compact_date,
    decimal_comma,
    decode,
    utc_date,
)
from cadastra.operators.clean import rename_positional, with_load_date


@pytest.fixture(params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_decimal_comma(spark, ansi):
    values = ["1000,50", "-3,5", ",5", "1e3", "1.234", "000001000,00", " 7,25 ", "1.234,56", "abc", "", "n/d",
              "R$ 100,00", "--", None]
    got = _eval(spark, values, decimal_comma)
    assert got == [1000.5, -3.5, 0.5, 1000.0, 1.234, 1000.0, 7.25, None, None, None, None, None, None, None]
    nan = _eval(spark, ["NaN"], decimal_comma)[0]
    assert nan != nan


def test_size_decode(spark, ansi):
    values = ["01", "1", " 3 ", "05", "00", "x", "", "1.0", "1.9", "99999999999999999999999", None]
    got = _eval(spark, values, lambda c: decode(c, COMPANY_SIZE_LABELS, COMPANY_SIZE_DEFAULT))
    micro, small, other, none = "MICRO EMPRESA", "EMPRESA DE PEQUENO PORTE", "DEMAIS", COMPANY_SIZE_DEFAULT
    assert got == [micro, micro, small, other, none, none, none, none, none, none, none]


def test_partner_type_and_age_band(spark, ansi):
    types = _eval(spark, ["1", "01", "2", "2.0", "3", "x", None], lambda c: decode(c, PARTNER_TYPE_LABELS, PARTNER_TYPE_DEFAULT))
    assert types == ["PJ", "PJ", "PF", "ESTRANGEIRO", "ESTRANGEIRO", "ESTRANGEIRO", "ESTRANGEIRO"]
    bands = _eval(spark, ["0", "4", "08", "9", "x", None], lambda c: decode(c, AGE_BAND_LABELS, AGE_BAND_DEFAULT))
    assert bands == ["NAO SE APLICA", "31-40 ANOS", "71-80 ANOS", "+80 ANOS", "+80 ANOS", "+80 ANOS"]


def test_compact_date(spark, ansi):
    values = ["20200229", "20310101", "19991231", "0", "00000000", "20230230", "19000229", "2023011", "2023-01-15",
              " 20200101", None]
    got = _eval(spark, values, compact_date)
    assert got == [dt.date(2020, 2, 29), dt.date(2031, 1, 1), dt.date(1999, 12, 31)] + [None] * 8


def test_compact_date_from_numbers(spark, ansi):
    df = spark.createDataFrame([(20200229,), (2023011,)], "x long")
    assert [r[0] for r in df.select(compact_date("x")).collect()] == [dt.date(2020, 2, 29), None]


def test_rename_positional_skips_and_keeps(spark):
    df = spark.createDataFrame([("a", "b", "c")], "_c0 string, _c1 string, _c2 string")
    assert rename_positional(df, ["x", "y"]).columns == ["x", "y", "_c2"]
    assert rename_positional(df, ["x", "y", "z", "w"]).columns == ["x", "y", "z"]


def test_load_date_one_clock_and_no_helper(spark):
    df = spark.createDataFrame([("v", "t1"), ("w", "t2")], "a string, timestamp string")
    out = with_load_date(df, "2026-03-07 23:30:00")
    assert out.columns == ["a", "timestamp", "year", "month", "day"]
    assert [tuple(r) for r in out.select("timestamp", "year", "month", "day").collect()] == [
        ("t1", "2026", "03", "07"), ("t2", "2026", "03", "07")
    ]
    aware = with_load_date(df, dt.datetime(2026, 3, 7, 23, 30, tzinfo=dt.timezone.utc))
    assert aware.select("day").distinct().collect()[0][0] == "07"


def test_utc_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.sql("SELECT TIMESTAMP '2026-03-07 23:30:00 UTC' AS ts")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2026, 3, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_whole_int_edges(spark, ansi):
    from cadastra.functions import is_whole_int, whole_int

    values = ["+1", "-0", " 007 ", "1 1", "١", "99999999999999999999", "0x1", None]
    assert _eval(spark, values, whole_int) == [1, 0, 7, None, None, None, None, None]
    assert _eval(spark, values, is_whole_int) == [True, True, True, False, False, True, False, None]


def test_decimal_comma_edges(spark, ansi):
    got = _eval(spark, ["inf", "-Infinity", "1e999", "1,5e2", "+,5", "1,", "1d", "0x10"], decimal_comma)
    assert got[:2] == [float("inf"), float("-inf")]
    assert got[2] == float("inf") and got[3] == 150.0 and got[4] == 0.5 and got[5] == 1.0
    assert got[6:] == [None, None]
