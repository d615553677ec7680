"""Cleaning and safe casts on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reachlens.functions import columns as C


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_trim_strips_unicode_spaces_but_keeps_tabs(spark):
    values = ["  a ", " b　", " c ", "\td ", None, "   "]
    assert _one(spark, C.clean, values) == ["a", "b", "c", "\td", None, ""]


def test_timestamp_shapes(spark):
    values = [
        "2026-05-04 10:00:00", "2026-05-04T10:00:00", "2026/05/04 10:00:00",
        "2026-05-04 10:00", "2026-05-04", " 2026-05-04 10:00:00 ",
        "2026-05-04T23:00:00-04:00", "2026-05-04 10:00:00.123456",
        "bad", "0000-00-00 00:00:00", "2026-13-01 00:00:00", "31-05-2026", "2026-05",
        "2026-05-04 junk", "", None,
    ]
    got = _one(spark, C.safe_timestamp, values)
    ten = dt.datetime(2026, 5, 4, 10, 0)
    assert got == [ten, ten, ten, ten, dt.datetime(2026, 5, 4), ten,
                   dt.datetime(2026, 5, 4, 23, 0), dt.datetime(2026, 5, 4, 10, 0, 0, 123456),
                   None, None, None, None, None, None, None, None]


def test_zones_are_cut_off_and_odd_line_ends_are_no_times(spark):
    values = ["2026-05-04 10:00:00Z", "2026-05-04T10:00+99:99", "\u30002026/05/04 10:00:00.5-0300\u00a0",
              "2026-05-04 10:00:00\n", "2026-05-04 10:00:00Z\u2028", "2026-05-04\u0085", "2026-05-04 Z"]
    ten = dt.datetime(2026, 5, 4, 10, 0)
    assert _one(spark, C.safe_timestamp, values) == [
        ten, ten, ten.replace(microsecond=500_000), ten, None, None, None]


def test_plain_text_is_parsed_without_costly_steps(spark, capsys):
    spark.range(1).select(F.col("id").cast("string").alias("v")).select(
        C.clean("v").alias("text"), C.safe_timestamp("v").alias("time")).explain()
    plan = capsys.readouterr().out
    # replacing by a pattern took most of the time in which a feed was parsed
    assert "regexp_replace" not in plan
    assert "octet_length" in plan


def test_campaign_dates_accept_only_plain_dates(spark):
    got = _one(spark, C.safe_date, ["2026-05-04", "2026/05/03", "por definir", None,
                                    "2026-05-04 10:00:00"])
    assert got == [dt.date(2026, 5, 4), dt.date(2026, 5, 3), None, None, None]


def test_money_rounds_half_away_from_zero(spark):
    values = ["18990", "18990.00", "9990.005", "-9990.005", "0.004", "1e3", "n/a", "", None,
              "\t14914"]
    got = _one(spark, C.safe_decimal, values)
    assert got == [Decimal("18990.00"), Decimal("18990.00"), Decimal("9990.01"),
                   Decimal("-9990.01"), Decimal("0.00"), Decimal("1000.00"), None, None, None,
                   Decimal("14914.00")]


def test_installments_round_to_integers(spark):
    got = _one(spark, C.safe_integer, ["3", "3.0", "03", " 3 ", "2.5", "x", None])
    assert got == [3, 3, 3, 3, 3, None, None]


def test_rate_rounds_like_double_arithmetic(spark):
    df = spark.createDataFrame([(23, 4000), (171, 320), (0, 0), (1, 3)], "k long, n long")
    got = [r[0] for r in df.select(C.rate_pct("k", "n")).collect()]
    assert got == [0.57, 53.44, None, 33.33]


def test_year_difference_counts_calendar_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31), dt.date(2001, 1, 1))], "a date, b date")
    assert df.select(C.year_diff("a", "b")).first()[0] == 1


def test_wall_clock_arithmetic_ignores_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    # Chile moved its clocks back one hour at midnight on 2026-04-05.
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        df = spark.createDataFrame([("2026-04-04 20:00:00", "2026-04-05 04:30:00")],
                                   "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        row = df.select(C.hours_between("a", "b"), C.hour_start("b"),
                        C.from_instant(C.as_instant("b"))).first()
        assert tuple(row) == (8.5, dt.datetime(2026, 4, 5, 4, 0), dt.datetime(2026, 4, 5, 4, 30))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
