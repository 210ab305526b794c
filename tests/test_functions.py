"""Column helpers: block tariff goldens, percentage error, UTC calendar, date parsing."""

from __future__ import annotations

import datetime as dt

import pytest

from wattleaf.functions import (TIERS_CHAINED, board, day_first_date, parse_request_date, percent_error,
                                strict_iso_date, tier_price, utc_day, utc_hour, utc_text)

AS_WRITTEN_GOLDENS = [(11, 203.75), (20, 397.25), (21, 423.0), (31, 681.0), (51, 1253.5), (81, 2183.75),
                      (101, 2809.0), (301, 9109.25), (1001, 31334.5), (2001, 63334.75), (3000, 95552.5),
                      (3001, 193085.0), (None, 0.0), (-1, -18.25), (0, 0.0), (10.9, 198.925)]
CHAINED_GOLDENS = [(11, 204.0), (20, 397.5), (3000, 95552.5), (3001, 95585.0), (None, 0.0)]


def _prices(spark, points, tiers=None):
    df = spark.createDataFrame([(float(t) if t is not None else None,) for t, _ in points], "t double")
    price = tier_price("t") if tiers is None else tier_price("t", tiers)
    return [r[0] for r in df.select(price).collect()]


def test_tier_as_written_goldens(spark):
    for (t, want), got in zip(AS_WRITTEN_GOLDENS, _prices(spark, AS_WRITTEN_GOLDENS)):
        assert got == pytest.approx(want), t


def test_tier_chained_goldens_and_agreement(spark):
    for (t, want), got in zip(CHAINED_GOLDENS, _prices(spark, CHAINED_GOLDENS, TIERS_CHAINED)):
        assert got == pytest.approx(want), t
    points = [(t, None) for t in range(21, 3001, 7)]
    assert _prices(spark, points) == _prices(spark, points, TIERS_CHAINED)


def test_percent_error_never_divides_by_zero(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (None, 4.0), (5.0, 4.0)], "a double, t double")
    assert [r[0] for r in df.select(percent_error("a", "t")).collect()] == [None, None, None, 25.0]


def test_calendar_is_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
        moment = dt.datetime(2024, 1, 5, 23, 30, 15, 999999, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(moment,), (None,)], "ts timestamp")
        rows = df.select(utc_day("ts"), utc_hour("ts"), utc_text("ts")).collect()
        assert tuple(rows[0]) == (dt.date(2024, 1, 5), 23, "2024-01-05 23:30:15")
        assert tuple(rows[1]) == (None, None, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_strict_dates(spark):
    texts = [" 2024-02-29 ", "2023-02-29", "2024-2-3", "13/09/2022", "", None, "2024-12-31"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(strict_iso_date("s")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, dt.date(2024, 12, 31)]


def test_day_first_dates(spark):
    texts = ["5/1/2024", "05/01/2024", "31/02/2024", "2024-01-05", "1/13/2024", "29/2/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(day_first_date("s")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, dt.date(2024, 2, 29)]


def test_board_codes(spark):
    df = spark.createDataFrame([(" db-3 ",), ("DB4 ",), ("wm1",), (None,)], "c string")
    assert [r[0] for r in df.select(board("c")).collect()] == ["DB3", "DB4", "WM1", None]


def test_request_date_parsing():
    assert parse_request_date("2024-02-15") == (2024, 2)
    assert parse_request_date("2024-03-01T02:00:00+07:00") == (2024, 2)
    assert parse_request_date("2024-12-31T23:59:59Z") == (2024, 12)
    with pytest.raises(ValueError):
        parse_request_date("2024-13-01")
    with pytest.raises(ValueError):
        parse_request_date("not a date")
