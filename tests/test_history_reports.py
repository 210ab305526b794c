"""Reports that compare two states of knowledge, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattleaf import jobs
from wattleaf.plans import past_reports, readings, target_log
from wattleaf.sources.tables import METER_READINGS, METERS


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def meters(spark):
    return spark.createDataFrame([(1, 1, None, "DB2", " Electric", "", at("2022-01-01"), None, None),
                                  (2, 1, None, "WM1", "water", "", at("2022-01-01"), None, None)], METERS)


def restated(spark, meters, rows):
    table = spark.createDataFrame([(i, m, at(ts), u, s, at(r)) for i, m, ts, u, s, r in rows], METER_READINGS)
    return {(r.year, r.month): (r.closed_readings, r.final_readings, r.closed_units, r.final_units)
            for r in readings.month_close_restatement(table, meters).collect()}


def test_month_figures_at_the_close_and_now(spark, meters):
    rows = [(1, 1, "2024-01-31T23:00", 5.0, "OK", "2024-01-31T23:01"),
            (1, 1, "2024-01-31T23:00", 5.0, "OK", "2024-01-31T23:01"),  # the same row sent twice
            (2, 1, "2024-01-10T01:00", 2.0, "OK", "2024-02-03T00:00"),  # at the very close
            (3, 1, "2024-01-10T01:00", 4.0, "OK", "2024-02-03T00:00:00.000001"),  # just after it
            (4, 2, "2024-01-10T01:00", 9.0, "OK", "2024-01-10T02:00")]
    assert restated(spark, meters, rows) == {(2024, 1): (2, 3, 7.0, 11.0)}
    later = [(1, 1, "2024-02-01T00:00", 6.0, "OK", "2024-02-10T00:00"),  # moves to the next month
             (2, 1, "2024-01-10T01:00", 2.0, "ERR", "2024-02-11T00:00")]  # withdrawn
    assert restated(spark, meters, rows + later) == {(2024, 1): (2, 1, 7.0, 4.0), (2024, 2): (1, 1, 6.0, 6.0)}


def test_final_expense_is_that_of_the_month_mart(spark, small):
    mart = jobs.month_mart(spark, small).select("meter_id", "year", "month", "expense")
    rows = jobs.month_close_restatement(spark, small).where("final_readings > 0").join(mart, ["meter_id", "year", "month"])
    assert rows.count() > 100 and rows.where("abs(final_expense - expense) > 1e-6 * (1 + expense)").count() == 0


def test_report_shows_what_was_known_at_a_past_time(spark, meters):
    rows = [(1, 1, "2024-01-10T09:00", 5.0, "OK", "2024-01-10T10:00"),
            (1, 1, "2024-01-10T09:00", 7.0, "OK", "2024-03-01T00:00"),  # corrected later
            (2, 1, "2024-02-10T01:00", 2.0, "OK", "2024-02-20T00:00"),  # arrives at the very moment
            (3, 1, "2024-03-10T01:00", 4.0, "OK", "2024-03-10T02:00"),
            (4, 2, "2024-01-10T01:00", 9.0, "OK", "2024-01-10T02:00")]  # a water meter
    table = spark.createDataFrame([(i, m, at(ts), u, s, at(r)) for i, m, ts, u, s, r in rows], METER_READINGS)
    stood = [("2024-01-05", 1.0, None, None), ("2024-01-05", 2.0, None, "2024-02-20"),  # deleted at the very moment
             ("2024-01-06", 4.0, "2024-01-01", "2024-02-21"), ("2024-01-07", 8.0, "2024-02-21", None),
             ("2024-04-01", 16.0, "2024-02-20", None)]
    history = spark.createDataFrame(
        [("electric", 1, at(day), on, 0.0, None, None, low and at(low), None, high and at(high)) for day, on, low, high in stood],
        f"{target_log.ROWS_DDL}, deleted_by long, until_ts timestamp")
    got = {r.month: tuple(r)[3:] for r in
           past_reports.report_changes_since(table, meters, history, at("2024-02-20")).collect()}
    on, off = 4.1839, 2.6037
    assert got == {1: pytest.approx((5.0, 7.0, 5.0, 9.0, 5 * on, 7 * on)),
                   2: (2.0, 2.0, None, None, 2 * off, 2 * off),
                   3: (None, 4.0, None, None, None, 4 * off),
                   4: (None, None, 16.0, 16.0, None, None)}


def test_todays_side_of_a_past_report_is_the_mart_under_standing_targets(spark, small):
    rows = jobs.report_changes_since(spark, small).persist()
    mart = jobs.month_mart(spark, small).where("total is not null").select("meter_id", "year", "month", "total", "expense")
    both = rows.where("units_now is not null").join(mart, ["meter_id", "year", "month"], "full_outer")
    assert both.count() > 100
    assert both.where("not coalesce(abs(units_now - total) + abs(expense_now - expense) < 1e-6 * (1 + expense), false)").count() == 0
    assert rows.where("not units_then <=> units_now").count() > 0
    standing = jobs.target_history_at(spark, small, "2100-01-01")
    assert standing.count() == jobs.target_change_history(spark, small).where("until_ts is null").count()


def test_spikes_and_screened_readings_are_all_clean_readings(spark, small, scratch):
    clean = jobs.clean(spark, small)
    for times in (1.0, 3.0):
        readings.write_screened(clean.withColumn("units", F.col("units") * times), f"{scratch}/{times}")
    spikes, rest = (readings.read_screened(spark, f"{scratch}/1.0", spike) for spike in (True, False))
    ids = lambda rows: {r[0] for r in rows.select("reading_id").collect()}
    assert ids(spikes) | ids(rest) == ids(clean) and not ids(spikes) & ids(rest) and ids(spikes)
    assert ids(spikes) == ids(readings.read_screened(spark, f"{scratch}/3.0", True))
