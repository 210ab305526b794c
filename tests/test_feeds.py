"""Reading feeds with corrections that move readings, in one and many micro-batches. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from wattleaf.sources.tables import ELECTRIC_TARGETS, METER_READINGS, METERS
from wattleaf.streaming import feeds


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def meters(spark):
    return spark.createDataFrame([(m, 1, None, f"DB{m}", "electric", "", at("2022-01-01"), None, None) for m in (2, 3)], METERS)


def feed(spark, folder, batches):
    for rows in batches:
        table = [(i, m, at(ts) if ts else None, u, s, at(r)) for i, m, ts, u, s, r in rows]
        spark.createDataFrame(table, METER_READINGS).coalesce(1).write.mode("append").parquet(folder)
    return folder


ARRIVALS = [(1, 2, "2024-03-31T10:00", 0.1, "OK", "2024-03-31T10:05"),
            (2, 2, "2024-03-31T11:00", 0.2, "OK", "2024-03-31T11:05"),
            (3, 3, "2024-03-31T11:00", 5.0, "OK", "2024-03-31T11:06"),
            (1 << 21, 2, "2024-03-31T12:00", 0.3, "OK", "2024-03-31T12:05"),
            (1, 2, "2024-04-01T10:00", 0.1, "OK", "2024-04-01T10:05"),  # moves to the next day and month
            (2, 3, "2024-03-31T11:00", 0.2, "OK", "2024-04-01T11:05"),  # moves to another meter
            (2, 3, "2024-03-31T11:00", 0.2, "OK", "2024-04-01T11:05"),  # sent again
            (3, 3, "2024-03-31T11:00", 5.0, "ERR", "2024-04-01T11:06"),  # withdrawn
            (4, 9, "2024-04-01T11:00", 5.0, "OK", "2024-04-01T11:06"),  # unknown meter
            (1 << 21, 2, "2024-03-31T12:00", 9.0, "OK", "2024-04-20T12:05"),  # too late
            (5, 2, None, 9.0, "OK", "2024-04-20T12:05")]


@pytest.mark.parametrize("size", [11, 4, 1])
def test_corrected_readings_count_only_where_they_are_now(spark, scratch, meters, size):
    want = {(2, dt.date(2024, 3, 31), 0.3, 1), (2, dt.date(2024, 4, 1), 0.1, 1), (3, dt.date(2024, 3, 31), 0.2, 1)}
    batches = list(itertools.batched(ARRIVALS, size))
    source = feed(spark, f"{scratch}/feed", batches[:2])
    feeds.readings_daily(spark, source, meters, f"{scratch}/out")
    feed(spark, source, batches[2:])
    for _ in range(2):  # the second run finds nothing new
        assert {tuple(r) for r in feeds.readings_daily(spark, source, meters, f"{scratch}/out").collect()} == want


@pytest.mark.parametrize("together", [True, False])
def test_a_breach_that_a_correction_removes_does_not_stand(spark, scratch, meters, together):
    targets = spark.createDataFrame([(m, at("2024-03-05T17:00"), 1.0, 1.0) for m in (2, 3)], ELECTRIC_TARGETS)
    rows = [(1, 2, "2024-03-05T10:00", 9.0, "OK", "2024-03-05T10:05"), (2, 3, "2024-03-05T10:00", 9.0, "OK", "2024-03-05T10:05")]
    correction = (1, 2, "2024-03-05T10:00", 1.0, "OK", "2024-03-09T10:05")
    source = feed(spark, f"{scratch}/feed", [[*rows, correction]] if together else [rows, [correction]])
    standing = feeds.target_breach(spark, source, meters, targets, f"{scratch}/out").collect()
    assert [(r.meter_id, r.first_day, r.cumu_total, r.cumu_target) for r in standing] == [(3, dt.date(2024, 3, 5), 9.0, 2.0)]
    raised = {r.meter_id for r in feeds.raised_alerts(spark, f"{scratch}/out").collect()}
    assert raised == ({3} if together else {2, 3})


def test_latest_reading_table_has_one_row_for_each_meter(spark, scratch):
    source = feed(spark, f"{scratch}/feed", itertools.batched(ARRIVALS, 2))
    rows = feeds.latest_reading(spark, source, f"{scratch}/out")
    assert {(r.meter_id, r.reading_id) for r in rows.collect()} == {(2, 1 << 21), (3, 3), (9, 4)} and rows.count() == 3
