"""Published marts and stored summaries: one month at a time, replaced as a whole."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from wattleaf import jobs
from wattleaf.operators.tables import live_partitions
from wattleaf.plans import marts, readings, reports, summaries
from wattleaf.sources.tables import METER_READINGS, Tables


def rows(df):
    return sorted(map(str, df.collect()))


def test_overview_from_published_marts(spark, small, scratch):
    t = Tables(spark, small)
    inputs = t.meters, t.electric_targets, t.water_targets
    marts.publish_marts(t.meter_readings.where("received_at < '2023-06-01'"), *inputs, scratch)
    marts.publish_marts(t.meter_readings.where("ts < '2024-06-01'"), *inputs, scratch)
    before = rows(marts.control_totals(spark, scratch).select("mart", "year", "month", "n_rows", F.round("units", 6)))
    marts.publish_marts(t.meter_readings.where("ts < '2024-06-01'"), *inputs, scratch)
    assert rows(marts.control_totals(spark, scratch).select("mart", "year", "month", "n_rows", F.round("units", 6))) == before
    stored = reports.as_sections(marts.month_overview(spark, scratch, 2024, 2))
    assert stored.groupBy("section").count().count() == 4
    fresh = jobs.overview_report(spark, small, 2024, 2)
    assert rows(stored.groupBy("section").count()) == rows(fresh.groupBy("section").count())
    month = marts.read_mart(spark, scratch, "energy_day", 2024, 2)
    assert all("/year=2024/month=2/" in file for file in month.inputFiles())
    assert marts.read_mart(spark, scratch, "energy_day", 1999, 2).count() == 0


def test_readings_of_a_month_follow_corrections_into_and_out_of_it(spark, small):
    at = dt.datetime.fromisoformat
    # Made-up readings: one moves into March, one out of it, one is withdrawn.
    made = [(i, 1, at(ts), 1.0, s, at(r)) for i, ts, s, r in (
        (5, "2024-03-01T00:00", "OK", "2024-03-01T00:01"), (5, "2024-02-29T23:59", "OK", "2024-03-02T00:01"),
        (6, "2024-04-01T00:00", "OK", "2024-04-01T00:01"), (6, "2024-03-31T23:59", "OK", "2024-06-01T00:01"),
        (7, "2024-03-05T00:00", "OK", "2024-03-05T00:01"), (7, "2024-03-05T00:00", "ERR", "2024-03-06T00:01"),
        (900, "2024-03-09T00:00", "OK", "2024-03-09T00:01"))]
    table = spark.createDataFrame(made, METER_READINGS)
    assert {r.reading_id for r in readings.valid_versions_of_month(table, 2024, 3).collect()} == {6, 900}
    assert readings.valid_versions_of_month(table, 1999, 3).count() == 0
    plan = readings.valid_versions_of_month(Tables(spark, small).meter_readings, 2024, 2)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(ts" in plan and "GreaterThanOrEqual(reading_id" in plan


def test_periods_from_stored_summaries(spark, medium, scratch):
    totals = jobs.day_mart(spark, medium).select("meter_id", "day", "total").where("total is not null").persist()
    summaries.renew_summaries(spark, scratch, totals.where("day < '2024-07-10'"))
    kept = live_partitions(spark, scratch)["period=2024-06-01"]
    summaries.renew_summaries(spark, scratch, totals, [f"2024-{month:02d}-01" for month in range(7, 13)])
    assert live_partitions(spark, scratch)["period=2024-06-01"] == kept
    days = [(r.day, r.meter_id, r.total) for r in totals.collect()]
    got = summaries.usage_of_periods(spark, scratch).collect()
    assert {r.grain for r in got} == {"month", "quarter", "year"}
    length = {"month": 1, "quarter": 3, "year": 12}
    for r in got:
        first = r.period_start.year * 12 + r.period_start.month
        own = [d for d in days if 0 <= d[0].year * 12 + d[0].month - first < length[r.grain]]
        values, meters = sorted(d[2] for d in own), len({d[1] for d in own})
        assert r.n == len(own) and abs(r.meters - meters) <= 0.05 * meters + 1
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert ranks and min(abs(i - math.ceil(q * r.n)) for i in ranks) <= max(1, 0.01 * r.n)
