"""Approximate and model-based jobs checked by their promises; dashboard jobs and JSON export."""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import functions as F

from wattleaf import jobs
from wattleaf.functions.calendar import utc_day
from wattleaf.session import shared_dir
from wattleaf.sources.tables import Tables


def test_reporting_meters_within_error(spark, medium):
    raw = Tables(spark, medium).meter_readings.where(F.col("ts").isNotNull())
    exact = raw.groupBy(utc_day("ts").alias("day")).agg(F.countDistinct("meter_id").alias("x"),
                                                         F.count(F.lit(1)).alias("n"))
    got = jobs.approx_reporting_meters_day(spark, medium).join(exact, "day").collect()
    assert got and all(abs(r.meters - r.x) <= 0.05 * r.x + 1 and r.n_rows == r.n for r in got)


def test_heavy_meters_promise(spark, odd):
    raw = Tables(spark, odd).meter_readings.where(F.col("ts").isNotNull())
    day = utc_day("ts")
    per = raw.groupBy(F.year(day).alias("year"), F.month(day).alias("month"), "meter_id").agg(
        F.count(F.lit(1)).alias("c"))
    tot = per.groupBy("year", "month").agg(F.sum("c").alias("t"))
    exact = {(r.year, r.month, r.meter_id): (r.c, r.t) for r in per.join(tot, ["year", "month"]).collect()}
    got = {(r.year, r.month, r.meter_id): r.est_rows for r in jobs.approx_heavy_meters(spark, odd).collect()}
    for key, (c, t) in exact.items():
        if c > 0.05 * t:
            assert key in got
        if c <= 0.04 * t:
            assert key not in got
    for key, est in got.items():
        c, t = exact[key]
        assert abs(est - c) <= 0.01 * t


def test_percentiles_rank_promise(spark, small):
    mart = jobs.day_mart(spark, small).where(F.col("total").isNotNull())
    values = {}
    for r in mart.select("meter_id", "year", "month", "total").collect():
        values.setdefault((r.meter_id, r.year, r.month), []).append(r.total)
    for r in jobs.approx_consumption_percentiles(spark, small).collect():
        xs = sorted(values[(r.meter_id, r.year, r.month)])
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            target = math.ceil(q * len(xs))
            assert any(abs(k - target) <= max(1, 0.01 * len(xs)) for k in ranks)


def test_profile_clusters_and_forecast(spark, small):
    clusters = jobs.load_profile_clusters(spark, small).collect()
    ids = [r.meter_id for r in clusters]
    assert len(ids) == len(set(ids)) and ids
    assert all(0 <= r.cluster < 4 and r.distance >= 0 and 0 <= r.peak_hour < 24 for r in clusters)
    fc = jobs.daily_consumption_forecast(spark, small)
    rows = fc.collect()
    assert rows and all(r.forecast_total is None or r.forecast_total >= 0 for r in rows)
    per_meter = fc.groupBy("meter_id").agg(F.countDistinct("day").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r.d == r.n and 28 <= r.n <= 31 for r in per_meter)


def test_dashboard_jobs_have_sections(spark, small):
    for job, sections in ((jobs.overview_report, {"header", "electric_days", "water_expense", "water_days"}),
                          (jobs.electric_dashboard, {"meters", "sites", "latest"}),
                          (jobs.consumption_report, {"meters", "sites", "latest"}),
                          (jobs.water_dashboard, {"months"})):
        got = {r.section for r in job(spark, small).select("section").distinct().collect()}
        assert got == sections, job.__name__


def test_json_export_keeps_null_fields(spark, small):
    lines = jobs.export_report_json(spark, small).collect()
    assert lines
    keys = {s: None for s in ("meters", "sites", "latest")}
    for r in lines:
        row = json.loads(r.line)
        if keys[r.section] is None:
            keys[r.section] = set(row)
        assert set(row) == keys[r.section]


def test_feed_of_missing_table_is_empty(spark):
    missing = f"{shared_dir(spark)}/tests/missing-{uuid.uuid4().hex}"
    df = jobs.device_notifications_feed(spark, missing)
    assert df.count() == 0 and df.columns[-1] == "fdatetime"


def test_night_flow_runs(spark):
    import datetime as dt
    from wattleaf.plans.water import night_flow_alerts
    d0 = dt.date(2024, 2, 27)
    # Made-up day rows: meter 1 has a four-day run across a month end, broken by one normal day,
    # then a two-day run (too short); meter 2 has zero use and a missing night-time figure.
    shares = [0.7, 0.6, 0.9, 0.65, 0.2, 0.8, 0.8]
    rows = [(1, d0 + dt.timedelta(days=i), 10.0, 10.0 * s) for i, s in enumerate(shares)]
    rows += [(2, d0, 0.0, 0.0), (2, d0 + dt.timedelta(days=1), 5.0, None)]
    df = spark.createDataFrame(rows, "meter_id long, day date, actual_unit double, nighttime double")
    out = [tuple(r) for r in night_flow_alerts(df).collect()]
    assert len(out) == 1
    meter, start, end, nights, units, share = out[0]
    assert (meter, start, end, nights) == (1, d0, d0 + dt.timedelta(days=3), 4)
    assert abs(units - 28.5) < 1e-9 and abs(share - 0.7125) < 1e-9


def test_written_tables_are_partitioned_as_promised(spark, small):
    mart_files = jobs.build_energy_day_mart(spark, small).inputFiles()
    assert mart_files and all("/year=" in f and "/month=" in f for f in mart_files)
    clean_files = jobs.ingest_meter_readings(spark, small).inputFiles()
    assert clean_files and all("/day=" in f for f in clean_files)
