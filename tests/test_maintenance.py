"""Batch upsert and incremental mart refresh equal the one-shot jobs for any
batch split, after a stop and resume, and when a batch is merged twice."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from wattleaf import jobs
from wattleaf.plans import maintenance
from wattleaf.session import shared_dir
from wattleaf.sources.tables import Tables


def _root(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _same(a, b):
    ra, rb = sorted(spark_rows(a)[1], key=repr), sorted(spark_rows(b)[1], key=repr)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(u), abs(v)), (x, y)
            else:
                assert u == v, (x, y)


def test_upsert_equals_ingest_for_splits_and_restarts(spark, odd):
    t = Tables(spark, odd)
    expected = jobs.clean(spark, odd)
    for months in (2, 7):
        bounds = maintenance.monthly_bounds(t.meter_readings, months)
        root = _root(spark, "upsert")
        maintenance.upsert_meter_readings(t.meter_readings, t.meters, root, bounds, max_batches=2)
        out = maintenance.upsert_meter_readings(t.meter_readings, t.meters, root, bounds)
        _same(out, expected)
    # Merging the last batch again changes nothing.
    last = bounds[-1]
    rows = maintenance.batch_rows(t.meter_readings, bounds[-2], last)
    maintenance.write_batch(rows, root, last)
    maintenance.merge_batch_into_clean(spark, rows, t.meters, root,
                                       [b for b in maintenance.committed(spark, root) if b != last])
    _same(maintenance.read_clean(spark, root), expected)
    ids = spark_rows(maintenance.read_clean(spark, root).select("reading_id"))[1]
    assert len(ids) == len(set(ids))


def test_incremental_refresh_equals_day_mart(spark, odd):
    t = Tables(spark, odd)
    expected = jobs.day_mart(spark, odd)
    bounds = maintenance.monthly_bounds(t.meter_readings, 4)
    root = _root(spark, "mart")
    maintenance.incremental_mart_refresh(t.meter_readings, t.meters, t.electric_targets, root, bounds, max_batches=3)
    out = maintenance.incremental_mart_refresh(t.meter_readings, t.meters, t.electric_targets, root, bounds)
    _same(out, expected)
    assert out.where(F.col("day").isNull()).count() == 0


def test_ingest_rerun_leaves_tables_unchanged(spark, odd):
    from wattleaf.plans import readings
    t = Tables(spark, odd)
    root = _root(spark, "ingest")
    clean_path, quarantine_path = f"{root}/clean", f"{root}/quarantine"
    first_clean, first_bad = readings.ingest_readings(t.meter_readings, t.meters, clean_path, quarantine_path)
    snapshot = (sorted(spark_rows(first_clean)[1], key=repr), sorted(spark_rows(first_bad)[1], key=repr))
    again_clean, again_bad = readings.ingest_readings(t.meter_readings, t.meters, clean_path, quarantine_path)
    assert (sorted(spark_rows(again_clean)[1], key=repr), sorted(spark_rows(again_bad)[1], key=repr)) == snapshot
    ids = [r[0] for r in spark_rows(again_clean.select("reading_id"))[1]]
    assert len(ids) == len(set(ids))
    current = readings.current_versions(t.meter_readings).count()
    assert again_clean.count() + again_bad.count() == current
    assert again_clean.join(again_bad, "reading_id", "inner").count() == 0


def test_upsert_quarantine_equals_the_quarantine_definition(spark, odd):
    from wattleaf.plans import readings
    t = Tables(spark, odd)
    root = _root(spark, "upsert-quarantine")
    bounds = maintenance.monthly_bounds(t.meter_readings, 9)
    maintenance.upsert_meter_readings(t.meter_readings, t.meters, root, bounds)
    stored = maintenance.read_quarantine(spark, root)
    _same(stored, readings.quarantine_readings(t.meter_readings, t.meters))


class Stopped(Exception):
    """Stands for a run that ends in the middle."""


def _stops(monkeypatch, module, name, after):
    """Let the n-th call of a function fail, for n = ``after``, before it does anything."""
    real, calls = getattr(module, name), []

    def wrapped(*args, **kwargs):
        calls.append(1)
        if len(calls) == after:
            raise Stopped
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, wrapped)


@pytest.mark.parametrize("step, after", [("write_parquet", 5), ("publish_partitions", 4), ("commit", 2)])
def test_upsert_survives_a_stop_at_each_step(spark, odd, monkeypatch, step, after):
    t = Tables(spark, odd)
    bounds = maintenance.monthly_bounds(t.meter_readings, 14)
    root = _root(spark, "stopped")
    with monkeypatch.context() as patched:
        _stops(patched, maintenance, step, after)
        with pytest.raises(Stopped):
            maintenance.upsert_meter_readings(t.meter_readings, t.meters, root, bounds)
    _same(maintenance.upsert_meter_readings(t.meter_readings, t.meters, root, bounds), jobs.clean(spark, odd))


def test_refresh_survives_a_stop_before_the_mart_is_live(spark, odd, monkeypatch):
    t = Tables(spark, odd)
    bounds = maintenance.monthly_bounds(t.meter_readings, 18)
    root = _root(spark, "stopped-mart")
    refresh = lambda: maintenance.incremental_mart_refresh(t.meter_readings, t.meters, t.electric_targets, root, bounds)
    with monkeypatch.context() as patched:
        _stops(patched, maintenance, "publish_partitions", 5)
        with pytest.raises(Stopped):
            refresh()
    _same(refresh(), jobs.day_mart(spark, odd))


def test_refresh_takes_in_targets_added_between_and_after_batches(spark, odd):
    t = Tables(spark, odd)
    bounds = maintenance.monthly_bounds(t.meter_readings, 14)
    root = _root(spark, "late-targets")
    part = F.pmod(F.hash("meter_id", "ts"), F.lit(3))
    few, more = t.electric_targets.where(part == 0), t.electric_targets.where(part < 2)
    maintenance.incremental_mart_refresh(t.meter_readings, t.meters, few, root, bounds, max_batches=1)
    maintenance.incremental_mart_refresh(t.meter_readings, t.meters, more, root, bounds)
    out = maintenance.incremental_mart_refresh(t.meter_readings, t.meters, t.electric_targets, root, bounds)
    _same(out, jobs.day_mart(spark, odd))


def test_batch_bounds_reach_the_scan(spark, small):
    rows = maintenance.batch_rows(Tables(spark, small).meter_readings, 1_700_000_000_000_000, 1_710_000_000_000_000)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(received_at" in plan and "LessThanOrEqual(received_at" in plan


def test_first_batch_looks_for_no_older_versions(spark, small):
    rows = Tables(spark, small).meter_readings
    versions = maintenance.versions_of(rows, spark, _root(spark, "first"), [])
    assert "Join" not in versions._jdf.queryExecution().optimizedPlan().toString()
    assert versions.count() == rows.count()


def test_merge_searches_the_batch_and_not_the_whole_input(spark, odd, monkeypatch):
    t, read = Tables(spark, odd), []
    monkeypatch.setattr(maintenance, "merge_batch_into_clean", lambda spark, batch, *rest: read.extend(batch.inputFiles()))
    maintenance.upsert_meter_readings(t.meter_readings, t.meters, _root(spark, "scan"), max_batches=1)
    assert read and all("/log/" in path for path in read)
