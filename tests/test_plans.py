"""Physical plan shape of the jobs: what would hurt at scale must not appear."""

from __future__ import annotations

import inspect
import re

import pytest

from wattleaf import jobs

WRITERS = {"ingest_meter_readings", "upsert_meter_readings", "incremental_mart_refresh", "build_energy_day_mart",
           "build_energy_month_mart", "build_water_day_mart", "build_water_month_mart", "load_electric_targets",
           "load_water_targets", "export_report_json", "load_profile_clusters", "meter_rank_within_site"}
SHARED = {"clean", "valid", "hourly", "day_mart", "month_mart", "water_day", "water_month"}
READERS = sorted(name for name, job in inspect.getmembers(jobs, inspect.isfunction)
                 if job.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITERS | SHARED)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READERS)
def test_no_python_cartesian_or_nested_loops(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize("name", ["cumulative_electric", "cumulative_water"])
def test_global_running_totals_gather_only_aggregated_keys(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    lines = plan.splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(singles) == 1
    below = "\n".join(lines[singles[0] + 1: singles[0] + 4])
    assert "HashAggregate" in below


def test_scans_prune_columns_and_push_filters(spark, small):
    df = jobs.approx_reporting_meters_day(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert read == "struct<meter_id:bigint,ts:timestamp>"
    assert "IsNotNull(ts)" in text
