"""Dashboard jobs composed of several result sets.

Each job returns an ordered ``dict`` of named DataFrames built on the same
marts. When the sections are combined into one plan (``as_sections``), Spark
reuses the identical mart exchanges instead of recomputing them per section. ``as_sections`` turns such a dict into one DataFrame of
JSON rows tagged by section, the shape the dashboard consumes, and
``export_json`` writes it as JSON lines with every column on every row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattleaf.plans import energy, water
from wattleaf.plans.energy import month_filter
from wattleaf.plans.readings import latest_reading
from wattleaf.sources.sinks import to_json_rows, write_json_lines

GRAINS = ("day", "month")


def _grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return grain


def latest_electric_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    electric = energy.meters_of_kind(meters, "electric").select("meter_id")
    return latest_reading(readings).join(electric, "meter_id", "left_semi")


def overview_report(day_mart: DataFrame, water_day_mart: DataFrame, water_month_mart: DataFrame,
                    year: int, month: int) -> dict[str, DataFrame]:
    """Monthly overview: electric header, day actual-vs-target with month-to-date
    sums, water month expense, and the month's water days with in-month sums."""
    water_days = water.water_day_running_month_reset(month_filter(water_day_mart, year, month))
    water_days = water_days.join(month_filter(water_day_mart, year, month).select(
        "meter_id", "day", "actual_unit", "target", "daytime", "nighttime"), ["meter_id", "day"])
    return {
        "header": energy.overview_month_header(day_mart, year, month),
        "electric_days": energy.overview_cumulative_day(day_mart, year, month),
        "water_expense": water.overview_water_expense(water_month_mart, year, month),
        "water_days": water_days,
    }


def electric_dashboard(day_mart: DataFrame, month_mart: DataFrame, meters: DataFrame, readings: DataFrame,
                       grain: str = "day") -> dict[str, DataFrame]:
    """Per-meter series and site totals at day or month grain, plus latest readings."""
    if _grain(grain) == "day":
        meters_series = energy.electric_day_expense(day_mart)
        totals = energy.site_total_day(day_mart, meters)
    else:
        meters_series = energy.electric_ytd(month_mart)
        totals = (month_mart.join(meters.select("meter_id", "site_id"), "meter_id")
                  .groupBy("site_id", "year", "month")
                  .agg(*[F.sum(c).alias(c) for c in ["onpeak", "offpeak", "total", "total_target", "expense"]]))
    return {"meters": meters_series, "sites": totals, "latest": latest_electric_readings(readings, meters)}


def consumption_report(day_mart: DataFrame, meters: DataFrame, readings: DataFrame,
                       grain: str = "month") -> dict[str, DataFrame]:
    """Day rows or the month roll-up for every meter, site totals, latest readings."""
    if _grain(grain) == "day":
        rows = day_mart
        totals = energy.site_total_day(day_mart, meters)
    else:
        rows = energy.report_month_rollup(day_mart)
        totals = (rows.join(meters.select("meter_id", "site_id"), "meter_id")
                  .groupBy("site_id", "year", "month")
                  .agg(*[F.sum(c).alias(c) for c in ["onpeak", "total", "total_target", "on_expense",
                                                     "off_expense", "target_expense"]]))
    return {"meters": rows, "sites": totals, "latest": latest_electric_readings(readings, meters)}


def water_dashboard(day_mart: DataFrame, month_mart: DataFrame, grain: str = "day") -> dict[str, DataFrame]:
    """Day series with running totals and error, or month series with maxima,
    month-major running totals, year-to-date sums and tiered expense."""
    if _grain(grain) == "day":
        running = water.water_day_running(day_mart)
        reset = water.water_day_running_month_reset(day_mart)
        error = water.water_day_error(day_mart)
        days = (error.join(running.drop("month", "dom"), ["meter_id", "day"])
                .join(reset, ["meter_id", "day"]))
        return {"days": days}
    maxima = water.water_month_max(month_mart)
    running = water.water_month_running(month_mart)
    ytd = water.water_month_ytd(month_mart)
    keys = ["meter_id", "year", "month"]
    return {"months": maxima.join(running, keys).join(ytd, keys)}


def as_sections(results: dict[str, DataFrame]) -> DataFrame:
    """One DataFrame of (section, row JSON) from named result sets, in order."""
    parts = [to_json_rows(df, name).withColumn("ordinal", F.lit(i)) for i, (name, df) in enumerate(results.items())]
    return reduce(DataFrame.unionByName, parts)


def export_json(results: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each result set as JSON lines under ``folder/<section>``; nulls kept."""
    paths = {}
    for name, df in results.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_json_lines(df, path)
        paths[name] = path
    return paths
