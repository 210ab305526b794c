"""Water marts and the water dashboard's series.

The water day mart holds one row per water meter and UTC day with readings or
targets: units, day-time/night-time split and target. The month mart adds the
block-tariff price of actual use and of the target. Running series follow the
chart definitions: some order by calendar month and day ignoring the year, by
design, and ``running_chronological`` gives the true date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattleaf.functions.calendar import month_int, utc_day, utc_hour, year_int
from wattleaf.functions.tariff import (ONPEAK_FIRST_HOUR, ONPEAK_LAST_HOUR, TIERS_AS_WRITTEN,
                                       TIERS_CHAINED, percent_error, tier_price)
from wattleaf.operators.running import global_running_sum, running_sum
from wattleaf.plans.energy import meters_of_kind, month_filter

WATER_DAY_COLUMNS = ["meter_id", "day", "year", "month", "dom", "actual_unit", "target", "daytime", "nighttime"]
WATER_MONTH_COLUMNS = ["meter_id", "year", "month", "actual_unit", "target", "daytime", "nighttime",
                       "actual_expense", "target_expense"]


def water_day_mart(clean: DataFrame, meters: DataFrame, water_targets: DataFrame,
                   daytime_hours: tuple[int, int] = (ONPEAK_FIRST_HOUR, ONPEAK_LAST_HOUR)) -> DataFrame:
    """The water day mart: units, day-time and night-time use, and target per water meter and day."""
    water = meters_of_kind(meters, "water").select("meter_id")
    daytime = utc_hour("ts").between(*daytime_hours)
    actual = (clean.groupBy("meter_id", utc_day("ts").alias("day"))
              .agg(F.sum("units").alias("actual_unit"),
                   F.sum(F.when(daytime, F.col("units"))).alias("daytime"),
                   F.sum(F.when(~daytime, F.col("units"))).alias("nighttime"))
              .join(water, "meter_id", "left_semi"))
    target = (water_targets.join(water, "meter_id", "left_semi")
              .groupBy("meter_id", utc_day("ts").alias("day")).agg(F.sum("target").alias("target")))
    day = actual.join(target, ["meter_id", "day"], "full_outer")
    return day.select("meter_id", "day", year_int("day").alias("year"), month_int("day").alias("month"),
                      F.dayofmonth("day").cast("int").alias("dom"), "actual_unit", "target", "daytime", "nighttime")


def water_month_mart(day_mart: DataFrame, tiers=TIERS_AS_WRITTEN) -> DataFrame:
    """Month roll-up of the water day mart with the block-tariff price of use and of target."""
    month = day_mart.groupBy("meter_id", "year", "month").agg(
        *[F.sum(c).alias(c) for c in ["actual_unit", "target", "daytime", "nighttime"]])
    return month.select("meter_id", "year", "month", "actual_unit", "target", "daytime", "nighttime",
                        tier_price("actual_unit", tiers).alias("actual_expense"),
                        tier_price("target", tiers).alias("target_expense"))


def water_day_error(day_mart: DataFrame) -> DataFrame:
    """Percentage error of actual water use against target per meter and day."""
    return day_mart.select("meter_id", "day", "actual_unit", "target",
                           percent_error("actual_unit", "target").alias("error"))


def water_day_running(day_mart: DataFrame) -> DataFrame:
    """Per meter, running sums ordered by (month, day of month), years tied."""
    rows = running_sum(day_mart, {"cumu_target": "target", "cumu_unit": "actual_unit",
                                  "cumu_daytime": "daytime", "cumu_nighttime": "nighttime"},
                       ["meter_id"], ["month", "dom"])
    return rows.select("meter_id", "day", "month", "dom", "cumu_target", "cumu_unit", "cumu_daytime",
                       "cumu_nighttime")


def water_day_running_month_reset(day_mart: DataFrame) -> DataFrame:
    """Month-to-date day-time, night-time and total water use per meter and day."""
    rows = running_sum(day_mart, {"cumu_reset_daytime": "daytime", "cumu_reset_nighttime": "nighttime",
                                  "cumu_reset_unit": "actual_unit"},
                       ["meter_id", "year", "month"], ["day"])
    return rows.select("meter_id", "day", "cumu_reset_daytime", "cumu_reset_nighttime", "cumu_reset_unit")


def water_series_day(day_mart: DataFrame) -> DataFrame:
    """Water days with running totals by calendar date over all years, month-to-date totals and the error."""
    rows = running_sum(day_mart, {"cumu_target": "target", "cumu_unit": "actual_unit", "cumu_daytime": "daytime",
                                  "cumu_nighttime": "nighttime"}, ["meter_id"], ["month", "dom"])
    rows = running_sum(rows, {"cumu_reset_unit": "actual_unit", "cumu_reset_daytime": "daytime",
                              "cumu_reset_nighttime": "nighttime"}, ["meter_id", "year", "month"], ["day"])
    return rows.withColumn("error", percent_error("actual_unit", "target"))


def running_chronological(day_mart: DataFrame) -> DataFrame:
    """All-history running water use and target per meter in true date order."""
    rows = running_sum(day_mart, {"cumu_unit": "actual_unit", "cumu_target": "target"}, ["meter_id"], ["day"])
    return rows.select("meter_id", "day", "cumu_unit", "cumu_target")


def water_month_max(month_mart: DataFrame) -> DataFrame:
    """Each month row with the meter's highest use of that calendar month over all years."""
    same_month = Window.partitionBy("meter_id", "month")
    return month_mart.select("meter_id", "year", "month", F.max("actual_unit").over(same_month).alias("unit"),
                             "target", "daytime", "nighttime", F.col("actual_expense").alias("expense"))


def water_month_running(month_mart: DataFrame) -> DataFrame:
    """Per meter, running sums in month-major order: January of every year first."""
    rows = running_sum(month_mart, {"unit_cumulative": "actual_unit", "target_cumulative": "target",
                                    "daytime_cumulative": "daytime", "nighttime_cumulative": "nighttime"},
                       ["meter_id"], ["month", "year"])
    return rows.select("meter_id", "year", "month", "unit_cumulative", "target_cumulative",
                       "daytime_cumulative", "nighttime_cumulative")


def water_month_ytd(month_mart: DataFrame) -> DataFrame:
    """Year-to-date water use and expense per meter, with the block-tariff price of the target."""
    rows = running_sum(month_mart, {"unit_ytd": "actual_unit", "daytime_ytd": "daytime",
                                    "nighttime_ytd": "nighttime", "expense_ytd": "actual_expense"},
                       ["meter_id", "year"], ["month"])
    return rows.select("meter_id", "year", "month", "unit_ytd", "daytime_ytd", "nighttime_ytd", "expense_ytd",
                       tier_price("target").alias("target_expense"))


def cumulative_water(month_mart: DataFrame) -> DataFrame:
    """Running actual and target over all water meters and years by month number only."""
    rows = global_running_sum(month_mart, {"unit_cumulative": "actual_unit", "target_cumulative": "target"},
                              ["month"])
    return rows.select("meter_id", "year", "month", "unit_cumulative", "target_cumulative")


def tier_expense(month_mart: DataFrame, chained: bool = False) -> DataFrame:
    """Block-tariff price of each month's target (as written, or chained)."""
    tiers = TIERS_CHAINED if chained else TIERS_AS_WRITTEN
    return month_mart.select("meter_id", "year", "month", F.col("target").alias("t"),
                             tier_price("target", tiers).alias("price"))


def overview_water_expense(month_mart: DataFrame, year: int, month: int) -> DataFrame:
    """Water month rows of one month with that month's expense per meter."""
    rows = month_filter(month_mart, year, month)
    w = Window.partitionBy("meter_id", "year", "month")
    return rows.select("meter_id", "year", "month", "actual_unit", "target", "daytime", "nighttime",
                       "actual_expense", F.max("actual_expense").over(w).alias("expense"))


def night_flow_alerts(day_mart: DataFrame, share: float = 0.6, min_nights: int = 3) -> DataFrame:
    """Runs of consecutive days on which a water meter's night-time use is at least ``share``
    of its daily use, lasting ``min_nights`` days or more: a leak signal.

    Gaps and islands over the day mart: flagged days of a meter, numbered in
    day order, keep a constant (day - number) within a run of consecutive
    days. The per-meter window holds at most one row per calendar day.
    """
    flagged = day_mart.where((F.col("actual_unit") > 0) & F.col("nighttime").isNotNull()
                             & (F.col("nighttime") >= F.lit(share) * F.col("actual_unit")))
    w = Window.partitionBy("meter_id").orderBy("day")
    runs = flagged.withColumn("_run", F.unix_date("day") - F.row_number().over(w))
    out = runs.groupBy("meter_id", "_run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).alias("nights"),
        F.sum("nighttime").alias("night_units"), F.sum("actual_unit").alias("_units"))
    return out.where(F.col("nights") >= min_nights).select(
        "meter_id", "start_day", "end_day", "nights", "night_units",
        (F.col("night_units") / F.col("_units")).alias("night_share"))


def site_water_total_day(day_mart: DataFrame, meters: DataFrame) -> DataFrame:
    """All water meters of a site summed per day: the site-level water series."""
    rows = day_mart.join(meters.select("meter_id", "site_id"), "meter_id", "inner")
    agg = rows.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("meters"),
        *[F.sum(c).alias(c) for c in ["actual_unit", "target", "daytime", "nighttime"]])
    return agg.select("site_id", "day", year_int("day").alias("year"), month_int("day").alias("month"),
                      "meters", "actual_unit", "target", "daytime", "nighttime")


def site_monthly_bill(energy_month: DataFrame, water_month: DataFrame, meters: DataFrame) -> DataFrame:
    """Electricity plus water bill per site and month."""
    sites = meters.select("meter_id", "site_id")
    electric = (energy_month.join(sites, "meter_id", "inner").groupBy("site_id", "year", "month")
                .agg(F.sum("expense").alias("electric_expense")))
    water = (water_month.join(sites, "meter_id", "inner").groupBy("site_id", "year", "month")
             .agg(F.sum("actual_expense").alias("water_expense")))
    bill = electric.join(water, ["site_id", "year", "month"], "full_outer")
    return bill.select("site_id", "year", "month", "electric_expense", "water_expense",
                       (F.coalesce("electric_expense", F.lit(0.0)) + F.coalesce("water_expense", F.lit(0.0)))
                       .alias("bill"))
