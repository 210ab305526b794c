"""Reports that explain use: what drives a site's peak, when a meter's level shifted, why a bill left its target.

All start from the day mart or from hourly units. Windows over one meter hold at
most one row for each calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattleaf.functions.calendar import month_int, year_int
from wattleaf.functions.codes import board
from wattleaf.functions.tariff import DEFAULT_TARIFF, Tariff
from wattleaf.plans.energy import meters_of_kind


def expense_gap_causes(day_mart: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Gap between actual and target expense per meter and month, split into more use and costlier hours.

    Takes the days that have readings and both parts of a target. The volume effect prices the extra units at the
    target's average rate, the timing effect is the rest: the cost of using units at other hours than planned.
    """
    rows = day_mart.where("total is not null and onpeak_target is not null and offpeak_target is not null")
    total = lambda name: F.sum(F.coalesce(name, F.lit(0.0)))
    expense = lambda on, off: F.col(on) * tariff.on_peak + F.col(off) * tariff.off_peak
    sums = rows.groupBy("meter_id", "year", "month").agg(
        F.count("*").alias("days"), total("onpeak").alias("_on"), total("offpeak").alias("_off"),
        total("onpeak_target").alias("_on_target"), total("offpeak_target").alias("_off_target"))
    sums = (sums.withColumn("units", F.col("_on") + F.col("_off")).withColumn("target_units", F.col("_on_target") + F.col("_off_target"))
            .withColumn("actual_expense", expense("_on", "_off")).withColumn("target_expense", expense("_on_target", "_off_target"))
            .withColumn("_rate", F.when(F.col("target_units") != 0, F.col("target_expense") / F.col("target_units"))))
    return sums.select("meter_id", "year", "month", "days", "units", "target_units", "actual_expense", "target_expense",
                       ((F.col("units") - F.col("target_units")) * F.col("_rate")).alias("volume_effect"),
                       (F.col("actual_expense") - F.col("units") * F.col("_rate")).alias("timing_effect"))


def site_peak_contribution(hourly: DataFrame, meters: DataFrame) -> DataFrame:
    """Per electric meter and month: its site's hour of highest demand and what the meter added to it.

    ``hourly`` has meter_id, day, hour and units. Of several hours with the same demand the earliest counts.
    """
    rows = (hourly.join(meters_of_kind(meters, "electric").select("meter_id", "site_id"), "meter_id")
            .withColumn("year", year_int("day")).withColumn("month", month_int("day"))
            .withColumn("_hour", F.unix_date("day") * 24 + F.col("hour")))
    month = ["site_id", "year", "month"]
    demand = rows.groupBy(*month, "_hour").agg(F.sum("units").alias("units"))
    peaks = (demand.groupBy(*month).agg(F.max(F.struct("units", (-F.col("_hour")).alias("before"))).alias("_peak"))
             .select(*month, F.col("_peak.units").alias("site_units"), (-F.col("_peak.before")).alias("_at")))
    found = rows.join(peaks, month).groupBy("meter_id", *month, "_at", "site_units").agg(
        F.coalesce(F.sum(F.when(F.col("_hour") == F.col("_at"), F.col("units"))), F.lit(0.0)).alias("meter_units"),
        F.max("units").alias("own_peak_units"))
    return found.select(
        "site_id", "meter_id", "year", "month", F.date_from_unix_date(F.floor(F.col("_at") / 24).cast("int")).alias("peak_day"),
        F.pmod("_at", F.lit(24)).cast("int").alias("peak_hour"), "site_units", "meter_units",
        F.when(F.col("site_units") != 0, F.col("meter_units") / F.col("site_units")).alias("share"), "own_peak_units")


def level_shift_dates(day_mart: DataFrame) -> DataFrame:
    """Per meter the day from which its daily use moved most clearly to another level (Pettitt's test).

    ``u`` is the test's statistic and ``p_value`` says how likely it is without any shift. Meters with fewer than two days
    have no row.
    """
    rows = day_mart.where("total is not null").select("meter_id", "day", "total", F.round("total", 4).alias("_value"))
    meter, in_order = Window.partitionBy("meter_id"), Window.partitionBy("meter_id").orderBy("day")
    ties = F.count("*").over(Window.partitionBy("meter_id", "_value"))
    ranked = (rows.withColumn("_twice", 2 * F.rank().over(meter.orderBy("_value")) + ties - 1)  # twice the mean rank
              .withColumn("n", F.count("*").over(meter)).withColumn("_t", F.row_number().over(in_order))
              .withColumn("_next", F.lead("day").over(in_order))
              .withColumn("u", F.abs(F.sum("_twice").over(in_order) - F.col("_t") * (F.col("n") + 1))))
    best = (ranked.where("_next is not null").groupBy("meter_id", "n")
            .agg(F.max(F.struct("u", (-F.col("_t")).alias("before"), F.col("_next").alias("day"))).alias("_best"))
            .select("meter_id", "n", F.col("_best.day").alias("shift_day"), F.col("_best.u").cast("long").alias("u")))
    side = lambda when: F.expr(f"percentile(case when {when} then total end, 0.5)")
    n, u = F.col("n").cast("double"), F.col("u").cast("double")
    return (rows.join(best, "meter_id").groupBy("meter_id", "n", "shift_day", "u")
            .agg(side("day < shift_day").alias("median_before"), side("day >= shift_day").alias("median_after"))
            .select("meter_id", "n", "shift_day", "u",
                    F.least(F.lit(1.0), 2 * F.exp(-6 * u * u / (n * n * n + n * n))).alias("p_value"),
                    "median_before", "median_after"))


def estimate_missing_days(day_mart: DataFrame, near: int = 4) -> DataFrame:
    """An unbroken daily series per meter; days without readings are estimated from the same weekday around them.

    An estimate is the median of the ``near`` last measured days of that weekday before the day and as many after it, or of
    all days if the meter has none of that weekday. Measured days of a weekday are numbered, so each missing day looks
    up its neighbours by number.
    """
    measured = day_mart.where("total is not null").select("meter_id", "day", "total")
    span = measured.groupBy("meter_id").agg(F.min("day").alias("_from"), F.max("day").alias("_to"),
                                            F.expr("percentile(total, 0.5)").alias("_usual"))
    weekday = F.dayofweek("day").alias("_weekday")
    upto = Window.partitionBy("meter_id", "_weekday").orderBy("day")
    series = (span.select("meter_id", "_usual", F.explode(F.sequence("_from", "_to")).alias("day"))
              .join(measured, ["meter_id", "day"], "left").select("*", weekday)
              .withColumn("_number", F.count("total").over(upto)))
    key = ["meter_id", "_weekday", "_number"]
    known = series.where("total is not null").select(*key, F.col("total").alias("_near"))
    missing = series.where("total is null").withColumn(
        "_number", F.explode(F.sequence(F.col("_number") - near + 1, F.col("_number") + near)))
    estimates = missing.join(known, key, "left").groupBy("meter_id", "day", "_usual").agg(F.expr("percentile(_near, 0.5)").alias("_units"))
    return (series.where("total is not null").select("meter_id", "day", F.col("total").alias("units"), F.lit(False).alias("estimated"))
            .unionByName(estimates.select("meter_id", "day", F.coalesce("_units", "_usual").alias("units"), F.lit(True).alias("estimated"))))


def addressable_meters(meters: DataFrame) -> DataFrame:
    """Electric meters with their site and board code, and whether that code names no other one of the site."""
    rows = meters_of_kind(meters, "electric").select("meter_id", "site_id", board("meter_code").alias("board"))
    return rows.withColumn("addressable", F.count("*").over(Window.partitionBy("site_id", "board")) == 1)


def propose_target_requests(forecast: DataFrame, meters: DataFrame) -> DataFrame:
    """Per site a target request body with the forecast of each of its addressable meters and days, ready for loading.

    ``forecast`` has meter_id, day and forecast_total. Loading adds a day to the date of an entry, so an entry
    names the day before its forecast day.
    """
    rows = forecast.join(addressable_meters(meters).where("addressable"), "meter_id")
    key = F.concat(F.date_format(F.date_sub("day", 1), "dd/MM/yyyy"), F.lit("-"), F.col("board"))
    entry = F.struct("board", "day", F.create_map(key, F.col("forecast_total").cast("decimal(30,1)").cast("string")).alias("entry"))
    entries = F.expr("transform(array_sort(_entries, (a, b) -> case when (a.board, a.day) < (b.board, b.day) then -1 "
                     "when (a.board, a.day) > (b.board, b.day) then 1 else 0 end), e -> e.entry)")
    return (rows.groupBy("site_id").agg(F.collect_list(entry).alias("_entries"))
            .select("site_id", F.to_json(entries).alias("body"), F.size("_entries").cast("long").alias("entries")))
