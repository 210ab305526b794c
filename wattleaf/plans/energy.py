"""Electric marts and the reports built on them.

The day mart holds one row per electric meter and UTC day that has clean
readings or targets: on-/off-peak units, targets, time-of-use expense and
month-to-date running totals. The month mart rolls it up. Reports read the
marts, which at scale are written once (partitioned by year and month) and
read with partition pruning.

Shuffle plan of the day mart: readings are grouped per meter and day with
conditional sums *before* anything is joined, so the join to the meter
registry and the full outer join with targets see one row per meter-day, not
one per reading; Spark broadcasts the registry side only when its measured
size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattleaf.functions.calendar import month_int, utc_day, utc_hour, year_int, days_in_month
from wattleaf.functions.codes import board, norm_lower
from wattleaf.functions.tariff import (DEFAULT_TARIFF, ONPEAK_FIRST_HOUR, ONPEAK_LAST_HOUR, Tariff)
from wattleaf.operators.running import global_running_sum, running_sum

DAY_MART_COLUMNS = [
    "meter_id", "day", "year", "month", "onpeak", "offpeak", "total", "onpeak_target",
    "offpeak_target", "total_target", "on_expense", "off_expense", "ex_day", "cumu_onpeak",
    "cumu_offpeak", "cumu_total", "cumu_target", "cumu_expense",
]
UNIT_COLUMNS = ["onpeak", "offpeak", "total", "onpeak_target", "offpeak_target", "total_target"]
MONTH_MART_COLUMNS = [
    "meter_id", "year", "month", "onpeak", "offpeak", "total", "onpeak_target", "offpeak_target",
    "total_target", "on_expense", "off_expense", "expense",
]


def meters_of_kind(meters: DataFrame, kind: str) -> DataFrame:
    """Registry rows whose kind, trimmed and lower-cased, is ``kind``."""
    return meters.where(norm_lower("kind") == F.lit(kind))


def electric_actuals(clean: DataFrame, meters: DataFrame, onpeak_hours: tuple[int, int] = (
        ONPEAK_FIRST_HOUR, ONPEAK_LAST_HOUR)) -> DataFrame:
    """On-/off-peak units per electric meter and UTC day (null when none)."""
    onpeak = utc_hour("ts").between(*onpeak_hours)
    per_day = clean.groupBy("meter_id", utc_day("ts").alias("day")).agg(
        F.sum(F.when(onpeak, F.col("units"))).alias("onpeak"),
        F.sum(F.when(~onpeak, F.col("units"))).alias("offpeak"))
    electric = meters_of_kind(meters, "electric").select("meter_id")
    return per_day.join(electric, "meter_id", "left_semi")


def electric_target_days(targets: DataFrame, meters: DataFrame) -> DataFrame:
    """Target sums per electric meter and UTC date of ts, every stored row counted."""
    electric = meters_of_kind(meters, "electric").select("meter_id")
    return (targets.join(electric, "meter_id", "left_semi")
            .groupBy("meter_id", utc_day("ts").alias("day"))
            .agg(F.sum("onpeak_target").alias("onpeak_target"),
                 F.sum("offpeak_target").alias("offpeak_target"),
                 F.sum(F.col("onpeak_target") + F.col("offpeak_target")).alias("total_target")))


def energy_day_mart(clean: DataFrame, meters: DataFrame, targets: DataFrame,
                    tariff: Tariff = DEFAULT_TARIFF,
                    onpeak_hours: tuple[int, int] = (ONPEAK_FIRST_HOUR, ONPEAK_LAST_HOUR)) -> DataFrame:
    """The electric day mart (see module doc)."""
    actual = electric_actuals(clean, meters, onpeak_hours).withColumn("_has_actual", F.lit(True))
    target = electric_target_days(targets, meters)
    day = actual.join(target, ["meter_id", "day"], "full_outer")
    day = day.select(
        "meter_id", "day", year_int("day").alias("year"), month_int("day").alias("month"),
        "onpeak", "offpeak",
        F.when(F.col("_has_actual"), F.coalesce("onpeak", F.lit(0.0)) + F.coalesce("offpeak", F.lit(0.0)))
        .alias("total"),
        "onpeak_target", "offpeak_target", "total_target")
    return with_day_expense(day, ["meter_id"], tariff).select(*DAY_MART_COLUMNS)


def with_day_expense(units: DataFrame, series: list[str], tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Day rows of units with their expense and month-to-date columns, running within each series."""
    on_rate, off_rate = F.lit(tariff.on_peak), F.lit(tariff.off_peak)
    day = units.select(
        "*", (F.col("onpeak") * on_rate).alias("on_expense"), (F.col("offpeak") * off_rate).alias("off_expense"),
        (F.coalesce(F.col("onpeak") * on_rate, F.lit(0.0)) + F.col("offpeak") * off_rate).alias("ex_day"))
    day = running_sum(day, {"cumu_onpeak": "onpeak", "cumu_offpeak": "offpeak", "cumu_total": "total",
                            "cumu_target": "total_target"},
                      [*series, "year", "month"], ["day"])
    return day.withColumn("cumu_expense", F.coalesce(F.col("cumu_onpeak") * on_rate, F.lit(0.0))
                          + F.coalesce(F.col("cumu_offpeak") * off_rate, F.lit(0.0)))


def energy_month_mart(day_mart: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Month roll-up of the day mart with time-of-use expense."""
    month = day_mart.groupBy("meter_id", "year", "month").agg(
        *[F.sum(c).alias(c) for c in UNIT_COLUMNS])
    return with_month_expense(month, tariff).select(*MONTH_MART_COLUMNS)


def with_month_expense(units: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Month rows of units with their time-of-use expense."""
    month = (units.withColumn("on_expense", F.col("onpeak") * F.lit(tariff.on_peak))
             .withColumn("off_expense", F.col("offpeak") * F.lit(tariff.off_peak)))
    return month.withColumn("expense", F.coalesce("on_expense", F.lit(0.0)) + F.coalesce("off_expense", F.lit(0.0)))


def _site_units(mart: DataFrame, meters: DataFrame, period: list[str]) -> tuple[DataFrame, DataFrame]:
    """Units per meter with its site, and their sums per site, for each period of a mart."""
    rows = mart.select("meter_id", *period, *UNIT_COLUMNS).join(meters.select("meter_id", "site_id"), "meter_id")
    return rows, rows.groupBy("site_id", *period).agg(*[F.sum(c).alias(c) for c in UNIT_COLUMNS])


def _meter_and_site_series(mart: DataFrame, meters: DataFrame, period: list[str]) -> DataFrame:
    rows, sites = _site_units(mart, meters, period)
    columns = ["site_id", *period, *UNIT_COLUMNS]
    return (rows.select(F.lit("meter").alias("series"), F.col("meter_id").alias("series_id"), *columns)
            .unionByName(sites.select(F.lit("site").alias("series"), F.col("site_id").alias("series_id"), *columns)))


def consumption_series_day(day_mart: DataFrame, meters: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Day rows of each electric meter and of each site's total, both with expense and month-to-date columns."""
    units = _meter_and_site_series(day_mart, meters, ["day", "year", "month"])
    return with_day_expense(units, ["series", "series_id"], tariff)


def electric_series_month(month_mart: DataFrame, meters: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Month rows of each electric meter and of each site's total, both with expense and year-to-date columns."""
    rows = with_month_expense(_meter_and_site_series(month_mart, meters, ["year", "month"]), tariff)
    rows = running_sum(rows, {"ytd_onpeak": "onpeak", "ytd_offpeak": "offpeak", "ytd_on_expense": "on_expense",
                              "ytd_expense": "expense"}, ["series", "series_id", "year"], ["month"])
    return rows.select("series", "series_id", "site_id", "year", "month", "onpeak", "offpeak", "total",
                       "total_target", "on_expense", "off_expense", "expense", "ytd_onpeak", "ytd_offpeak",
                       "ytd_on_expense", (F.col("ytd_offpeak") * F.lit(tariff.off_peak)).alias("ytd_off_expense"),
                       "ytd_expense")


def site_report_month_rollup(day_mart: DataFrame, meters: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Month roll-up of each site's total, with the columns that single meters have in the consumption report."""
    _, sites = _site_units(day_mart, meters, ["day", "year", "month"])
    return report_month_rollup(with_day_expense(sites, ["site_id"], tariff), tariff, "site_id")


def tariff_scenario_month(clean: DataFrame, meters: DataFrame, onpeak_hours: Iterable[int] = range(9, 22),
                          scenario: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Monthly expense per electric meter under other on-peak hours (UTC) or rates, beside today's expense."""
    hour, day = utc_hour("ts"), utc_day("ts")
    units = lambda chosen: F.sum(F.when(chosen, F.col("units")).otherwise(F.lit(0.0)))
    today = hour.between(ONPEAK_FIRST_HOUR, ONPEAK_LAST_HOUR)
    other = hour.isin(*onpeak_hours)
    month = clean.groupBy("meter_id", year_int(day).alias("year"), month_int(day).alias("month")).agg(
        units(other).alias("onpeak"), units(~other).alias("offpeak"), units(today).alias("_on"), units(~today).alias("_off"))
    cost = lambda on, off, tariff: F.col(on) * F.lit(tariff.on_peak) + F.col(off) * F.lit(tariff.off_peak)
    return (month.join(meters_of_kind(meters, "electric").select("meter_id"), "meter_id", "left_semi")
            .select("meter_id", "year", "month", "onpeak", "offpeak",
                    cost("onpeak", "offpeak", scenario).alias("scenario_expense"),
                    cost("_on", "_off", DEFAULT_TARIFF).alias("current_expense")))


def energy_vs_target_day(day_mart: DataFrame) -> DataFrame:
    """Actual total and total target per electric meter and day, including one-sided days."""
    return day_mart.select("meter_id", "day", "year", "month", "total", "total_target")


def energy_vs_target_month(month_mart: DataFrame, meters: DataFrame) -> DataFrame:
    """Month actual and target labelled with the meter's site and board code."""
    registry = meters.select("meter_id", "site_id", board("meter_code").alias("board"))
    return (month_mart.join(registry, "meter_id", "left")
            .select("meter_id", "site_id", "board", "year", "month", "total", "total_target"))


def site_total_day(day_mart: DataFrame, meters: DataFrame) -> DataFrame:
    """All electric meters of a site summed per day."""
    rows = day_mart.join(meters.select("meter_id", "site_id"), "meter_id", "inner")
    agg = rows.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("meters"),
        *[F.sum(c).alias(c) for c in ["onpeak", "offpeak", "total", "total_target"]])
    return agg.select("site_id", "day", year_int("day").alias("year"), month_int("day").alias("month"),
                      "meters", "onpeak", "offpeak", "total", "total_target")


def meter_total_rollup(day_mart: DataFrame, meters: DataFrame) -> DataFrame:
    """Per day: one row per site and one overall row over all electric meters.

    One aggregation with grouping sets (site and day; day alone), so both
    levels come from a single pass over the mart. ``level`` is 'site' or
    'overall'; the overall row has a null site_id.
    """
    rows = day_mart.join(meters.select("meter_id", "site_id"), "meter_id", "inner")
    agg = rows.groupingSets([["day", "site_id"], ["day"]], "day", "site_id").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("meters"),
        *[F.sum(c).alias(c) for c in ["onpeak", "offpeak", "total", "total_target"]])
    level = F.when(F.col("_g") == 0, F.lit("site")).otherwise(F.lit("overall"))
    return agg.select("day", year_int("day").alias("year"), month_int("day").alias("month"), level.alias("level"),
                      F.when(F.col("_g") == 0, F.col("site_id")).alias("site_id"), "meters", "onpeak", "offpeak",
                      "total", "total_target")


def target_coverage_gaps(day_mart: DataFrame, meters: DataFrame) -> DataFrame:
    """Per site and month: electric meter-days with readings, those without a usable target, and the
    meters concerned, to drive the planning calendar."""
    rows = day_mart.where(F.col("total").isNotNull()).join(meters.select("meter_id", "site_id"), "meter_id")
    missing = F.col("total_target").isNull()
    return rows.groupBy("site_id", "year", "month").agg(
        F.count(F.lit(1)).alias("meter_days"),
        F.count(F.when(missing, 1)).alias("meter_days_without_target"),
        F.countDistinct(F.when(missing, F.col("meter_id"))).alias("meters_without_target"))


def month_filter(df: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one (year, month)."""
    return df.where((F.col("year") == F.lit(int(year))) & (F.col("month") == F.lit(int(month))))


def overview_month_header(day_mart: DataFrame, year: int, month: int) -> DataFrame:
    """Total units and the final running all-meter expense of one month."""
    rows = month_filter(day_mart, year, month)
    per_day = rows.groupBy("year", "month", "day").agg(
        F.sum("total").alias("_total"),
        F.sum(F.coalesce("on_expense", F.lit(0.0)) + F.coalesce("off_expense", F.lit(0.0))).alias("_exp"))
    per_day = running_sum(per_day, {"_cumu_exp": "_exp"}, ["year", "month"], ["day"])
    return per_day.groupBy("year", "month").agg(F.sum("_total").alias("total"),
                                                F.max("_cumu_exp").alias("total_exp"))


def overview_cumulative_day(day_mart: DataFrame, year: int, month: int) -> DataFrame:
    """Month-to-date actual and target per electric meter and day of one month."""
    rows = month_filter(energy_vs_target_day(day_mart), year, month)
    rows = running_sum(rows, {"cumu_unit": "total", "cumu_target": "total_target"}, ["meter_id"], ["day"])
    return rows.select("meter_id", "day", "year", "month", "total", "total_target", "cumu_unit", "cumu_target")


def electric_day_expense(day_mart: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Day expense per meter with the month-to-date off-peak expense."""
    return day_mart.select("meter_id", "day", "on_expense", "off_expense", "ex_day",
                           (F.col("cumu_offpeak") * F.lit(tariff.off_peak)).alias("cumu_off_expense"))


def electric_ytd(month_mart: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Year-to-date running totals per electric meter by month."""
    rows = running_sum(month_mart, {"ytd_onpeak": "onpeak", "ytd_offpeak": "offpeak",
                                    "ytd_on_expense": "on_expense", "ytd_expense": "expense"},
                       ["meter_id", "year"], ["month"])
    rows = rows.withColumn("ytd_off_expense", F.col("ytd_offpeak") * F.lit(tariff.off_peak))
    return rows.select("meter_id", "year", "month", "onpeak", "offpeak", "total", "total_target",
                       "ytd_onpeak", "ytd_offpeak", "ytd_on_expense", "ytd_off_expense", "ytd_expense")


def report_month_rollup(day_mart: DataFrame, tariff: Tariff = DEFAULT_TARIFF, series: str = "meter_id") -> DataFrame:
    """Month roll-up of the day mart, or of day rows of another series, for the consumption report."""
    on_rate, off_rate = F.lit(tariff.on_peak), F.lit(tariff.off_peak)
    agg = day_mart.groupBy(series, "year", "month").agg(
        F.sum("onpeak_target").alias("onpeak_target"), F.sum("offpeak_target").alias("offpeak_target"),
        F.sum("onpeak").alias("onpeak"), F.sum("total").alias("total"),
        F.sum("total_target").alias("total_target"), F.sum("off_expense").alias("off_expense"),
        F.max("cumu_offpeak").alias("max_cumu_offpeak"),
        F.max(F.col("cumu_onpeak") * on_rate).alias("max_cumu_on_expense"),
        F.max("cumu_expense").alias("actual_expense"),
        F.max("cumu_total").alias("max_cumu_total"), F.max("cumu_target").alias("max_cumu_target"))
    return agg.select(
        series, "year", "month", "onpeak_target", "offpeak_target", "onpeak", "total", "total_target",
        "off_expense", "max_cumu_offpeak", "max_cumu_on_expense", "actual_expense", "max_cumu_total",
        "max_cumu_target", (F.col("onpeak") * on_rate).alias("on_expense"),
        (F.col("onpeak_target") * on_rate + F.col("offpeak_target") * off_rate).alias("target_expense"))


def cumulative_electric(vs_month: DataFrame) -> DataFrame:
    """Running actual and target over all meters and years by month number only."""
    rows = global_running_sum(vs_month, {"unit_cumulative": "total", "target_cumulative": "total_target"},
                              ["month"])
    return rows.select("meter_id", "board", "year", "month", "unit_cumulative", "target_cumulative")


def target_attainment_month(day_mart: DataFrame) -> DataFrame:
    """Per meter and month: days compared with target, days within it, and their share."""
    both = F.col("total").isNotNull() & F.col("total_target").isNotNull()
    agg = day_mart.groupBy("meter_id", "year", "month").agg(
        F.count(F.when(both, 1)).alias("days_compared"),
        F.count(F.when(both & (F.col("total") <= F.col("total_target")), 1)).alias("days_within"))
    return agg.withColumn("attainment", F.when(F.col("days_compared") > 0,
                                               F.col("days_within") / F.col("days_compared")))


def meter_month_coverage(day_mart: DataFrame) -> DataFrame:
    """Per meter and month: days with readings, with targets, with both, and calendar days."""
    has_a, has_t = F.col("total").isNotNull(), F.col("total_target").isNotNull()
    agg = day_mart.groupBy("meter_id", "year", "month").agg(
        F.count(F.when(has_a, 1)).alias("days_actual"), F.count(F.when(has_t, 1)).alias("days_target"),
        F.count(F.when(has_a & has_t, 1)).alias("days_both"))
    return agg.withColumn("days_in_month", days_in_month("year", "month"))


def year_over_year_month(month_mart: DataFrame) -> DataFrame:
    """Each month's total against the same meter's total of that month a year earlier.

    A ``lag`` over (meter, calendar month) ordered by year reads the mart
    once; the previous row counts only when it is exactly one year earlier.
    """
    cur = month_mart.where(F.col("total").isNotNull()).select("meter_id", "year", "month", "total")
    w = Window.partitionBy("meter_id", "month").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total").over(w))
    out = cur.withColumn("prev_total", prev)
    return out.withColumn("change_pct", F.when(
        F.col("prev_total").isNotNull() & (F.col("prev_total") != 0),
        (F.col("total") - F.col("prev_total")) / F.col("prev_total") * F.lit(100.0)))


def rolling_7day_consumption(day_mart: DataFrame) -> DataFrame:
    """Trailing seven calendar days of use per meter and day (days without data add nothing)."""
    rows = day_mart.where(F.col("total").isNotNull()).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("meter_id").orderBy("_d").rangeBetween(-6, 0)
    return rows.select("meter_id", "day", F.sum("total").over(w).alias("total_7d"),
                       F.count("total").over(w).alias("days_7d"))


def offpeak_share_month(month_mart: DataFrame) -> DataFrame:
    """Share of each meter's monthly use that falls off-peak."""
    den = F.coalesce("onpeak", F.lit(0.0)) + F.coalesce("offpeak", F.lit(0.0))
    share = F.when((F.col("onpeak").isNotNull() | F.col("offpeak").isNotNull()) & (den != 0),
                   F.coalesce("offpeak", F.lit(0.0)) / den)
    return month_mart.select("meter_id", "year", "month", share.alias("offpeak_share"))


def meter_rank_within_site(month_mart: DataFrame, meters: DataFrame) -> DataFrame:
    """Rank electric meters within their site by monthly total, with their share of the site.

    A site has a handful of electric meters, so a window over one site-month is small.
    """
    rows = (month_mart.where(F.col("total").isNotNull())
            .join(meters.select("meter_id", "site_id"), "meter_id", "inner"))
    site = Window.partitionBy("site_id", "year", "month")
    whole = F.sum("total").over(site)
    return rows.select("site_id", "meter_id", "year", "month", "total",
                       F.rank().over(site.orderBy(F.col("total").desc())).cast("int").alias("rank"),
                       F.when(whole != 0, F.col("total") / whole).alias("share"))


def top_consumers_month(month_mart: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """Meters ranked by total within each month; ties at rank k are all kept.

    Two levels, so one month never sorts all its meters in one task: rows are
    first ranked inside ``spread`` hash buckets of the month, keeping local
    rank <= k (a row's local count of larger totals never exceeds its global
    count, so no true top-k row is lost); the final rank is taken over these
    candidates, at most ``spread * k`` rows per month plus ties.
    """
    rows = month_mart.where(F.col("total").isNotNull()).select("year", "month", "meter_id", "total")
    bucket = F.pmod(F.xxhash64("meter_id"), F.lit(spread))
    local = Window.partitionBy("year", "month", "_bucket").orderBy(F.col("total").desc())
    candidates = (rows.withColumn("_bucket", bucket)
                  .withColumn("_local", F.rank().over(local))
                  .where(F.col("_local") <= k))
    w = Window.partitionBy("year", "month").orderBy(F.col("total").desc())
    ranked = candidates.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("year", "month", "meter_id", "total", "rank")


def anomaly_days_zscore(day_mart: DataFrame, window_days: int = 28, min_days: int = 7,
                        threshold: float = 3.0) -> DataFrame:
    """Days whose total departs more than ``threshold`` sample deviations from the
    meter's previous ``window_days`` days."""
    rows = day_mart.where(F.col("total").isNotNull()).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("meter_id").orderBy("_d").rangeBetween(-window_days, -1)
    rows = rows.select("meter_id", "day", "total", F.count("total").over(w).alias("_n"),
                       F.avg("total").over(w).alias("mean"), F.stddev_samp("total").over(w).alias("stddev"))
    rows = rows.where((F.col("_n") >= min_days) & (F.col("stddev") > 0))
    rows = rows.withColumn("z", (F.col("total") - F.col("mean")) / F.col("stddev"))
    return rows.where(F.abs("z") > F.lit(float(threshold))).select("meter_id", "day", "total", "mean", "stddev", "z")


def meter_trend_fit(day_mart: DataFrame, origin: str = "2022-01-01") -> DataFrame:
    """Least-squares line of daily total against days since ``origin``, per meter."""
    rows = day_mart.where(F.col("total").isNotNull()).select(
        "meter_id", F.datediff(F.col("day"), F.lit(origin).cast("date")).cast("double").alias("x"),
        F.col("total").alias("y"))
    agg = rows.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"), F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    fitted = F.col("n") >= 2
    slope = F.when(fitted & (F.col("_vx") > 0), F.col("_slope"))
    return agg.select(
        "meter_id", "n", slope.alias("slope"),
        F.when(slope.isNotNull(), F.col("_intercept")).alias("intercept"),
        F.when(slope.isNotNull() & (F.col("_vy") > 0), F.col("_r2")).alias("r2"))


def approx_consumption_percentiles(day_mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of daily totals per meter and month."""
    rows = day_mart.where(F.col("total").isNotNull())
    return rows.groupBy("meter_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total", 0.5, accuracy).alias("p50"),
        F.percentile_approx("total", 0.95, accuracy).alias("p95"))


def carry_forward_targets(targets: DataFrame, meters: DataFrame) -> DataFrame:
    """Daily targets per electric meter, filling missing days from the latest earlier one.

    Days are generated between each meter's first and last targeted day; the
    per-meter day count is bounded by the calendar.
    """
    days = electric_target_days(targets, meters).where(F.col("total_target").isNotNull())
    span = days.groupBy("meter_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = span.select("meter_id", F.explode(F.sequence("_first", "_last")).alias("day"))
    filled = calendar.join(days.select("meter_id", "day", "total_target"), ["meter_id", "day"], "left")
    w = Window.partitionBy("meter_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("meter_id", "day",
                         F.last("total_target", ignorenulls=True).over(w).alias("total_target"),
                         F.col("total_target").isNull().alias("filled"))
