"""Every metering job as a function of ``(spark, base)``.

``base`` is a folder holding the raw tables as ``<table>.parquet``. Each
function reads the raw tables with declared schemas, composes the plans, and
returns a DataFrame. Jobs whose purpose is to write a table (ingest, marts,
target loads and deletes) write under a fresh folder in the cluster's shared
checkpoint folder and return what they wrote, read back.

Period reports take ``year`` and ``month`` (or a request date) parameters.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wattleaf.functions.calendar import in_utc_month, parse_request_date
from wattleaf.plans import (devices, diagnosis, energy, fleet, maintenance, marts, past_reports, readings, registry, reports,
                            summaries, target_log, targets, water)
from wattleaf.session import run_dir
from wattleaf.sources.sinks import write_parquet
from wattleaf.sources.tables import DEVICE_NOTIFICATIONS, ELECTRIC_TARGETS, WATER_TARGETS, Tables

DEFAULT_YEAR = 2024
DEFAULT_MONTH = 2
DEFAULT_REQUEST_DATE = "2024-02-15"
DEFAULT_CLOSE = "2024-03-03"  # 48 hours after the default month


# ---------------------------------------------------------------- shared inputs

def clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean current reading versions (newest version per reading, validated)."""
    t = Tables(spark, base)
    return readings.clean_readings(t.meter_readings, t.meters)


def valid(spark: SparkSession, base: str) -> DataFrame:
    """Current reading versions passing the row-level rules; jobs add the registry check after aggregating."""
    return readings.valid_versions(Tables(spark, base).meter_readings)


def hourly(spark: SparkSession, base: str) -> DataFrame:
    """Clean units and reading counts per registered meter, UTC day and hour."""
    return readings.registered(readings.hourly_consumption(valid(spark, base)), Tables(spark, base).meters)


def day_mart(spark: SparkSession, base: str) -> DataFrame:
    """The electric day mart, computed from the raw tables."""
    t = Tables(spark, base)
    return energy.energy_day_mart(valid(spark, base), t.meters, t.electric_targets)


def day_mart_of_month(spark: SparkSession, base: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """One month of the electric day mart, from the readings and targets of that month."""
    t = Tables(spark, base)
    rows = readings.valid_versions_of_month(t.meter_readings, year, month)
    return energy.energy_day_mart(rows, t.meters, t.electric_targets.where(in_utc_month("ts", year, month)))


def water_day_of_month(spark: SparkSession, base: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """One month of the water day mart, from the readings and targets of that month."""
    t = Tables(spark, base)
    rows = readings.valid_versions_of_month(t.meter_readings, year, month)
    return water.water_day_mart(rows, t.meters, t.water_targets.where(in_utc_month("ts", year, month)))


def month_mart(spark: SparkSession, base: str) -> DataFrame:
    """The electric month mart, computed from the raw tables."""
    return energy.energy_month_mart(day_mart(spark, base))


def water_day(spark: SparkSession, base: str) -> DataFrame:
    """The water day mart, computed from the raw tables."""
    t = Tables(spark, base)
    return water.water_day_mart(valid(spark, base), t.meters, t.water_targets)


def water_month(spark: SparkSession, base: str) -> DataFrame:
    """The water month mart, computed from the raw tables."""
    return water.water_month_mart(water_day(spark, base))


def _written(spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    path = run_dir(spark, job)
    write_parquet(df, path, partition_by=partition_by)
    return spark.read.parquet(path).select(*df.columns)


# ---------------------------------------------------------------- registry

def meter_registry_clean(spark: SparkSession, base: str) -> DataFrame:
    """The meter registry with comparable board codes."""
    return registry.meter_registry_clean(Tables(spark, base).meters)


# ---------------------------------------------------------------- readings

def ingest_meter_readings(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean readings table (by UTC day) and the quarantine; return the clean rows."""
    t = Tables(spark, base)
    folder = run_dir(spark, "ingest_meter_readings")
    written, _ = readings.ingest_readings(t.meter_readings, t.meters, f"{folder}/clean", f"{folder}/quarantine")
    return written


def quarantine_bad_readings(spark: SparkSession, base: str) -> DataFrame:
    """Current reading versions that fail validation, with the first failed rule."""
    t = Tables(spark, base)
    return readings.quarantine_readings(t.meter_readings, t.meters)


def latest_reading(spark: SparkSession, base: str) -> DataFrame:
    """Each meter's stored reading with the greatest head-end id."""
    return readings.latest_reading(Tables(spark, base).meter_readings)


def readings_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Per meter: raw rows, exact repeats, corrected ids and rows without a timestamp."""
    return readings.duplicate_report(Tables(spark, base).meter_readings)


def orphan_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings of meters missing from the registry, summarised per meter."""
    t = Tables(spark, base)
    return readings.orphan_readings(t.meter_readings, t.meters)


def meter_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per meter and month: current reading versions by status, before validation."""
    return readings.meter_status_summary(Tables(spark, base).meter_readings)


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per meter and month: first-received readings, late ones, and the longest delay."""
    return readings.late_arrival_report(Tables(spark, base).meter_readings)


def reading_gap_report(spark: SparkSession, base: str, threshold_hours: float = 6.0) -> DataFrame:
    """Periods longer than a threshold without a clean reading, per meter."""
    gaps = readings.reading_gap_report(valid(spark, base), threshold_hours)
    return readings.registered(gaps, Tables(spark, base).meters)


def hourly_consumption(spark: SparkSession, base: str) -> DataFrame:
    """Clean units and reading counts per meter, day and hour."""
    return hourly(spark, base)


def peak_demand_day(spark: SparkSession, base: str) -> DataFrame:
    """Largest clean reading per meter and day, and its earliest time."""
    return readings.registered(readings.peak_demand_day(valid(spark, base)), Tables(spark, base).meters)


def estimated_share_month(spark: SparkSession, base: str) -> DataFrame:
    """Share of clean readings per meter and month that are estimates."""
    return readings.registered(readings.estimated_share_month(valid(spark, base)), Tables(spark, base).meters)


def weekday_weekend_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean hourly use per meter on weekdays and on weekends."""
    return readings.weekday_weekend_profile(hourly(spark, base))


def load_factor_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly load factor per electric meter: average over peak hourly use."""
    return readings.load_factor_month(readings.hourly_consumption(valid(spark, base)), Tables(spark, base).meters)


def month_close_restatement(spark: SparkSession, base: str, close_hours: int = 48) -> DataFrame:
    """Monthly use and expense per electric meter as known at the month's close, and as known now."""
    t = Tables(spark, base)
    return readings.month_close_restatement(t.meter_readings, t.meters, close_hours)


def _screened(spark: SparkSession, base: str, factor: float) -> str:
    """Write the clean readings, and their split into spikes and others; return the folder of the split."""
    folder = run_dir(spark, "screened_readings")
    write_parquet(clean(spark, base), f"{folder}/clean")
    readings.write_screened(spark.read.parquet(f"{folder}/clean"), f"{folder}/screened", factor)
    return f"{folder}/screened"


def screen_reading_spikes(spark: SparkSession, base: str, factor: float = 100.0) -> DataFrame:
    """Write the clean readings without spikes; return the spikes, which are far above their meter's median."""
    return readings.read_screened(spark, _screened(spark, base, factor), spike=True).select(
        "reading_id", "meter_id", "ts", "units", "median_units")


def upsert_meter_readings(spark: SparkSession, base: str, months_per_batch: int = 12) -> DataFrame:
    """Merge the readings year by year of arrival into a clean table of this run."""
    t = Tables(spark, base)
    bounds = maintenance.monthly_bounds(t.meter_readings, months_per_batch)
    return maintenance.upsert_meter_readings(t.meter_readings, t.meters, run_dir(spark, "upsert_meter_readings"),
                                             bounds)


# ---------------------------------------------------------------- electric

def build_energy_day_mart(spark: SparkSession, base: str) -> DataFrame:
    """Build the electric day mart and write it partitioned by year and month."""
    return _written(spark, day_mart(spark, base), "energy_day_mart", ["year", "month"])


def build_energy_month_mart(spark: SparkSession, base: str) -> DataFrame:
    """Build the electric month mart and write it."""
    return _written(spark, month_mart(spark, base), "energy_month_mart")


def incremental_mart_refresh(spark: SparkSession, base: str, months_per_batch: int = 12) -> DataFrame:
    """Keep a day mart of this run current as readings arrive year by year."""
    t = Tables(spark, base)
    bounds = maintenance.monthly_bounds(t.meter_readings, months_per_batch)
    return maintenance.incremental_mart_refresh(t.meter_readings, t.meters, t.electric_targets,
                                                run_dir(spark, "incremental_mart_refresh"), bounds)


def energy_vs_target_day(spark: SparkSession, base: str) -> DataFrame:
    """Actual against target per electric meter and day."""
    return energy.energy_vs_target_day(day_mart(spark, base))


def energy_vs_target_month(spark: SparkSession, base: str) -> DataFrame:
    """Actual against target per electric meter and month, with site and board code."""
    return energy.energy_vs_target_month(month_mart(spark, base), Tables(spark, base).meters)


def site_total_day(spark: SparkSession, base: str) -> DataFrame:
    """All electric meters of a site summed per day."""
    return energy.site_total_day(day_mart(spark, base), Tables(spark, base).meters)


def meter_total_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per day: electric totals per site and over all meters."""
    return energy.meter_total_rollup(day_mart(spark, base), Tables(spark, base).meters)


def target_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per site and month: electric meter-days with readings but no usable target."""
    return energy.target_coverage_gaps(day_mart(spark, base), Tables(spark, base).meters)


def overview_month_header(spark: SparkSession, base: str, request_date: str = DEFAULT_REQUEST_DATE) -> DataFrame:
    """Total units and final running expense over all meters for the month of a request date."""
    year, month = parse_request_date(request_date)
    return energy.overview_month_header(day_mart_of_month(spark, base, year, month), year, month)


def overview_cumulative_day(spark: SparkSession, base: str, year: int = DEFAULT_YEAR,
                            month: int = DEFAULT_MONTH) -> DataFrame:
    """Month-to-date actual and target per electric meter and day of one month."""
    return energy.overview_cumulative_day(day_mart_of_month(spark, base, year, month), year, month)


def electric_day_expense(spark: SparkSession, base: str) -> DataFrame:
    """Daily electricity expense per meter with month-to-date off-peak expense."""
    return energy.electric_day_expense(day_mart(spark, base))


def electric_ytd(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date units and expense per electric meter by month."""
    return energy.electric_ytd(month_mart(spark, base))


def report_month_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Month roll-up of the day mart with actual and target expense."""
    return energy.report_month_rollup(day_mart(spark, base))


def cumulative_electric(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative electric actual and target by month number across meters and years."""
    return energy.cumulative_electric(energy_vs_target_month(spark, base))


def target_attainment_month(spark: SparkSession, base: str) -> DataFrame:
    """Share of days per electric meter and month within target."""
    return energy.target_attainment_month(day_mart(spark, base))


def meter_month_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Days with readings, targets and both per electric meter and month."""
    return energy.meter_month_coverage(day_mart(spark, base))


def year_over_year_month(spark: SparkSession, base: str) -> DataFrame:
    """Each meter's monthly total against the same month a year earlier."""
    return energy.year_over_year_month(month_mart(spark, base))


def rolling_7day_consumption(spark: SparkSession, base: str) -> DataFrame:
    """Trailing seven-day electric use per meter and day."""
    return energy.rolling_7day_consumption(day_mart(spark, base))


def offpeak_share_month(spark: SparkSession, base: str) -> DataFrame:
    """Off-peak share of each electric meter's monthly use."""
    return energy.offpeak_share_month(month_mart(spark, base))


def meter_rank_within_site(spark: SparkSession, base: str) -> DataFrame:
    """Rank of electric meters within their site by monthly use, with their share."""
    return energy.meter_rank_within_site(month_mart(spark, base), Tables(spark, base).meters)


def top_consumers_month(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k largest electric consumers of every month (ties at k kept)."""
    return energy.top_consumers_month(month_mart(spark, base), k)


def anomaly_days_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Days whose use departs strongly from the meter's previous four weeks."""
    return energy.anomaly_days_zscore(day_mart(spark, base))


def meter_trend_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares trend of daily electric use per meter."""
    return energy.meter_trend_fit(day_mart(spark, base))


def approx_consumption_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of daily use per meter and month."""
    return energy.approx_consumption_percentiles(day_mart(spark, base))


def carry_forward_targets(spark: SparkSession, base: str) -> DataFrame:
    """Daily electric targets with gaps filled from the latest earlier day."""
    t = Tables(spark, base)
    return energy.carry_forward_targets(t.electric_targets, t.meters)


# ---------------------------------------------------------------- water

def build_water_day_mart(spark: SparkSession, base: str) -> DataFrame:
    """Build the water day mart and write it."""
    return _written(spark, water_day(spark, base), "water_day_mart")


def build_water_month_mart(spark: SparkSession, base: str) -> DataFrame:
    """Build the water month mart and write it."""
    return _written(spark, water_month(spark, base), "water_month_mart")


def water_day_error(spark: SparkSession, base: str) -> DataFrame:
    """Percentage error of water use against target per meter and day."""
    return water.water_day_error(water_day(spark, base))


def water_day_running(spark: SparkSession, base: str) -> DataFrame:
    """All-history running water totals per meter by calendar month and day (years tie)."""
    return water.water_day_running(water_day(spark, base))


def water_day_running_month_reset(spark: SparkSession, base: str) -> DataFrame:
    """Month-to-date water totals per meter and day."""
    return water.water_day_running_month_reset(water_day(spark, base))


def running_chronological(spark: SparkSession, base: str) -> DataFrame:
    """All-history running water use and target per meter in date order."""
    return water.running_chronological(water_day(spark, base))


def water_month_max(spark: SparkSession, base: str) -> DataFrame:
    """Water month rows with the highest use of that calendar month over all years."""
    return water.water_month_max(water_month(spark, base))


def water_month_running(spark: SparkSession, base: str) -> DataFrame:
    """All-history running water totals per meter in month-major order."""
    return water.water_month_running(water_month(spark, base))


def water_month_ytd(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date water totals and expense per meter, with the target's block price."""
    return water.water_month_ytd(water_month(spark, base))


def cumulative_water(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative water actual and target by month number across meters and years."""
    return water.cumulative_water(water_month(spark, base))


def tier_expense(spark: SparkSession, base: str) -> DataFrame:
    """Block-tariff price of each water meter's monthly target, as written."""
    return water.tier_expense(water_month(spark, base))


def tier_expense_chained(spark: SparkSession, base: str) -> DataFrame:
    """Block-tariff price of each monthly water target with chained bases."""
    return water.tier_expense(water_month(spark, base), chained=True)


def overview_water_expense(spark: SparkSession, base: str, year: int = DEFAULT_YEAR,
                           month: int = DEFAULT_MONTH) -> DataFrame:
    """Water month rows of one month with that month's expense."""
    return water.overview_water_expense(water.water_month_mart(water_day_of_month(spark, base, year, month)), year, month)


def night_flow_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Runs of three or more days with mostly night-time water use, per water meter (leak signal)."""
    return water.night_flow_alerts(water_day(spark, base))


def site_water_total_day(spark: SparkSession, base: str) -> DataFrame:
    """All water meters of a site summed per day."""
    return water.site_water_total_day(water_day(spark, base), Tables(spark, base).meters)


def site_monthly_bill(spark: SparkSession, base: str) -> DataFrame:
    """Monthly electricity plus water bill per site."""
    return water.site_monthly_bill(month_mart(spark, base), water_month(spark, base), Tables(spark, base).meters)


# ---------------------------------------------------------------- targets

def parse_target_requests(spark: SparkSession, base: str, zone: str = "UTC") -> DataFrame:
    """Electric target requests parsed into entries, resolved or with a reject reason."""
    t = Tables(spark, base)
    return targets.parse_target_requests(t.target_requests, t.meters, zone)


def load_electric_targets(spark: SparkSession, base: str, zone: str = "UTC") -> DataFrame:
    """Load every target request into this run's copy of the stored targets; return the appended rows."""
    t = Tables(spark, base)
    folder = run_dir(spark, "load_electric_targets")
    write_parquet(t.electric_targets, f"{folder}/electric_targets")
    return targets.load_electric_targets(t.target_requests, t.meters, f"{folder}/electric_targets",
                                         f"{folder}/load_log", f"{folder}/rejects", f"{folder}/ledger", zone)


def target_series_water(spark: SparkSession, base: str) -> DataFrame:
    """Each water target request expanded to its inclusive days."""
    return targets.target_series_water(Tables(spark, base).water_target_requests)


def load_water_targets(spark: SparkSession, base: str) -> DataFrame:
    """Load every water target request into this run's copy of the stored targets; return the appended rows."""
    t = Tables(spark, base)
    folder = run_dir(spark, "load_water_targets")
    write_parquet(t.water_targets, f"{folder}/water_targets")
    return targets.load_water_targets(t.water_target_requests, t.meters, f"{folder}/water_targets",
                                      f"{folder}/load_log", f"{folder}/rejects", f"{folder}/ledger")


def delete_targets(spark: SparkSession, base: str) -> DataFrame:
    """Apply every delete request to this run's copies of the target tables; return the rows left in them."""
    t = Tables(spark, base)
    folder = run_dir(spark, "delete_targets")
    electric, water_path = f"{folder}/electric_targets", f"{folder}/water_targets"
    write_parquet(t.electric_targets, electric)
    write_parquet(t.water_targets, water_path)
    targets.apply_target_deletes(spark, t.target_deletes, t.meters, electric, water_path, f"{folder}/invalid_requests")
    return targets.all_targets(spark.read.schema(ELECTRIC_TARGETS).parquet(electric),
                               spark.read.schema(WATER_TARGETS).parquet(water_path))


def delete_preview_by_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Stored targets each delete request would remove, counted per request."""
    t = Tables(spark, base)
    return targets.delete_preview(t.electric_targets, t.water_targets, t.target_deletes, t.meters)


def _target_log(spark: SparkSession, base: str, job: str) -> str:
    """Record the stored targets and all requests in a log of this run; return its folder."""
    t, folder = Tables(spark, base), run_dir(spark, job)
    target_log.record_requests(spark, folder, t.meters, targets.all_targets(t.electric_targets, t.water_targets),
                               t.target_requests, t.water_target_requests, t.target_deletes)
    return folder


def replay_target_requests(spark: SparkSession, base: str) -> DataFrame:
    """Apply all load and delete requests in order of arrival; write and return the targets standing at the end."""
    folder = _target_log(spark, base, "replay_target_requests")
    target_log.publish_targets(spark, folder, Tables(spark, base).meters)
    return target_log.read_targets(spark, folder)


def target_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Every target that ever stood, with the requests that loaded and deleted it, and when."""
    return target_log.read_history(spark, _target_log(spark, base, "target_change_history"), Tables(spark, base).meters)


def _utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def target_history_at(spark: SparkSession, base: str, moment: str = DEFAULT_CLOSE) -> DataFrame:
    """All targets that stood at a past time (UTC), with the request that loaded each."""
    history = target_change_history(spark, base)
    return target_log.standing_at(history, _utc(moment)).drop("deleted_by", "until_ts")


def report_changes_since(spark: SparkSession, base: str, moment: str = DEFAULT_CLOSE) -> DataFrame:
    """Monthly electric figures as a report showed them at a past time (UTC), and as they are now."""
    t = Tables(spark, base)
    return past_reports.report_changes_since(t.meter_readings, t.meters, target_change_history(spark, base), _utc(moment))


def planning_targets(spark: SparkSession, base: str) -> DataFrame:
    """Electric target calendar with formatted date-time, in time order."""
    return targets.planning_targets(Tables(spark, base).electric_targets)


def planning_water_targets(spark: SparkSession, base: str) -> DataFrame:
    """Water target calendar with formatted date-time, in time order."""
    return targets.planning_water_targets(Tables(spark, base).water_targets)


def dedupe_targets(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite this run's copy of the electric targets without exact repeats; return it."""
    path = f"{run_dir(spark, 'dedupe_targets')}/electric_targets"
    write_parquet(Tables(spark, base).electric_targets, path)
    targets.rewrite_deduped_targets(spark, path)
    return spark.read.schema(ELECTRIC_TARGETS).parquet(path)


def target_split_check(spark: SparkSession, base: str) -> DataFrame:
    """Stored electric targets whose parts break the 11:13 split."""
    return targets.target_split_check(Tables(spark, base).electric_targets)


def target_day_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Electric meter-days posted more than once with different figures."""
    return targets.target_day_conflicts(Tables(spark, base).electric_targets)


# ---------------------------------------------------------------- devices

def device_notifications_feed(spark: SparkSession, base: str) -> DataFrame:
    """The notification list; a table that cannot be read gives an empty list."""
    try:
        # Stored first, so that damage anywhere in the table shows here and not in what the caller does next.
        feed = devices.notification_feed(Tables(spark, base).device_notifications)
        return _written(spark, feed, "device_notifications_feed")
    except (PySparkException, Py4JJavaError):
        return devices.notification_feed(spark.createDataFrame([], DEVICE_NOTIFICATIONS))


def notification_code_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Per notification code and month: notifications, affected meters, unacknowledged share."""
    return devices.notification_code_frequency(Tables(spark, base).device_notifications)


def device_alarm_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily device notification counts per meter and severity, with open ones."""
    return devices.alarm_summary(Tables(spark, base).device_notifications)


def device_outage_sessions(spark: SparkSession, base: str, gap_minutes: float = 30.0) -> DataFrame:
    """Error incidents per meter, separated by quiet gaps."""
    return devices.outage_sessions(Tables(spark, base).device_notifications, gap_minutes)


def outage_gap_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Error incidents that overlap a reading gap of the same meter: logger outages rather than low use."""
    return devices.outage_gap_overlap(device_outage_sessions(spark, base), reading_gap_report(spark, base))


def alarm_early_signs(spark: SparkSession, base: str, days: float = 7.0) -> DataFrame:
    """Which notification codes tend to precede a failure of the same meter."""
    return devices.alarm_early_signs(Tables(spark, base).device_notifications, days)


def alarm_consumption_context(spark: SparkSession, base: str) -> DataFrame:
    """Each error notification of an electric meter with that day's use."""
    t = Tables(spark, base)
    return devices.alarm_consumption_context(t.device_notifications, t.meters, day_mart(spark, base))


# ---------------------------------------------------------------- fleet

def approx_reporting_meters_day(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct reporting meters per day, with exact row counts."""
    return fleet.approx_reporting_meters_day(Tables(spark, base).meter_readings)


def approx_heavy_meters(spark: SparkSession, base: str, share: float = 0.05) -> DataFrame:
    """Meters producing an outsized share of a month's readings."""
    return fleet.heavy_meters(Tables(spark, base).meter_readings, share)


def usage_summary_periods(spark: SparkSession, base: str) -> DataFrame:
    """Reporting electric meters and typical daily use of every month, quarter and year, from stored summaries."""
    folder = run_dir(spark, "usage_summaries")
    totals = _written(spark, day_mart(spark, base).select("meter_id", "day", "total"), "usage_totals")
    summaries.renew_summaries(spark, folder, totals)
    return summaries.usage_of_periods(spark, folder)


def load_profile_clusters(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Meters clustered by their normalised 24-hour load profile."""
    return fleet.load_profile_clusters(hourly(spark, base), k)


def daily_consumption_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next month's daily use per electric meter, proposed as targets."""
    return fleet.daily_consumption_forecast(day_mart(spark, base))


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The daily forecast tested on the last known month, beside a naive forecast."""
    totals = day_mart(spark, base).where("total is not null").select("meter_id", "day", "total")
    return fleet.forecast_backtest(_written(spark, totals, "forecast_backtest"))


# ---------------------------------------------------------------- diagnosis

def expense_gap_causes(spark: SparkSession, base: str) -> DataFrame:
    """Gap between actual and target electricity expense, split into more use and costlier hours."""
    return diagnosis.expense_gap_causes(day_mart(spark, base))


def site_peak_contribution(spark: SparkSession, base: str, factor: float = 100.0) -> DataFrame:
    """Each site's hour of highest demand per month and every meter's part in it, without spikes."""
    rows = readings.read_screened(spark, _screened(spark, base, factor), spike=False)
    hours = _written(spark, readings.hourly_consumption(rows), "screened_hours")
    return diagnosis.site_peak_contribution(hours, Tables(spark, base).meters)


def level_shift_dates(spark: SparkSession, base: str) -> DataFrame:
    """The day from which an electric meter's daily use moved to another level."""
    return diagnosis.level_shift_dates(_written(spark, day_mart(spark, base), "level_shift_days"))


def estimate_missing_days(spark: SparkSession, base: str) -> DataFrame:
    """An unbroken daily series per electric meter, with days lacking readings estimated and marked."""
    return diagnosis.estimate_missing_days(_written(spark, day_mart(spark, base), "measured_days"))


def propose_target_requests(spark: SparkSession, base: str) -> DataFrame:
    """Write next month's forecast as one target request per site for review, and the meters that none can address."""
    t, folder = Tables(spark, base), run_dir(spark, "proposed_requests")
    write_parquet(daily_consumption_forecast(spark, base), f"{folder}/forecast")
    forecast = spark.read.parquet(f"{folder}/forecast")
    left_out = diagnosis.addressable_meters(t.meters).where("not addressable").join(forecast, "meter_id", "left_semi")
    write_parquet(left_out.drop("addressable"), f"{folder}/not_addressable")
    write_parquet(diagnosis.propose_target_requests(forecast, t.meters), f"{folder}/requests")
    return spark.read.parquet(f"{folder}/requests")


# ---------------------------------------------------------------- dashboard jobs

def overview_report(spark: SparkSession, base: str, year: int = DEFAULT_YEAR,
                    month: int = DEFAULT_MONTH) -> DataFrame:
    """The monthly overview job as JSON rows per section."""
    wd = water_day_of_month(spark, base, year, month)
    return reports.as_sections(reports.overview_report(day_mart_of_month(spark, base, year, month), wd,
                                                       water.water_month_mart(wd), year, month))


def publish_reporting_marts(spark: SparkSession, base: str) -> DataFrame:
    """Build and publish the day and month marts together; return their control totals."""
    t, folder = Tables(spark, base), run_dir(spark, "reporting_marts")
    marts.publish_marts(t.meter_readings, t.meters, t.electric_targets, t.water_targets, folder)
    return marts.control_totals(spark, folder)


def electric_dashboard(spark: SparkSession, base: str, grain: str = "day") -> DataFrame:
    """The electricity dashboard job as JSON rows per section."""
    t = Tables(spark, base)
    dm = day_mart(spark, base)
    return reports.as_sections(reports.electric_dashboard(dm, energy.energy_month_mart(dm), t.meters,
                                                          t.meter_readings, grain))


def consumption_report(spark: SparkSession, base: str, grain: str = "month") -> DataFrame:
    """The consumption report job as JSON rows per section."""
    t = Tables(spark, base)
    return reports.as_sections(reports.consumption_report(day_mart(spark, base), t.meters, t.meter_readings, grain))


def water_dashboard(spark: SparkSession, base: str, grain: str = "month") -> DataFrame:
    """The water dashboard job as JSON rows per section."""
    wd = water_day(spark, base)
    return reports.as_sections(reports.water_dashboard(wd, water.water_month_mart(wd), grain))


def _with_latest(spark: SparkSession, base: str, series: DataFrame, job: str) -> DataFrame:
    """Write a dashboard's series and, as a second result, each electric meter's latest reading; return the series."""
    t, folder = Tables(spark, base), run_dir(spark, job)
    write_parquet(reports.latest_electric_readings(t.meter_readings, t.meters), f"{folder}/latest")
    write_parquet(series, f"{folder}/series")
    return spark.read.parquet(f"{folder}/series").select(*series.columns)


def consumption_report_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily use, expense and month-to-date columns of each electric meter and each site."""
    series = energy.consumption_series_day(day_mart(spark, base), Tables(spark, base).meters)
    return _with_latest(spark, base, series, "consumption_report_day")


def electric_dashboard_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly use, expense and year-to-date columns of each electric meter and each site."""
    series = energy.electric_series_month(month_mart(spark, base), Tables(spark, base).meters)
    return _with_latest(spark, base, series, "electric_dashboard_month")


def site_report_month_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Month roll-up of each site's total with actual and target expense."""
    return energy.site_report_month_rollup(day_mart(spark, base), Tables(spark, base).meters)


def water_dashboard_day(spark: SparkSession, base: str) -> DataFrame:
    """Each water meter's days with running totals and the error against target."""
    return water.water_series_day(water_day(spark, base))


def tariff_scenario_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly electricity expense with on-peak hours from 9 to 21, beside today's."""
    return energy.tariff_scenario_month(valid(spark, base), Tables(spark, base).meters)


def export_report_json(spark: SparkSession, base: str) -> DataFrame:
    """Write the month consumption report as JSON lines; return the written lines."""
    t = Tables(spark, base)
    results = reports.consumption_report(day_mart(spark, base), t.meters, t.meter_readings, "month")
    paths = reports.export_json(results, run_dir(spark, "export_report_json"))
    from functools import reduce
    from pyspark.sql import functions as F
    parts = [spark.read.text(p).select(F.lit(name).alias("section"), F.col("value").alias("line"))
             for name, p in paths.items()]
    return reduce(DataFrame.unionByName, parts)
