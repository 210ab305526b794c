"""Device notification jobs: the feed, daily alarm counts, incidents, and the
consumption context of error notifications.

Notifications are re-sent (rows equal in ``notification_id`` are copies), so
every count first keeps one row per id. Severities are typed in mixed case and
compared trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattleaf.functions.calendar import utc_day, utc_text
from wattleaf.functions.codes import norm_lower, trimmed
from wattleaf.operators.intervals import overlapping_spans
from wattleaf.operators.sequences import gap_sessions, next_event
from wattleaf.plans.energy import meters_of_kind

NOTIFICATION_COLUMNS = ["notification_id", "meter_id", "ts", "severity", "code", "message", "acknowledged"]


def notifications_once(notifications: DataFrame) -> DataFrame:
    """One row per notification_id (copies collapse)."""
    return notifications.select(*NOTIFICATION_COLUMNS).dropDuplicates(["notification_id"])


def notification_feed(notifications: DataFrame) -> DataFrame:
    """Every stored notification with its UTC date-time text."""
    return notifications.select(*NOTIFICATION_COLUMNS, utc_text("ts").alias("fdatetime"))


def alarm_summary(notifications: DataFrame) -> DataFrame:
    """Per meter, UTC day and severity: notifications and the unacknowledged ones."""
    rows = notifications_once(notifications).where(F.col("ts").isNotNull())
    return rows.groupBy("meter_id", utc_day("ts").alias("day"), norm_lower("severity").alias("severity")).agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count(F.when(~F.coalesce(F.col("acknowledged"), F.lit(False)), 1)).alias("open"))


def error_notifications(notifications: DataFrame) -> DataFrame:
    """Distinct error and critical notifications with a timestamp, severity normalised."""
    rows = notifications_once(notifications).where(F.col("ts").isNotNull())
    rows = rows.withColumn("severity", norm_lower("severity"))
    return rows.where(F.col("severity").isin("error", "critical"))


def outage_sessions(notifications: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Error incidents per meter: notifications at most ``gap_minutes`` apart form one."""
    rows = gap_sessions(error_notifications(notifications), ["meter_id"], "ts", gap_minutes * 60.0)
    return rows.groupBy("meter_id", "session_start").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("notifications"),
        F.count(F.when(F.col("severity") == "critical", 1)).alias("critical")).drop("session_start")


def outage_gap_overlap(incidents: DataFrame, gaps: DataFrame) -> DataFrame:
    """Error incidents and reading gaps of the same meter that overlap, with the hours both cover."""
    pairs = overlapping_spans(incidents.select("meter_id", "start_ts", "end_ts", "notifications"),
                              gaps.select("meter_id", "gap_start", "gap_end"), ["meter_id"],
                              ("start_ts", "end_ts"), ("gap_start", "gap_end"))
    return pairs.select("meter_id", "start_ts", "end_ts", "notifications", "gap_start", "gap_end",
                        (F.col("overlap_seconds") / 3600.0).alias("overlap_hours"))


def alarm_early_signs(notifications: DataFrame, days: float = 7.0) -> DataFrame:
    """Per code of a warning: how often the same meter failed soon after, and how long that took on average.

    Notifications of severity error or critical are failures, all others warnings. A warning is followed if a failure
    comes later than it, by ``days`` at most. ``overall_share`` is the share over all codes, to compare with.
    """
    rows = notifications_once(notifications).where("ts is not null").select(
        "notification_id", "meter_id", "ts", F.upper(trimmed("code")).alias("code"), norm_lower("severity").alias("severity"))
    failed = F.coalesce(F.col("severity").isin("error", "critical"), F.lit(False))
    # The next failure strictly after a warning is the first one a microsecond later or after that.
    warnings = rows.where(~failed).withColumn("after", F.timestamp_micros(F.unix_micros("ts") + 1))
    failures = rows.where(failed).select("meter_id", F.col("ts").alias("failed_at"), "notification_id")
    following = next_event(warnings.select("meter_id", "after").distinct(), "after", failures, "failed_at",
                           "notification_id", ["meter_id"]).select("meter_id", "after", "failed_at")
    hours = (F.unix_micros("failed_at") - F.unix_micros("ts")) / 3_600_000_000.0
    soon = F.when(hours <= days * 24, hours)
    per_code = (warnings.join(following, ["meter_id", "after"], "left").groupBy("code")
                .agg(F.count("*").alias("warnings"), F.count(soon).alias("followed"), F.avg(soon).alias("mean_lead_hours")))
    everything = Window.partitionBy(F.lit(0))  # one row for each code
    return per_code.select("code", "warnings", "followed", (F.col("followed") / F.col("warnings")).alias("share"),
                           (F.sum("followed").over(everything) / F.sum("warnings").over(everything)).alias("overall_share"),
                           "mean_lead_hours")


def alarm_consumption_context(notifications: DataFrame, meters: DataFrame, day_mart: DataFrame) -> DataFrame:
    """Each error notification of an electric meter with that day's and the previous day's use."""
    electric = meters_of_kind(meters, "electric").select("meter_id")
    rows = (error_notifications(notifications).join(electric, "meter_id", "left_semi")
            .withColumn("day", utc_day("ts")))
    today = day_mart.select("meter_id", "day", "total", "total_target")
    before = day_mart.select("meter_id", F.date_add("day", 1).alias("day"), F.col("total").alias("prev_total"))
    return (rows.join(today, ["meter_id", "day"], "left").join(before, ["meter_id", "day"], "left")
            .select("notification_id", "meter_id", "day", "severity", "total", "total_target", "prev_total"))


def hourly_alert_counts(notifications: DataFrame) -> DataFrame:
    """Per meter and UTC hour: error and critical notification counts (batch form)."""
    rows = error_notifications(notifications)
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return rows.groupBy("meter_id", start.alias("window_start")).agg(
        F.count(F.when(F.col("severity") == "error", 1)).alias("errors"),
        F.count(F.when(F.col("severity") == "critical", 1)).alias("criticals"))


def notification_code_frequency(notifications: DataFrame) -> DataFrame:
    """Per notification code and UTC month: notifications, affected meters and the unacknowledged share.

    Codes are compared trimmed and upper-cased; each notification_id counts
    once; notifications without ts are left out. Finds noisy loggers.
    """
    rows = notifications_once(notifications).where(F.col("ts").isNotNull())
    day = utc_day("ts")
    agg = rows.groupBy(F.upper(F.trim("code")).alias("code"), F.year(day).cast("int").alias("year"),
                       F.month(day).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("notifications"), F.countDistinct("meter_id").alias("meters"),
        F.count(F.when(~F.coalesce(F.col("acknowledged"), F.lit(False)), 1)).alias("_open"))
    return agg.select("code", "year", "month", "notifications", "meters",
                      (F.col("_open") / F.col("notifications")).alias("open_share"))
