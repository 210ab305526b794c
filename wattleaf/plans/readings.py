"""Reading-level jobs: versioning, validation, ingest, and feed-quality reports.

The head-end system re-uploads readings (exact repeats) and corrects them (a
later row with the same ``reading_id``). The *current version* of a reading is
its row with the latest ``received_at``; rows equal in ``reading_id`` and
``received_at`` are copies. A current version is *clean* when it has a
timestamp, non-negative units, a registered meter and a status other than
ERR. Every reading report starts from these two definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wattleaf.functions.calendar import days_in_month, in_utc_month, month_int, utc_day, utc_hour, year_int
from wattleaf.functions.codes import norm_lower, norm_upper
from wattleaf.functions.tariff import DEFAULT_TARIFF, ONPEAK_FIRST_HOUR, ONPEAK_LAST_HOUR, Tariff
from wattleaf.operators.latest import latest_by
from wattleaf.operators.quantiles import exact_median
from wattleaf.operators.sequences import consecutive_gaps
from wattleaf.sources.sinks import write_parquet

SCREENED_DDL = ("reading_id long, meter_id long, ts timestamp, units double, status string, received_at timestamp, "
                "median_units double, spike boolean")
READING_COLUMNS = ["reading_id", "meter_id", "ts", "units", "status", "received_at"]


def validation_rules() -> list[tuple[str, Column]]:
    """Validation rules in the order they are reported: (reason, failing condition)."""
    return [
        ("null_ts", F.col("ts").isNull()),
        ("null_units", F.col("units").isNull()),
        ("negative_units", F.col("units") < 0),
        ("unknown_meter", F.col("_known").isNull()),
        ("error_status", F.coalesce(norm_upper("status") == F.lit("ERR"), F.lit(False))),
    ]


def _in_order_of_arrival() -> WindowSpec:
    """The versions of each reading. Rows tied on received_at are copies; the remaining order only fixes which comes last."""
    return Window.partitionBy("reading_id").orderBy(F.col("received_at").asc(), F.col("ts").asc_nulls_first(),
                                                    F.col("units").asc_nulls_first(), F.col("status").asc_nulls_first())


def marked_versions(readings: DataFrame) -> DataFrame:
    """All versions; ``newest`` marks the one that ``current_versions`` picks of each reading."""
    return readings.select(*READING_COLUMNS).withColumn("newest", F.lead(F.lit(1)).over(_in_order_of_arrival()).isNull())


def _version_pick(readings: DataFrame, newest: bool) -> DataFrame:
    """One row per reading_id: the newest (or first) received version.

    ``reading_id`` is nearly unique and never hot, so this is a window: one
    shuffle by reading_id and one sort on the reduce side; the kept row is the
    one with no next (or no previous) row. A rank filter would make Spark add
    a map-side sort as well, and an aggregate of the whole row plans as a
    sort-based aggregate on both sides; with nothing to combine, both only
    cost.
    """
    w = _in_order_of_arrival()
    edge = F.lead(F.lit(1)).over(w) if newest else F.lag(F.lit(1)).over(w)
    return (readings.select(*READING_COLUMNS).withColumn("_edge", edge)
            .where(F.col("_edge").isNull()).drop("_edge"))


def current_versions(readings: DataFrame) -> DataFrame:
    """One row per reading_id: the version with the latest received_at."""
    return _version_pick(readings, newest=True)


def first_versions(readings: DataFrame) -> DataFrame:
    """One row per reading_id: the version received first."""
    return _version_pick(readings, newest=False)


def _with_reason(current: DataFrame, meters: DataFrame) -> DataFrame:
    known = meters.select("meter_id", F.lit(True).alias("_known")).dropDuplicates(["meter_id"])
    judged = current.join(known, "meter_id", "left")
    reason = F.lit(None).cast("string")
    for name, failed in reversed(validation_rules()):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return judged.withColumn("reason", reason)


def passes_row_rules() -> Column:
    """All rules but the registry check."""
    return (F.col("ts").isNotNull() & F.col("units").isNotNull() & (F.col("units") >= 0)
            & ~F.coalesce(norm_upper("status") == F.lit("ERR"), F.lit(False)))


def valid_versions(readings: DataFrame) -> DataFrame:
    """Current versions passing every rule except the registry check, status normalised.

    Jobs that aggregate per meter apply the registry check after aggregating
    (``registered``): it then joins one row per meter and day instead of one
    row per reading.
    """
    return current_versions(readings).where(passes_row_rules()).select(
        "reading_id", "meter_id", "ts", "units", norm_upper("status").alias("status"), "received_at")


def valid_versions_of_month(readings: DataFrame, year: int, month: int) -> DataFrame:
    """The ``valid_versions`` with ts in one UTC month, without reading all history.

    A correction can move a reading into or out of the month, so all versions of each reading that has one in the month are
    looked up. Both steps filter by a range that reaches the scan: of ts, then of reading_id, which grows with arrival.
    """
    in_month = readings.where(in_utc_month("ts", year, month))
    low, high = in_month.agg(F.min("reading_id"), F.max("reading_id")).first()
    near = readings.where(F.col("reading_id").between(F.lit(low).cast("long"), F.lit(high).cast("long")))
    versions = near.join(in_month.select("reading_id").distinct(), "reading_id", "left_semi")
    return valid_versions(versions).where(in_utc_month("ts", year, month))


def registered(df: DataFrame, meters: DataFrame) -> DataFrame:
    """Rows of ``df`` whose meter_id is in the registry."""
    return df.join(meters.select("meter_id"), "meter_id", "left_semi")


def clean_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Clean current versions, status trimmed and upper-cased."""
    judged = _with_reason(current_versions(readings), meters)
    return (judged.where(F.col("reason").isNull())
            .select("reading_id", "meter_id", "ts", "units", norm_upper("status").alias("status"),
                    "received_at"))


def quarantine_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Current versions that fail validation, raw values and the first failed rule."""
    judged = _with_reason(current_versions(readings), meters)
    return judged.where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")


def ingest_readings(readings: DataFrame, meters: DataFrame, clean_path: str,
                    quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean table (partitioned by UTC day) and the quarantine table.

    Both are written with overwrite of exactly the partitions present, so a
    rerun on the same input leaves the tables unchanged. The current versions
    are computed once and cached for both writes.
    """
    judged = _with_reason(current_versions(readings), meters).persist()
    try:
        clean = (judged.where(F.col("reason").isNull())
                 .select("reading_id", "meter_id", "ts", "units", norm_upper("status").alias("status"),
                         "received_at", utc_day("ts").alias("day")))
        write_parquet(clean, clean_path, partition_by=["day"])
        bad = judged.where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")
        write_parquet(bad, quarantine_path)
    finally:
        judged.unpersist()
    spark = readings.sparkSession
    written = spark.read.parquet(clean_path).select(*READING_COLUMNS)
    return written, spark.read.parquet(quarantine_path)


def latest_reading(readings: DataFrame) -> DataFrame:
    """Per meter, the stored row with the greatest reading_id (then latest received_at)."""
    return latest_by(readings.select(*READING_COLUMNS), ["meter_id"], ["reading_id", "received_at"],
                     ["meter_id", "reading_id", "ts", "units", "status", "received_at"])


def duplicate_report(readings: DataFrame) -> DataFrame:
    """Per meter: raw rows, distinct rows, exact repeats, corrected ids, null timestamps."""
    raw = readings.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"))
    distinct = readings.select(*READING_COLUMNS).distinct()
    per_id = distinct.groupBy("meter_id", "reading_id").agg(F.count(F.lit(1)).alias("_versions"))
    per_meter = per_id.groupBy("meter_id").agg(
        F.sum("_versions").alias("distinct_rows"),
        F.count(F.when(F.col("_versions") >= 2, 1)).alias("corrected_ids"))
    return (raw.join(per_meter, raw["meter_id"].eqNullSafe(per_meter["meter_id"]), "left")
            .select(raw["meter_id"], "n_rows", F.col("distinct_rows").cast("long").alias("distinct_rows"),
                    (F.col("n_rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
                    F.col("corrected_ids").cast("long").alias("corrected_ids"),
                    F.col("null_ts").cast("long").alias("null_ts")))


def orphan_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Distinct rows of meters missing from the registry, summarised per meter."""
    orphans = (readings.select(*READING_COLUMNS)
               .join(meters.select("meter_id"), "meter_id", "left_anti")
               .distinct())
    return orphans.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.sum("units").alias("units"))


def late_arrival_report(readings: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per meter and UTC month of ts: first-received versions, late ones, largest delay."""
    first = first_versions(readings).where(F.col("ts").isNotNull())
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    day = utc_day("ts")
    return (first.withColumn("_delay", delay)
            .groupBy("meter_id", year_int(day).alias("year"), month_int(day).alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("_delay") > F.lit(late_after_seconds * 1_000_000), 1)).alias("late"),
                 F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_s")))


def reading_gap_report(clean: DataFrame, threshold_hours: float = 6.0) -> DataFrame:
    """Periods longer than a threshold without a clean reading, per meter."""
    gaps = consecutive_gaps(clean, ["meter_id"], "ts", threshold_hours * 3600.0)
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(3_600_000_000.0)
    return gaps.select("meter_id", "gap_start", "gap_end", hours.alias("gap_hours"))


def hourly_consumption(clean: DataFrame) -> DataFrame:
    """Units and reading count per meter, UTC day and hour."""
    return clean.groupBy("meter_id", utc_day("ts").alias("day"), utc_hour("ts").alias("hour")).agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("readings"))


def peak_demand_day(clean: DataFrame) -> DataFrame:
    """Largest reading per meter and day, its earliest time, and the day's reading count."""
    per_day = clean.select("meter_id", utc_day("ts").alias("day"), "units", "ts")
    # max(struct(units, -ts)) picks the largest units and, among equal units, the earliest ts.
    picked = per_day.groupBy("meter_id", "day").agg(
        F.max(F.struct(F.col("units"), (-F.unix_micros("ts")).alias("neg_ts"))).alias("_peak"),
        F.count(F.lit(1)).alias("readings"))
    return picked.select("meter_id", "day", F.col("_peak.units").alias("peak_units"),
                         F.timestamp_micros(-F.col("_peak.neg_ts")).alias("peak_ts"), "readings")


def estimated_share_month(clean: DataFrame) -> DataFrame:
    """Per meter and UTC month: clean readings, estimated ones, their units and share."""
    est = F.col("status") == F.lit("EST")
    day = utc_day("ts")
    agg = clean.groupBy("meter_id", year_int(day).alias("year"), month_int(day).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(est, 1)).alias("estimated"),
        F.coalesce(F.sum(F.when(est, F.col("units"))), F.lit(0.0)).alias("units_estimated"))
    return agg.withColumn("estimated_share", F.col("estimated") / F.col("readings"))


def weekday_weekend_profile(hourly: DataFrame) -> DataFrame:
    """Mean hourly units per meter, weekday/weekend and hour."""
    dow = F.dayofweek("day")  # 1 = Sunday, 7 = Saturday
    day_type = F.when(dow.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return hourly.groupBy("meter_id", day_type.alias("day_type"), "hour").agg(
        F.avg("units").alias("avg_units"), F.count(F.lit(1)).alias("hours"))


def load_factor_month(hourly: DataFrame, meters: DataFrame) -> DataFrame:
    """Average hourly use over peak hourly use, per electric meter and month."""
    electric = meters.where(norm_lower("kind") == F.lit("electric")).select("meter_id")
    rows = hourly.join(electric, "meter_id", "left_semi")
    agg = rows.groupBy("meter_id", year_int("day").alias("year"), month_int("day").alias("month")).agg(
        F.sum("units").alias("units"), F.max("units").alias("peak_hour_units"))
    hours = days_in_month("year", "month") * F.lit(24.0)
    return agg.withColumn("load_factor", F.when(
        F.col("peak_hour_units") > 0, (F.col("units") / hours) / F.col("peak_hour_units")))


def feed_window_counts(readings: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: rows, null ts, null units, negative units, late rows."""
    hour_start = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    late = F.col("ts").isNotNull() & (
        (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(86_400 * 1_000_000))
    return readings.groupBy(hour_start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"),
        F.count(F.when(F.col("units").isNull(), 1)).alias("null_units"),
        F.count(F.when(F.col("units") < 0, 1)).alias("negative_units"),
        F.count(F.when(late, 1)).alias("late"))



def meter_status_summary(readings: DataFrame) -> DataFrame:
    """Per meter and UTC month of ts: current versions by status, before validation.

    Status is compared trimmed and upper-cased; anything other than OK, EST
    and ERR (null, '?', misspellings) counts as ``other``. Feed-quality view.
    """
    rows = current_versions(readings).where(F.col("ts").isNotNull())
    status = norm_upper("status")
    day = utc_day("ts")
    return rows.groupBy("meter_id", year_int(day).alias("year"), month_int(day).alias("month")).agg(
        F.count(F.lit(1)).alias("current"),
        F.count(F.when(status == "OK", 1)).alias("ok"),
        F.count(F.when(status == "EST", 1)).alias("est"),
        F.count(F.when(status == "ERR", 1)).alias("err"),
        F.count(F.when(~F.coalesce(status.isin("OK", "EST", "ERR"), F.lit(False)), 1)).alias("other"))


def month_close_restatement(readings: DataFrame, meters: DataFrame, close_hours: int = 48,
                            tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Units and expense per electric meter and UTC month, as known when the month closed and as known now.

    A month closes ``close_hours`` after its end. A version of a reading is what was known at the close if it had
    arrived by then and its next version had not, and what is known now if there is no next one. So one pass over the
    versions gives both figures.
    """
    order = Window.partitionBy("reading_id").orderBy(
        F.col("received_at").asc(), F.col("ts").asc_nulls_first(), F.col("units").asc_nulls_first(),
        F.col("status").asc_nulls_first())
    following = F.lead("received_at").over(order)
    versions = (readings.select(*READING_COLUMNS).withColumn("_next", following)
                .where(F.col("_next").isNull() | (F.col("_next") > F.col("received_at")))  # else a copy
                .where(passes_row_rules()))
    day = utc_day("ts")
    close = F.timestamp_seconds((F.unix_date(F.last_day(day)).cast("long") + 1) * 86_400 + close_hours * 3600)
    final = F.col("_next").isNull()
    closed = (F.col("received_at") <= close) & (final | (F.col("_next") > close))
    hour = utc_hour("ts")
    rate = F.when(hour.between(ONPEAK_FIRST_HOUR, ONPEAK_LAST_HOUR), tariff.on_peak).otherwise(tariff.off_peak)
    known = {"closed": closed, "final": final}
    zero = F.lit(0.0)
    totals = (versions.where(closed | final).groupBy("meter_id", year_int(day).alias("year"), month_int(day).alias("month"))
              .agg(*[F.count(F.when(when, 1)).alias(f"{name}_readings") for name, when in known.items()],
                   *[F.coalesce(F.sum(F.when(when, F.col("units"))), zero).alias(f"{name}_units") for name, when in known.items()],
                   *[F.coalesce(F.sum(F.when(when, F.col("units") * rate)), zero).alias(f"{name}_expense")
                     for name, when in known.items()]))
    return totals.join(meters.where(norm_lower("kind") == "electric").select("meter_id"), "meter_id", "left_semi")


def with_usual_level(clean: DataFrame) -> DataFrame:
    """Clean readings with median_units: the exact median of their meter's positive units (null without any)."""
    usual = exact_median(clean.where("units > 0"), "meter_id", "units").withColumnRenamed("median", "median_units")
    return clean.join(usual, "meter_id", "left").select(*clean.columns, "median_units")


def write_screened(clean: DataFrame, path: str, factor: float = 100.0) -> None:
    """Write clean readings split by ``spike``: units above ``factor`` times their meter's median, or not."""
    spike = F.coalesce(F.col("units") > F.lit(float(factor)) * F.col("median_units"), F.lit(False))
    write_parquet(with_usual_level(clean).withColumn("spike", spike), path, partition_by=["spike"])


def read_screened(spark: SparkSession, path: str, spike: bool) -> DataFrame:
    """The spikes, or the readings without them."""
    rows = spark.read.schema(SCREENED_DDL).parquet(path)
    return rows.where(F.col("spike") == spike).drop("spike")
