"""Streaming jobs over the reading and notification feeds.

Each job reads a folder that receives Parquet files in arrival order, keeps
its checkpoint under ``out_root/_checkpoint`` and its output tables under
``out_root``. Running a job again resumes from the checkpoint; replayed
micro-batches rewrite what they wrote before (see ``common``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.functions.calendar import utc_day
from wattleaf.functions.codes import norm_lower
from wattleaf.operators.latest import latest_by
from wattleaf.operators.tables import live_partitions, path_exists, publish_partitions, read_live
from wattleaf.plans import maintenance
from wattleaf.plans.readings import READING_COLUMNS, current_versions, passes_row_rules, registered
from wattleaf.sources.sinks import write_parquet
from wattleaf.streaming.common import epoch_upsert, read_upserted, run_to_end, table_stream

_HOUR = 3_600_000_000
ID_BLOCK = 1 << 20
CURRENT_DDL = ("reading_id long, meter_id long, ts timestamp, units double, status string, received_at timestamp, "
               "kind string, block long")
DAILY_DDL = "meter_id long, day date, units decimal(38,12), readings long, kind string, block long"


def _by_day(versions: DataFrame, sign: int) -> DataFrame:
    """What valid reading versions add to their meter's day, or take from it."""
    day = utc_day("ts")
    return versions.where(passes_row_rules()).select(
        "meter_id", day.alias("day"), (F.col("units").cast("decimal(38,12)") * sign).cast("decimal(38,12)").alias("units"),
        F.lit(sign).cast("long").alias("readings"))


def readings_daily(spark: SparkSession, source: str, meters: DataFrame, out_root: str,
                   lateness_hours: int = 48, files_per_batch: int = 1) -> DataFrame:
    """Daily units and clean reading counts per meter, from a reading feed.

    Rows received more than ``lateness_hours`` after their ``ts`` (or without
    ``ts``) are ignored. The job keeps the current version of each reading, in blocks of
    neighbouring ids, and the totals of each day, by month. When a newer version arrives, the old one is taken
    back from its day and meter and the new one is added to its own, so a reading counts once wherever corrections move
    it. Blocks and months that a micro-batch changes are written anew and go live together, with one
    record. A replayed micro-batch finds its versions current and changes nothing. Totals are decimal, so they do not
    depend on the order of arrival.
    """
    state = f"{out_root}/daily"
    bound = F.lit(lateness_hours * _HOUR)
    stream = table_stream(spark, source, "meter_readings", files_per_batch)
    accepted = stream.where(F.col("ts").isNotNull()
                            & ((F.unix_micros("received_at") - F.unix_micros("ts")) <= bound))
    block = F.floor(F.col("reading_id") / ID_BLOCK).cast("long")
    month = (F.year("day") * 12 + F.month("day")).cast("long")

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*READING_COLUMNS).persist()
        blocks = [f"kind=current/block={r[0]}" for r in rows.select(block).distinct().collect()]
        old = read_live(spark, state, CURRENT_DDL, blocks).select(*READING_COLUMNS)
        ids = rows.select("reading_id").distinct()
        merged = current_versions(old.unionByName(rows)).persist()
        changes = (_by_day(old.join(ids, "reading_id", "left_semi"), -1)
                   .unionByName(_by_day(merged.join(ids, "reading_id", "left_semi"), 1))
                   .groupBy("meter_id", "day").agg(F.sum("units").alias("units"), F.sum("readings").alias("readings"))
                   .where("units <> 0 or readings <> 0").persist())
        try:
            months = [f"kind=daily/block={r[0]}" for r in changes.select(month).distinct().collect()]
            known = read_live(spark, state, DAILY_DDL, months).select(*changes.columns)
            daily = (known.unionByName(changes).groupBy("meter_id", "day")
                     .agg(F.sum("units").cast("decimal(38,12)").alias("units"), F.sum("readings").alias("readings"))
                     .where("readings > 0"))
            version = uuid.uuid4().hex
            for kind, table, part in (("current", merged, block), ("daily", daily, month)):
                write_parquet(table.withColumn("block", part), f"{state}/version={version}/kind={kind}", partition_by=["block"])
            publish_partitions(spark, state, version, blocks + months)
        finally:
            for frame in (rows, merged, changes):
                frame.unpersist()

    run_to_end(accepted.writeStream.foreachBatch(per_batch), f"{out_root}/_checkpoint")
    live = [part for part in live_partitions(spark, state) if part.startswith("kind=daily/")]
    return registered(read_live(spark, state, DAILY_DDL, live), meters).select(
        "meter_id", "day", F.col("units").cast("double").alias("units"), "readings")


LATEST_COLUMNS = ["meter_id", "reading_id", "ts", "units", "status", "received_at"]
LATEST_SCHEMA = "meter_id long, reading_id long, ts timestamp, units double, status string, received_at timestamp"


def latest_reading(spark: SparkSession, source: str, out_root: str, files_per_batch: int = 1) -> DataFrame:
    """Each meter's stored row with the greatest reading_id (then latest received_at).

    A streaming aggregate of ``max(struct(reading_id, received_at, ...))`` per
    meter: its state is one row per meter. The output table holds one row per meter too, replaced as a whole.
    """
    stream = table_stream(spark, source, "meter_readings", files_per_batch)
    latest = stream.groupBy("meter_id").agg(F.max(F.struct(
        "reading_id", "received_at", "ts", "units", "status")).alias("_m"))
    rows = latest.select("meter_id", *[F.col(f"_m.{c}").alias(c) for c in
                                       ["reading_id", "ts", "units", "status", "received_at"]])
    out, part = f"{out_root}/latest", "part=0"

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        both = read_live(spark, out, f"{LATEST_SCHEMA}, part int").select(*LATEST_COLUMNS).unionByName(batch)
        version = uuid.uuid4().hex
        write_parquet(latest_by(both, ["meter_id"], ["reading_id", "received_at"], LATEST_COLUMNS), f"{out}/version={version}/{part}")
        publish_partitions(spark, out, version, [part])

    run_to_end(rows.select(*LATEST_COLUMNS).writeStream.outputMode("update").foreachBatch(per_batch), f"{out_root}/_checkpoint")
    return read_live(spark, out, f"{LATEST_SCHEMA}, part int").select(*LATEST_COLUMNS)


def device_alert_counts(spark: SparkSession, source: str, out_root: str, files_per_batch: int = 1) -> DataFrame:
    """Hourly error and critical notification counts per meter from a notification feed.

    Deduplication by notification_id (of these severities only) and the hourly counts are streaming state
    (no watermark, so no row is dropped for lateness; on large feeds use the
    RocksDB state store provider). Updated (meter, hour) counts are upserted.
    """
    stream = table_stream(spark, source, "device_notifications", files_per_batch)
    rows = (stream.where(F.col("ts").isNotNull()).withColumn("severity", norm_lower("severity"))
            .where(F.col("severity").isin("error", "critical")).dropDuplicates(["notification_id"]))
    counts = rows.groupBy("meter_id", F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.when(F.col("severity") == "error", 1)).alias("errors"),
        F.count(F.when(F.col("severity") == "critical", 1)).alias("criticals"))
    counts = counts.select("meter_id", F.col("w.start").alias("window_start"), "errors", "criticals")
    out = f"{out_root}/counts"
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(epoch_upsert(out)), f"{out_root}/_checkpoint")
    cols = ["meter_id", "window_start", "errors", "criticals"]
    return read_upserted(spark, out, ["meter_id", "window_start"], cols,
                         "meter_id long, window_start timestamp, errors long, criticals long")


def ingest_monitor(spark: SparkSession, source: str, out_root: str, files_per_batch: int = 1) -> DataFrame:
    """Per UTC hour of arrival: rows, and rows failing basic checks, as a streaming aggregate."""
    stream = table_stream(spark, source, "meter_readings", files_per_batch)
    late = F.col("ts").isNotNull() & ((F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(24 * _HOUR))
    counts = stream.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"),
        F.count(F.when(F.col("units").isNull(), 1)).alias("null_units"),
        F.count(F.when(F.col("units") < 0, 1)).alias("negative_units"),
        F.count(F.when(late, 1)).alias("late"))
    counts = counts.select(F.col("w.start").alias("hour_start"), "n_rows", "null_ts", "null_units",
                           "negative_units", "late")
    out = f"{out_root}/monitor"
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(epoch_upsert(out)), f"{out_root}/_checkpoint")
    cols = ["hour_start", "n_rows", "null_ts", "null_units", "negative_units", "late"]
    return read_upserted(spark, out, ["hour_start"], cols,
                         "hour_start timestamp, n_rows long, null_ts long, null_units long, negative_units long, late long")


ALERT_COLUMNS = ["meter_id", "year", "month", "first_day", "cumu_total", "cumu_target"]
ALERT_SCHEMA = "meter_id long, year int, month int, first_day date, cumu_total double, cumu_target double"


def first_breaches(mart: DataFrame) -> DataFrame:
    """Per meter and month the first day on which month-to-date use exceeds the month-to-date target."""
    breach = mart.where(F.col("cumu_total") > F.col("cumu_target"))
    return latest_by(breach.select("meter_id", "year", "month", F.col("day").alias("first_day"), "cumu_total", "cumu_target"),
                     ["meter_id", "year", "month"], ["first_day"], ALERT_COLUMNS, smallest=True)


def target_breach(spark: SparkSession, source: str, meters: DataFrame, targets: DataFrame, out_root: str,
                  files_per_batch: int = 1) -> DataFrame:
    """The first day each month on which a meter's month-to-date use exceeds its target, from a reading feed.

    Each micro-batch refreshes the touched meter-months of a day mart kept
    under ``out_root`` (the incremental refresh of ``maintenance``), then appends to the table ``alerts``
    the meter-months of these months that breach for the first time. An alert is emitted once and never
    withdrawn (see ``raised_alerts``). A replayed micro-batch rewrites only its own alerts.

    Returns the breaches that stand in the mart now, so corrections may have moved or removed some that were alerted.
    """
    alerts = f"{out_root}/alerts"
    stream = table_stream(spark, source, "meter_readings", files_per_batch)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*READING_COLUMNS).persist()
        try:
            earlier = [b for b in maintenance.committed(spark, out_root) if b < epoch_id]
            maintenance.write_batch(rows, out_root, epoch_id)
            months = maintenance.refresh_day_mart(spark, rows, meters, targets, out_root, earlier)
            maintenance.commit(spark, out_root, epoch_id)
            fresh = first_breaches(maintenance.read_mart(spark, out_root, months))
            if path_exists(spark, alerts):
                raised = (spark.read.schema(f"{ALERT_SCHEMA}, epoch long").parquet(alerts)
                          .where(F.col("epoch") < epoch_id).select("meter_id", "year", "month"))
                fresh = fresh.join(raised, ["meter_id", "year", "month"], "left_anti")
            epoch_upsert(alerts)(fresh, epoch_id)
        finally:
            rows.unpersist()

    run_to_end(stream.writeStream.foreachBatch(per_batch), f"{out_root}/_checkpoint")
    return first_breaches(maintenance.read_mart(spark, out_root))


def raised_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """The alert emission log of ``target_breach``: each alert as first raised."""
    return read_upserted(spark, f"{out_root}/alerts", ["meter_id", "year", "month"], ALERT_COLUMNS,
                         ALERT_SCHEMA, first=True)
