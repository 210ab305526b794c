"""Batch-by-batch maintenance of the clean readings table and the electric day mart.

Readings arrive in batches ordered by ``received_at``. Both jobs keep:

- a *version log*: every raw row of every merged batch, partitioned by
  ``id_block`` (``reading_id`` div a block size) and ``batch_hi`` (the batch's
  inclusive upper bound of ``received_at`` in epoch microseconds). A batch is
  written with dynamic partition overwrite, so replaying it rewrites the same
  files with the same rows. Partitioning by id block lets the lookup of older
  versions of a batch's readings read only the blocks those ids fall in.
- a *commit table*, one row per merged batch, written after the batch's
  partitions are in place. A restarted run resumes after the last commit; a
  batch that was written but not committed is simply merged again.

Per batch, only the partitions touched by the batch are recomputed: months of
the clean and quarantine tables (from the batch and the older versions of its
readings, found through the id-block partitions of the log), then the touched
meter-months of the day mart (from those clean months only). Each is written
as a new version of its partitions, which one record then makes live (see
``publish_partitions``): a stop at any moment leaves the old partitions live.
The result after all batches equals the one-shot jobs over the whole input.

Targets have no arrival time. The mart keeps a fingerprint of the targets of each
meter-month, and treats months whose fingerprint changed as touched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.functions.calendar import month_int, utc_day, year_int
from wattleaf.operators.tables import path_exists, publish_partitions, read_live
from wattleaf.plans.energy import DAY_MART_COLUMNS, energy_day_mart
from wattleaf.plans.readings import READING_COLUMNS, _with_reason, marked_versions
from wattleaf.functions.codes import norm_upper
from wattleaf.sources.sinks import write_parquet
from wattleaf.sources.tables import METER_READINGS

ID_BLOCK = 1 << 22
_MIN = -(1 << 63)

_READING_DDL = "reading_id long, meter_id long, ts timestamp, units double, status string, received_at timestamp"
LOG_DDL = _READING_DDL + ", id_block long, batch_hi long"
CLEAN_DDL = _READING_DDL + ", year int, month int"
QUARANTINE_DDL = _READING_DDL + ", reason string, year int, month int"
MART_DDL = ("meter_id long, day date, onpeak double, offpeak double, total double, onpeak_target double, "
            "offpeak_target double, total_target double, on_expense double, off_expense double, ex_day double, "
            "cumu_onpeak double, cumu_offpeak double, cumu_total double, cumu_target double, "
            "cumu_expense double, year int, month int")


# ---------------------------------------------------------------- version log

def monthly_bounds(readings: DataFrame, months: int = 3) -> list[int]:
    """Inclusive upper bounds (epoch micros) splitting arrivals every ``months`` months."""
    lo, hi = readings.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    if lo is None:
        return []
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    start = epoch + dt.timedelta(microseconds=lo)
    y, m = start.year, start.month
    bounds = []
    while True:
        m += months
        y, m = y + (m - 1) // 12, (m - 1) % 12 + 1
        edge = int((dt.datetime(y, m, 1, tzinfo=dt.timezone.utc) - epoch) / dt.timedelta(microseconds=1)) - 1
        if edge >= hi:
            break
        bounds.append(edge)
    bounds.append(hi)
    return bounds


def committed(spark: SparkSession, root: str) -> list[int]:
    """Upper bounds of the batches committed so far, ascending."""
    path = f"{root}/commits"
    if not path_exists(spark, path):
        return []
    return sorted(r[0] for r in spark.read.parquet(path).select("batch_hi").distinct().collect())


def batch_rows(readings: DataFrame, lo: int, hi: int) -> DataFrame:
    """Readings received after ``lo`` and up to ``hi``, by literals that the scan can use to skip data."""
    rows = readings.where(F.col("received_at") <= F.timestamp_micros(F.lit(hi)))
    return (rows if lo == _MIN else rows.where(F.col("received_at") > F.timestamp_micros(F.lit(lo)))).select(
        *READING_COLUMNS)


def write_batch(rows: DataFrame, root: str, hi: int, block: int = ID_BLOCK) -> None:
    write_parquet(rows.withColumn("id_block", F.floor(F.col("reading_id") / F.lit(block)).cast("long"))
                  .withColumn("batch_hi", F.lit(hi).cast("long")),
                  f"{root}/log", partition_by=["id_block", "batch_hi"], dynamic=True)


def commit(spark: SparkSession, root: str, hi: int) -> None:
    row = spark.createDataFrame([(hi, dt.datetime.now(dt.timezone.utc))], "batch_hi long, committed_at timestamp")
    (row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_hi").parquet(f"{root}/commits"))


def log_rows(spark: SparkSession, root: str, batches: list[int]) -> DataFrame:
    """Raw rows of the given batches from the version log."""
    if not batches or not path_exists(spark, f"{root}/log"):
        return spark.createDataFrame([], METER_READINGS).withColumn("id_block", F.lit(0).cast("long"))
    log = spark.read.schema(LOG_DDL).parquet(f"{root}/log")
    return log.where(F.col("batch_hi").isin(batches)).select(*READING_COLUMNS, "id_block")


def versions_of(batch: DataFrame, spark: SparkSession, root: str, earlier: list[int],
                block: int = ID_BLOCK) -> DataFrame:
    """All versions (earlier batches and this one) of the readings in ``batch``."""
    if not earlier:
        return batch.select(*READING_COLUMNS)
    ids = batch.select("reading_id", F.floor(F.col("reading_id") / F.lit(block)).cast("long").alias("id_block"))
    older = log_rows(spark, root, earlier).join(ids, ["id_block", "reading_id"], "left_semi")
    return older.select(*READING_COLUMNS).unionByName(batch.select(*READING_COLUMNS))


# ---------------------------------------------------------------- clean table upsert

def _month_partitions(months: list[tuple[int, int]]) -> list[str]:
    return [f"year={y}/month={m}" for y, m in months]


def merge_batch_into_clean(spark: SparkSession, batch: DataFrame, meters: DataFrame, root: str,
                           earlier: list[int], keep_touched: bool = False,
                           with_quarantine: bool = True) -> DataFrame | None:
    """Recompute the clean and quarantine rows of every month the batch touches and publish them.

    Both tables are partitioned by UTC year and month of ts (quarantined rows
    without ts go to year 0, month 0) and sorted by meter and ts inside, so a
    batch rewrites the few months it touches while Parquet statistics still
    let readers skip to a day. With ``keep_touched`` it returns the persisted
    (meter_id, year, month) rows of every version of the batch's readings:
    the meter-months whose clean readings may have changed. Without
    ``with_quarantine`` only the clean table is kept.
    """
    ym = [F.coalesce(year_int(utc_day("ts")), F.lit(0)).alias("year"),
          F.coalesce(month_int(utc_day("ts")), F.lit(0)).alias("month")]
    versions = _with_reason(marked_versions(versions_of(batch, spark, root, earlier)), meters).select("*", *ym).persist()
    try:
        touched = versions.select("meter_id", "year", "month").distinct().persist() if keep_touched else None
        months = sorted({(r[0], r[1]) for r in (touched if keep_touched else versions)
                         .select("year", "month").distinct().collect()})
        judged = versions.where("newest")
        ids = judged.select("reading_id")  # one row per reading
        version = uuid.uuid4().hex
        parts = _month_partitions(months)
        tables = [("clean", F.col("reason").isNull(), CLEAN_DDL)]
        if with_quarantine:
            tables.append(("quarantine", F.col("reason").isNotNull(), QUARANTINE_DDL))
        for table, keep, ddl in tables:
            fresh = judged.where(keep)
            if table == "clean":
                fresh = fresh.select("reading_id", "meter_id", "ts", "units", norm_upper("status").alias("status"),
                                     "received_at", "year", "month")
            else:
                fresh = fresh.select(*READING_COLUMNS, "reason", "year", "month")
            live = f"{root}/{table}"
            old = (read_live(spark, live, ddl, parts)
                   .join(ids, "reading_id", "left_anti").select(*fresh.columns))
            write_parquet(fresh.unionByName(old), f"{live}/version={version}", partition_by=["year", "month"],
                          sort_by=["meter_id", "ts"])
            publish_partitions(spark, live, version, parts)
        return touched
    finally:
        versions.unpersist()


def upsert_meter_readings(readings: DataFrame, meters: DataFrame, root: str,
                          bounds: list[int] | None = None, max_batches: int | None = None) -> DataFrame:
    """Merge arrival batches into the clean table under ``root``; return the clean table.

    ``bounds`` are inclusive upper bounds of ``received_at`` (epoch micros);
    by default quarterly. ``max_batches`` stops the run early (the next run
    resumes after the last committed batch).
    """
    spark = readings.sparkSession
    bounds = bounds if bounds is not None else monthly_bounds(readings)
    done = committed(spark, root)
    lo = done[-1] if done else _MIN
    merged = 0
    for hi in bounds:
        if hi <= lo:
            continue
        if max_batches is not None and merged >= max_batches:
            break
        write_batch(batch_rows(readings, lo, hi), root, hi)
        rows = log_rows(spark, root, [hi])  # holds the batch alone, so the input is not searched again
        merge_batch_into_clean(spark, rows, meters, root, done)
        commit(spark, root, hi)
        done, lo, merged = done + [hi], hi, merged + 1
    return read_clean(spark, root)


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    """The merged clean readings under ``root``."""
    return read_live(spark, f"{root}/clean", CLEAN_DDL).select(*READING_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The merged quarantined readings under ``root``, with their reason."""
    return read_live(spark, f"{root}/quarantine", QUARANTINE_DDL).select(*READING_COLUMNS, "reason")


# ---------------------------------------------------------------- incremental day mart

MARKS_DDL = "meter_id long, n long, digest decimal(38,0), year int, month int"


def _months(ts: str = "ts") -> list[Column]:
    return [year_int(utc_day(ts)).alias("year"), month_int(utc_day(ts)).alias("month")]


def target_marks(targets: DataFrame) -> DataFrame:
    """A fingerprint of the targets of each meter-month."""
    row = F.xxhash64("ts", F.coalesce("onpeak_target", F.lit(-1.0)), F.coalesce("offpeak_target", F.lit(-1.0)))
    return targets.where("ts is not null and meter_id is not null").groupBy("meter_id", *_months()).agg(
        F.count("*").alias("n"), F.sum(row.cast("decimal(38,0)")).alias("digest"))


def changed_months(marks: DataFrame, known: DataFrame) -> DataFrame:
    """Meter-months whose targets are not as they were: meter_id, year, month."""
    keys = ["meter_id", "year", "month"]
    old = known.select(*keys, F.col("n").alias("old_n"), F.col("digest").alias("old_digest"))
    return (marks.join(old, keys, "full")
            .where(~(F.col("n").eqNullSafe(F.col("old_n")) & F.col("digest").eqNullSafe(F.col("old_digest"))))
            .select(*keys))


def refresh_day_mart(spark: SparkSession, batch: DataFrame | None, meters: DataFrame, targets: DataFrame, root: str,
                     earlier: list[int]) -> list[str]:
    """Merge a batch, if any, into the clean table, then recompute the touched day-mart meter-months.

    Returns the month partitions that changed.

    The clean table under ``root`` is kept by ``merge_batch_into_clean``
    (partitioned by month of ts). The meter-months touched by any version of
    the batch's readings, or whose targets have changed since the last refresh, are
    recomputed from the clean partitions of those months only.
    """
    touched = None if batch is None else merge_batch_into_clean(
        spark, batch, meters, root, earlier, keep_touched=True, with_quarantine=False)
    marks = target_marks(targets).persist()
    keys = changed_months(marks, read_live(spark, f"{root}/target_marks", MARKS_DDL))
    if touched is not None:
        keys = keys.unionByName(touched.where(F.col("year") > 0)).distinct()
    keys = keys.persist()
    try:
        months = sorted({(r[0], r[1]) for r in keys.select("year", "month").distinct().collect()})
        if not months:
            return []
        parts, version = _month_partitions(months), uuid.uuid4().hex
        clean = (read_live(spark, f"{root}/clean", CLEAN_DDL, parts)
                 .join(keys, ["meter_id", "year", "month"], "left_semi").select(*READING_COLUMNS))
        own = targets.select("*", *_months()).join(keys, ["meter_id", "year", "month"], "left_semi").drop("year", "month")
        old = (read_live(spark, f"{root}/mart", MART_DDL, parts)
               .join(keys, ["meter_id", "year", "month"], "left_anti").select(*DAY_MART_COLUMNS))
        write_parquet(energy_day_mart(clean, meters, own).unionByName(old), f"{root}/mart/version={version}",
                      partition_by=["year", "month"])
        publish_partitions(spark, f"{root}/mart", version, parts)
        # Only now: after a stop before this, the same months are found changed again.
        write_parquet(marks.join(keys.select("year", "month").distinct(), ["year", "month"], "left_semi"),
                      f"{root}/target_marks/version={version}", partition_by=["year", "month"])
        publish_partitions(spark, f"{root}/target_marks", version, parts)
        return parts
    finally:
        for frame in (marks, keys, touched):
            if frame is not None:
                frame.unpersist()


def incremental_mart_refresh(readings: DataFrame, meters: DataFrame, targets: DataFrame, root: str,
                             bounds: list[int] | None = None, max_batches: int | None = None) -> DataFrame:
    """Keep the electric day mart under ``root`` current, batch by batch; return it.

    Targets that were added, changed or removed since the last refresh are taken in with each batch, and
    also when no readings are pending.
    """
    spark = readings.sparkSession
    bounds = bounds if bounds is not None else monthly_bounds(readings)
    done = committed(spark, root)
    lo = done[-1] if done else _MIN
    merged = 0
    for hi in bounds:
        if hi <= lo:
            continue
        if max_batches is not None and merged >= max_batches:
            break
        write_batch(batch_rows(readings, lo, hi), root, hi)
        rows = log_rows(spark, root, [hi])  # holds the batch alone, so the input is not searched again
        refresh_day_mart(spark, rows, meters, targets, root, done)
        commit(spark, root, hi)
        done, lo, merged = done + [hi], hi, merged + 1
    if not merged:
        refresh_day_mart(spark, None, meters, targets, root, done)
    return read_mart(spark, root)


def read_mart(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    """The day mart under ``root``, or only its partitions of some months."""
    return read_live(spark, f"{root}/mart", MART_DDL, months).select(*DAY_MART_COLUMNS)
