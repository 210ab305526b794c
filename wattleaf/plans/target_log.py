"""Targets as a log: loads and deletes in the order in which they were received.

Loads append target rows and deletes append only themselves, so a delete
rewrites no stored file. Reading the log finds for each row the first delete
that matches it and came after it: such a row stood until then, all others still
stand. The result depends on arrival times alone. It is the same however the
requests are stored or split into runs, even if an older request turns up late.

A delete names its targets by the start of their date-time text. Many rows share
a text and many texts share a start, so rows, texts and starts are matched as
three small steps instead of pairing every row of a site with its deletes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.functions.calendar import utc_text
from wattleaf.operators.sequences import next_event
from wattleaf.operators.tables import (append_together, finish_appends, path_exists, publish_partitions, read_live,
                                       recover_table, replace_table)
from wattleaf.plans.targets import (all_targets, invalid_deletes, parse_target_requests, text_starts, valid_deletes,
                                     water_target_rows)
from wattleaf.sources.sinks import write_parquet

TARGET_DDL = "kind string, meter_id long, ts timestamp, onpeak_target double, offpeak_target double, target double"
ROWS_DDL = f"{TARGET_DDL}, loaded_by long, from_ts timestamp"
DELETES_DDL = "request_id long, site_id long, received_at timestamp, kind string, date_prefix string"
LEDGER_DDL = "source string, request_id long"
LOG_TABLES = ("rows", "deletes", "rejects", "ledger")

_ALWAYS = dt.datetime(1800, 1, 1, tzinfo=dt.timezone.utc)  # stored rows stood before any request


def target_history(rows: DataFrame, deletes: DataFrame, meters: DataFrame) -> DataFrame:
    """Every target row that ever stood, with the delete that ended it: adds deleted_by and until_ts.

    ``rows`` has loaded_by and from_ts (null for rows stored before any request). At equal times loads come before deletes,
    and of several deletes the one with the smallest request_id counts. Rows of unknown meters always stand.
    """
    deletes = valid_deletes(deletes)
    key, asked = ["site_id", "kind"], ["site_id", "kind", "text", "_from"]
    sited = (rows.join(meters.select("meter_id", "site_id"), "meter_id", "left")
             .withColumn("text", utc_text("ts")).withColumn("_from", F.coalesce("from_ts", F.lit(_ALWAYS))))
    loads = sited.select(*asked).distinct().join(text_starts(sited, deletes), [*key, "text"])
    ends = next_event(loads.select(*key, "date_prefix", "_from").distinct(), "_from",
                      deletes.select(*key, "date_prefix", "received_at", "request_id"), "received_at", "request_id",
                      [*key, "date_prefix"])
    first = (loads.join(ends, [*key, "date_prefix", "_from"]).groupBy(*asked)
             .agg(F.min(F.struct("received_at", "request_id")).alias("_end")))
    return sited.join(first, asked, "left").select(
        *rows.columns, F.col("_end.request_id").alias("deleted_by"), F.col("_end.received_at").alias("until_ts"))


def _unseen(requests: DataFrame, source: str, ledger: DataFrame) -> DataFrame:
    return requests.join(ledger.where(F.col("source") == source).select("request_id"), "request_id", "left_anti")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def record_requests(spark: SparkSession, root: str, meters: DataFrame, stored: DataFrame, electric_requests: DataFrame,
                    water_requests: DataFrame, deletes: DataFrame, zone: str = "UTC") -> None:
    """Append all requests that the log under ``root`` has not seen; the first run also takes the stored targets.

    Rows, deletes, rejects and the ledger of requests are appended together: after a stop at any moment the next
    run finishes or repeats the append, so no request is applied twice or in part. Rejects hold rejected entries of
    electric requests, rejected water requests and invalid deletes, with the reason.
    """
    paths = {name: f"{root}/{name}" for name in LOG_TABLES}
    recover_table(spark, paths["rows"])
    finish_appends(spark, list(paths.values()))
    first = not path_exists(spark, paths["ledger"])
    ledger = _read(spark, paths["ledger"], LEDGER_DDL)
    electric, water, deletes = (_unseen(requests, source, ledger) for requests, source in (
        (electric_requests, "electric"), (water_requests, "water"), (deletes, "delete")))
    parsed = parse_target_requests(electric, meters, zone).persist()
    days, refused = water_target_rows(water, meters)
    loads = all_targets(parsed.where("reason is null"), days, "request_id").withColumnRenamed("request_id", "loaded_by")
    received = electric.select(F.lit("electric").alias("kind"), "request_id", "received_at").unionByName(
        water.select(F.lit("water").alias("kind"), "request_id", "received_at"))
    received = received.select("kind", F.col("request_id").alias("loaded_by"), F.col("received_at").alias("from_ts"))
    rows = loads.join(received, ["kind", "loaded_by"]).select(*[part.split()[0] for part in ROWS_DDL.split(", ")])
    if first:
        rows = rows.unionByName(stored.withColumn("loaded_by", F.lit(None).cast("long"))
                                .withColumn("from_ts", F.lit(None).cast("timestamp")))
    bad = invalid_deletes(deletes)
    rejects = (
        parsed.where("reason is not null").select(F.lit("electric").alias("source"), "request_id",
                                                  F.col("raw_key").alias("entry"), F.col("raw_value").alias("value"), "reason")
        .unionByName(refused.select(F.lit("water").alias("source"), "request_id",
                                    F.concat_ws("..", "start_date", "end_date").alias("entry"),
                                    F.col("amount").alias("value"), "reason"))
        .unionByName(bad.select(F.lit("delete").alias("source"), "request_id", F.col("date_prefix").alias("entry"),
                                F.col("kind").alias("value"), "reason")))
    seen = [requests.select(F.lit(source).alias("source"), "request_id") for requests, source in (
        (electric, "electric"), (water, "water"), (deletes, "delete"))]
    try:
        append_together(spark, {
            paths["rows"]: rows,
            paths["deletes"]: valid_deletes(deletes).select(*[part.split()[0] for part in DELETES_DDL.split(", ")]),
            paths["rejects"]: rejects,
            paths["ledger"]: seen[0].unionByName(seen[1]).unionByName(seen[2])})
    finally:
        parsed.unpersist()


def read_history(spark: SparkSession, root: str, meters: DataFrame) -> DataFrame:
    """Every target row of the log with the times from and until which it stood."""
    return target_history(_read(spark, f"{root}/rows", ROWS_DDL), _read(spark, f"{root}/deletes", DELETES_DDL), meters)


def standing_at(history: DataFrame, moment: object) -> DataFrame:
    """The targets that stood at a time."""
    return history.where((F.col("from_ts").isNull() | (F.col("from_ts") <= F.lit(moment)))
                         & (F.col("until_ts").isNull() | (F.col("until_ts") > F.lit(moment))))


def publish_targets(spark: SparkSession, root: str, meters: DataFrame) -> None:
    """Write the standing electric and water targets as new tables, and replace the former two at once."""
    standing = read_history(spark, root, meters).where("until_ts is null").drop("until_ts", "deleted_by", "from_ts")
    version = uuid.uuid4().hex
    write_parquet(standing, f"{root}/targets/version={version}", partition_by=["kind"])
    publish_partitions(spark, f"{root}/targets", version, ["kind=electric", "kind=water"])


def read_targets(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """The published targets of one kind or both, with the request that loaded each."""
    rows = read_live(spark, f"{root}/targets", f"{TARGET_DDL}, loaded_by long", [f"kind={kind}"] if kind else None)
    return rows.select(*[part.split()[0] for part in TARGET_DDL.split(", ")], F.col("loaded_by").alias("request_id"))


def clear_deleted(spark: SparkSession, root: str, meters: DataFrame, before: object) -> str | None:
    """Rewrite the log without rows deleted before a time; returns the folder that holds the former files.

    Standing targets stay the same, and so does their history since ``before``. Runs only when called.
    """
    paths = [f"{root}/{name}" for name in LOG_TABLES]
    recover_table(spark, paths[0])
    finish_appends(spark, paths)
    kept = read_history(spark, root, meters).where(F.col("until_ts").isNull() | (F.col("until_ts") >= F.lit(before)))
    return replace_table(spark, kept.drop("deleted_by", "until_ts"), paths[0])
