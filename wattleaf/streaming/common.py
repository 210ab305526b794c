"""Stream sources and idempotent sinks shared by the streaming jobs.

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived in the source folder, then stops; the next run resumes from the
checkpoint. Sinks are written from ``foreachBatch`` so that a replayed
micro-batch (after a failure between writing and committing) rewrites the same
files instead of adding rows twice:

- ``epoch_upsert``: the batch's rows go to ``<path>/epoch=<id>`` with dynamic
  partition overwrite; readers take the newest row per key (merge on read).
- partition rewrites: the job recomputes whole partitions from its own log
  and overwrites exactly those partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.operators.latest import latest_by
from wattleaf.operators.tables import path_exists
from wattleaf.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A file stream over ``folder`` with the declared schema of ``table`` (no inference)."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def epoch_upsert(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))
    return write


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str],
                  schema: str, order: Sequence[str] = ("epoch",), first: bool = False) -> DataFrame:
    """The newest (or, with ``first``, the oldest) row per key of an epoch-upserted table.

    ``schema`` declares the table's columns (without ``epoch``); a table that
    has no rows yet reads as empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, epoch long").parquet(path)
    return latest_by(rows, list(keys), list(order), list(columns) + [c for c in order if c not in columns],
                     smallest=first).select(*columns)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Start a stream writer with an availableNow trigger and wait for it to finish."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
