"""Order-dependent operators over each key's timeline, safe under key skew.

A window partitioned by the key alone sorts all rows of a key in one task; the
main feeder meter alone sends a tenth of all readings, and any key may hold a
third of them. These operators partition by (key, UTC day) instead, solve the
problem inside each day, and stitch day boundaries with a small per-key-day
summary (one row per key and day, bounded by the calendar).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattleaf.functions.calendar import utc_day

_B = "_bucket"


def _seconds(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def consecutive_gaps(df: DataFrame, keys: Sequence[str], ts: str, threshold_seconds: float) -> DataFrame:
    """Pairs of consecutive distinct timestamps of a key more than a threshold apart.

    Output: keys, ``gap_start``, ``gap_end``. Repeated timestamps are harmless:
    a repeat follows its twin at distance 0, which is never a gap.
    """
    rows = df.select(*keys, ts).where(F.col(ts).isNotNull()).withColumn(_B, utc_day(ts))
    in_day = Window.partitionBy(*keys, _B).orderBy(ts)
    inner = (rows.withColumn("gap_start", F.lag(ts).over(in_day))
             .where(F.col("gap_start").isNotNull())
             .select(*keys, "gap_start", F.col(ts).alias("gap_end")))
    days = rows.groupBy(*keys, _B).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    across = (days.withColumn("gap_start", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_B)))
              .where(F.col("gap_start").isNotNull())
              .select(*keys, "gap_start", F.col("_first").alias("gap_end")))
    pairs = inner.unionByName(across)
    return pairs.where(_seconds(F.col("gap_end"), F.col("gap_start")) > F.lit(float(threshold_seconds)))


def gap_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float) -> DataFrame:
    """Label each row with the start of its session.

    Per key, rows ordered by ``ts`` belong to one session while each follows
    the previous one by at most ``gap_seconds`` (equal timestamps join). Adds
    column ``session_start``: the first timestamp of the row's session. Rows
    with a null ``ts`` are dropped.
    """
    gap = F.lit(float(gap_seconds))
    rows = df.where(F.col(ts).isNotNull()).withColumn(_B, utc_day(ts))
    in_day = Window.partitionBy(*keys, _B).orderBy(ts)
    rows = rows.withColumn("_prev", F.lag(ts).over(in_day))
    rows = rows.withColumn("_inner_start", F.col("_prev").isNotNull() & (_seconds(F.col(ts), F.col("_prev")) > gap))

    days = rows.groupBy(*keys, _B).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"),
        F.max(F.when(F.col("_inner_start"), F.col(ts))).alias("_last_inner_start"))
    by_day = Window.partitionBy(*keys).orderBy(_B)
    days = days.withColumn("_prev_last", F.lag("_last").over(by_day))
    days = days.withColumn("_first_starts", F.col("_prev_last").isNull()
                           | (_seconds(F.col("_first"), F.col("_prev_last")) > gap))
    days = days.withColumn("_day_last_start", F.coalesce(
        F.col("_last_inner_start"), F.when(F.col("_first_starts"), F.col("_first"))))
    days = days.withColumn("_carried", F.last("_day_last_start", ignorenulls=True).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1)))
    days = days.select(*keys, _B, "_first_starts", "_carried")

    rows = rows.join(days, [*keys, _B], "inner")
    starts = F.col("_inner_start") | (F.col("_prev").isNull() & F.col("_first_starts"))
    # A RANGE frame: rows tied on ts see each other, whichever of them carries the start flag.
    running = Window.partitionBy(*keys, _B).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("session_start", F.coalesce(F.max(F.when(starts, F.col(ts))).over(running),
                                                       F.col("_carried")))
    return rows.drop(_B, "_prev", "_inner_start", "_first_starts", "_carried")


def counter_increments(df: DataFrame, keys: Sequence[str], ts: str, counter: str,
                       name: str = "units") -> DataFrame:
    """Interval units from cumulative counter readings.

    Per key in ``ts`` order, ``name`` = counter - previous counter; when the
    counter went down (a reset or a replaced meter) the new value itself is
    the interval's use. The first reading of a key has no interval (null).
    The previous reading is found inside the (key, UTC day) bucket, or for a
    bucket's first reading from the last reading of the key's previous day,
    so no task sorts a key's whole history.
    """
    rows = df.where(F.col(ts).isNotNull() & F.col(counter).isNotNull()).withColumn(_B, utc_day(ts))
    in_day = Window.partitionBy(*keys, _B).orderBy(ts)
    rows = rows.withColumn("_prev", F.lag(counter).over(in_day))
    days = rows.groupBy(*keys, _B).agg(F.max_by(counter, ts).alias("_last"))
    days = days.withColumn("_prev_day", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_B)))
    rows = rows.join(days.select(*keys, _B, "_prev_day"), [*keys, _B], "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day"))
    step = (F.when(prev.isNull(), F.lit(None))
            .when(F.col(counter) >= prev, F.col(counter) - prev)
            .otherwise(F.col(counter)))
    return rows.withColumn(name, step).drop(_B, "_prev", "_prev_day")


def next_event(points: DataFrame, ts: str, events: DataFrame, event_ts: str, event_id: str, keys: Sequence[str]) -> DataFrame:
    """For each point in time the first event of its key at that time or later; points without one are left out.

    ``points`` has keys and ``ts``. Adds ``event_ts`` and ``event_id`` of the event, of several at one time the one with the
    smallest id. An event is looked up on the point's own day first, then among the first events of later days.
    """
    event = F.struct(F.col(event_ts).alias("at"), F.col(event_id).alias("id"))
    both = points.select(*keys, F.col(ts).alias("_at"), F.lit(None).cast(events.select(event.alias("e")).schema[0].dataType).alias("_e")) \
        .unionByName(events.select(*keys, F.col(event_ts).alias("_at"), event.alias("_e"))).withColumn(_B, utc_day("_at"))
    # Backwards in time, events before points of the same time, the smallest id last.
    back = Window.partitionBy(*keys, _B).orderBy(F.desc("_at"), F.col("_e").isNull(), F.desc("_e.id"))
    later = Window.partitionBy(*keys).orderBy(F.desc(_B)).rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*keys, _B).agg(F.min("_e").alias("_first")).select(
        *keys, _B, F.last("_first", ignorenulls=True).over(later).alias("_later"))
    found = both.withColumn("_next", F.last("_e", ignorenulls=True).over(back)).where("_e is null")
    return (found.join(days, [*keys, _B]).withColumn("_next", F.coalesce("_next", "_later")).where("_next is not null")
            .select(*keys, F.col("_at").alias(ts), F.col("_next.at").alias(event_ts), F.col("_next.id").alias(event_id)))
