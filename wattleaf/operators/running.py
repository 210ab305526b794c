"""Running totals.

All ordered frames here are RANGE frames from the start of the partition to
the current row: rows that tie on the order key share one value, which is the
behaviour the dashboard's charts rely on.

Two forms:
- ``running_sum``: a window partitioned by a key (meter, meter-year, ...).
  Used on marts, where one partition holds at most one row per calendar day.
- ``global_running_sum``: a running total over *all* rows ordered by a small
  calendar key (month number, month and day). A plain window would move every
  row into one task. Instead rows are summed per key (partial aggregation, in
  parallel), the prefix is taken over the few key rows, and joined back. The
  key row count is bounded by the calendar (12 months, 366 month-days), so the
  broadcast side has a proven size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_window(partition: Sequence[str], order: Sequence[str | Column]):
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    spec = Window.partitionBy(*partition).orderBy(*cols) if partition else Window.orderBy(*cols)
    return spec.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(df: DataFrame, values: dict[str, str | Column], partition: Sequence[str],
                order: Sequence[str | Column]) -> DataFrame:
    """Add ``name = sum(value)`` over a RANGE frame up to the current row, per partition.

    ``values`` maps output names to source columns or expressions; nulls are
    skipped and the sum is null until a non-null value appears.
    """
    w = _range_window(partition, order)
    out = df
    for name, value in values.items():
        col = F.col(value) if isinstance(value, str) else value
        out = out.withColumn(name, F.sum(col).over(w))
    return out


def global_running_sum(df: DataFrame, values: dict[str, str], order_keys: Sequence[str]) -> DataFrame:
    """Running sums over all rows ordered by ``order_keys`` (ties share values).

    ``order_keys`` must have a small, bounded domain (calendar keys). Null keys
    form one tie group that sorts first, as in a window ordered ascending.
    """
    per_key = df.groupBy(*order_keys).agg(*[F.sum(src).alias(f"_k_{name}") for name, src in values.items()])
    w = Window.orderBy(*[F.col(k).asc_nulls_first() for k in order_keys]).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    prefix = per_key.select(*order_keys, *[F.sum(f"_k_{name}").over(w).alias(name) for name in values])
    prefix = prefix.select(*[F.col(k).alias(f"_j_{k}") for k in order_keys], *values)
    cond = None
    for k in order_keys:
        c = df[k].eqNullSafe(prefix[f"_j_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(F.broadcast(prefix), cond, "left")
    return joined.drop(*[f"_j_{k}" for k in order_keys])
