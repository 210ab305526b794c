"""Join two tables of time spans on their overlap, without pairing all spans of a key.

Every span is listed under each time bin it touches, and spans meet within a
bin. Two spans that share many bins meet in each, but only the bin in which the
later one starts reports them, so each pair comes out once. A key with very many
spans is spread over its bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin(moment: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(moment) / F.lit(seconds))


def overlapping_spans(left: DataFrame, right: DataFrame, keys: Sequence[str], left_span: tuple[str, str],
                      right_span: tuple[str, str], bin_seconds: int = 86_400) -> DataFrame:
    """Pairs of rows with equal keys whose spans overlap, with the columns of both and ``overlap_seconds``.

    Spans that only touch do not overlap; a single instant strictly inside the other span does, with 0 seconds. The
    tables share no other column names than ``keys``.
    """
    def binned(rows: DataFrame, span: tuple[str, str]) -> DataFrame:
        start, end = map(F.col, span)
        return rows.where(start <= end).withColumn("_bin", F.explode(F.sequence(_bin(start, bin_seconds), _bin(end, bin_seconds))))

    (start, end), (other_start, other_end) = (tuple(map(F.col, span)) for span in (left_span, right_span))
    later, earlier = F.greatest(start, other_start), F.least(end, other_end)
    seconds = (F.unix_micros(earlier) - F.unix_micros(later)) / F.lit(1_000_000.0)
    return (binned(left, left_span).join(binned(right, right_span), [*keys, "_bin"])
            .where((start < other_end) & (end > other_start) & (F.col("_bin") == _bin(later, bin_seconds)))
            .withColumn("overlap_seconds", seconds).drop("_bin"))
