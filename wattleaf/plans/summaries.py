"""Monthly summaries of daily use that can be merged into any longer period.

A month's summary holds the exact number of its meter-days, a HyperLogLog sketch
of the meters among them and a KLL sketch of their totals. Both sketches merge
without losing accuracy, so quarters and years come from a few stored rows.
Months are stored apart, and only those with new readings need renewing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.operators.tables import live_partitions, publish_partitions, read_live
from wattleaf.sources.sinks import write_parquet

SUMMARY_DDL = "n long, meters binary, totals binary, period date"
GRAINS = ("month", "quarter", "year")
METER_BITS = 12  # standard error of the number of meters: 1.6%
RANK_SIZE = 1000  # error of a total's rank: about 0.3% of the rows


def month_summaries(totals: DataFrame) -> DataFrame:
    """One row per calendar month of ``totals`` (meter_id, day, total; null totals are left out)."""
    return (totals.where("total is not null").groupBy(F.trunc("day", "month").alias("period"))
            .agg(F.count("*").alias("n"), F.hll_sketch_agg("meter_id", METER_BITS).alias("meters"),
                 F.kll_sketch_agg_double("total", RANK_SIZE).alias("totals")))


def renew_summaries(spark: SparkSession, root: str, totals: DataFrame, months: Iterable[str] | None = None) -> None:
    """Store the summaries of the given months (``YYYY-MM-01``), or of all; others stay as they are.

    A renewed month without any totals left has no summary from then on.
    """
    if months is None:
        names = set(live_partitions(spark, root))
        names |= {f"period={row[0]}" for row in totals.select(F.trunc("day", "month")).distinct().collect()}
    else:
        names = {f"period={month}" for month in months}
        totals = totals.where(F.trunc("day", "month").cast("string").isin(*(name.split("=")[1] for name in names)))
    version = uuid.uuid4().hex
    write_parquet(month_summaries(totals), f"{root}/version={version}", partition_by=["period"])
    publish_partitions(spark, root, version, sorted(names))


def usage_of_periods(spark: SparkSession, root: str) -> DataFrame:
    """Meter-days, reporting meters and typical daily use of each month, quarter and year, from the summaries alone."""
    months = read_live(spark, root, SUMMARY_DDL)
    grains = F.explode(F.array(*map(F.lit, GRAINS)))
    start = F.coalesce(*[F.when(F.col("grain") == grain, F.trunc("period", grain)) for grain in GRAINS])
    merged = (months.withColumn("grain", grains).groupBy("grain", start.alias("period_start"))
              .agg(F.sum("n").alias("n"), F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("meters"),
                   F.kll_merge_agg_double("totals", RANK_SIZE).alias("_totals")))
    return merged.select("grain", "period_start", "n", "meters",
                         *[F.kll_sketch_get_quantile_double("_totals", F.lit(q)).alias(name)
                           for name, q in (("p50", 0.5), ("p95", 0.95))])
