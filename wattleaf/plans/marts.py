"""The four reporting marts as stored tables that are published together.

All marts are built from one copy of the valid readings, the month marts from
the stored day marts, so their figures agree. They lie in one folder,
partitioned by mart, year and month, and one record makes a new set live as a
whole: readers see the old set or the new one, never a mixture. A report for one
month reads the files of that month only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.operators.tables import live_partitions, publish_partitions, read_live
from wattleaf.plans import energy, reports, water
from wattleaf.plans.readings import valid_versions
from wattleaf.sources.sinks import write_parquet

_NUMBERS = {"energy_day": energy.DAY_MART_COLUMNS, "energy_month": energy.MONTH_MART_COLUMNS,
            "water_day": water.WATER_DAY_COLUMNS, "water_month": water.WATER_MONTH_COLUMNS}
_TYPES = {"meter_id": "long", "day": "date", "dom": "int"}
_PARTITION = ("year", "month")
MART_DDL = {name: ", ".join([*(f"{c} {_TYPES.get(c, 'double')}" for c in columns if c not in _PARTITION),
                             "mart string", "year int", "month int"]) for name, columns in _NUMBERS.items()}
# The columns that hold actual use and its target.
_TOTALS = {"energy": ("total", "total_target"), "water": ("actual_unit", "target")}


def read_mart(spark: SparkSession, root: str, name: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """A published mart, or one month of it."""
    if year is None:
        parts = [part for part in live_partitions(spark, root) if part.startswith(f"mart={name}/")]
    else:
        parts = [f"mart={name}/year={year}/month={month}"]
    return read_live(spark, root, MART_DDL[name], parts).select(*_NUMBERS[name])


def _totals(name: str, mart: DataFrame) -> DataFrame:
    units, target = _TOTALS[name.split("_")[0]]
    return mart.groupBy("year", "month").agg(F.count("*").alias("n_rows"), F.sum(units).alias("units"),
                                             F.sum(target).alias("target")).select(F.lit(name).alias("mart"), "*")


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units and target of each published mart, year and month."""
    first, *rest = (_totals(name, read_mart(spark, root, name)) for name in _NUMBERS)
    for part in rest:
        first = first.unionByName(part)
    return first


def publish_marts(readings: DataFrame, meters: DataFrame, electric_targets: DataFrame, water_targets: DataFrame,
                  root: str) -> None:
    """Build all marts from the inputs as they are now, then replace the published set under ``root``."""
    spark, version = readings.sparkSession, uuid.uuid4().hex
    copy, written = f"{root}/readings/{version}", f"{root}/version={version}"
    write_parquet(valid_versions(readings).select("meter_id", "ts", "units"), copy)
    valid = spark.read.schema("meter_id long, ts timestamp, units double").parquet(copy)
    days = {"energy": energy.energy_day_mart(valid, meters, electric_targets),
            "water": water.water_day_mart(valid, meters, water_targets)}
    parts = set(live_partitions(spark, root))
    for kind, roll_up in (("energy", energy.energy_month_mart), ("water", water.water_month_mart)):
        write_parquet(days[kind], f"{written}/mart={kind}_day", partition_by=list(_PARTITION))
        day = spark.read.schema(MART_DDL[f"{kind}_day"]).parquet(f"{written}/mart={kind}_day").drop("mart")
        write_parquet(roll_up(day), f"{written}/mart={kind}_month", partition_by=list(_PARTITION))
        months = day.select(*_PARTITION).distinct().collect()  # one row for each calendar month
        parts |= {f"mart={kind}_{grain}/year={y}/month={m}" for y, m in months for grain in ("day", "month")}
    publish_partitions(spark, root, version, sorted(parts))


def month_overview(spark: SparkSession, root: str, year: int, month: int) -> dict[str, DataFrame]:
    """The monthly overview from the published marts alone."""
    energy_day, water_day, water_month = (read_mart(spark, root, name, year, month)
                                          for name in ("energy_day", "water_day", "water_month"))
    return reports.overview_report(energy_day, water_day, water_month, year, month)
