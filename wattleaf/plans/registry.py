"""The meter registry with comparable board codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattleaf.functions.codes import board


def meter_registry_clean(meters: DataFrame) -> DataFrame:
    """One row per meter: board code trimmed, upper-cased and without dashes; kind and site name trimmed."""
    return meters.select("meter_id", "site_id", F.trim("site_name").alias("site_name"),
                         board("meter_code").alias("board"), F.trim("kind").alias("kind"), "unit",
                         "installed_at", "removed_at")
