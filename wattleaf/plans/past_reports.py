"""Monthly figures as a report showed them at a past time, beside today's.

Two things change a report after it was read: readings that arrive or are
corrected later, and targets that are loaded or deleted later. Both carry their
time of arrival, so the old figures follow from the same tables as today's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattleaf.plans.energy import energy_day_mart, energy_month_mart
from wattleaf.plans.readings import valid_versions
from wattleaf.plans.target_log import standing_at

_KEY = ["meter_id", "year", "month"]
_FIGURES = {"total": "units", "total_target": "target", "expense": "expense"}


def _figures(readings: DataFrame, meters: DataFrame, targets: DataFrame, when: str) -> DataFrame:
    """Month rows of the electric mart, with their figures named for the time they were known."""
    month = energy_month_mart(energy_day_mart(valid_versions(readings), meters, targets.where("kind = 'electric'")))
    # A month without readings has no expense; the mart shows 0 there.
    expense = F.when(F.col("total").isNotNull(), F.col("expense"))
    return month.withColumn("expense", expense).select(*_KEY, *[F.col(c).alias(f"{name}_{when}") for c, name in _FIGURES.items()])


def report_changes_since(readings: DataFrame, meters: DataFrame, history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Units, target and expense per electric meter and UTC month, as known at ``moment`` and as known now.

    ``history`` has every target with the times between which it stood. Figures are null where
    there was nothing to show at that time. The meter registry has no history: today's is used for both.
    """
    then = _figures(readings.where(F.col("received_at") <= F.lit(moment)), meters, standing_at(history, moment), "then")
    now = _figures(readings, meters, history.where("until_ts is null"), "now")
    return then.join(now, _KEY, "full_outer").select(
        *_KEY, *[f"{name}_{when}" for name in _FIGURES.values() for when in ("then", "now")])
