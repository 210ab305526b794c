"""Plain SQL (DuckDB dialect) for the control totals of the published marts, over the raw tables."""

from wattleaf.plans.energy_sql import ENERGY_MONTH_MART_CTE
from wattleaf.plans.water_sql import WATER_MONTH_MART_CTE

_TOTALS = """
select '{mart}' as mart, year, month, count(*) as n_rows, sum({units}) as units, sum({target}) as target
from {mart}_mart group by all"""
_ENERGY = {"units": "total", "target": "total_target"}
_WATER = {"units": "actual_unit", "target": "target"}

REPORTING_MARTS_SQL = (
    "select * from (with " + ENERGY_MONTH_MART_CTE + _TOTALS.format(mart="energy_day", **_ENERGY) + " union all "
    + _TOTALS.format(mart="energy_month", **_ENERGY) + ") union all select * from (with " + WATER_MONTH_MART_CTE
    + _TOTALS.format(mart="water_day", **_WATER) + " union all " + _TOTALS.format(mart="water_month", **_WATER) + ")")
