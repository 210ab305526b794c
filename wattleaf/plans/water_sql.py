"""Plain SQL (DuckDB dialect) stating the results for the water marts and series, over the raw
tables registered as views. Tests compare each with the Spark job."""

from wattleaf.plans.readings_sql import CLEAN_READINGS_CTE

# Block water tariff as written (see wattleaf.functions.tariff), applied to a column.
TIER_PRICE_AS_WRITTEN = """(case when {t} is null then 0
  when {t} < 11 then {t} * 18.25
  when {t} < 21 then ({t} - 10) * 21.5 + 182.25
  when {t} < 31 then ({t} - 20) * 25.5 + 397.5
  when {t} < 51 then ({t} - 30) * 28.5 + 652.5
  when {t} < 81 then ({t} - 50) * 31 + 1222.5
  when {t} < 101 then ({t} - 80) * 31.25 + 2152.5
  when {t} < 301 then ({t} - 100) * 31.5 + 2777.5
  when {t} < 1001 then ({t} - 300) * 31.75 + 9077.5
  when {t} < 2001 then ({t} - 1000) * 32 + 31302.5
  when {t} < 3001 then ({t} - 2000) * 32.25 + 63302.5
  else {t} * 32.5 + 95552.5 end)"""

# Corrected block tariff whose bases chain from the block below.
TIER_PRICE_CHAINED = """(case when {t} is null then 0
  when {t} < 11 then {t} * 18.25
  when {t} < 21 then ({t} - 10) * 21.5 + 182.5
  when {t} < 31 then ({t} - 20) * 25.5 + 397.5
  when {t} < 51 then ({t} - 30) * 28.5 + 652.5
  when {t} < 81 then ({t} - 50) * 31 + 1222.5
  when {t} < 101 then ({t} - 80) * 31.25 + 2152.5
  when {t} < 301 then ({t} - 100) * 31.5 + 2777.5
  when {t} < 1001 then ({t} - 300) * 31.75 + 9077.5
  when {t} < 2001 then ({t} - 1000) * 32 + 31302.5
  when {t} < 3001 then ({t} - 2000) * 32.25 + 63302.5
  else ({t} - 3000) * 32.5 + 95552.5 end)"""

WATER_DAY_MART_CTE = CLEAN_READINGS_CTE + """,
wmeters as (select meter_id from meters where lower(trim(kind)) = 'water'),
w_actual as (
  select meter_id, cast(timezone('UTC', ts) as date) as day, sum(units) as actual_unit,
    sum(case when hour(timezone('UTC', ts)) between 8 and 18 then units end) as daytime,
    sum(case when hour(timezone('UTC', ts)) between 8 and 18 then null else units end) as nighttime
  from clean_readings where meter_id in (select meter_id from wmeters) group by all),
w_target as (
  select meter_id, cast(timezone('UTC', ts) as date) as day, sum(target) as target
  from water_targets where meter_id in (select meter_id from wmeters) group by all),
water_day_mart as (
  select coalesce(a.meter_id, t.meter_id) as meter_id, coalesce(a.day, t.day) as day,
    cast(year(coalesce(a.day, t.day)) as integer) as year, cast(month(coalesce(a.day, t.day)) as integer) as month,
    cast(day(coalesce(a.day, t.day)) as integer) as dom,
    a.actual_unit, t.target, a.daytime, a.nighttime
  from w_actual a full outer join w_target t on a.meter_id = t.meter_id and a.day = t.day)"""

WATER_MONTH_MART_CTE = WATER_DAY_MART_CTE + """,
w_month as (
  select meter_id, year, month, sum(actual_unit) as actual_unit, sum(target) as target,
    sum(daytime) as daytime, sum(nighttime) as nighttime
  from water_day_mart group by meter_id, year, month),
water_month_mart as (
  select *, """ + TIER_PRICE_AS_WRITTEN.format(t="actual_unit") + """ as actual_expense,
    """ + TIER_PRICE_AS_WRITTEN.format(t="target") + """ as target_expense
  from w_month)"""

WATER_DAY_MART_SQL = "with " + WATER_DAY_MART_CTE + """
select * from water_day_mart"""

WATER_MONTH_MART_SQL = "with " + WATER_MONTH_MART_CTE + """
select * from water_month_mart"""

WATER_DAY_ERROR_SQL = "with " + WATER_DAY_MART_CTE + """
select meter_id, day, actual_unit, target,
  case when target <> 0 then abs((actual_unit - target) / target * 100) end as error
from water_day_mart
"""

WATER_DAY_RUNNING_SQL = "with " + WATER_DAY_MART_CTE + """
select meter_id, day, month, dom,
  sum(target) over w as cumu_target, sum(actual_unit) over w as cumu_unit,
  sum(daytime) over w as cumu_daytime, sum(nighttime) over w as cumu_nighttime
from water_day_mart
window w as (partition by meter_id order by month, dom)
"""

WATER_DAY_RUNNING_MONTH_RESET_SQL = "with " + WATER_DAY_MART_CTE + """
select meter_id, day,
  sum(daytime) over w as cumu_reset_daytime, sum(nighttime) over w as cumu_reset_nighttime,
  sum(actual_unit) over w as cumu_reset_unit
from water_day_mart
window w as (partition by meter_id, year, month order by day)
"""

RUNNING_CHRONOLOGICAL_SQL = "with " + WATER_DAY_MART_CTE + """
select meter_id, day, sum(actual_unit) over w as cumu_unit, sum(target) over w as cumu_target
from water_day_mart
window w as (partition by meter_id order by day)
"""

WATER_MONTH_MAX_SQL = "with " + WATER_MONTH_MART_CTE + """
select meter_id, year, month, max(actual_unit) over (partition by meter_id, month) as unit,
  target, daytime, nighttime, actual_expense as expense
from water_month_mart
"""

WATER_MONTH_RUNNING_SQL = "with " + WATER_MONTH_MART_CTE + """
select meter_id, year, month,
  sum(actual_unit) over w as unit_cumulative, sum(target) over w as target_cumulative,
  sum(daytime) over w as daytime_cumulative, sum(nighttime) over w as nighttime_cumulative
from water_month_mart
window w as (partition by meter_id order by month, year)
"""

WATER_MONTH_YTD_SQL = "with " + WATER_MONTH_MART_CTE + """
select meter_id, year, month,
  sum(actual_unit) over w as unit_ytd, sum(daytime) over w as daytime_ytd,
  sum(nighttime) over w as nighttime_ytd, sum(actual_expense) over w as expense_ytd,
  target_expense
from water_month_mart
window w as (partition by meter_id, year order by month)
"""

CUMULATIVE_WATER_SQL = "with " + WATER_MONTH_MART_CTE + """
select meter_id, year, month,
  sum(actual_unit) over (order by month) as unit_cumulative,
  sum(target) over (order by month) as target_cumulative
from water_month_mart
"""

TIER_EXPENSE_SQL = "with " + WATER_MONTH_MART_CTE + """
select meter_id, year, month, target as t, """ + TIER_PRICE_AS_WRITTEN.format(t="target") + """ as price
from water_month_mart
"""

TIER_EXPENSE_CHAINED_SQL = "with " + WATER_MONTH_MART_CTE + """
select meter_id, year, month, target as t, """ + TIER_PRICE_CHAINED.format(t="target") + """ as price
from water_month_mart
"""

OVERVIEW_WATER_EXPENSE_SQL = "with " + WATER_MONTH_MART_CTE + """
select meter_id, year, month, actual_unit, target, daytime, nighttime, actual_expense,
  actual_expense as expense
from water_month_mart where year = 2024 and month = 2
"""

NIGHT_FLOW_ALERTS_SQL = "with " + WATER_DAY_MART_CTE + """,
flagged as (
  select meter_id, day, nighttime, actual_unit,
    date_diff('day', date '1970-01-01', day) - row_number() over (partition by meter_id order by day) as run
  from water_day_mart
  where actual_unit > 0 and nighttime is not null and nighttime >= 0.6 * actual_unit)
select meter_id, min(day) as start_day, max(day) as end_day, count(*) as nights,
  sum(nighttime) as night_units, sum(nighttime) / sum(actual_unit) as night_share
from flagged group by meter_id, run having count(*) >= 3
"""

SITE_WATER_TOTAL_DAY_SQL = "with " + WATER_DAY_MART_CTE + """
select r.site_id, d.day, cast(year(d.day) as integer) as year, cast(month(d.day) as integer) as month,
  count(*) as meters, sum(actual_unit) as actual_unit, sum(target) as target, sum(daytime) as daytime,
  sum(nighttime) as nighttime
from water_day_mart d join meters r on d.meter_id = r.meter_id
group by r.site_id, d.day
"""

SITE_MONTHLY_BILL_SQL = "with " + WATER_MONTH_MART_CTE + """,
emeters2 as (select meter_id from meters where lower(trim(kind)) = 'electric'),
""" + """e_day as (
  select meter_id, cast(timezone('UTC', ts) as date) as day,
    sum(case when hour(timezone('UTC', ts)) between 8 and 18 then units end) as onpeak,
    sum(case when hour(timezone('UTC', ts)) between 8 and 18 then null else units end) as offpeak
  from clean_readings where meter_id in (select meter_id from emeters2) group by all),
e_tday as (
  select meter_id, cast(timezone('UTC', ts) as date) as day from electric_targets
  where meter_id in (select meter_id from emeters2) group by all),
e_rows as (
  select coalesce(a.meter_id, t.meter_id) as meter_id, coalesce(a.day, t.day) as day, a.onpeak, a.offpeak
  from e_day a full outer join e_tday t on a.meter_id = t.meter_id and a.day = t.day),
e_month as (
  select meter_id, cast(year(day) as integer) as year, cast(month(day) as integer) as month,
    coalesce(sum(onpeak) * 4.1839, 0) + coalesce(sum(offpeak) * 2.6037, 0) as expense
  from e_rows group by all),
el as (select r.site_id, year, month, sum(expense) as electric_expense
       from e_month m join meters r on m.meter_id = r.meter_id group by all),
wa as (select r.site_id, year, month, sum(actual_expense) as water_expense
       from water_month_mart m join meters r on m.meter_id = r.meter_id group by all)
select coalesce(el.site_id, wa.site_id) as site_id, coalesce(el.year, wa.year) as year,
  coalesce(el.month, wa.month) as month, electric_expense, water_expense,
  coalesce(electric_expense, 0) + coalesce(water_expense, 0) as bill
from el full outer join wa on el.site_id = wa.site_id and el.year = wa.year and el.month = wa.month
"""

WATER_SERIES_DAY_SQL = "with " + WATER_DAY_MART_CTE + """
select *, sum(target) over dates as cumu_target, sum(actual_unit) over dates as cumu_unit,
  sum(daytime) over dates as cumu_daytime, sum(nighttime) over dates as cumu_nighttime,
  sum(actual_unit) over months as cumu_reset_unit, sum(daytime) over months as cumu_reset_daytime,
  sum(nighttime) over months as cumu_reset_nighttime,
  case when target <> 0 then abs((actual_unit - target) / target * 100) end as error
from water_day_mart
window dates as (partition by meter_id order by month, dom), months as (partition by meter_id, year, month order by day)
"""
