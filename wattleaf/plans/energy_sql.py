"""Plain SQL (DuckDB dialect) stating the results for the electric marts and reports, over the
raw tables registered as views. Tests compare each with the Spark job."""

from wattleaf.plans.readings_sql import CLEAN_READINGS_CTE

ENERGY_DAY_MART_CTE = CLEAN_READINGS_CTE + """,
emeters as (select meter_id from meters where lower(trim(kind)) = 'electric'),
e_actual as (
  select meter_id, cast(timezone('UTC', ts) as date) as day,
    sum(case when hour(timezone('UTC', ts)) between 8 and 18 then units end) as onpeak,
    sum(case when hour(timezone('UTC', ts)) between 8 and 18 then null else units end) as offpeak
  from clean_readings where meter_id in (select meter_id from emeters) group by all),
e_target as (
  select meter_id, cast(timezone('UTC', ts) as date) as day,
    sum(onpeak_target) as onpeak_target, sum(offpeak_target) as offpeak_target,
    sum(onpeak_target + offpeak_target) as total_target
  from electric_targets where meter_id in (select meter_id from emeters) group by all),
e_joined as (
  select coalesce(a.meter_id, t.meter_id) as meter_id, coalesce(a.day, t.day) as day,
    a.onpeak, a.offpeak,
    case when a.meter_id is not null then coalesce(a.onpeak, 0) + coalesce(a.offpeak, 0) end as total,
    t.onpeak_target, t.offpeak_target, t.total_target
  from e_actual a full outer join e_target t on a.meter_id = t.meter_id and a.day = t.day),
energy_day_mart as (
  select meter_id, day, cast(year(day) as integer) as year, cast(month(day) as integer) as month,
    onpeak, offpeak, total, onpeak_target, offpeak_target, total_target,
    onpeak * 4.1839 as on_expense, offpeak * 2.6037 as off_expense,
    coalesce(onpeak * 4.1839, 0) + offpeak * 2.6037 as ex_day,
    sum(onpeak) over w as cumu_onpeak, sum(offpeak) over w as cumu_offpeak,
    sum(total) over w as cumu_total, sum(total_target) over w as cumu_target,
    coalesce(sum(onpeak) over w * 4.1839, 0) + coalesce(sum(offpeak) over w * 2.6037, 0) as cumu_expense
  from e_joined
  window w as (partition by meter_id, year(day), month(day) order by day))"""

ENERGY_MONTH_MART_CTE = ENERGY_DAY_MART_CTE + """,
energy_month_mart as (
  select meter_id, year, month, sum(onpeak) as onpeak, sum(offpeak) as offpeak, sum(total) as total,
    sum(onpeak_target) as onpeak_target, sum(offpeak_target) as offpeak_target,
    sum(total_target) as total_target, sum(onpeak) * 4.1839 as on_expense,
    sum(offpeak) * 2.6037 as off_expense,
    coalesce(sum(onpeak) * 4.1839, 0) + coalesce(sum(offpeak) * 2.6037, 0) as expense
  from energy_day_mart group by meter_id, year, month)"""

ENERGY_VS_TARGET_MONTH_CTE = ENERGY_MONTH_MART_CTE + """,
energy_vs_target_month as (
  select m.meter_id, r.site_id, replace(upper(trim(r.meter_code)), '-', '') as board, m.year, m.month,
    m.total, m.total_target
  from energy_month_mart m left join meters r on m.meter_id = r.meter_id)"""

ENERGY_DAY_MART_SQL = "with " + ENERGY_DAY_MART_CTE + """
select * from energy_day_mart"""

ENERGY_MONTH_MART_SQL = "with " + ENERGY_MONTH_MART_CTE + """
select * from energy_month_mart"""

ENERGY_VS_TARGET_DAY_SQL = "with " + ENERGY_DAY_MART_CTE + """
select meter_id, day, year, month, total, total_target from energy_day_mart"""

ENERGY_VS_TARGET_MONTH_SQL = "with " + ENERGY_VS_TARGET_MONTH_CTE + """
select * from energy_vs_target_month"""

SITE_TOTAL_DAY_SQL = "with " + ENERGY_DAY_MART_CTE + """
select r.site_id, d.day, cast(year(d.day) as integer) as year, cast(month(d.day) as integer) as month,
  count(*) as meters, sum(onpeak) as onpeak, sum(offpeak) as offpeak, sum(total) as total,
  sum(total_target) as total_target
from energy_day_mart d join meters r on d.meter_id = r.meter_id
group by r.site_id, d.day
"""

METER_TOTAL_ROLLUP_SQL = "with " + ENERGY_DAY_MART_CTE + """
select d.day, cast(year(d.day) as integer) as year, cast(month(d.day) as integer) as month,
  case when grouping(r.site_id) = 0 then 'site' else 'overall' end as level, r.site_id,
  count(*) as meters, sum(onpeak) as onpeak, sum(offpeak) as offpeak, sum(total) as total,
  sum(total_target) as total_target
from energy_day_mart d join meters r on d.meter_id = r.meter_id
group by grouping sets ((d.day, r.site_id), (d.day))
"""

TARGET_COVERAGE_GAPS_SQL = "with " + ENERGY_DAY_MART_CTE + """
select r.site_id, d.year, d.month, count(*) as meter_days,
  count(*) filter (where d.total_target is null) as meter_days_without_target,
  count(distinct d.meter_id) filter (where d.total_target is null) as meters_without_target
from energy_day_mart d join meters r on d.meter_id = r.meter_id
where d.total is not null
group by r.site_id, d.year, d.month
"""

OVERVIEW_MONTH_HEADER_SQL = "with " + ENERGY_DAY_MART_CTE + """,
per_day as (
  select year, month, day, sum(total) as t,
    sum(coalesce(on_expense, 0) + coalesce(off_expense, 0)) as e
  from energy_day_mart where year = 2024 and month = 2 group by all)
select year, month, sum(t) as total, max(cumu) as total_exp
from (select *, sum(e) over (order by day) as cumu from per_day) group by year, month
"""

OVERVIEW_CUMULATIVE_DAY_SQL = "with " + ENERGY_DAY_MART_CTE + """
select meter_id, day, year, month, total, total_target,
  sum(total) over w as cumu_unit, sum(total_target) over w as cumu_target
from energy_day_mart where year = 2024 and month = 2
window w as (partition by meter_id order by day)
"""

ELECTRIC_DAY_EXPENSE_SQL = "with " + ENERGY_DAY_MART_CTE + """
select meter_id, day, on_expense, off_expense, ex_day, cumu_offpeak * 2.6037 as cumu_off_expense
from energy_day_mart
"""

ELECTRIC_YTD_SQL = "with " + ENERGY_MONTH_MART_CTE + """
select meter_id, year, month, onpeak, offpeak, total, total_target,
  sum(onpeak) over w as ytd_onpeak, sum(offpeak) over w as ytd_offpeak,
  sum(on_expense) over w as ytd_on_expense, sum(offpeak) over w * 2.6037 as ytd_off_expense,
  sum(expense) over w as ytd_expense
from energy_month_mart
window w as (partition by meter_id, year order by month)
"""

REPORT_MONTH_ROLLUP_SQL = "with " + ENERGY_DAY_MART_CTE + """
select meter_id, year, month, sum(onpeak_target) as onpeak_target, sum(offpeak_target) as offpeak_target,
  sum(onpeak) as onpeak, sum(total) as total, sum(total_target) as total_target,
  sum(off_expense) as off_expense, max(cumu_offpeak) as max_cumu_offpeak,
  max(cumu_onpeak * 4.1839) as max_cumu_on_expense, max(cumu_expense) as actual_expense,
  max(cumu_total) as max_cumu_total, max(cumu_target) as max_cumu_target,
  sum(onpeak) * 4.1839 as on_expense,
  sum(onpeak_target) * 4.1839 + sum(offpeak_target) * 2.6037 as target_expense
from energy_day_mart group by meter_id, year, month
"""

CUMULATIVE_ELECTRIC_SQL = "with " + ENERGY_VS_TARGET_MONTH_CTE + """
select meter_id, board, year, month,
  sum(total) over (order by month) as unit_cumulative,
  sum(total_target) over (order by month) as target_cumulative
from energy_vs_target_month
"""

TARGET_ATTAINMENT_MONTH_SQL = "with " + ENERGY_DAY_MART_CTE + """
select meter_id, year, month,
  count(*) filter (where total is not null and total_target is not null) as days_compared,
  count(*) filter (where total is not null and total_target is not null and total <= total_target) as days_within,
  case when count(*) filter (where total is not null and total_target is not null) > 0 then
    (count(*) filter (where total is not null and total_target is not null and total <= total_target))::double
    / count(*) filter (where total is not null and total_target is not null) end as attainment
from energy_day_mart group by meter_id, year, month
"""

METER_MONTH_COVERAGE_SQL = "with " + ENERGY_DAY_MART_CTE + """
select meter_id, year, month, count(total) as days_actual, count(total_target) as days_target,
  count(*) filter (where total is not null and total_target is not null) as days_both,
  cast(day(last_day(make_date(year, month, 1))) as integer) as days_in_month
from energy_day_mart group by meter_id, year, month
"""

YEAR_OVER_YEAR_MONTH_SQL = "with " + ENERGY_MONTH_MART_CTE + """
select c.meter_id, c.year, c.month, c.total, p.total as prev_total,
  case when p.total is not null and p.total <> 0 then (c.total - p.total) / p.total * 100 end as change_pct
from energy_month_mart c
left join energy_month_mart p on p.meter_id = c.meter_id and p.year = c.year - 1 and p.month = c.month
  and p.total is not null
where c.total is not null
"""

ROLLING_7DAY_CONSUMPTION_SQL = "with " + ENERGY_DAY_MART_CTE + """
select meter_id, day,
  sum(total) over w as total_7d, count(total) over w as days_7d
from energy_day_mart where total is not null
window w as (partition by meter_id order by day range between interval 6 days preceding and current row)
"""

OFFPEAK_SHARE_MONTH_SQL = "with " + ENERGY_MONTH_MART_CTE + """
select meter_id, year, month,
  case when (onpeak is not null or offpeak is not null) and coalesce(onpeak, 0) + coalesce(offpeak, 0) <> 0
       then coalesce(offpeak, 0) / (coalesce(onpeak, 0) + coalesce(offpeak, 0)) end as offpeak_share
from energy_month_mart
"""

METER_RANK_WITHIN_SITE_SQL = "with " + ENERGY_MONTH_MART_CTE + """
select r.site_id, m.meter_id, m.year, m.month, m.total,
  cast(rank() over (partition by r.site_id, m.year, m.month order by m.total desc) as integer) as rank,
  case when sum(m.total) over (partition by r.site_id, m.year, m.month) <> 0
       then m.total / sum(m.total) over (partition by r.site_id, m.year, m.month) end as share
from energy_month_mart m join meters r on m.meter_id = r.meter_id
where m.total is not null
"""

TOP_CONSUMERS_MONTH_SQL = "with " + ENERGY_MONTH_MART_CTE + """
select year, month, meter_id, total, rnk as rank from (
  select year, month, meter_id, total,
    cast(rank() over (partition by year, month order by total desc) as integer) as rnk
  from energy_month_mart where total is not null)
where rnk <= 10
"""

ANOMALY_DAYS_ZSCORE_SQL = "with " + ENERGY_DAY_MART_CTE + """,
s as (
  select meter_id, day, total,
    count(total) over w as n, avg(total) over w as mean, stddev_samp(total) over w as stddev
  from energy_day_mart where total is not null
  window w as (partition by meter_id order by day
               range between interval 28 days preceding and interval 1 days preceding))
select meter_id, day, total, mean, stddev, (total - mean) / stddev as z
from s where n >= 7 and stddev > 0 and abs((total - mean) / stddev) > 3
"""

METER_TREND_FIT_SQL = "with " + ENERGY_DAY_MART_CTE + """,
pts as (select meter_id, cast(day - date '2022-01-01' as double) as x, total as y
        from energy_day_mart where total is not null),
fit as (
  select meter_id, count(*) as n, regr_slope(y, x) as slope, regr_intercept(y, x) as intercept,
    var_pop(x) as vx, var_pop(y) as vy, avg(y) as my
  from pts group by meter_id),
res as (
  select p.meter_id, sum(power(p.y - (f.intercept + f.slope * p.x), 2)) as ssr,
    sum(power(p.y - f.my, 2)) as sst
  from pts p join fit f using (meter_id) group by p.meter_id)
select f.meter_id, f.n,
  case when f.n >= 2 and f.vx > 0 then f.slope end as slope,
  case when f.n >= 2 and f.vx > 0 then f.intercept end as intercept,
  case when f.n >= 2 and f.vx > 0 and f.vy > 0 then 1 - r.ssr / r.sst end as r2
from fit f join res r using (meter_id)
"""

CARRY_FORWARD_TARGETS_SQL = """
with t as (
  select meter_id, cast(timezone('UTC', ts) as date) as day, sum(onpeak_target + offpeak_target) as total_target
  from electric_targets
  where meter_id in (select meter_id from meters where lower(trim(kind)) = 'electric')
  group by all having sum(onpeak_target + offpeak_target) is not null),
span as (select meter_id, min(day) as f, max(day) as l from t group by meter_id),
cal as (select meter_id, cast(unnest(generate_series(f, l, interval 1 day)) as date) as day from span)
select c.meter_id, c.day,
  last_value(t.total_target ignore nulls) over (partition by c.meter_id order by c.day
    rows between unbounded preceding and current row) as total_target,
  t.total_target is null as filled
from cal c left join t on c.meter_id = t.meter_id and c.day = t.day
"""

UNIT_SUMS = """sum(onpeak) as onpeak, sum(offpeak) as offpeak, sum(total) as total,
    sum(onpeak_target) as onpeak_target, sum(offpeak_target) as offpeak_target, sum(total_target) as total_target"""

CONSUMPTION_SERIES_DAY_CTE = ENERGY_DAY_MART_CTE + f""",
day_units as (
  select 'meter' as series, d.meter_id as series_id, r.site_id, day, year, month, onpeak, offpeak, total,
    onpeak_target, offpeak_target, total_target
  from energy_day_mart d join meters r on d.meter_id = r.meter_id
  union all
  select 'site', r.site_id, r.site_id, day, year, month, {UNIT_SUMS}
  from energy_day_mart d join meters r on d.meter_id = r.meter_id group by r.site_id, day, year, month),
consumption_series_day as (
  select *, onpeak * 4.1839 as on_expense, offpeak * 2.6037 as off_expense,
    coalesce(onpeak * 4.1839, 0) + offpeak * 2.6037 as ex_day,
    sum(onpeak) over w as cumu_onpeak, sum(offpeak) over w as cumu_offpeak,
    sum(total) over w as cumu_total, sum(total_target) over w as cumu_target,
    coalesce(sum(onpeak) over w * 4.1839, 0) + coalesce(sum(offpeak) over w * 2.6037, 0) as cumu_expense
  from day_units window w as (partition by series, series_id, year, month order by day))"""

CONSUMPTION_SERIES_DAY_SQL = "with " + CONSUMPTION_SERIES_DAY_CTE + """
select * from consumption_series_day
"""

SITE_REPORT_MONTH_ROLLUP_SQL = "with " + CONSUMPTION_SERIES_DAY_CTE + """
select site_id, year, month, sum(onpeak_target) as onpeak_target, sum(offpeak_target) as offpeak_target,
  sum(onpeak) as onpeak, sum(total) as total, sum(total_target) as total_target,
  sum(off_expense) as off_expense, max(cumu_offpeak) as max_cumu_offpeak,
  max(cumu_onpeak * 4.1839) as max_cumu_on_expense, max(cumu_expense) as actual_expense,
  max(cumu_total) as max_cumu_total, max(cumu_target) as max_cumu_target,
  sum(onpeak) * 4.1839 as on_expense,
  sum(onpeak_target) * 4.1839 + sum(offpeak_target) * 2.6037 as target_expense
from consumption_series_day where series = 'site' group by site_id, year, month
"""

ELECTRIC_SERIES_MONTH_SQL = "with " + ENERGY_MONTH_MART_CTE + f""",
month_units as (
  select 'meter' as series, m.meter_id as series_id, r.site_id, year, month, onpeak, offpeak, total, total_target
  from energy_month_mart m join meters r on m.meter_id = r.meter_id
  union all
  select 'site', site_id, site_id, year, month, onpeak, offpeak, total, total_target from (
    select r.site_id, year, month, {UNIT_SUMS}
    from energy_month_mart m join meters r on m.meter_id = r.meter_id group by r.site_id, year, month)),
month_expense as (
  select *, onpeak * 4.1839 as on_expense, offpeak * 2.6037 as off_expense,
    coalesce(onpeak * 4.1839, 0) + coalesce(offpeak * 2.6037, 0) as expense from month_units)
select *, sum(onpeak) over w as ytd_onpeak, sum(offpeak) over w as ytd_offpeak,
  sum(on_expense) over w as ytd_on_expense, sum(off_expense) over w as ytd_off_expense,
  sum(expense) over w as ytd_expense
from month_expense window w as (partition by series, series_id, year order by month)
"""

TARIFF_SCENARIO_MONTH_SQL = "with " + CLEAN_READINGS_CTE + """,
hours as (
  select meter_id, timezone('UTC', ts) as utc_ts, hour(timezone('UTC', ts)) as h, units from clean_readings
  where meter_id in (select meter_id from meters where lower(trim(kind)) = 'electric'))
select meter_id, cast(year(utc_ts) as integer) as year, cast(month(utc_ts) as integer) as month,
  coalesce(sum(units) filter (where h between 9 and 21), 0) as onpeak,
  coalesce(sum(units) filter (where h not between 9 and 21), 0) as offpeak,
  sum(units * case when h between 9 and 21 then 4.1839 else 2.6037 end) as scenario_expense,
  sum(units * case when h between 8 and 18 then 4.1839 else 2.6037 end) as current_expense
from hours group by all
"""
