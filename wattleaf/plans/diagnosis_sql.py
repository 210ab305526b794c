"""Plain SQL (DuckDB dialect) stating the results of the diagnosis reports, over the raw tables."""

from wattleaf.plans.energy_sql import ENERGY_DAY_MART_CTE
from wattleaf.plans.readings_sql import CLEAN_READINGS_CTE

EXPENSE_GAP_CAUSES_SQL = "with " + ENERGY_DAY_MART_CTE + """,
s as (
  select meter_id, year, month, count(*) as days, sum(coalesce(onpeak, 0)) as a, sum(coalesce(offpeak, 0)) as b,
    sum(onpeak_target) as c, sum(offpeak_target) as d
  from energy_day_mart where total is not null and onpeak_target is not null and offpeak_target is not null group by all),
e as (select *, a * 4.1839 + b * 2.6037 as actual, c * 4.1839 + d * 2.6037 as target from s)
select meter_id, year, month, days, a + b as units, c + d as target_units, actual as actual_expense, target as target_expense,
  case when c + d <> 0 then (a + b - c - d) * target / (c + d) end as volume_effect,
  case when c + d <> 0 then actual - (a + b) * target / (c + d) end as timing_effect
from e
"""

SITE_PEAK_CONTRIBUTION_SQL = "with " + CLEAN_READINGS_CTE + """,
usual as (select meter_id, median(units) as m from clean_readings where units > 0 group by meter_id),
h as (
  select site_id, meter_id, cast(timezone('UTC', ts) as date) as day, cast(hour(timezone('UTC', ts)) as integer) as hour,
    sum(units) as units
  from clean_readings join meters using (meter_id) left join usual using (meter_id)
  where lower(trim(kind)) = 'electric' and coalesce(units <= 100 * m, true) group by all),
demand as (select site_id, day, hour, sum(units) as site_units from h group by all),
peak as (
  select * from demand
  qualify row_number() over (partition by site_id, year(day), month(day) order by round(site_units, 9) desc, day, hour) = 1),
own as (
  select site_id, meter_id, year(day) as y, month(day) as m, max(units) as own_peak_units from h group by all)
select o.site_id, o.meter_id, cast(y as integer) as year, cast(m as integer) as month, p.day as peak_day,
  p.hour as peak_hour, site_units, coalesce(h.units, 0) as meter_units,
  case when site_units <> 0 then coalesce(h.units, 0) / site_units end as share, own_peak_units
from own o join peak p on o.site_id = p.site_id and y = year(p.day) and m = month(p.day)
left join h on h.meter_id = o.meter_id and h.day = p.day and h.hour = p.hour
"""

LEVEL_SHIFT_DATES_SQL = "with " + ENERGY_DAY_MART_CTE + """,
r as (select meter_id, day, total, round(total, 4) as v from energy_day_mart where total is not null),
k as (
  select *, rank() over (partition by meter_id order by v) + (count(*) over (partition by meter_id, v) - 1) / 2 as rk,
    count(*) over (partition by meter_id) as n, row_number() over (partition by meter_id order by day) as t,
    lead(day) over (partition by meter_id order by day) as following from r),
u as (select *, abs(2 * sum(rk) over (partition by meter_id order by day) - t * (n + 1)) as u from k),
b as (select meter_id, n, following as shift_day, cast(u as bigint) as u from u where following is not null
      qualify row_number() over (partition by meter_id order by u desc, t) = 1)
select meter_id, n, shift_day, b.u, least(1, 2 * exp(-6 * b.u::double ** 2 / (n::double ** 3 + n::double ** 2))) as p_value,
  median(total) filter (where day < shift_day) as median_before, median(total) filter (where day >= shift_day) as median_after
from b join r using (meter_id) group by all
"""

ESTIMATE_MISSING_DAYS_SQL = "with " + ENERGY_DAY_MART_CTE + """,
r as (select meter_id, day, total from energy_day_mart where total is not null),
days as (
  select meter_id, cast(unnest(generate_series(min(day), max(day), interval 1 day)) as date) as day, median(total) as usual
  from r group by meter_id),
holes as (select * from days d where not exists (select 1 from r where r.meter_id = d.meter_id and r.day = d.day)),
near as (
  select h.meter_id, h.day, h.usual, r.total,
    row_number() over (partition by h.meter_id, h.day, r.day < h.day order by abs(r.day - h.day)) as place
  from holes h left join r on r.meter_id = h.meter_id and dayofweek(r.day) = dayofweek(h.day))
select meter_id, day, total as units, false as estimated from r union all
select meter_id, day, coalesce(median(total) filter (where place <= 4), any_value(usual)), true from near group by meter_id, day
"""
