"""Plain SQL (DuckDB dialect) stating the results for the target jobs, over the raw tables
registered as views. Tests compare each with the Spark job."""

# Strict trimmed YYYY-MM-DD text to a date, null otherwise.
STRICT_DATE = ("(case when regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
               "then try_strptime(trim({c}), '%Y-%m-%d')::date end)")

TARGET_SERIES_WATER_SQL = """
with r as (select request_id, """ + STRICT_DATE.format(c="start_date") + """ as s,
                  """ + STRICT_DATE.format(c="end_date") + """ as e from water_target_requests)
select request_id, cast(d as date) as day, cast(date_diff('day', s, cast(d as date)) as integer) as ordinal
from (select request_id, s, unnest(generate_series(s, e, interval 1 day)) as d
      from r where s is not null and e is not null and s <= e)
"""

WATER_REQUEST_CHECKS_CTE = """
wm as (select site_id, count(*) as n, min(meter_id) as m from meters
       where lower(trim(kind)) = 'water' group by site_id),
checked as (
  select q.request_id, q.site_id, q.start_date, q.end_date, q.amount,
    """ + STRICT_DATE.format(c="q.start_date") + """ as s, """ + STRICT_DATE.format(c="q.end_date") + """ as e,
    trim(q.amount) as a, case when wm.n = 1 then wm.m end as meter_id
  from water_target_requests q left join wm on q.site_id = wm.site_id),
judged as (
  select *, case
    when s is null or e is null then 'bad_date'
    when s > e then 'empty_range'
    when a is null or a = '' or not regexp_full_match(a, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') then 'bad_amount'
    when meter_id is null then 'no_meter' end as reason
  from checked)"""

LOAD_WATER_TARGETS_SQL = "with " + WATER_REQUEST_CHECKS_CTE + """
select request_id, meter_id, timezone('UTC', cast(cast(d as date) as timestamp)) as ts,
  cast(a as double) as target
from (select request_id, meter_id, a, unnest(generate_series(s, e, interval 1 day)) as d
      from judged where reason is null)
"""

ALL_TARGETS_CTE = """
all_targets as (
  select 'electric' as kind, meter_id, ts, onpeak_target, offpeak_target, cast(null as double) as target
  from electric_targets
  union all
  select 'water', meter_id, ts, null, null, target from water_targets),
sited as (
  select t.*, m.site_id, strftime(timezone('UTC', t.ts), '%Y-%m-%d %H:%M:%S') as txt
  from all_targets t left join meters m on t.meter_id = m.meter_id),
valid as (
  select request_id, site_id, kind, date_prefix from target_deletes
  where kind in ('electric', 'water') and date_prefix is not null)"""

DELETE_TARGETS_SQL = "with " + ALL_TARGETS_CTE + """
select kind, meter_id, ts, onpeak_target, offpeak_target, target from sited s
where not exists (select 1 from valid v where v.site_id = s.site_id and v.kind = s.kind
                  and s.txt like v.date_prefix || '%')
"""

DELETE_PREVIEW_SQL = "with " + ALL_TARGETS_CTE + """
select v.request_id, v.kind,
  (select count(*) from sited s where v.site_id = s.site_id and v.kind = s.kind
     and s.txt like v.date_prefix || '%') as matched,
  regexp_full_match(v.date_prefix, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?') as whole_period
from valid v
"""

PLANNING_TARGETS_SQL = """
select meter_id, ts, onpeak_target + offpeak_target as total_target,
  strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') as fdatetime
from electric_targets order by meter_id, ts
"""

PLANNING_WATER_TARGETS_SQL = """
select meter_id, ts, target, strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') as fdatetime
from water_targets order by meter_id, ts
"""

DEDUPE_TARGETS_SQL = """
select distinct meter_id, ts, onpeak_target, offpeak_target from electric_targets
"""

TARGET_SPLIT_CHECK_SQL = """
select meter_id, ts, onpeak_target, offpeak_target, onpeak_target + offpeak_target as day_units
from electric_targets
where onpeak_target is not null and offpeak_target is not null
  and (abs(onpeak_target * 13 - offpeak_target * 11) > 1e-6 * (onpeak_target + offpeak_target)
       or ((onpeak_target = 0) <> (offpeak_target = 0)))
"""

TARGET_DAY_CONFLICTS_SQL = """
select meter_id, cast(timezone('UTC', ts) as date) as day, count(*) as versions,
  min(onpeak_target + offpeak_target) as min_total, max(onpeak_target + offpeak_target) as max_total
from (select distinct meter_id, ts, onpeak_target, offpeak_target from electric_targets)
group by all having count(*) >= 2
"""
