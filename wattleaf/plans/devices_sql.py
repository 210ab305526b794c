"""Plain SQL (DuckDB dialect) stating the results for the device notification jobs, over the
raw tables registered as views. Tests compare each with the Spark job."""

from wattleaf.plans.energy_sql import ENERGY_DAY_MART_CTE
from wattleaf.plans.readings_sql import READING_GAP_REPORT_SQL

ERRORS_CTE = """
errs as (
  select notification_id, meter_id, ts, lower(trim(severity)) as severity
  from (select * from device_notifications qualify row_number() over (partition by notification_id) = 1)
  where ts is not null and lower(trim(severity)) in ('error', 'critical'))"""

NOTIFICATION_FEED_SQL = """
select notification_id, meter_id, ts, severity, code, message, acknowledged,
  strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') as fdatetime
from device_notifications
"""

ALARM_SUMMARY_SQL = """
select meter_id, cast(timezone('UTC', ts) as date) as day, lower(trim(severity)) as severity,
  count(*) as notifications, count(*) filter (where not coalesce(acknowledged, false)) as open
from (select * from device_notifications qualify row_number() over (partition by notification_id) = 1)
where ts is not null group by all
"""

OUTAGE_SESSIONS_SQL = "with " + ERRORS_CTE + """,
flagged as (
  select *, case when lag(ts) over (partition by meter_id order by ts) is null
              or epoch_us(ts) - epoch_us(lag(ts) over (partition by meter_id order by ts)) > 30 * 60000000
            then 1 else 0 end as starts
  from errs),
numbered as (select *, sum(starts) over (partition by meter_id order by ts
                                         rows between unbounded preceding and current row) as incident
             from flagged)
select meter_id, min(ts) as start_ts, max(ts) as end_ts, count(*) as notifications,
  count(*) filter (where severity = 'critical') as critical
from numbered group by meter_id, incident
"""

ALARM_CONSUMPTION_CONTEXT_SQL = "with " + ENERGY_DAY_MART_CTE + "," + ERRORS_CTE + """
select e.notification_id, e.meter_id, cast(timezone('UTC', e.ts) as date) as day, e.severity,
  d.total, d.total_target, p.total as prev_total
from errs e
left join energy_day_mart d on d.meter_id = e.meter_id and d.day = cast(timezone('UTC', e.ts) as date)
left join energy_day_mart p on p.meter_id = e.meter_id and p.day = cast(timezone('UTC', e.ts) as date) - 1
where e.meter_id in (select meter_id from emeters)
"""

NOTIFICATION_CODE_FREQUENCY_SQL = """
select upper(trim(code)) as code, cast(year(timezone('UTC', ts)) as integer) as year,
  cast(month(timezone('UTC', ts)) as integer) as month, count(*) as notifications,
  count(distinct meter_id) as meters,
  (count(*) filter (where not coalesce(acknowledged, false)))::double / count(*) as open_share
from (select * from device_notifications qualify row_number() over (partition by notification_id) = 1)
where ts is not null group by all
"""

OUTAGE_GAP_OVERLAP_SQL = "with incidents as (" + OUTAGE_SESSIONS_SQL + "), gaps as (" + READING_GAP_REPORT_SQL + """)
select i.meter_id, start_ts, end_ts, notifications, gap_start, gap_end,
  (least(epoch_us(end_ts), epoch_us(gap_end)) - greatest(epoch_us(start_ts), epoch_us(gap_start))) / 3600000000.0
    as overlap_hours
from incidents i join gaps g on i.meter_id = g.meter_id and start_ts < gap_end and end_ts > gap_start
"""

ALARM_EARLY_SIGNS_SQL = """
with rows as (
  select meter_id, ts, upper(trim(code)) as code, coalesce(lower(trim(severity)) in ('error', 'critical'), false) as failed
  from (select * from device_notifications qualify row_number() over (partition by notification_id) = 1)
  where ts is not null),
warned as (
  select w.code, (select min(epoch_us(f.ts)) - epoch_us(w.ts) from rows f
                  where f.failed and f.meter_id = w.meter_id and f.ts > w.ts) / 3600000000.0 as lead
  from rows w where not w.failed)
select code, count(*) as warnings, count(*) filter (where lead <= 168) as followed,
  count(*) filter (where lead <= 168) / count(*) as share,
  sum(count(*) filter (where lead <= 168)) over () / sum(count(*)) over () as overall_share,
  avg(lead) filter (where lead <= 168) as mean_lead_hours
from warned group by code
"""
