"""Plain SQL (DuckDB dialect) stating the results for the reading jobs, over the raw tables
registered as views under their table names. Tests run each statement and
compare it with the Spark job's rows. Calendar values are taken in UTC."""

CURRENT_VERSIONS_CTE = """
current_versions as (
  select distinct reading_id, meter_id, ts, units, status, received_at
  from meter_readings
  qualify received_at = max(received_at) over (partition by reading_id)
)"""

CLEAN_READINGS_CTE = CURRENT_VERSIONS_CTE + """,
clean_readings as (
  select reading_id, meter_id, ts, units, upper(trim(status)) as status, received_at
  from current_versions
  where ts is not null and units is not null and units >= 0
    and meter_id in (select meter_id from meters)
    and coalesce(upper(trim(status)) <> 'ERR', true)
)"""

CLEAN_READINGS_SQL = "with " + CLEAN_READINGS_CTE + """
select * from clean_readings"""

QUARANTINE_READINGS_SQL = "with " + CURRENT_VERSIONS_CTE + """
select reading_id, meter_id, ts, units, status, received_at,
  case when ts is null then 'null_ts'
       when units is null then 'null_units'
       when units < 0 then 'negative_units'
       when meter_id not in (select meter_id from meters) then 'unknown_meter'
       when upper(trim(status)) = 'ERR' then 'error_status' end as reason
from current_versions
where ts is null or units is null or units < 0
   or meter_id not in (select meter_id from meters)
   or upper(trim(status)) = 'ERR'
"""

LATEST_READING_SQL = """
select meter_id, reading_id, ts, units, status, received_at
from (select distinct * from meter_readings)
qualify row_number() over (partition by meter_id order by reading_id desc, received_at desc) = 1
"""

DUPLICATE_REPORT_SQL = """
with raw as (
  select meter_id, count(*) as n_rows, count(*) filter (where ts is null) as null_ts
  from meter_readings group by meter_id),
dist as (select distinct reading_id, meter_id, ts, units, status, received_at from meter_readings),
per_id as (select meter_id, reading_id, count(*) as versions from dist group by all),
per_meter as (
  select meter_id, sum(versions) as distinct_rows, count(*) filter (where versions >= 2) as corrected_ids
  from per_id group by meter_id)
select r.meter_id, r.n_rows, cast(p.distinct_rows as bigint) as distinct_rows,
  cast(r.n_rows - p.distinct_rows as bigint) as exact_repeats, p.corrected_ids, r.null_ts
from raw r left join per_meter p on r.meter_id = p.meter_id
"""

ORPHAN_READINGS_SQL = """
with orphan as (
  select distinct reading_id, meter_id, ts, units, status, received_at from meter_readings
  where meter_id not in (select meter_id from meters))
select meter_id, count(*) as n_rows, min(ts) as first_ts, max(ts) as last_ts, sum(units) as units
from orphan group by meter_id
"""

LATE_ARRIVAL_REPORT_SQL = """
with first_version as (
  select distinct reading_id, meter_id, ts, units, status, received_at from meter_readings
  qualify received_at = min(received_at) over (partition by reading_id))
select meter_id, cast(year(timezone('UTC', ts)) as integer) as year,
  cast(month(timezone('UTC', ts)) as integer) as month, count(*) as readings,
  count(*) filter (where epoch_us(received_at) - epoch_us(ts) > 86400000000) as late,
  cast(floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000000) as bigint) as max_delay_s
from first_version where ts is not null group by all
"""

READING_GAP_REPORT_SQL = "with " + CLEAN_READINGS_CTE + """,
d as (select distinct meter_id, ts from clean_readings),
p as (select meter_id, lag(ts) over (partition by meter_id order by ts) as gap_start, ts as gap_end from d)
select meter_id, gap_start, gap_end,
  (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 as gap_hours
from p where gap_start is not null and epoch_us(gap_end) - epoch_us(gap_start) > 6 * 3600000000
"""

HOURLY_CONSUMPTION_CTE = """
hourly as (
  select meter_id, cast(timezone('UTC', ts) as date) as day, cast(hour(timezone('UTC', ts)) as integer) as hour,
    sum(units) as units, count(*) as readings
  from clean_readings group by all
)"""

HOURLY_CONSUMPTION_SQL = "with " + CLEAN_READINGS_CTE + "," + HOURLY_CONSUMPTION_CTE + """
select * from hourly"""

PEAK_DEMAND_DAY_SQL = "with " + CLEAN_READINGS_CTE + """
select meter_id, cast(timezone('UTC', ts) as date) as day, max(units) as peak_units,
  arg_min(ts, (-units, ts)) as peak_ts, count(*) as readings
from clean_readings group by all
"""

ESTIMATED_SHARE_MONTH_SQL = "with " + CLEAN_READINGS_CTE + """
select meter_id, cast(year(timezone('UTC', ts)) as integer) as year,
  cast(month(timezone('UTC', ts)) as integer) as month, count(*) as readings,
  count(*) filter (where status = 'EST') as estimated,
  coalesce(sum(units) filter (where status = 'EST'), 0) as units_estimated,
  (count(*) filter (where status = 'EST')) / count(*) as estimated_share
from clean_readings group by all
"""

WEEKDAY_WEEKEND_PROFILE_SQL = "with " + CLEAN_READINGS_CTE + "," + HOURLY_CONSUMPTION_CTE + """
select meter_id, case when dayofweek(day) in (0, 6) then 'weekend' else 'weekday' end as day_type,
  hour, avg(units) as avg_units, count(*) as hours
from hourly group by all
"""

LOAD_FACTOR_MONTH_SQL = "with " + CLEAN_READINGS_CTE + "," + HOURLY_CONSUMPTION_CTE + """
select meter_id, cast(year(day) as integer) as year, cast(month(day) as integer) as month,
  sum(units) as units, max(units) as peak_hour_units,
  case when max(units) > 0 then (sum(units) / (day(last_day(min(day))) * 24.0)) / max(units) end as load_factor
from hourly
where meter_id in (select meter_id from meters where lower(trim(kind)) = 'electric')
group by all
"""

METER_STATUS_SUMMARY_SQL = "with " + CURRENT_VERSIONS_CTE + """
select meter_id, cast(year(timezone('UTC', ts)) as integer) as year,
  cast(month(timezone('UTC', ts)) as integer) as month, count(*) as current,
  count(*) filter (where upper(trim(status)) = 'OK') as ok,
  count(*) filter (where upper(trim(status)) = 'EST') as est,
  count(*) filter (where upper(trim(status)) = 'ERR') as err,
  count(*) filter (where status is null or upper(trim(status)) not in ('OK', 'EST', 'ERR')) as other
from current_versions where ts is not null group by all
"""

MONTH_CLOSE_RESTATEMENT_SQL = """
with rows as (select distinct * from meter_readings),
months as (
  select distinct cast(date_trunc('month', timezone('UTC', ts)) as date) as m from rows where ts is not null),
known as (
  select m, r.*, false as final from months, rows r
  where epoch_us(r.received_at) <= epoch_us(m + interval 1 month) + 48 * 3600000000
  qualify received_at = max(received_at) over (partition by m, reading_id)
  union all
  select m, r.*, true as final from months, rows r
  qualify received_at = max(received_at) over (partition by m, reading_id)),
clean as (
  select *, hour(timezone('UTC', ts)) between 8 and 18 as onpeak from known
  where cast(date_trunc('month', timezone('UTC', ts)) as date) = m and units >= 0
    and coalesce(upper(trim(status)) <> 'ERR', true)
    and meter_id in (select meter_id from meters where lower(trim(kind)) = 'electric'))
select meter_id, cast(year(m) as integer) as year, cast(month(m) as integer) as month,
  count(*) filter (where not final) as closed_readings, count(*) filter (where final) as final_readings,
  coalesce(sum(units) filter (where not final), 0) as closed_units,
  coalesce(sum(units) filter (where final), 0) as final_units,
  coalesce(sum(units * case when onpeak then 4.1839 else 2.6037 end) filter (where not final), 0) as closed_expense,
  coalesce(sum(units * case when onpeak then 4.1839 else 2.6037 end) filter (where final), 0) as final_expense
from clean group by all
"""

READING_SPIKES_SQL = "with " + CLEAN_READINGS_CTE + """,
usual as (select meter_id, median(units) as median_units from clean_readings where units > 0 group by meter_id)
select reading_id, meter_id, ts, units, median_units from clean_readings join usual using (meter_id)
where units > 100 * median_units
"""
