"""Plain SQL statements of the archive and history jobs, for cross-checking in DuckDB."""

from headway.plans.timetable_sql import PEAK_CHAIN

STOP_LAYER_SQL = """
with v as (select distinct * from stop_times),
vc as (select feed_id, stop_id, count(*) as n from v group by all),
rc as (
  select feed_id, stop_id, count(distinct route_id) as n
  from (select distinct v.feed_id, v.stop_id, t.route_id
        from v join trips t on t.feed_id = v.feed_id and t.trip_id = v.trip_id)
  group by all
),
p as (select distinct feed_id, stop_id, stop_name, stop_lat, stop_lon from stops
      where stop_lat is not null and stop_lon is not null)
select p.feed_id, p.stop_id, p.stop_name, p.stop_lat, p.stop_lon,
       coalesce(vc.n, 0)::bigint as visit_count, coalesce(rc.n, 0)::bigint as route_count
from p left join vc using (feed_id, stop_id) left join rc using (feed_id, stop_id)
"""

_SERVICE_DATES = """
cal as (
  select feed_id, service_id,
         case when regexp_full_match(start_date, '[0-9]{8}') then try_strptime(start_date, '%Y%m%d') end as s,
         case when regexp_full_match(end_date, '[0-9]{8}') then try_strptime(end_date, '%Y%m%d') end as e,
         [sunday, monday, tuesday, wednesday, thursday, friday, saturday] as flags
  from calendar
),
sd as (
  select distinct feed_id, service_id, cast(d as date) as service_date, lower(strftime(d, '%A')) as weekday
  from (select feed_id, service_id, flags, unnest(generate_series(s, e, interval 1 day)) as d
        from cal where s is not null and e is not null and s <= e)
  where flags[dayofweek(d) + 1] = 1
)
"""

SERVICE_DATES_SQL = "with " + _SERVICE_DATES + "select * from sd"

STOP_FREQUENCIES_SQL = PEAK_CHAIN + ", " + _SERVICE_DATES + """,
deps as (select distinct feed_id, stop_id, trip_id, departure_s as dep from timed where departure_s is not null),
ts as (select distinct feed_id, trip_id, service_id from trips),
x as (
  select distinct d.feed_id, d.stop_id, sd.service_date, d.trip_id, d.dep
  from deps d join ts on ts.feed_id = d.feed_id and ts.trip_id = d.trip_id
  join sd on sd.feed_id = d.feed_id and sd.service_id = ts.service_id
),
w as (
  select *, count(*) over (partition by feed_id, stop_id, service_date order by dep
                           range between current row and 3599 following) as n
  from x
)
select feed_id, stop_id, service_date, count(*)::bigint as departures, min(dep)::int as first_departure,
       max(dep)::int as last_departure, max(n)::bigint as peak_hour_departures
from w group by all
"""

INTERPOLATE_STOP_TIMES_SQL = """
with v as (select distinct * from stop_times),
t as (
  select v.*,
    case when regexp_full_match(trim(arrival_time, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
              and cast(split_part(trim(arrival_time, ' ' || chr(9) || chr(13) || chr(10)), ':', 1) as int) <= 47
         then cast(split_part(trim(arrival_time, ' ' || chr(9) || chr(13) || chr(10)), ':', 1) as int) * 3600
            + cast(split_part(trim(arrival_time, ' ' || chr(9) || chr(13) || chr(10)), ':', 2) as int) * 60
            + cast(split_part(trim(arrival_time, ' ' || chr(9) || chr(13) || chr(10)), ':', 3) as int) end as a,
    case when regexp_full_match(trim(departure_time, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
              and cast(split_part(trim(departure_time, ' ' || chr(9) || chr(13) || chr(10)), ':', 1) as int) <= 47
         then cast(split_part(trim(departure_time, ' ' || chr(9) || chr(13) || chr(10)), ':', 1) as int) * 3600
            + cast(split_part(trim(departure_time, ' ' || chr(9) || chr(13) || chr(10)), ':', 2) as int) * 60
            + cast(split_part(trim(departure_time, ' ' || chr(9) || chr(13) || chr(10)), ':', 3) as int) end as d
  from v
),
p as (
  select *, row_number() over (partition by feed_id, trip_id
                               order by stop_sequence, stop_id, arrival_time nulls first, departure_time nulls first) as pos
  from t
),
n as (
  select *,
    last_value(case when a is not null then pos end ignore nulls) over wb as ap0,
    last_value(a ignore nulls) over wb as at0,
    first_value(case when a is not null then pos end ignore nulls) over wf as ap1,
    first_value(a ignore nulls) over wf as at1,
    last_value(case when d is not null then pos end ignore nulls) over wb as dp0,
    last_value(d ignore nulls) over wb as dt0,
    first_value(case when d is not null then pos end ignore nulls) over wf as dp1,
    first_value(d ignore nulls) over wf as dt1
  from p
  window wb as (partition by feed_id, trip_id order by pos rows between unbounded preceding and current row),
         wf as (partition by feed_id, trip_id order by pos rows between current row and unbounded following)
),
f as (
  select *,
    coalesce(a, cast(floor(at0 + (at1 - at0) * (pos - ap0) / (ap1 - ap0)) as int)) as arrival_s,
    coalesce(d, cast(floor(dt0 + (dt1 - dt0) * (pos - dp0) / (dp1 - dp0)) as int)) as departure_s
  from n
)
select feed_id, trip_id, stop_id, stop_sequence, arrival_s, departure_s,
       (a is null and arrival_s is not null) or (d is null and departure_s is not null) as interpolated
from f
"""

VALIDATE_FEEDS_SQL = PEAK_CHAIN + """,
feeds as (
  select regexp_replace(filename, '\\.zip$', '') as feed_id from feed_catalog where filename like '%.zip'
  union select feed_id from stop_times union select feed_id from trips union select feed_id from routes
  union select feed_id from stops union select feed_id from calendar union select feed_id from shapes
),
tm as (
  select feed_id,
    count(*) filter (where arrival_time is not null and a_txt <> ''
                       and not coalesce(regexp_full_match(a_txt, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                                        and try_cast(split_part(a_txt, ':', 1) as int) <= 47, false)) as bad_times,
    count(*) filter (where arrival_time is null or a_txt = '') as blank_times
  from parsed
  group by all
),
dv as (select feed_id, sum(n - 1) as duplicate_visits
       from (select *, count(*) as n from stop_times group by all) group by all),
ot as (select s.feed_id, count(*) as orphan_trips from stop_times s
       where not exists (select 1 from trips t where t.feed_id = s.feed_id and t.trip_id = s.trip_id) group by all),
os as (select s.feed_id, count(*) as orphan_stops from stop_times s
       where not exists (select 1 from stops t where t.feed_id = s.feed_id and t.stop_id = s.stop_id) group by all),
ds as (select feed_id, count(*) as duplicate_stop_ids
       from (select feed_id, stop_id from stops group by all having count(*) > 1) group by all),
mt as (
  select f.feed_id,
    (case when not exists (select 1 from stop_times x where x.feed_id = f.feed_id) then 1 else 0 end
   + case when not exists (select 1 from trips x where x.feed_id = f.feed_id) then 1 else 0 end
   + case when not exists (select 1 from routes x where x.feed_id = f.feed_id) then 1 else 0 end
   + case when not exists (select 1 from stops x where x.feed_id = f.feed_id) then 1 else 0 end
   + case when not exists (select 1 from calendar x where x.feed_id = f.feed_id) then 1 else 0 end) as missing_tables
  from feeds f
)
select f.feed_id,
  coalesce(tm.bad_times, 0)::bigint as bad_times, coalesce(tm.blank_times, 0)::bigint as blank_times,
  coalesce(dv.duplicate_visits, 0)::bigint as duplicate_visits, coalesce(ot.orphan_trips, 0)::bigint as orphan_trips,
  coalesce(os.orphan_stops, 0)::bigint as orphan_stops, coalesce(ds.duplicate_stop_ids, 0)::bigint as duplicate_stop_ids,
  mt.missing_tables::int as missing_tables, mt.missing_tables = 0 as ok
from feeds f left join tm using (feed_id) left join dv using (feed_id) left join ot using (feed_id)
left join os using (feed_id) left join ds using (feed_id) left join mt using (feed_id)
"""

LOAD_GTFS_FEEDS_SQL = " union all ".join(
    f"select feed_id, '{t}' as table_name, sum(n)::bigint as rows_in, count(*)::bigint as rows_distinct "
    f"from (select *, count(*) as n from {t} group by all) group by feed_id"
    for t in ("stop_times", "trips", "routes", "stops", "calendar", "shapes")
)

_FEED_KEYS = """
fk as (
  select feed_id, operator, year, date_exported, index from (
    select regexp_replace(filename, '\\.zip$', '') as feed_id, operator, year, date_exported, index,
           row_number() over (partition by regexp_replace(filename, '\\.zip$', '') order by index) as rn
    from feed_catalog where filename like '%.zip') where rn = 1
),
with_rows as (
  select feed_id from stop_times union select feed_id from trips union select feed_id from routes
  union select feed_id from stops union select feed_id from calendar
),
af as (select fk.* from fk where feed_id in (select feed_id from with_rows)),
wk as (
  select distinct t.feed_id, t.trip_id from trips t
  where exists (select 1 from calendar c where c.feed_id = t.feed_id and c.service_id = t.service_id
                and c.monday = 1 and c.tuesday = 1 and c.wednesday = 1 and c.thursday = 1 and c.friday = 1)
)
"""

WEEKDAY_SERVICE_BY_OPERATOR_YEAR_SQL = "with " + _FEED_KEYS + """,
v as (select distinct st.* from stop_times st join wk using (feed_id, trip_id))
select fk.operator, fk.year,
  count(distinct (wk.feed_id, wk.trip_id))::bigint as weekday_trips,
  (select count(*) from v join fk f2 using (feed_id) where f2.operator = fk.operator and f2.year = fk.year)::bigint
    as weekday_visits,
  (select count(distinct (v.feed_id, v.stop_id)) from v join fk f2 using (feed_id)
    where f2.operator = fk.operator and f2.year = fk.year)::bigint as stops_served
from wk join fk using (feed_id)
group by fk.operator, fk.year
"""

OPERATOR_SNAPSHOT_CHANGES_SQL = "with " + _FEED_KEYS + """,
pairs as (
  select operator, lag(feed_id) over (partition by operator order by date_exported, index) as feed_before,
         feed_id as feed_after
  from af
),
r as (select distinct feed_id, route_id from routes),
wkn as (select feed_id, count(*) as n from wk group by all)
select p.operator, p.feed_before, p.feed_after,
  (select count(*) from r a where a.feed_id = p.feed_after
     and not exists (select 1 from r b where b.feed_id = p.feed_before and b.route_id = a.route_id))::bigint
     as routes_added,
  (select count(*) from r b where b.feed_id = p.feed_before
     and not exists (select 1 from r a where a.feed_id = p.feed_after and a.route_id = b.route_id))::bigint
     as routes_removed,
  coalesce((select n from wkn where wkn.feed_id = p.feed_before), 0)::bigint as weekday_trips_before,
  coalesce((select n from wkn where wkn.feed_id = p.feed_after), 0)::bigint as weekday_trips_after
from pairs p where p.feed_before is not null
"""

QUALIFYING_ROUTES_BY_OPERATOR_YEAR_SQL = PEAK_CHAIN + ", " + _FEED_KEYS + """,
pr as (select af.operator, af.year, count(*) as n
       from (select distinct feed_id, agency, route_id from pattern_headways) x join af using (feed_id) group by all),
qr as (select af.operator, af.year, count(*) as n from qualifying_routes q join af using (feed_id) group by all),
fc as (select operator, year, count(*) as feeds from af group by all)
select fc.operator, fc.year, fc.feeds::bigint as feeds, coalesce(pr.n, 0)::bigint as peak_bus_routes,
       coalesce(qr.n, 0)::bigint as qualifying,
       case when coalesce(pr.n, 0) > 0 then coalesce(qr.n, 0) / pr.n end as share
from fc left join pr using (operator, year) left join qr using (operator, year)
"""
