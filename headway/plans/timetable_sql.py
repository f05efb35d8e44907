"""Plain SQL statements of the timetable jobs, for cross-checking in DuckDB.

Each constant is a complete query over views named like the tables
(``stop_times``, ``trips``, ...).  Tests run them in DuckDB and compare
with the Spark jobs of ``headway.plans.timetable``.
"""

# Shared stages of the weekday peak analysis, as common table expressions.
PEAK_CHAIN = r"""
with parsed as (
  select st.*,
         trim(arrival_time, ' ' || chr(9) || chr(13) || chr(10)) as a_txt,
         trim(departure_time, ' ' || chr(9) || chr(13) || chr(10)) as d_txt
  from stop_times st
),
timed as (
  select feed_id, trip_id, stop_id, stop_sequence,
    case when regexp_full_match(a_txt, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
              and cast(split_part(a_txt, ':', 1) as int) <= 47
         then cast(split_part(a_txt, ':', 1) as int) * 3600 + cast(split_part(a_txt, ':', 2) as int) * 60
              + cast(split_part(a_txt, ':', 3) as int) end as arrival_s,
    case when regexp_full_match(d_txt, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
              and cast(split_part(d_txt, ':', 1) as int) <= 47
         then cast(split_part(d_txt, ':', 1) as int) * 3600 + cast(split_part(d_txt, ':', 2) as int) * 60
              + cast(split_part(d_txt, ':', 3) as int) end as departure_s
  from parsed
),
peak_visits as (
  select t.feed_id,
         coalesce(r.agency_id, upper(split_part(t.feed_id, '_', 1))) as agency,
         tr.route_id, tr.direction_id, tr.trip_headsign, t.trip_id, tr.service_id,
         t.stop_id, t.stop_sequence, t.arrival_s % 86400 as arrival_s,
         case when t.arrival_s % 86400 > 21600 and t.arrival_s % 86400 < 35940 then 'AM Peak'
              when t.arrival_s % 86400 > 54000 and t.arrival_s % 86400 < 68340 then 'PM Peak' end as period
  from timed t
  join trips tr on tr.feed_id = t.feed_id and tr.trip_id = t.trip_id
  join routes r on r.feed_id = tr.feed_id and r.route_id = tr.route_id
  join calendar c on c.feed_id = tr.feed_id and c.service_id = tr.service_id
  join stops s on s.feed_id = t.feed_id and s.stop_id = t.stop_id
  where r.route_type = 3
    and c.monday = 1 and c.tuesday = 1 and c.wednesday = 1 and c.thursday = 1 and c.friday = 1
    and t.arrival_s is not null
    and ((t.arrival_s % 86400 > 21600 and t.arrival_s % 86400 < 35940)
      or (t.arrival_s % 86400 > 54000 and t.arrival_s % 86400 < 68340))
),
distinct_peak_visits as (
  select distinct feed_id, agency, route_id, direction_id, trip_headsign, stop_id, stop_sequence, arrival_s, period
  from peak_visits
),
stop_headways as (
  select feed_id, agency, route_id, direction_id, trip_headsign, stop_id, stop_sequence, period,
         count(*)::bigint as trips,
         cast(round_even(240.0 / count(*), 0) as int) as headway
  from distinct_peak_visits
  group by all
),
hf_stop_headways as (
  select * from stop_headways where headway < 16
),
pattern_headways as (
  select feed_id, agency, route_id, direction_id, trip_headsign, period,
         cast(round_even(avg(trips), 0) as bigint) as total_trips,
         cast(round_even(avg(headway), 0) as int) as headway
  from stop_headways group by all
),
hf_pattern_headways as (
  select feed_id, agency, route_id, direction_id, trip_headsign, period,
         cast(round_even(avg(trips), 0) as bigint) as total_trips,
         cast(round_even(avg(headway), 0) as int) as headway
  from hf_stop_headways group by all
),
tpa_criteria as (
  select h.*,
         count(*) over (partition by feed_id, agency, route_id, period) as pattern_count,
         coalesce(lower(trip_headsign) like '%loop%', false) as is_loop
  from hf_pattern_headways h
),
tpa_criteria_labelled as (
  select *, case when pattern_count >= 2 or is_loop then 'Meets TPA Criteria'
                 else 'Does Not Meet TPA Criteria' end as tpa_criteria
  from tpa_criteria
),
route_dirs as (
  select feed_id, agency, route_id, period,
         bool_or(direction_id = 0) as has0, bool_or(direction_id = 1) as has1
  from hf_pattern_headways group by all
),
both_directions_or_loop as (
  select h.* from hf_pattern_headways h
  join route_dirs d using (feed_id, agency, route_id, period)
  where (coalesce(d.has0, false) and coalesce(d.has1, false))
     or coalesce(lower(h.trip_headsign) like '%loop%', false)
),
kept_means as (
  select feed_id, agency, route_id,
         avg(case when period = 'AM Peak' then headway end) as avg_am_headway,
         avg(case when period = 'PM Peak' then headway end) as avg_pm_headway,
         avg(case when period = 'AM Peak' then total_trips end) as avg_am_trips,
         avg(case when period = 'PM Peak' then total_trips end) as avg_pm_trips
  from both_directions_or_loop group by all
),
qualifying_routes as (
  select * from kept_means where avg_am_headway is not null and avg_pm_headway is not null
),
hf_pattern_stops as (
  select s.feed_id, s.agency, s.route_id, s.direction_id, s.trip_headsign, s.stop_id, s.stop_sequence, s.period,
         c.total_trips, c.headway, c.pattern_count, c.tpa_criteria
  from stop_headways s
  join tpa_criteria_labelled c
    on s.feed_id = c.feed_id and s.agency = c.agency and s.route_id = c.route_id
   and s.direction_id is not distinct from c.direction_id
   and s.trip_headsign is not distinct from c.trip_headsign
   and s.period = c.period
),
hf_stop_locations as (
  select p.feed_id, p.agency, p.route_id, p.direction_id,
         coalesce(p.agency, 'NA') || '-' || coalesce(p.route_id, 'NA') || '-' || coalesce(cast(p.direction_id as varchar), 'NA')
           as route_pattern_id,
         p.trip_headsign, p.stop_id, p.stop_sequence, p.total_trips, p.headway, p.period, p.tpa_criteria,
         s.stop_lon, s.stop_lat
  from hf_pattern_stops p join stops s on s.feed_id = p.feed_id and s.stop_id = p.stop_id
)
"""

NORMALIZE_STOP_TIMES_SQL = PEAK_CHAIN + r"""
select feed_id, trip_id, stop_id, stop_sequence, arrival_s, departure_s,
       arrival_s % 86400 as arrival_wrapped,
       case when arrival_s is not null then
         lpad(cast((arrival_s % 86400) // 3600 as varchar), 2, '0') || ':' ||
         lpad(cast(((arrival_s % 86400) % 3600) // 60 as varchar), 2, '0') || ':' ||
         lpad(cast((arrival_s % 86400) % 60 as varchar), 2, '0') end as arrival_text
from timed
"""

PEAK_VISITS_SQL = PEAK_CHAIN + "select * from peak_visits"

DISTINCT_PEAK_VISITS_SQL = PEAK_CHAIN + "select * from distinct_peak_visits"

STOP_HEADWAYS_SQL = PEAK_CHAIN + "select * from stop_headways"

HF_STOP_HEADWAYS_SQL = PEAK_CHAIN + "select * from hf_stop_headways"

PATTERN_HEADWAYS_SQL = PEAK_CHAIN + "select * from pattern_headways"

HF_PATTERN_HEADWAYS_SQL = PEAK_CHAIN + "select * from hf_pattern_headways"

TPA_CRITERIA_SQL = PEAK_CHAIN + "select * from tpa_criteria_labelled"

BOTH_DIRECTIONS_OR_LOOP_SQL = PEAK_CHAIN + "select * from both_directions_or_loop"

QUALIFYING_ROUTES_SQL = PEAK_CHAIN + "select * from qualifying_routes"

NEARLY_QUALIFYING_ROUTES_SQL = PEAK_CHAIN + """
select * from kept_means where (avg_am_headway is null) <> (avg_pm_headway is null)
"""

NON_QUALIFYING_ROUTES_SQL = PEAK_CHAIN + """
select feed_id, agency, route_id,
       avg(case when period = 'AM Peak' then headway end) as avg_am_headway,
       avg(case when period = 'PM Peak' then headway end) as avg_pm_headway,
       avg(case when period = 'AM Peak' then total_trips end) as avg_am_trips,
       avg(case when period = 'PM Peak' then total_trips end) as avg_pm_trips
from pattern_headways p
where not exists (select 1 from qualifying_routes q
                  where q.feed_id = p.feed_id and q.agency = p.agency and q.route_id = p.route_id)
group by all
"""

ROUTE_DIRECTION_STATS_SQL = PEAK_CHAIN + """
select feed_id, agency, route_id, direction_id,
       avg(case when period = 'AM Peak' then headway end) as am_headway,
       avg(case when period = 'PM Peak' then headway end) as pm_headway,
       avg(case when period = 'AM Peak' then total_trips end) as am_trips,
       avg(case when period = 'PM Peak' then total_trips end) as pm_trips
from hf_pattern_headways group by all
"""

HF_PATTERN_STOPS_SQL = PEAK_CHAIN + "select * from hf_pattern_stops"

HF_STOP_LOCATIONS_SQL = PEAK_CHAIN + "select * from hf_stop_locations"

STOPS_IN_BOTH_PERIODS_SQL = PEAK_CHAIN + """
select l.* from hf_stop_locations l
where exists (select 1 from hf_stop_locations a where a.feed_id = l.feed_id and a.stop_id = l.stop_id and a.period = 'AM Peak')
  and exists (select 1 from hf_stop_locations b where b.feed_id = l.feed_id and b.stop_id = l.stop_id and b.period = 'PM Peak')
"""

PEAK_LISTING_SQL = PEAK_CHAIN + """
select v.feed_id, v.agency, v.route_id,
       case when v.direction_id = 0 then 'Outbound' when v.direction_id = 1 then 'Inbound' end as direction,
       v.trip_headsign, v.trip_id, v.stop_id, v.stop_sequence,
       lpad(cast(v.arrival_s // 3600 as varchar), 2, '0') || ':' ||
       lpad(cast((v.arrival_s % 3600) // 60 as varchar), 2, '0') || ':' ||
       lpad(cast(v.arrival_s % 60 as varchar), 2, '0') as arrival_text,
       v.period, c.total_trips, c.headway, c.tpa_criteria
from peak_visits v
join tpa_criteria_labelled c
  on v.feed_id = c.feed_id and v.agency = c.agency and v.route_id = c.route_id
 and v.direction_id is not distinct from c.direction_id
 and v.trip_headsign is not distinct from c.trip_headsign
 and v.period = c.period
"""

ROUTE_STOP_LISTS_SQL = PEAK_CHAIN + """
, pats as (select distinct feed_id, agency, route_id, direction_id, trip_headsign from hf_pattern_headways),
rows_ as (
  select distinct v.feed_id, v.agency, v.route_id, v.direction_id, v.trip_headsign, v.stop_id, v.stop_sequence
  from peak_visits v
  where exists (select 1 from pats p where p.feed_id = v.feed_id and p.agency = v.agency and p.route_id = v.route_id
                  and p.direction_id is not distinct from v.direction_id
                  and p.trip_headsign is not distinct from v.trip_headsign)
)
select r.feed_id, r.agency, r.route_id, r.direction_id, r.trip_headsign,
       cast(row_number() over (partition by r.feed_id, r.agency, r.route_id, r.direction_id, r.trip_headsign
                               order by r.stop_sequence, r.stop_id, s.stop_lat, s.stop_lon) as int) as stop_order,
       r.stop_id, r.stop_sequence, s.stop_lat, s.stop_lon
from rows_ r join stops s on s.feed_id = r.feed_id and s.stop_id = r.stop_id
"""

REGIONAL_REVIEW_TABLES_SQL = PEAK_CHAIN + """
select feed_id, agency, route_id,
       case when direction_id = 0 then 'Outbound' when direction_id = 1 then 'Inbound' end as direction,
       trip_headsign, period,
       coalesce(agency, 'NA') || '-' || coalesce(route_id, 'NA') || '-' ||
         coalesce(case when direction_id = 0 then 'Outbound' when direction_id = 1 then 'Inbound' end, 'NA')
         as route_pattern_id,
       coalesce(agency, 'NA') || '-' || coalesce(route_id, 'NA') || '-' || coalesce(period, 'NA') as route_period_id,
       total_trips, headway, pattern_count, tpa_criteria
from tpa_criteria_labelled
"""
