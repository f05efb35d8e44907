"""Plain SQL statements of the catalog jobs, for cross-checking in DuckDB."""

OPERATOR_REGISTRY_SQL = r"""
select private_code,
""" + ",\n".join(
    f"  case when lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) in ('', 'null', 'na', 'none', 'nodata') "
    f"then null else regexp_replace({c}, '^\\s+|\\s+$', '', 'g') end as {c}"
    for c in ["org_id", "name", "short_name", "primary_mode", "other_modes", "siri_operator_ref", "website",
              "time_zone", "dataexchange_id"]
) + "\nfrom operators"

OPERATOR_CROSSWALK_SQL = r"""
select private_code as operator, dataexchange_id from operators
where dataexchange_id is not null and regexp_replace(dataexchange_id, '^\s+|\s+$', '', 'g') <> ''
"""

FLATTEN_FEED_LISTINGS_SQL = """
select response_id, agency_key, fetched_at, f.file_url, f.filename, f.date_added
from (select response_id, agency_key, fetched_at, unnest(data.datafiles) as f from feed_listings)
"""

LISTINGS_TO_CATALOG_SQL = FLATTEN_FEED_LISTINGS_SQL.join(["with flat as (", ")"]) + r"""
select filename,
       cast(year(make_timestamp(cast(floor(date_added) as bigint) * 1000000)) as int) as year,
       strftime(make_timestamp(cast(floor(date_added) as bigint) * 1000000), '%Y.%m.%d') as date_exported,
       o.private_code as operator, file_url as pathname, 'gtfs_data_exchange' as source
from flat join operators o on flat.agency_key = o.dataexchange_id
where o.dataexchange_id is not null and regexp_replace(o.dataexchange_id, '^\s+|\s+$', '', 'g') <> ''
"""

FIRST_FEED_PER_OPERATOR_YEAR_SQL = """
select index, filename, year, date_exported, operator, pathname, source, s3pathname, processed, stops_processed
from (select *, row_number() over (partition by operator, year order by index) as rn from feed_catalog)
where rn = 1
"""

PENDING_FEEDS_SQL = """
select index, regexp_replace(filename, '\\.zip$', '') as feed_id, filename, year, date_exported, operator, source,
       s3pathname
from (select *, row_number() over (partition by operator, year order by index) as rn from feed_catalog)
where rn = 1 and stops_processed = 0
"""

FEED_PATHS_SQL = """
select index, regexp_replace(filename, '\\.zip$', '') as feed_id,
       regexp_extract(pathname, '[^/]*$') as base_name,
       concat_ws('/', cast(year as varchar), operator, date_exported, source) as output_prefix,
       case when s3pathname is null or s3pathname in ('', 'NA', 'na') then null else s3pathname end as s3
from feed_catalog
"""
