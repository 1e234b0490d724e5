"""DuckDB reference queries for cross-checking the jobs that do not decode files."""

_FILES_CTE = r"""
WITH uploads AS (
    SELECT *, lower(regexp_extract(file_path, '\.([^./]*)$', 1)) AS suffix,
        regexp_replace(file_path, '\.[^./]*$', '') AS bundle,
        date_trunc('second', timezone('UTC', modified_at)) AS modified,
        row_number() OVER (PARTITION BY file_path ORDER BY delivery DESC, file_id DESC) AS age
    FROM geo_files
), current_files AS (SELECT * FROM uploads WHERE age = 1 AND file_bytes IS NOT NULL)"""

_IS_SHAPEFILE_PART = "suffix IN ('shp', 'shx', 'dbf', 'prj', 'cpg')"

MATCH_DATASET_FILES = rf"""{_FILES_CTE}, globs AS (
    SELECT spec_id, unnest(paths) AS pattern, generate_subscripts(paths, 1) AS place
    FROM dataset_specs
)
SELECT spec_id, file_path, first(pattern ORDER BY place) AS first_glob, count(*)::INT AS glob_count,
    modified AS modified_at, size_bytes
FROM globs JOIN current_files ON regexp_full_match(file_path, replace(replace(replace(
    regexp_escape(pattern), '\*\*\/', '([^/]*/)*'), '\*', '[^/]*'), '\?', '[^/]'))
GROUP BY spec_id, file_path, modified, size_bytes"""

SHAPEFILE_BUNDLES = rf"""{_FILES_CTE}
SELECT bundle, string_agg(DISTINCT suffix, ',' ORDER BY suffix) AS suffixes,
    list_has_all(list(suffix), ['shp', 'dbf']) AS complete,
    sum(octet_length(file_bytes))::BIGINT AS total_bytes, max(modified) AS latest_modified,
    coalesce(upper(trim(
        decode(first(file_bytes ORDER BY file_path) FILTER (suffix = 'cpg')), E' \t\r\n')), 'UTF-8')
        AS encoding,
    hex(first(file_bytes ORDER BY file_path) FILTER (suffix = 'prj')) ^@ hex('PROJCS') AS projected
FROM current_files WHERE {_IS_SHAPEFILE_PART} GROUP BY bundle"""

STREAM_SHAPEFILE_BUNDLES = f"""{_FILES_CTE}, arrivals AS (
    SELECT bundle, min(delivery) AS first_delivery, count(*) AS upload_count,
        min(delivery) FILTER (suffix = 'shp') AS shp, min(delivery) FILTER (suffix = 'dbf') AS dbf
    FROM uploads WHERE file_bytes IS NOT NULL AND {_IS_SHAPEFILE_PART} GROUP BY bundle
)
SELECT bundle, first_delivery, CASE WHEN shp > dbf THEN shp WHEN shp <= dbf THEN dbf END AS ready_delivery,
    if(shp IS NULL, if(dbf IS NULL, 'both', 'shp'), if(dbf IS NULL, 'dbf', NULL)) AS waiting_for,
    upload_count
FROM arrivals"""

AUDIT_REWRITES = f"""{_FILES_CTE}
SELECT file_id, file_path, delivery, lag(modified) OVER history AS previous_modified_at,
    modified AS modified_at,
    CASE WHEN file_bytes != lag(file_bytes) OVER history
        THEN if(modified > previous_modified_at, 'updated', 'missed')
        ELSE if(modified > previous_modified_at, 'touched', 'repeated') END AS verdict
FROM uploads
WHERE file_bytes IS NOT NULL AND suffix IN ('geojson', 'json', 'gpx', 'osm', 'pbf', 'shp', 'gpkg')
WINDOW history AS (PARTITION BY file_path ORDER BY delivery, file_id)
QUALIFY previous_modified_at IS NOT NULL"""
