"""DuckDB SQL equivalents of the manifest and bookmark jobs, used to cross-check their results."""

_PARSE_TIMESTAMP_SQL = r"""CASE WHEN regexp_full_match(
        {0}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
    THEN timezone('UTC', TRY_CAST(
        {0} || if(regexp_matches({0}, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)) END"""

_STATE_CTE = rf"""
WITH RECURSIVE resolved(raw_path, path) AS (
    SELECT DISTINCT raw_path, regexp_replace(
        if(raw_path LIKE '/%', '', '/srv/geo/') || raw_path || '/', '/(\.?/)+', '/', 'g')
    FROM store_listing
    UNION
    SELECT raw_path, regexp_replace(path, '^/\.\./|/[^/]+/\.\./', '/') FROM resolved
), entries AS (
    SELECT dataset, size_bytes,
        CASE WHEN regexp_matches(raw_path, '^(s3|gs|http|https)://') THEN raw_path
            WHEN raw_path LIKE 'file://%' THEN raw_path[8:]
            ELSE '/' || trim(resolved.path, '/') END AS full_path,
        string_split(full_path, '/')[-1] AS file_name,
        regexp_matches(lower(file_name), '\.(geojson|json|gpx|osm|pbf|shp|gpkg)$') AS is_data,
        if(isfinite(mtime_epoch) AND mtime_epoch != 0,
            make_timestamp(floor(mtime_epoch)::BIGINT * 1000000),
            date_trunc('second', {_PARSE_TIMESTAMP_SQL.format("last_modified")})) AS known_time,
        coalesce(known_time, TIMESTAMP '2025-01-01') AS modified_at
    FROM store_listing JOIN resolved USING (raw_path)
    WHERE NOT contains(resolved.path, '/../')
), manifest AS (
    SELECT DISTINCT ON (dataset, full_path) *, full_path AS path FROM entries
    ORDER BY modified_at DESC, size_bytes DESC NULLS LAST
), saved AS (
    SELECT dataset, file_name, max({_PARSE_TIMESTAMP_SQL.format("bookmark")}) AS mark FROM bookmarks
    GROUP BY ALL HAVING mark IS NOT NULL
), compared AS (
    SELECT *, CASE WHEN mark IS NULL THEN 'new' WHEN modified_at > mark THEN 'changed' END AS reason
    FROM manifest FULL JOIN saved USING (dataset, file_name)
)"""

FILE_MANIFEST = f"{_STATE_CTE} SELECT dataset, path, file_name, modified_at, size_bytes FROM manifest"

CHANGED_FILES = f"""{_STATE_CTE}
SELECT dataset, path, modified_at, mark AS bookmark, reason FROM compared WHERE reason IS NOT NULL"""

ADVANCE_BOOKMARKS = f"""{_STATE_CTE}
SELECT dataset, file_name, mark AS old_bookmark,
    greatest(mark, max(modified_at) FILTER (is_data AND reason IS NOT NULL)) AS bookmark,
    mark IS NULL OR mark < bookmark AS advanced
FROM compared GROUP BY dataset, file_name, mark HAVING bookmark IS NOT NULL"""

SYNC_BACKLOG = f"""{_STATE_CTE}
SELECT dataset,
    count(*) FILTER (is_data AND reason = 'new') AS new_files,
    count(*) FILTER (is_data AND reason = 'changed') AS changed_files,
    count(*) FILTER (is_data AND reason IS NULL) AS unchanged_files,
    count(*) FILTER (NOT is_data) AS unsupported_files,
    coalesce(sum(size_bytes) FILTER (is_data AND reason IS NOT NULL), 0)::BIGINT AS pending_bytes,
    min(modified_at) FILTER (is_data AND reason IS NOT NULL) AS oldest_pending,
    count(mark) FILTER (path IS NULL) AS stale_bookmarks
FROM (SELECT dataset FROM store_listing UNION SELECT dataset FROM bookmarks)
LEFT JOIN compared USING (dataset) GROUP BY dataset"""

BOOKMARK_NAME_CLASHES = f"""{_STATE_CTE}
SELECT dataset, file_name, count(*) AS path_count, mark AS bookmark,
    count(*) FILTER (modified_at < mark) AS shadowed_count,
    first(path ORDER BY modified_at DESC, path) AS newest_path
FROM compared WHERE is_data GROUP BY dataset, file_name, mark HAVING count(*) > 1"""

STREAM_FILE_BOOKMARKS = f"""{_STATE_CTE}
SELECT dataset, file_name, max(known_time) AS bookmark, min(known_time) AS first_modified,
    count(*) AS sightings
FROM entries WHERE is_data AND known_time IS NOT NULL GROUP BY ALL"""
