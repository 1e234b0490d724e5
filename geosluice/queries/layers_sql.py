"""DuckDB reference queries for cross-checking the jobs on raw GeoPackage rows."""

SCREEN_GPKG_BLOBS = """
WITH headers AS (
    SELECT layer, source_path, hex(geom_blob) AS digits,
        TRY_CAST('0x' || digits[7:8] AS INT) AS flags,
        CASE WHEN geom_blob IS NULL THEN 'null_blob' WHEN length(digits) < 16 THEN 'too_short'
            WHEN digits[1:4] != hex('GP') THEN 'bad_magic'
            WHEN flags & 16 > 0 THEN 'flagged_empty' ELSE 'kept' END AS verdict,
        TRY_CAST('0x' || if(flags % 2 = 0, digits[9:16],
            digits[15:16] || digits[13:14] || digits[11:12] || digits[9:10]) AS BIGINT) AS word
    FROM layer_rows
)
SELECT layer, verdict,
    if(verdict IN ('flagged_empty', 'kept'), (word + 2147483648) % 4294967296 - 2147483648, NULL)::INT
        AS srs_id,
    count(*) AS row_count, count(DISTINCT source_path) AS source_count
FROM headers GROUP BY ALL"""

MAP_PROJECT_COLUMNS = """
SELECT row_id, layer, fid, if(layer = 'water mains', NULL, source_path) AS source_path,
    if(layer = 'hydrants', NULL, asset_label) AS asset_label,
    if(layer = 'water mains', NULL, asset_status) AS asset_status
FROM layer_rows"""

MAP_REKEY = """
SELECT *, count(*) OVER (PARTITION BY feature_key) AS key_rows
FROM (SELECT row_id, fid, md5(source_path || '|' || layer || '|' || fid) AS feature_key FROM layer_rows)"""
