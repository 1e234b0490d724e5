"""Batch and streaming readers for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.session import prepare_session

_OSM_COMMON_COLUMNS = """tags array<struct<k: string, v: string>>, osm_version int, changeset bigint,
    edited_at timestamp_ltz, uid bigint, user_name string"""
_UPLOADS_SCHEMA = """file_id bigint, file_path string, publisher string, delivery int,
    modified_at timestamp_ltz, size_bytes bigint, file_bytes binary"""

SCHEMAS = {
    # Every upload to a landing store; null bytes mean that the path was deleted.
    "geo_files": _UPLOADS_SCHEMA,
    # The same for a store of Shapefiles whose component files are updated independently.
    "shapefile_uploads": _UPLOADS_SCHEMA,
    # Dataset configurations for the landing store.
    "dataset_specs": """spec_id bigint, dataset string, paths array<string>,
        primary_keys array<string>, expose_fields array<string>, skip_fields array<string>,
        geometry_format string""",
    # Raw file listings from local and object stores.
    "store_listing": """raw_path string, dataset string, mtime_epoch double,
        last_modified string, size_bytes bigint""",
    # Per dataset and file name, the modification time as of the last read, as an ISO string.
    "bookmarks": "file_name string, dataset string, bookmark string",
    # GeoJSON Features split from large files, one per row.
    "geo_features": """record_id bigint, dataset string, source_path string,
        modified_at timestamp_ltz, received_at timestamp_ltz, seq bigint, feature_id string,
        properties_json string, geometry_json string""",
    # Rows of GeoPackage layers with their geometry still encoded.
    "layer_rows": """row_id bigint, source_path string, layer string, fid bigint,
        geom_blob binary, asset_label string, asset_status string""",
    # Elements of large OpenStreetMap extracts.
    "osm_nodes": f"node_id bigint, extract_id bigint, lon double, lat double, {_OSM_COMMON_COLUMNS}",
    "osm_ways": f"way_id bigint, extract_id bigint, node_refs array<bigint>, {_OSM_COMMON_COLUMNS}",
    "osm_relations": f"""relation_id bigint, extract_id bigint,
        members array<struct<member_type: string, member_id: bigint, member_role: string>>,
        {_OSM_COMMON_COLUMNS}""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return (
        prepare_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read the table as a stream, with up to about ``batch_bytes`` of new files per micro-batch."""
    reader = prepare_session(spark).readStream.schema(SCHEMAS[name])
    # The file source rejects the path of a single file but accepts a glob that matches it.
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        f"{data_dir}/{name}[.]parquet"
    )
