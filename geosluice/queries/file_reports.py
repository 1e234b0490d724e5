"""Reports on the contents of files in the landing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.geometry import (
    bounding_box,
    in_degrees,
    line_length_m,
    flatten_positions,
    sum_pairwise,
)
from geosluice.functions.paths import is_shapefile_part, suffix, strip_suffix
from geosluice.operators.extracts import LAST_EDIT_COLUMNS
from geosluice.operators.relational import summarize, union_all
from geosluice.operators.rewrites import classify_rewrites
from geosluice.plans import validation
from geosluice.plans.registry import read_dataset
from geosluice.queries import DECIMALS
from geosluice.queries.datasets import PLACES, open_landing_store
from geosluice.sinks.target import Target
from geosluice.sources.decoding import OSM_FORMATS, DecodedFiles, decode_store
from geosluice.sources.tables import read_table
from geosluice.storage import StagingArea


def validate_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report every file's status and record count, and add corrupt files to a quarantine list."""
    target = validation.validate_store(
        open_landing_store(spark, data_dir), Target(spark, output)
    )
    return target.read(validation.REPORT)


def amenity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amenity's place count and the geometry of the place with the lowest id."""
    return summarize(
        read_dataset(open_landing_store(spark, data_dir), PLACES, DECIMALS),
        ["amenity"],
        "count(*) AS place_count",
        "count(DISTINCT metadata.source) AS file_count",
        "min(id) AS first_id",
        "min(if(id IS NULL, NULL, struct(id, geometry IS NULL, geometry))).geometry AS first_geometry",
    )


def source_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's bounding box, geometry count and vertex count.

    Coordinates are not reprojected, so files with coordinates in metres are easy to identify.
    """
    store = open_landing_store(spark, data_dir)
    with StagingArea(spark) as staging:
        return staging.keep(
            _compute_extents(decode_store(store, store.listing(), staging).features())
        )


def _compute_extents(features: DataFrame) -> DataFrame:
    extents = summarize(
        features.selectExpr("file.source", f"{bounding_box('shape')} AS box"),
        ["source"],
        "count(box.min_x) AS geometry_count",
        "sum(box.vertex_count) AS vertex_count",
        *(
            f"{bound}(box.{bound}_{axis}) AS {bound}_{axis}"
            for bound in ("min", "max")
            for axis in "xy"
        ),
    )
    is_valid_lon_lat = (
        f"{in_degrees('min_x', 'min_y')} AND {in_degrees('max_x', 'max_y')}"
    )
    return extents.filter("geometry_count > 0").selectExpr(
        "*", f"{is_valid_lon_lat} AS in_degrees"
    )


def gpx_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize waypoints, segments, distance and elevation gain per valid GPX file, including empty ones."""
    store = open_landing_store(spark, data_dir)
    gpx_files = store.listing().filter(f"{suffix('file_path')} = 'gpx'")
    with StagingArea(spark) as staging:
        return staging.keep(
            _track_totals(gpx_files, decode_store(store, gpx_files, staging, ["gpx"]))
        )


def _track_totals(gpx_files: DataFrame, decoded: DecodedFiles) -> DataFrame:
    valid_files = gpx_files.selectExpr("file_path AS source").join(
        decoded.damaged().select("file.source"), "source", "left_anti"
    )
    records = decoded.features().selectExpr(
        "file.source",
        "driver",
        "array_compact(cast(features['elevations'] AS array<double>)) AS heights",
        "array_size(cast(features['elevations'] AS array<variant>)) AS point_count",
        f"{line_length_m(flatten_positions('shape'))} AS length_m",
    )
    return summarize(
        union_all([valid_files, records]),
        ["source"],
        "count_if(driver = 'gpx_waypoint') AS waypoint_count",
        "count_if(driver = 'gpx_track') AS segment_count",
        "coalesce(sum(point_count), 0) AS point_count",
        "coalesce(sum(length_m), 0) AS length_m",
        f"sum({sum_pairwise('heights', 'greatest(there - here, 0)')}) AS ascent_m",
        "max(array_max(heights)) AS max_elevation",
    )


def osm_node_edit_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of all OSM files with their last-edit metadata, which is null if unknown."""
    store = open_landing_store(spark, data_dir)
    with StagingArea(spark) as staging:
        nodes = (
            decode_store(store, store.listing(), staging, OSM_FORMATS)
            .elements()
            .filter("type = 'node'")
        )
        edits = nodes.selectExpr(
            "file.source", "id AS node_id", "lon", "lat", *LAST_EDIT_COLUMNS
        )
        return staging.keep(edits.drop("changeset"))


def audit_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each re-upload of a data file by whether timestamp bookmarks handle it correctly."""
    return classify_rewrites(read_table(spark, data_dir, "geo_files"))


def shapefile_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each Shapefile's component files, completeness, encoding and whether its CRS is projected."""
    store = open_landing_store(spark, data_dir)
    component_files = store.read(store.listing().filter(is_shapefile_part("file_path")))

    def first_value_for_suffix(file_suffix: str, value_expr: str) -> str:
        return f"min(if(suffix = '{file_suffix}', struct(file_path, {value_expr} AS value), NULL)).value"

    encoding = r"upper(regexp_replace(make_valid_utf8(string(file_bytes)), r'(?U)\A\s+|\s+\z', ''))"
    is_projected = "startswith(file_bytes, binary('PROJCS'))"
    return summarize(
        component_files.selectExpr("*", f"{suffix('file_path')} AS suffix"),
        [f"{strip_suffix('file_path')} AS bundle"],
        "array_join(sort_array(collect_set(suffix)), ',') AS suffixes",
        "bool_or(suffix = 'shp') AND bool_or(suffix = 'dbf') AS complete",
        "sum(length(file_bytes)) AS total_bytes",
        "max(modified_at) AS latest_modified",
        f"coalesce({first_value_for_suffix('cpg', encoding)}, 'UTF-8') AS encoding",
        f"{first_value_for_suffix('prj', is_projected)} AS projected",
    )
