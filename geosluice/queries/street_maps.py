"""Jobs for OpenStreetMap extracts too large for one machine, stored as node, way and relation tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.geometry import to_wkt
from geosluice.functions.json_values import canonical_json
from geosluice.functions.properties import tag_map, tag_value
from geosluice.operators import extracts, relations, roads
from geosluice.operators.extracts import Extracts
from geosluice.operators.ways import way_shape
from geosluice.queries import DECIMALS
from geosluice.queries.datasets import open_landing_store
from geosluice.sinks.target import Target
from geosluice.sources.decoding import OSM_FORMATS, decode_store
from geosluice.sources.tables import read_table
from geosluice.storage import StagingArea


def _read_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts(
        lambda element_type: read_table(spark, data_dir, f"osm_{element_type}s")
    )


def _run_with_scratch(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Extracts, StagingArea], DataFrame],
) -> DataFrame:
    with StagingArea(spark) as staging:
        return staging.keep(job(_read_extracts(spark, data_dir), staging))


def _with_wkt(shapes: DataFrame) -> DataFrame:
    return shapes.selectExpr(
        "* EXCEPT (shape)", f"{to_wkt('shape', DECIMALS)} AS geometry"
    )


def import_osm_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the landing store's OSM XML and PBF files into the element tables used by these jobs.

    Returns a referential integrity audit for each file that contains elements.
    """
    store = open_landing_store(spark, data_dir)
    target = Target(spark, output)
    with StagingArea(spark) as staging:
        elements = decode_store(store, store.listing(), staging, OSM_FORMATS).elements()
        sources = elements.selectExpr(
            "file.file_id AS extract_id", "file.source"
        ).distinct()
        target.publish(sources=sources, **extracts.tables_from_files(elements))
    return target.read("sources").join(
        extracts.audit_references(Extracts(target.read)), "extract_id"
    )


def assemble_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each way's LineString, using only nodes in the same extract with valid coordinates."""
    tables = _read_extracts(spark, data_dir)
    ways = tables.with_points(tables.elements("way")).selectExpr(
        "extract_id",
        "way_id",
        "coalesce(array_size(node_refs), 0) AS ref_count",
        "size(points) AS point_count",
        f"{way_shape('points')} AS shape",
    )
    return _with_wkt(ways)


def osm_extract_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write nodes, ways and relations as one table, promoting the name and highway tags to columns."""
    records = extracts.element_records(
        _read_extracts(spark, data_dir), ["name", "highway"]
    )
    published_df = Target(spark, output).publish(elements=records).read("elements")
    return published_df.selectExpr(
        "* EXCEPT (members, geometry, features)",
        f"{canonical_json('members')} AS members",
        "geometry",
        f"{canonical_json('features')} AS features",
    )


def merge_osm_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge and publish overlapping extracts, keeping the latest version of each element."""
    tables = _read_extracts(spark, data_dir)
    merged = {
        element_type: extracts.latest_elements(tables, element_type)
        for element_type in extracts.ELEMENT_TYPES
    }
    return Extracts(Target(spark, output).publish(**merged).read).stacked(
        "osm_version",
        f"{canonical_json(tag_map('tags'))} AS features",
        "copy_count",
        "versions_differ",
    )


def osm_relation_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relation member with its position and whether it exists in the same extract."""
    tables = _read_extracts(spark, data_dir)
    relation_type = f"{tag_value('tags', 'type')} AS relation_type"
    members = extracts.explode_members(
        tables.elements("relation"), relation_type
    ).selectExpr(
        "extract_id",
        "relation_id",
        "position",
        "* EXCEPT (extract_id, relation_id, position)",
    )
    return extracts.resolve_members(members, tables)


def osm_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each extract for invalid node coordinates, incomplete ways and missing relation members."""
    return extracts.audit_references(_read_extracts(spark, data_dir))


def osm_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tags of each element type, to decide which to promote to columns."""
    return extracts.tag_profile(_read_extracts(spark, data_dir))


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, min_support: float = 0.005
) -> DataFrame:
    """Find the most frequent tag key-value pairs using a fixed-size sketch."""
    return extracts.frequent_tags(_read_extracts(spark, data_dir), min_support)


def osm_road_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total road length per extract and road class."""
    return roads.compute_road_lengths(_read_extracts(spark, data_dir))


def osm_road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each road network, to detect roads disconnected by clipping."""
    return _run_with_scratch(spark, data_dir, roads.find_road_components)


def osm_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a MultiLineString for each route relation from its member ways."""
    return _with_wkt(relations.build_route_lines(_read_extracts(spark, data_dir)))


def osm_relation_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of relation membership and detect cycles."""
    return _run_with_scratch(spark, data_dir, relations.compute_relation_closure)


def osm_relation_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each relation's bounding box over all nodes reachable through its members."""
    return _run_with_scratch(spark, data_dir, relations.compute_relation_extents)


def osm_multipolygon_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the member ways of area relations into rings, reporting any that are not closed."""
    return _with_wkt(
        _run_with_scratch(spark, data_dir, relations.build_multipolygon_chains)
    )


def osm_area_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one MultiPolygon per area relation, assigning each hole to its smallest enclosing outer ring."""
    return _with_wkt(_run_with_scratch(spark, data_dir, relations.build_area_polygons))
