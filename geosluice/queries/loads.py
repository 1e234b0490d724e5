"""One-off loads of single datasets.

Each job reads from a given store, the uploads table or the files under ``folder``,
and reports corrupt and unsupported files in its target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.json_values import as_integer, as_text
from geosluice.functions.paths import strip_suffix
from geosluice.functions.sql import literal
from geosluice.operators.masks import Mask
from geosluice.operators.records import ORIGIN, REPLICATION_KEY, DatasetSpec
from geosluice.operators.relational import union_all
from geosluice.operators.table_maps import MapConfig, TableMap
from geosluice.plans.config import SyncConfig
from geosluice.plans.sync import sync
from geosluice.queries import DECIMALS, datasets
from geosluice.queries.datasets import (
    FILE_COLUMNS,
    LAYER_COLUMNS,
    MIXED_COLUMNS,
    RECORD_COLUMNS,
    resolve_store,
    select_flat_columns,
)
from geosluice.session import run_concurrently
from geosluice.sinks.files import PARQUET
from geosluice.sinks.target import Target
from geosluice.sources.stores import FileStore

_ELEMENT_COLUMNS = (
    "id",
    "type",
    "members",
    "name",
    "geometry",
    "features",
    "source",
    *FILE_COLUMNS,
)

PLACES_AS_POI = TableMap(
    "places",
    name="poi",
    where="trim(amenity) != ''",
    columns={"category": "lower(trim(amenity))"},
    masks=[Mask("features.operator")],
    keep_only=["id", "category", "geometry", "features", "metadata"],
)


def _load(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    folder: str | None,
    spec: DatasetSpec,
    **settings: object,
) -> DataFrame:
    store = resolve_store(spark, data_dir, folder)
    config = SyncConfig([spec], decimals=DECIMALS, **settings)
    (table_map,) = config.maps.maps_of(spec.name)
    return sync(store, config, Target(spark, output)).read(table_map.output)


def sync_geojson_places(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load GeoJSON points of interest as JSON Lines keyed by id, promoting amenity and name to columns."""
    records = _load(spark, data_dir, output, folder, datasets.PLACES)
    return select_flat_columns(records, "id", "amenity", "name", *RECORD_COLUMNS)


def sync_geojson_buildings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load building footprints into a typed Parquet table, dropping the publishers' temporary field."""
    records = _load(spark, data_dir, output, folder, datasets.BUILDINGS, layout=PARQUET)
    return select_flat_columns(
        records, "building_id", "height", "levels", "uses", *RECORD_COLUMNS
    )


def sync_shapefile_stations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load point and line Shapefiles as JSON Lines with the composite key ``(name, line)``."""
    records = _load(spark, data_dir, output, folder, datasets.STATIONS)
    return select_flat_columns(records, "name", "line", *RECORD_COLUMNS)


def sync_shapefile_parcels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load polygon Shapefiles as JSON Lines with GeoJSON geometry, assigning holes to their shells."""
    records = _load(spark, data_dir, output, folder, datasets.PARCELS)
    return select_flat_columns(records, "parcel_no", "area_m2", *RECORD_COLUMNS)


def sync_gpx_traces(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load GPX waypoints and track segments as JSON Lines with GeoJSON geometry."""
    return select_flat_columns(
        _load(spark, data_dir, output, folder, datasets.TRACES), *RECORD_COLUMNS
    )


def sync_osm_xml(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load nodes, ways and relations from OSM XML files into one JSON Lines table."""
    records = _load(spark, data_dir, output, folder, datasets.STREET_MAP_XML)
    return select_flat_columns(records, *_ELEMENT_COLUMNS)


def sync_osm_pbf(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load OSM PBF extracts with the same output format and schema as OSM XML."""
    records = _load(spark, data_dir, output, folder, datasets.STREET_MAP_PBF)
    return select_flat_columns(records, *_ELEMENT_COLUMNS)


def sync_geopackage_layers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the feature layers of all GeoPackages into one table, preserving each row's fid and layer."""
    records = _load(spark, data_dir, output, folder, datasets.ASSETS)
    return select_flat_columns(records, "fid", "status", *LAYER_COLUMNS)


def sync_mixed_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load a mixed-format folder into one table, selecting each file's decoder by its suffix."""
    records = _load(spark, data_dir, output, folder, datasets.INBOX, layout=PARQUET)
    return select_flat_columns(records, *MIXED_COLUMNS)


def sync_sources(
    store: FileStore,
    sources: Mapping[str, Sequence[str]],
    target: Target,
    strict: bool = False,
) -> DataFrame:
    """Load each named list of globs (bucket paths, folders or URLs) as a separate dataset.

    Return the union of their records, which are the same regardless of the store type.
    """
    specs = [
        DatasetSpec(paths, name, field_types=datasets.ELEMENT_TYPES)
        for name, paths in sources.items()
    ]
    sync(
        store,
        SyncConfig(
            specs, layout=PARQUET, bookmark_by="path", strict=strict, decimals=DECIMALS
        ),
        target,
    )
    return union_all(
        select_flat_columns(
            target.read(name), f"{literal(name)} AS dataset", *MIXED_COLUMNS
        )
        for name in sources
    )


def sync_numbered_layers(
    stores: Mapping[str, FileStore], output: str | None = None
) -> DataFrame:
    """Load each named store's Shapefiles and GeoPackages, regardless of size, into a separate target.

    ``layer`` and ``record_number`` identify a record within its file, so a loader can check for
    missing or duplicate records. They hold the file stem and 1-based shape index for a Shapefile,
    or the layer name and the row's ``fid`` for a GeoPackage.
    """
    id_expressions = {
        "layer_name": f"coalesce(metadata.layer, {strip_suffix('_sdc_filename')})",
        "record_number": f"if(metadata.driver = 'gpkg', {as_integer('features.fid')}, {ORIGIN}.position + 1)",
    }
    maps = MapConfig([TableMap(datasets.LAYERS.name, columns=id_expressions)])
    config = SyncConfig(
        [datasets.LAYERS], maps, layout=PARQUET, bookmark_by="path", decimals=DECIMALS
    )

    def load_store(name: str, store: FileStore) -> DataFrame:
        records = sync(
            store, config, Target(store.spark, output and f"{output}/{name}")
        ).read(datasets.LAYERS.name)
        id_columns = (
            f"{literal(name)} AS store",
            "source",
            "layer_name AS layer",
            "record_number",
        )
        return select_flat_columns(
            records, *id_columns, "geometry", "features", "driver", REPLICATION_KEY
        )

    spark = next(iter(stores.values())).spark
    return union_all(
        run_concurrently(
            spark, (partial(load_store, name, store) for name, store in stores.items())
        )
    )


def sync_mapped_flattened(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    table_map: TableMap = PLACES_AS_POI,
    depth: int = 2,
) -> DataFrame:
    """Load places that have a category into a renamed, flattened JSON Lines table, hashing ``operator``."""
    settings = {"maps": MapConfig([table_map]), "flatten_depth": depth}
    flat_df = _load(spark, data_dir, output, folder, datasets.PLACES, **settings)
    property_columns = (
        f"{as_text(name) if name in flat_df.columns else 'string(NULL)'} AS {name}"
        for name in ("features__operator", "features__contact__phone")
    )
    return flat_df.selectExpr(
        f"'{table_map.output}' AS table_name",
        "id",
        "category",
        "geometry",
        *property_columns,
        "metadata__source",
    )
