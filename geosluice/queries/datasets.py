"""Dataset specs for the landing store, and the flat output schema used by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.json_values import as_text, canonical_json
from geosluice.functions.paths import case_variants
from geosluice.operators.records import DatasetSpec
from geosluice.plans.registry import specs_from_table
from geosluice.sources.folders import FolderStore
from geosluice.sources.stores import ALL_FILES, FileStore, UploadStore
from geosluice.sources.tables import read_table

# Declared up front so the schema includes these columns even before any OSM files arrive.
ELEMENT_TYPES = {"id": "string", "type": "string", "members": "variant"}

PLACES = DatasetSpec(
    ["places/**/*.geojson", "places/**/*.json"],
    "places",
    primary_keys=["id"],
    expose_fields=["amenity", "name"],
    field_types={"id": "string", "amenity": "string", "name": "string"},
)
BUILDINGS = DatasetSpec(
    ["buildings/**/*.geojson"],
    "buildings",
    primary_keys=["building_id"],
    expose_fields=["height", "levels", "uses"],
    skip_fields=["temp_field"],
    field_types={
        "building_id": "bigint",
        "height": "double",
        "levels": "bigint",
        "uses": "array<string>",
    },
)
ZONES = DatasetSpec(["zones/**/*"], "zones", geometry_format="geojson")
STATIONS = DatasetSpec(
    ["stations/**/*.shp", "stations/**/*.SHP"],
    "stations",
    primary_keys=["name", "line"],
    field_types={"name": "string", "line": "string"},
)
PARCELS = DatasetSpec(
    ["parcels/**/*.shp"],
    "parcels",
    expose_fields=["parcel_no", "area_m2"],
    skip_fields=["temp_field"],
    geometry_format="geojson",
    field_types={"parcel_no": "bigint", "area_m2": "double"},
)
TRACES = DatasetSpec(["traces/**/*.gpx"], "traces", geometry_format="geojson")
STREET_MAP_XML, STREET_MAP_PBF = (
    DatasetSpec(
        [f"osm/**/*.{suffix}"],
        "street_map",
        primary_keys=["type", "id"],
        expose_fields=["name"],
        field_types={**ELEMENT_TYPES, "name": "string"},
    )
    for suffix in ("osm", "pbf")
)
ASSETS = DatasetSpec(
    ["assets/**/*.gpkg"],
    "assets",
    expose_fields=["fid", "status"],
    field_types={"fid": "bigint", "status": "string"},
)
SHAPEFILES = DatasetSpec(case_variants("**/*.shp"), "shapefiles")
LAYERS = DatasetSpec([*SHAPEFILES.paths, *case_variants("**/*.gpkg")], "layers")
INBOX = DatasetSpec(["inbox/**/*"], "inbox", field_types=ELEMENT_TYPES)
WHOLE_STORE = DatasetSpec(ALL_FILES, "store", field_types=ELEMENT_TYPES)

FILE_COLUMNS = ("_sdc_filename", "_sdc_last_modified")
RECORD_COLUMNS = ("geometry", "features", "source", "driver", *FILE_COLUMNS)
LAYER_COLUMNS = ("geometry", "features", "source", "driver", "layer", *FILE_COLUMNS)
MIXED_COLUMNS = ("id", "type", "members", *LAYER_COLUMNS)

_FLAT_COLUMN_EXPRESSIONS = {
    "features": canonical_json("features"),
    "members": as_text("members"),
    "source": "metadata.source",
    "driver": "metadata.driver",
    "layer": "metadata.layer",
}


def select_flat_columns(records: DataFrame, *columns: str) -> DataFrame:
    """Select columns, extracting lineage from ``metadata`` and serializing nested values as JSON."""
    return records.selectExpr(
        *(
            (
                f"{_FLAT_COLUMN_EXPRESSIONS[name]} AS {name}"
                if name in _FLAT_COLUMN_EXPRESSIONS
                else name
            )
            for name in columns
        )
    )


def open_landing_store(spark: SparkSession, data_dir: str) -> UploadStore:
    """Return a store backed by the current files in the uploads table."""
    return UploadStore(read_table(spark, data_dir, "geo_files"))


def resolve_store(spark: SparkSession, data_dir: str, folder: str | None) -> FileStore:
    """Return a store backed by ``folder`` if provided, otherwise by the uploads table."""
    return FolderStore(spark, folder) if folder else open_landing_store(spark, data_dir)


def read_dataset_specs(spark: SparkSession, data_dir: str) -> dict[int, DatasetSpec]:
    """Read the specs from the ``dataset_specs`` table, keyed by ``spec_id``."""
    return specs_from_table(read_table(spark, data_dir, "dataset_specs"))
