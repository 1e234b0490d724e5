"""Jobs for the configured datasets: file matching, catalog discovery and sync runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.json_values import canonical_json
from geosluice.functions.properties import PROPERTY_MAP_TYPE
from geosluice.functions.sql import identifier, literal
from geosluice.operators.records import ENVELOPE, REPLICATION_KEY, collect_globs
from geosluice.operators.relational import create_literal_frame, union_all
from geosluice.plans.bookkeeping import list_dataset_tables
from geosluice.plans.catalog import Catalog, CatalogColumn
from geosluice.plans.config import SyncConfig
from geosluice.plans.discovery import discover
from geosluice.plans.registry import match_files, register_views
from geosluice.plans.sync import sync
from geosluice.queries import DECIMALS, datasets
from geosluice.queries.datasets import (
    LAYER_COLUMNS,
    resolve_store,
    read_dataset_specs,
    select_flat_columns,
    open_landing_store,
)
from geosluice.sinks.files import GEOPARQUET
from geosluice.sinks.geoparquet import BBOX_COLUMN
from geosluice.sinks.target import Target
from geosluice.sources.tables import read_table
from geosluice.storage import new_output_folder

CATALOG_FILE = "catalog.json"
SAMPLE_SELECTION = Catalog(
    [
        CatalogColumn("places", "amenity"),
        CatalogColumn("places", "geometry"),
        CatalogColumn("stations", "features"),
        CatalogColumn("traces", "geometry", selected=False),
    ]
)

_COMMON_RECORD_SCHEMA = f"""dataset string, promoted {PROPERTY_MAP_TYPE}, geometry string, features {PROPERTY_MAP_TYPE},
    metadata struct<source: string, driver: string, layer: string>,
    _sdc_last_modified timestamp_ltz, _sdc_filename string"""


def match_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current files matching each spec's globs, to check a configuration before a run."""
    specs = read_dataset_specs(spark, data_dir)
    listing = open_landing_store(spark, data_dir).listing(collect_globs(specs.values()))
    return match_files(listing, specs).selectExpr(
        "spec_id",
        "file_path",
        "globs[0] AS first_glob",
        "size(globs) AS glob_count",
        "modified_at",
        "reported_bytes AS size_bytes",
    )


def register_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each valid spec as a SQL view under its name, and report why the others cannot run."""
    specs = read_dataset_specs(spark, data_dir)
    registrations = register_views(
        open_landing_store(spark, data_dir), list(specs.values()), decimals=DECIMALS
    )
    return create_literal_frame(
        spark,
        """spec_id bigint, dataset string, status string, file_count bigint,
        geometry_format string, key_columns string""",
        [
            (
                spec_id,
                r.spec.name,
                r.status,
                r.file_count,
                r.spec.geometry_format,
                ",".join(r.spec.primary_keys),
            )
            for spec_id, r in zip(specs, registrations)
        ],
    )


def discover_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Discover each dataset's schema and keys, and save them as a catalog for later syncs."""
    specs = list(read_dataset_specs(spark, data_dir).values())
    catalog = discover(open_landing_store(spark, data_dir), specs)
    catalog.write(spark, f"{output or new_output_folder(spark)}/{CATALOG_FILE}")
    return create_literal_frame(
        spark,
        "dataset string, column_name string, column_type string, is_key boolean",
        [(c.dataset, c.column_name, c.column_type, c.is_key) for c in catalog.columns],
    ).selectExpr("*", f"column_name = '{REPLICATION_KEY}' AS is_replication_key")


def sync_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    state: DataFrame | None = None,
) -> DataFrame:
    """Extract every configured dataset into its own folder as JSON Lines.

    Promoted columns differ between datasets, so the result packs them into one JSON object.
    """
    config = SyncConfig(
        list(read_dataset_specs(spark, data_dir).values()), decimals=DECIMALS
    )
    target = sync(
        resolve_store(spark, data_dir, folder),
        config,
        Target(spark, output),
        state=state,
    )
    dataset_dfs = [
        _gather_promoted(name, target.read(name))
        for name in list_dataset_tables(target)
    ]
    promoted_json = canonical_json(
        "map_filter(promoted, (_, value) -> value IS NOT NULL)"
    )
    records = union_all(
        [create_literal_frame(spark, _COMMON_RECORD_SCHEMA), *dataset_dfs]
    )
    return select_flat_columns(
        records, "dataset", f"{promoted_json} AS promoted", *LAYER_COLUMNS
    )


def _gather_promoted(dataset_name: str, records: DataFrame) -> DataFrame:
    promoted_columns = sorted(set(records.columns) - set(ENVELOPE))
    entries = ", ".join(
        f"{literal(column)}, {identifier(column)}" for column in promoted_columns
    )
    return records.selectExpr(
        f"{literal(dataset_name)} AS dataset",
        f"cast(map({entries}) AS {PROPERTY_MAP_TYPE}) AS promoted",
        *ENVELOPE,
    )


def convert_to_geoparquet(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write every configured dataset as typed GeoParquet, so query engines can apply spatial filters.

    The result includes each written record's hex-encoded WKB and bounding box.
    """
    config = SyncConfig(
        list(read_dataset_specs(spark, data_dir).values()), layout=GEOPARQUET
    )
    target = sync(resolve_store(spark, data_dir, folder), config, Target(spark, output))
    columns = (
        "hex(geometry) AS geometry_wkb",
        f"{BBOX_COLUMN}.*",
        "features",
        "metadata.source",
        "metadata.layer",
    )
    dataset_dfs = (
        target.read(name).selectExpr(f"{literal(name)} AS dataset", *columns)
        for name in list_dataset_tables(target)
    )
    result_schema = """dataset string, geometry_wkb string, xmin double, ymin double, xmax double, ymax double,
        features string, source string, layer string"""
    return union_all([create_literal_frame(spark, result_schema), *dataset_dfs])


def sync_from_saved_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the extraction from a previous run's bookmarks, loading only newer files."""
    return sync_all_datasets(
        spark, data_dir, output, state=read_table(spark, data_dir, "bookmarks")
    )


def sync_selected_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    catalog_file: str | None = None,
) -> DataFrame:
    """Extract the datasets and columns selected in a catalog file, without reading other datasets' files."""
    if catalog_file is None:
        catalog_file = f"{new_output_folder(spark)}/{CATALOG_FILE}"
        SAMPLE_SELECTION.write(spark, catalog_file)
    config = SyncConfig(
        [datasets.PLACES, datasets.STATIONS, datasets.TRACES], decimals=DECIMALS
    )
    catalog = Catalog.read(spark, catalog_file)
    target = sync(
        open_landing_store(spark, data_dir),
        config,
        Target(spark, output),
        catalog=catalog,
    )
    empty_df = create_literal_frame(
        spark,
        f"""dataset string, id string, amenity string, geometry string, name string, line string,
        features {PROPERTY_MAP_TYPE}, {REPLICATION_KEY} timestamp_ltz""",
    )
    dataset_dfs = (
        target.read(name).selectExpr(f"{literal(name)} AS dataset", "*")
        for name in list_dataset_tables(target)
    )
    return select_flat_columns(union_all([empty_df, *dataset_dfs]), *empty_df.columns)
