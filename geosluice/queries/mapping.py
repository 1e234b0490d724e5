"""Table mapping jobs. Each takes its mapping as an argument and defaults to a typical example."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.json_values import as_map, as_text
from geosluice.functions.properties import get_property
from geosluice.functions.sql import is_one_of, literal
from geosluice.operators.extracts import deduplicate_elements
from geosluice.operators.masks import Mask, apply_masks
from geosluice.operators.records import with_primary_keys
from geosluice.operators.relational import skew_aware_join, summarize, union_all
from geosluice.operators.table_maps import MapConfig, TableMap, apply_map, apply_maps
from geosluice.queries.datasets import select_flat_columns
from geosluice.queries.features import read_properties
from geosluice.sinks.target import Target
from geosluice.sources.tables import read_table

DERIVED_VALUES = {"region": "north", "feet_per_metre": 3.28084}
DERIVED_COLUMNS = TableMap(
    "features",
    columns={
        "amenity": "nullif(lower(trim(as_string(features['amenity']))), '')",
        "capacity": r"""coalesce(as_integer(features['capacity']),
            bigint(regexp_substr(as_string(features['capacity']), r'\A[0-9]{1,18}\z')))""",
        "height_ft": "as_number(features['height']) * config.feet_per_metre",
        "global_id": "config.region || ':' || dataset || ':' || feature_id",
    },
    keep_only=["record_id", "amenity", "capacity", "height_ft", "global_id"],
)
WELL_RATED_PLACES = MapConfig(
    [
        TableMap(
            "places",
            where="""as_number(features['rating']) >= 4
                AND as_boolean(features['wheelchair']) IS NOT FALSE""",
        )
    ]
)
ROUTES = MapConfig(
    [
        TableMap("places", "poi"),
        TableMap("places", "cafes", where="as_string(features['amenity']) = 'cafe'"),
        TableMap(
            "buildings", "buildings_tall", where="as_number(features['levels']) >= 5"
        ),
        TableMap(
            "buildings",
            "buildings_low",
            where="(as_number(features['levels']) >= 5) IS NOT TRUE",
        ),
    ],
    drop_others=True,
)
LAYER_PROJECTIONS = MapConfig(
    [
        TableMap("hydrants", drop=["asset_label"]),
        TableMap("water mains", keep_only=["row_id", "fid", "asset_label"]),
    ]
)
KEY_ACROSS_FILES = TableMap(
    "layers",
    columns={"feature_key": "md5(concat_ws('|', source_path, layer, fid))"},
    keys=["feature_key"],
)
HASHED_FIELDS = (
    "features.operator",
    "features.contact.phone",
    "features.contact.email",
)
MAPPER_POOL = tuple(f"mapper_{number:03d}" for number in range(1000))
SYNTHETIC_FIELDS = {
    "features.name": "name",
    "features.operator": "name",
    "features.addr:street": "street",
    "features.contact.phone": "phone",
}


def _split_and_map(
    df: DataFrame, column: str, config: MapConfig
) -> dict[str, DataFrame]:
    """Split ``df`` by ``column`` into one table per mapped source, and apply the table maps."""
    sources = {table_map.source for table_map in config.maps}
    tables = {
        name: df.filter(f"{column} = {literal(name)}").drop(column)
        for name in sorted(sources)
    }
    return apply_maps(tables, config)


def _map_and_union(df: DataFrame, column: str, config: MapConfig) -> DataFrame:
    """Union the mapped tables with the pass-through rows, filling dropped columns with null."""
    configured_sources = [
        *config.removed,
        *(table_map.source for table_map in config.maps),
    ]
    passthrough_df = df.filter(
        "FALSE"
        if config.drop_others
        else f"NOT {is_one_of(column, configured_sources)}"
    )
    mapped_tables = _split_and_map(df, column, config)
    tagged_dfs = (
        table.selectExpr("*", f"{literal(name)} AS {column}")
        for name, table in mapped_tables.items()
    )
    return union_all([passthrough_df, *tagged_dfs])


def map_derive_columns(
    spark: SparkSession,
    data_dir: str,
    table_map: TableMap = DERIVED_COLUMNS,
    **values: object,
) -> DataFrame:
    """Add, replace and cast columns using SQL expressions; ``values`` overrides the default config values."""
    return apply_map(
        read_properties(spark, data_dir), table_map, DERIVED_VALUES | values
    )


def map_filter_rows(
    spark: SparkSession, data_dir: str, config: MapConfig = WELL_RATED_PLACES
) -> DataFrame:
    """Filter records by their dataset's predicate; unmapped datasets pass through unchanged."""
    filtered_df = _map_and_union(read_properties(spark, data_dir), "dataset", config)
    return select_flat_columns(
        filtered_df, "record_id", "dataset", "feature_id", "features"
    )


def map_project_columns(
    spark: SparkSession, data_dir: str, config: MapConfig = LAYER_PROJECTIONS
) -> DataFrame:
    """Drop or keep columns per GeoPackage layer."""
    columns = ("row_id", "layer", "fid", "source_path", "asset_label", "asset_status")
    return _map_and_union(
        read_table(spark, data_dir, "layer_rows").selectExpr(*columns), "layer", config
    )


def map_route_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: MapConfig = ROUTES,
) -> DataFrame:
    """Rename, copy and split datasets into separate output tables; only mapped datasets are written."""
    tables = _split_and_map(read_properties(spark, data_dir), "dataset", config)
    target = Target(spark, output).publish(**tables)
    output_dfs = (
        target.read(name).selectExpr(f"{literal(name)} AS table_name", "*")
        for name in tables
    )
    return select_flat_columns(
        union_all(output_dfs), "table_name", "record_id", "feature_id", "features"
    )


def map_rekey(
    spark: SparkSession, data_dir: str, table_map: TableMap = KEY_ACROSS_FILES
) -> DataFrame:
    """Use a surrogate key instead of ``fid``, which is only unique within a layer, and count rows per key."""
    layer_rows = with_primary_keys(read_table(spark, data_dir, "layer_rows"), ["fid"])
    keys = list(table_map.keys)
    rekeyed_df = apply_map(layer_rows, table_map).selectExpr("row_id", "fid", *keys)
    key_counts = summarize(rekeyed_df, keys, "count(*) AS key_rows")
    return skew_aware_join(rekeyed_df, key_counts, keys).selectExpr(
        *rekeyed_df.columns, "key_rows"
    )


def map_mask_hash(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = HASHED_FIELDS
) -> DataFrame:
    """Mask PII fields, including nested ones, with hashes that remain usable as join keys."""
    masks = [Mask(field, "md5") for field in fields]
    masked_df = apply_masks(
        read_properties(spark, data_dir), masks, count_as="masked_count"
    )
    return select_flat_columns(masked_df, "record_id", "features", "masked_count")


def map_mask_substitute(
    spark: SparkSession,
    data_dir: str,
    pool: Sequence[str] = MAPPER_POOL,
    seed: int = 42,
) -> DataFrame:
    """Replace the user names on OSM ways with seeded pseudonyms that are deterministic across runs."""
    ways = deduplicate_elements(read_table(spark, data_dir, "osm_ways"), "way")
    masked_df = apply_masks(ways, [Mask("user_name", "pool", seed, pool)])
    return masked_df.selectExpr(
        "extract_id", "way_id", "osm_version", "user_name AS user_alias"
    )


def map_mask_localized(
    spark: SparkSession,
    data_dir: str,
    locales: Sequence[str] = ("de_DE", "en_US", "fr_FR"),
    seed: int = 42,
) -> DataFrame:
    """Replace names, streets and phone numbers with synthetic values to produce realistic test data."""
    masks = [
        Mask(field, kind, seed, locales=locales)
        for field, kind in SYNTHETIC_FIELDS.items()
    ]
    masked_df = apply_masks(
        read_properties(spark, data_dir), masks, count_as="masked_count"
    )
    output_fields = {
        "name": "features['name']",
        "operator": "features['operator']",
        "street": "features['addr:street']",
        "phone": get_property(as_map("features['contact']"), "phone"),
    }
    columns = (f"{as_text(expr)} AS {name}" for name, expr in output_fields.items())
    return select_flat_columns(
        masked_df, "record_id", "dataset", *columns, "features", "masked_count"
    )
