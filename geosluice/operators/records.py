"""The record schema shared by all datasets, and operators to drop or promote properties.

A record consists of its promoted properties followed by ``geometry``, ``features`` (the remaining
properties), ``metadata`` (source, driver and layer), ``_sdc_last_modified`` and ``_sdc_filename``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosluice.functions.geometry import DEFAULT_DECIMALS, to_geojson, to_wkt
from geosluice.functions.json_values import JSON_NULL, as_type, has_value
from geosluice.functions.paths import file_name
from geosluice.functions.properties import get_property, drop_properties
from geosluice.functions.sql import identifier
from geosluice.operators.relational import with_columns
from geosluice.sinks.files import JSON_TEXT

REPLICATION_KEY = "_sdc_last_modified"
ENVELOPE = ("geometry", "features", "metadata", REPLICATION_KEY, "_sdc_filename")
OSM_COLUMNS = ("id", "type", "members")
# Sort key for a run's records: file modification time, path and position in the file. Never written.
ORIGIN = "_sdc_origin"

_NULL_VARIANT = "cast(NULL AS variant)"
_ORIGINAL_VALUES = "_sdc_own"
_RESERVED = (*ENVELOPE, ORIGIN, _ORIGINAL_VALUES)
_KEY_POSITION = "primary_key"


def _lowercase_names(names: Iterable[str | None] | None) -> tuple[str, ...]:
    if isinstance(names, str):
        raise ValueError(f"expected a list of names, not the single string {names!r}")
    return tuple(name.lower() for name in names or () if name is not None)


def get_promotable_names(names: Iterable[str]) -> list[str]:
    """Return the distinct lowercased names, excluding those reserved by the record schema."""
    return [
        name for name in dict.fromkeys(_lowercase_names(names)) if name not in _RESERVED
    ]


@dataclass(frozen=True)
class DatasetSpec:
    """Configuration for one output table: its source files and how their features map to records.

    ``name`` defaults to the stem of the first matching file. ``primary_keys`` are promoted like
    ``expose_fields`` and declared, but not enforced. A promoted column is a variant unless
    ``field_types`` specifies a type; see :func:`geosluice.functions.json_values.as_type`.
    """

    paths: Sequence[str]
    name: str | None = None
    primary_keys: Sequence[str] = ()
    expose_fields: Sequence[str] = ()
    skip_fields: Sequence[str] = ()
    geometry_format: str = "wkt"
    field_types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.paths, str) or not all(
            isinstance(glob, str) for glob in self.paths
        ):
            raise ValueError(f"paths must be a list of globs, not {self.paths!r}")
        if self.geometry_format not in ("wkt", "geojson"):
            raise ValueError(
                f"geometry_format must be wkt or geojson, not {self.geometry_format!r}"
            )
        for option in ("primary_keys", "expose_fields", "skip_fields"):
            object.__setattr__(self, option, _lowercase_names(getattr(self, option)))
        types = {
            name.lower(): data_type for name, data_type in self.field_types.items()
        }
        object.__setattr__(self, "field_types", types)
        for name, data_type in types.items():
            as_type(name, data_type)

    @property
    def promoted(self) -> list[str]:
        """The names of the properties promoted to top-level columns."""
        return get_promotable_names([*self.expose_fields, *self.primary_keys])


def collect_globs(specs: Iterable[DatasetSpec]) -> list[str]:
    """Return the glob patterns of all datasets."""
    return [glob for spec in specs for glob in spec.paths]


def skip_fields(
    records: DataFrame, names: Iterable[str], condition: str = "TRUE"
) -> DataFrame:
    """Remove top-level properties from ``features`` in rows that match ``condition``."""
    if not (names := _lowercase_names(names)):
        return records
    remaining_properties = drop_properties("features", names)
    return with_columns(
        records, features=f"if({condition}, {remaining_properties}, features)"
    )


def expose_fields(
    records: DataFrame, names: Iterable[str], condition: str = "TRUE"
) -> DataFrame:
    """Move properties from ``features`` to variant columns, using null for missing properties."""
    if not (names := get_promotable_names(names)):
        return records
    column_exprs = {
        name: f"if({condition}, {get_property('features', name)}, NULL)"
        for name in names
    }
    column_exprs["features"] = (
        f"if({condition}, {drop_properties('features', names)}, features)"
    )
    return with_columns(records, **column_exprs)


def cast_fields(
    records: DataFrame, types: Mapping[str, str], mismatches: str | None = None
) -> DataFrame:
    """Cast variant columns to their declared types; incompatible values become null.

    If ``mismatches`` is set, add a column of that name with the number of failed casts per row.
    """
    column_exprs = {
        name: as_type(identifier(name), data_type) for name, data_type in types.items()
    }
    if mismatches:
        mismatch_flags = (
            f"int({has_value(identifier(name))} AND {column_exprs[name]} IS NULL)"
            for name in types
        )
        column_exprs[mismatches] = " + ".join(["0", *mismatch_flags])
    return with_columns(records, **column_exprs)


def with_primary_keys(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set the primary key in the column metadata, replacing any existing key. Rows are not validated."""
    if missing := [key for key in keys if key not in records.columns]:
        raise ValueError(f"key columns {missing} are not among {records.columns}")
    for column in records.schema:
        metadata = {
            name: value
            for name, value in column.metadata.items()
            if name != _KEY_POSITION
        }
        if column.name in keys:
            metadata[_KEY_POSITION] = list(keys).index(column.name)
        if metadata != column.metadata:
            records = _with_metadata(records, column.name, metadata)
    return records


def primary_keys(records: DataFrame) -> list[str]:
    """Return the primary key columns in their declared order."""
    keys = [column for column in records.schema if _KEY_POSITION in column.metadata]
    return [
        column.name
        for column in sorted(keys, key=lambda key: key.metadata[_KEY_POSITION])
    ]


def _with_metadata(records: DataFrame, name: str, metadata: dict) -> DataFrame:
    if "." not in name and "`" not in name:
        return records.withMetadata(name, metadata)
    # withMetadata would parse a name such as "ref.old" as a nested struct field.
    columns = {column: F.col(identifier(column)) for column in records.columns}
    columns[name] = columns[name].alias(name, metadata=metadata)
    return records.select(*columns.values())


def to_records(
    features: DataFrame,
    spec: DatasetSpec,
    decimals: int = DEFAULT_DECIMALS,
    *,
    rendered: bool = True,
) -> DataFrame:
    """Convert decoded features to dataset records, with :data:`ORIGIN` as the last column.

    GPX properties are a fixed set and are never promoted or skipped. OSM tags can be promoted but
    are never skipped, and cannot override an element's id, type and members. If ``rendered`` is
    false, the geometry is left as a shape instead of being serialized to WKT or GeoJSON.
    """
    has_osm = "type" in features.columns
    original_values = {"id": "feature_id" if "id" in spec.promoted else _NULL_VARIANT}
    if has_osm:
        original_values = {
            "id": f"coalesce(cast(string(id) AS variant), {original_values['id']})",
            "type": "cast(type AS variant)",
            "members": f"if(type IS NULL, NULL, coalesce(to_variant_object(members), {JSON_NULL}))",
        }
    is_wkt = spec.geometry_format == "wkt"
    geometry_text = to_wkt("shape", decimals) if is_wkt else to_geojson("shape")
    records = features.selectExpr(
        f"{geometry_text if rendered else 'shape'} AS geometry",
        "features",
        "struct(file.source, driver, layer) AS metadata",
        f"file.modified_at AS {REPLICATION_KEY}",
        f"{file_name('file.source')} AS _sdc_filename",
        f"struct(file.modified_at, file.source, position, file.file_id) AS {ORIGIN}",
        f"struct({', '.join(f'{value} AS {name}' for name, value in original_values.items())}) AS {_ORIGINAL_VALUES}",
    )

    is_not_gpx = "metadata.driver NOT LIKE 'gpx%'"
    non_osm_fields = [name for name in spec.promoted if name not in OSM_COLUMNS]
    records = skip_fields(records, spec.skip_fields, is_not_gpx)
    records = expose_fields(
        records, non_osm_fields, f"metadata.driver IS NULL OR {is_not_gpx}"
    )
    records = expose_fields(
        records, [n for n in spec.promoted if n in OSM_COLUMNS], is_not_gpx
    )

    columns = {}
    for name in dict.fromkeys([*spec.promoted, *OSM_COLUMNS]):
        if name in spec.promoted or has_osm or name in spec.field_types:
            expr = identifier(name) if name in spec.promoted else _NULL_VARIANT
            columns[name] = (
                f"coalesce({expr}, {_ORIGINAL_VALUES}.{name})"
                if name in original_values
                else expr
            )
    promoted_exprs = (
        f"{value} AS {identifier(name)}" for name, value in columns.items()
    )
    records = records.selectExpr(*promoted_exprs, *ENVELOPE, ORIGIN)
    records = cast_fields(
        records, {n: t for n, t in spec.field_types.items() if n in columns}
    )
    if rendered and not is_wkt:
        records = records.withMetadata("geometry", JSON_TEXT)
    return with_primary_keys(records, list(dict.fromkeys(spec.primary_keys)))
