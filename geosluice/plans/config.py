"""Sync configuration and parsing of its JSON settings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, fields

from geosluice.functions.geometry import DEFAULT_DECIMALS
from geosluice.operators.masks import Mask
from geosluice.operators.records import DatasetSpec
from geosluice.operators.table_maps import MapConfig, TableMap
from geosluice.s3 import S3Settings
from geosluice.sinks.batches import BatchConfig
from geosluice.sinks.files import JSON_LINES, FileLayout

LOAD_MODES = ("append", "upsert", "replace_files")
BOOKMARK_KINDS = ("name", "path", "parts")

_REMOVAL_MARKERS = (None, "__NULL__")
_DATASET_DEFAULTS = ("skip_fields", "geometry_format")
_DATASET_SETTINGS = (
    "paths",
    "table_name",
    "primary_keys",
    "expose_fields",
    "field_types",
    *_DATASET_DEFAULTS,
)
_RUN_SETTINGS = ("load_mode", "bookmark_by", "strict", "decimals")
_SETTINGS = (
    "files",
    "stream_maps",
    "stream_map_config",
    "faker_config",
    "flattening_enabled",
    "flattening_max_depth",
    "batch_config",
    "output_format",
    "s3",
    *_DATASET_DEFAULTS,
    *_RUN_SETTINGS,
)
_MAP_DIRECTIVES = (
    "__alias__",
    "__else__",
    "__filter__",
    "__key_properties__",
    "__mask__",
    "__source__",
)


@dataclass(frozen=True)
class SyncConfig:
    """Extraction and output settings for a sync.

    ``load_mode`` controls how records from changed files are written: ``append`` adds them,
    ``upsert`` replaces rows with the same primary key, and ``replace_files`` replaces rows from the
    same source file and removes rows from deleted files.

    With ``bookmark_by="name"``, files with the same name share a bookmark; with ``"path"``, each
    file has its own; with ``"parts"``, a Shapefile is also reloaded when only its ``dbf`` or ``cpg``
    changes.

    A ``strict`` run stops at a corrupt file instead of reporting it and continuing, and fails an
    initial load if a dataset matches no files. A ``layout`` with ``max_records`` writes batch files
    with a manifest. ``s3`` applies to both the store and the target.
    """

    datasets: Sequence[DatasetSpec]
    maps: MapConfig = MapConfig()
    flatten_depth: int | None = None
    layout: FileLayout = JSON_LINES
    load_mode: str = "append"
    bookmark_by: str = "name"
    strict: bool = False
    decimals: int = DEFAULT_DECIMALS
    default_target: str | None = None
    s3: S3Settings = S3Settings()

    def __post_init__(self) -> None:
        if self.load_mode not in LOAD_MODES:
            raise ValueError(
                f"load_mode must be one of {LOAD_MODES}, not {self.load_mode!r}"
            )
        if self.bookmark_by not in BOOKMARK_KINDS:
            raise ValueError(
                f"bookmark_by must be one of {BOOKMARK_KINDS}, not {self.bookmark_by!r}"
            )
        if self.load_mode == "replace_files" and self.bookmark_by == "name":
            raise ValueError(
                "replacing the rows of files needs bookmarks by path or by parts"
            )
        if self.layout.format == "geoparquet" and (
            self.load_mode != "append" or self.flatten_depth is not None
        ):
            raise ValueError(
                "GeoParquet is read by other programs as it lies, so it is neither merged nor flattened"
            )
        if self.decimals < 0 or (self.flatten_depth or 0) < 0:
            raise ValueError("decimals and the flattening depth cannot be negative")

    @classmethod
    def from_settings(cls, settings: Mapping) -> SyncConfig:
        """Parse the JSON settings described in the README. Unknown settings raise an error."""
        _validate_setting_names(settings, _SETTINGS, required="files")
        depth = None
        if settings.get("flattening_enabled"):
            if (depth := settings.get("flattening_max_depth")) is None:
                raise ValueError("flattening_enabled needs flattening_max_depth")
        return cls(
            datasets=[
                _parse_dataset_spec(entry, settings) for entry in settings["files"]
            ],
            maps=_parse_map_config(settings),
            flatten_depth=depth,
            layout=_parse_layout(settings),
            default_target=_parse_batch_folder(settings),
            s3=_parse_s3_settings(settings.get("s3") or {}),
            **_given(settings, _RUN_SETTINGS),
        )


def _validate_setting_names(
    settings: Iterable[str], allowed: Sequence[str], required: str | None = None
) -> None:
    if unknown := sorted(set(settings) - set(allowed)):
        raise ValueError(f"unknown settings {unknown}; known are {sorted(allowed)}")
    if required and required not in settings:
        raise ValueError(f"the setting {required!r} is required")


def _given(settings: Mapping, names: Sequence[str]) -> dict:
    return {name: settings[name] for name in names if settings.get(name) is not None}


def _parse_dataset_spec(entry: Mapping, settings: Mapping) -> DatasetSpec:
    _validate_setting_names(entry, _DATASET_SETTINGS, required="paths")
    options = _given(settings, _DATASET_DEFAULTS) | _given(entry, _DATASET_SETTINGS)
    return DatasetSpec(name=options.pop("table_name", None), **options)


def _parse_s3_settings(settings: Mapping) -> S3Settings:
    _validate_setting_names(settings, [setting.name for setting in fields(S3Settings)])
    return S3Settings(**settings)


def _parse_layout(settings: Mapping) -> FileLayout:
    if (batch_settings := settings.get("batch_config")) is None:
        return FileLayout(settings.get("output_format", JSON_LINES.format))
    _validate_setting_names(batch_settings, ("encoding", "storage", "batch_size"))
    _validate_setting_names(
        batch_settings.get("encoding", {}), ("format", "compression")
    )
    batch_config = BatchConfig(
        **batch_settings.get("encoding", {}), **_given(batch_settings, ["batch_size"])
    )
    return FileLayout(
        batch_config.format, batch_config.compression, batch_config.batch_size
    )


def _parse_batch_folder(settings: Mapping) -> str | None:
    if (storage := (settings.get("batch_config") or {}).get("storage")) is None:
        return None
    _validate_setting_names(storage, ("root", "prefix"), required="root")
    return f"{storage['root'].rstrip('/')}/{storage.get('prefix') or ''}"


def _parse_map_config(settings: Mapping) -> MapConfig:
    entries = dict(settings.get("stream_maps") or {})
    drop_unmapped = entries.pop("__else__", "keep") in _REMOVAL_MARKERS
    faker_config = settings.get("faker_config") or {}
    _validate_setting_names(faker_config, ("seed", "locale"))
    mask_defaults = _given(faker_config, ["seed"])
    if locale := faker_config.get("locale"):
        mask_defaults["locales"] = [locale] if isinstance(locale, str) else locale

    removed = [name for name, entry in entries.items() if entry in _REMOVAL_MARKERS]
    maps = [
        _parse_table_map(name, entry, mask_defaults)
        for name, entry in entries.items()
        if name not in removed
    ]
    if not drop_unmapped:
        # Copying a table does not remove the original.
        maps += [
            TableMap(name) for name in sorted({m.source for m in maps} - set(entries))
        ]
    return MapConfig(
        maps, settings.get("stream_map_config") or {}, removed, drop_unmapped
    )


def _parse_table_map(name: str, entry: Mapping, mask_defaults: dict) -> TableMap:
    _validate_setting_names(
        [key for key in entry if key.startswith("__")], _MAP_DIRECTIVES
    )
    column_entries = {
        key: value for key, value in entry.items() if not key.startswith("__")
    }
    columns = {
        key: value
        for key, value in column_entries.items()
        if value not in _REMOVAL_MARKERS
    }
    masks = [
        Mask(
            path,
            **mask_defaults
            | ({"method": mask_spec} if isinstance(mask_spec, str) else mask_spec),
        )
        for path, mask_spec in entry.get("__mask__", {}).items()
    ]
    return TableMap(
        source=entry.get("__source__", name),
        name=entry.get("__alias__", name if "__source__" in entry else None),
        where=entry.get("__filter__"),
        columns=columns,
        masks=masks,
        drop=[key for key in column_entries if key not in columns],
        keep_only=(
            list(columns) if entry.get("__else__", "keep") in _REMOVAL_MARKERS else None
        ),
        keys=entry.get("__key_properties__"),
    )
