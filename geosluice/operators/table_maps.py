"""Config-driven table transformations: filter, derive, mask, drop, rekey, rename, copy and remove.

Expressions are Spark SQL. They can reference the input columns, the configured values as the struct
``config``, and strictly typed property accessors such as ``as_number(features['rating'])``.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions import json_values
from geosluice.functions.sql import identifier, literal
from geosluice.operators.masks import Mask, apply_masks
from geosluice.operators.records import ORIGIN, primary_keys, with_primary_keys
from geosluice.operators.relational import filter_without_pushdown, with_columns

_REGISTRATION_LOCK = threading.Lock()
_SQL_FUNCTIONS = {
    "as_text": (json_values.as_text, "string"),
    "as_string": (json_values.as_string, "string"),
    "as_integer": (json_values.as_integer, "bigint"),
    "as_number": (json_values.as_number, "double"),
    "as_boolean": (json_values.as_boolean, "boolean"),
    "json_kind": (json_values.json_kind, "string"),
}


@dataclass(frozen=True)
class TableMap:
    """A transformation from table ``source`` to table ``name``, which defaults to the source name.

    ``where`` and ``columns`` are evaluated on the input row. Masks are applied next, then ``drop``
    and ``keep_only``. ``keys`` replaces the primary key; ``None`` leaves it unchanged.
    """

    source: str
    name: str | None = None
    where: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    masks: Sequence[Mask] = ()
    masked_count: str | None = None
    drop: Sequence[str] = ()
    keep_only: Sequence[str] | None = None
    keys: Sequence[str] | None = None

    @property
    def output(self) -> str:
        """The name of the output table."""
        return self.name or self.source


@dataclass(frozen=True)
class MapConfig:
    """The table maps for a run. Several maps may share a source, to copy or split it.

    A table with no explicit map is dropped if it is in ``removed``. Otherwise it uses the first map
    whose source pattern (e.g. ``osm_*``) matches, or passes through unless ``drop_others`` is set.
    """

    maps: Sequence[TableMap] = ()
    values: Mapping[str, object] = field(default_factory=dict)
    removed: Sequence[str] = ()
    drop_others: bool = False

    def maps_of(self, source: str) -> list[TableMap]:
        """Return the maps that apply to a source table, or an empty list if it is removed."""
        exact_matches = [
            table_map for table_map in self.maps if table_map.source == source
        ]
        if exact_matches or source in self.removed:
            return exact_matches
        pattern_matches = (
            replace(m, source=source)
            for m in self.maps
            if fnmatchcase(source, m.source)
        )
        return [*pattern_matches, *([] if self.drop_others else [TableMap(source)])][:1]


def register_sql_functions(spark: SparkSession, sql_text: str | None = None) -> None:
    """Register the SQL helpers (``as_text``, ``as_number``, etc.), or only those called in ``sql_text``."""
    for name, (build_body, return_type) in _SQL_FUNCTIONS.items():
        if sql_text is None or re.search(rf"(?i)\b{name}\s*\(", sql_text):
            signature = f"{name}(json_value variant) RETURNS {return_type}"
            with _REGISTRATION_LOCK:
                if not spark.catalog.functionExists(name):
                    spark.sql(
                        f"CREATE TEMPORARY FUNCTION {signature} RETURN {build_body('json_value')}"
                    )


def apply_maps(
    tables: Mapping[str, DataFrame], config: MapConfig
) -> dict[str, DataFrame]:
    """Apply the configured maps and return the output tables keyed by name."""
    outputs = {}
    for source, df in tables.items():
        for table_map in config.maps_of(source):
            if table_map.output in outputs:
                raise ValueError(f"two tables would both be named {table_map.output!r}")
            outputs[table_map.output] = apply_map(df, table_map, config.values)
    return outputs


def apply_map(
    df: DataFrame,
    table_map: TableMap,
    config_values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Apply one table map. Dropping a key column without declaring another key is an error."""
    keys = primary_keys(df) if table_map.keys is None else table_map.keys
    df = _evaluate(df, table_map, config_values or {})
    df = apply_masks(df, table_map.masks, table_map.masked_count)
    if table_map.keep_only is not None:
        selected_columns = [
            *table_map.keep_only,
            *(name for name in df.columns if name == ORIGIN),
        ]
        df = df.selectExpr(*map(identifier, selected_columns))
    if table_map.drop:
        df = df.drop(*table_map.drop)
    return with_primary_keys(df, keys)


def _evaluate(
    df: DataFrame, table_map: TableMap, config_values: Mapping[str, object]
) -> DataFrame:
    sql_text = " ".join([table_map.where or "", *table_map.columns.values()])
    register_sql_functions(df.sparkSession, sql_text)
    uses_config = (
        bool(config_values) and re.search(r"(?i)\bconfig\b", sql_text) is not None
    )
    if uses_config:
        if "config" in [*df.columns, *table_map.columns]:
            raise ValueError("a column named config would hide the configured values")
        df = with_columns(df, config=literal(dict(config_values)))
    if table_map.where:
        df = filter_without_pushdown(df, table_map.where)
    df = with_columns(df, **table_map.columns)
    return df.drop("config") if uses_config else df
