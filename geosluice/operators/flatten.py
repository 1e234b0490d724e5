"""Flatten nested values into columns for targets that do not support nested types."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from geosluice.functions.json_values import as_map, as_text, json_kind
from geosluice.functions.properties import get_property, sorted_map
from geosluice.functions.sql import identifier, let, literal
from geosluice.operators.records import ORIGIN, primary_keys, with_primary_keys

COLUMN_SEPARATOR = "__"


def flatten_values(
    variant_exprs: dict[str, str], max_depth: int, keep_types: bool
) -> str:
    """Build SQL for a map of flattened column names to scalars, given variants keyed by column name.

    Objects are expanded up to ``max_depth`` levels. Deeper objects and all arrays become canonical
    JSON strings. Scalars remain variants with ``keep_types`` and otherwise become strings too. On a
    name collision, the value whose string form sorts first is kept.
    """
    entries = ", ".join(
        f"struct({literal(name)} AS key, {expr} AS value)"
        for name, expr in variant_exprs.items()
    )
    expanded_entries = f"""aggregate(array_repeat(0, {max_depth}), array({entries}),
        (entries, _) -> flatten(transform(entries, entry -> coalesce(
            transform(map_entries({as_map("entry.value")}),
                member -> struct(entry.key || '{COLUMN_SEPARATOR}' || member.key AS key, member.value)),
            array(entry)))))"""
    sort_keys = f"""transform(entries, (entry, place) ->
        struct(is_variant_null(entry.value), {as_text("entry.value")}, place AS place))"""
    descending_entries = (
        f"transform(sort_array({sort_keys}, FALSE), rank -> entries[rank.place])"
    )
    ordered_entries = let(
        "entries",
        expanded_entries,
        f"if(size(array_distinct(entries.key)) = size(entries), entries, {descending_entries})",
    )
    scalar_expr = as_text("value")
    if keep_types:
        scalar_expr = f"if({json_kind('value')} IN ('array', 'object'), cast({scalar_expr} AS variant), value)"
    map_expr = let("flat", ordered_entries, sorted_map("flat.key", "flat.value"))
    return f"transform_values({map_expr}, (_, value) -> {scalar_expr})"


def collect_flat_names(df: DataFrame, map_expr: str) -> list[str]:
    """Collect the sorted distinct keys of ``map_expr`` across all rows, which define the flattened schema."""
    return sorted(
        name
        for (name,) in df.selectExpr(f"explode(map_keys({map_expr}))")
        .distinct()
        .collect()
    )


def map_to_columns(
    map_expr: str, names: Iterable[str], reserved_names: Iterable[str]
) -> list[str]:
    """Build one column expression for each of ``names`` in ``map_expr``.

    Column names are case-insensitive in Spark and most databases, so colliding names get a numeric
    suffix. Names come from the data, so they are sanitized to prevent Spark variable substitution.
    """
    used_names = {name.lower() for name in reserved_names}
    columns = []
    for name in names:
        sanitized_name = name.replace("${", "$_{")
        candidates = chain(
            [sanitized_name], (f"{sanitized_name}_{suffix}" for suffix in count(2))
        )
        alias = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(alias.lower())
        columns.append(f"{get_property(map_expr, name)} AS {identifier(alias)}")
    return columns


def flatten(records: DataFrame, max_depth: int, keep_types: bool = True) -> DataFrame:
    """Flatten structs, maps and JSON objects up to ``max_depth`` levels, joining names with ``__``.

    Discovering the keys of maps and objects requires a full scan. With ``keep_types`` their
    values remain JSON scalars, which suits JSON Lines; otherwise they become strings.
    """
    keys = primary_keys(records)
    static_exprs, variant_exprs = {}, {}
    for column in records.schema:
        expr = identifier(column.name)
        if column.name == ORIGIN or column.name in keys:
            static_exprs[column.name] = expr
        elif isinstance(column.dataType, VariantType):
            variant_exprs[column.name] = expr
        elif isinstance(column.dataType, MapType):
            variant_exprs[column.name] = f"to_variant_object({expr})"
        else:
            static_exprs.update(
                _struct_leaves(column.name, expr, column.dataType, max_depth)
            )

    columns = [f"{expr} AS {identifier(name)}" for name, expr in static_exprs.items()]
    if variant_exprs:
        records = records.selectExpr(
            "*", f"{flatten_values(variant_exprs, max_depth, keep_types)} AS _flat"
        )
        columns += map_to_columns(
            "_flat", collect_flat_names(records, "_flat"), static_exprs
        )
    flattened = records.selectExpr(*columns)
    if "geometry" in static_exprs:
        flattened = flattened.withMetadata("geometry", {})
    return with_primary_keys(flattened, keys)


def _struct_leaves(
    name: str, expr: str, data_type: DataType, depth: int
) -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType) and depth > 0:
        for field in data_type:
            field_expr = f"{expr}.{identifier(field.name)}"
            yield from _struct_leaves(
                name + COLUMN_SEPARATOR + field.name,
                field_expr,
                field.dataType,
                depth - 1,
            )
    elif isinstance(data_type, StructType | ArrayType | MapType | VariantType):
        yield name, f"to_json({expr})"
    else:
        yield name, expr
