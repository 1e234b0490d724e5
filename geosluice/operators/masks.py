"""Data masking for columns and for values nested at any depth in a property map."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType, VariantType

from geosluice.functions.json_values import as_map, as_text, has_value
from geosluice.functions.masking import (
    FAKE_VALUE_KINDS,
    LOCALES,
    generate_fake_value,
    mask_from_pool,
)
from geosluice.functions.properties import get_property
from geosluice.functions.sql import identifier, literal
from geosluice.operators.records import get_promotable_names
from geosluice.operators.relational import with_columns


@dataclass(frozen=True)
class Mask:
    """A masking rule for the value at ``path``: a column name followed by any nested keys.

    ``path`` may be a dot-separated string. ``method`` is ``md5``, ``sha256``, ``pool`` for a
    seeded choice from ``pool``, or ``name``, ``street`` or ``phone`` for a fake value in one of
    ``locales``. Null values stay null and missing values stay missing.

    A property is masked whether it is in ``features`` or promoted to a column. Column and
    property names are case-insensitive.
    """

    path: Sequence[str]
    method: str = "md5"
    seed: int = 0
    pool: Sequence[str] = ()
    locales: Sequence[str] = ("en_US",)

    def __post_init__(self) -> None:
        if isinstance(self.path, str):
            object.__setattr__(self, "path", tuple(self.path.split(".")))
        if self.method not in ("md5", "sha256", "pool", *FAKE_VALUE_KINDS):
            raise ValueError(f"unknown masking method {self.method!r}")
        if self.method == "pool" and not self.pool:
            raise ValueError("masking from a pool needs at least one stand-in")
        if not self.locales or not set(self.locales) <= set(LOCALES):
            raise ValueError(
                f"locales must be among {sorted(LOCALES)}, not {self.locales!r}"
            )

    def stand_in(self, expr: str) -> str:
        """Build SQL for the masked value of a string expression."""
        if self.method == "md5":
            return f"md5({expr})"
        if self.method == "sha256":
            return f"sha2({expr}, 256)"
        if self.method == "pool":
            return mask_from_pool(expr, self.pool, self.seed)
        return generate_fake_value(expr, self.method, self.locales, self.seed)


def apply_masks(
    df: DataFrame, masks: Sequence[Mask], count_as: str | None = None
) -> DataFrame:
    """Apply the masks, optionally storing the number of masked values per row in column ``count_as``."""
    masks = [resolved for mask in masks for resolved in _resolve_mask_targets(df, mask)]
    masks = list({tuple(mask.path): mask for mask in masks}.values())
    if count_as:
        presence_flags = (f"int({_is_present(df, mask)})" for mask in masks)
        df = with_columns(df, **{count_as: " + ".join(["0", *presence_flags])})
    for mask in masks:
        df = with_columns(df, **{mask.path[0]: _masked_column(df, mask)})
    return df


def _resolve_mask_targets(df: DataFrame, mask: Mask) -> list[Mask]:
    """Return one mask per path where ``df`` may store the value. Raise ``ValueError`` if there is none."""
    columns = {name.lower(): name for name in df.columns}
    root, *subpath = mask.path
    paths = [(root, *subpath)]
    if root.lower() == "features" and subpath:
        paths = [
            (root, subpath[0].lower(), *subpath[1:]),
            *([subpath] if get_promotable_names(subpath[:1]) else []),
        ]
    elif (
        root.lower() in columns
        and get_promotable_names([root])
        and "features" in columns
        and _is_variant_map(df, "features")
    ):
        paths.append(("features", root.lower(), *subpath))
    resolved = [
        replace(mask, path=(columns[name.lower()], *rest))
        for name, *rest in paths
        if name.lower() in columns
    ]
    if not resolved:
        raise ValueError(f"there is no column {root!r} to mask among {df.columns}")
    return resolved


def _is_variant_map(df: DataFrame, column: str) -> bool:
    data_type = df.schema[column].dataType
    return isinstance(data_type, MapType) and isinstance(
        data_type.valueType, VariantType
    )


def _is_variant(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, VariantType)


def _is_present(df: DataFrame, mask: Mask) -> str:
    column, *subpath = mask.path
    expr = identifier(column)
    for key in subpath:
        expr = get_property(as_map(expr), key)
    return (
        has_value(expr) if subpath or _is_variant(df, column) else f"{expr} IS NOT NULL"
    )


def _masked_column(df: DataFrame, mask: Mask) -> str:
    column, *subpath = mask.path
    if _is_variant(df, column):
        return _masked_value(identifier(column), subpath, mask)
    if _is_variant_map(df, column) and subpath:
        return _masked_members(identifier(column), subpath, mask, key="lower(key)")
    if subpath:
        raise ValueError(
            f"column {column!r} holds no JSON, so it has no member {subpath[0]!r}"
        )
    return mask.stand_in(f"string({identifier(column)})")


def _masked_members(
    map_expr: str, subpath: Sequence[str], mask: Mask, key: str = "key"
) -> str:
    masked = _masked_value("member", subpath[1:], mask)
    return f"transform_values({map_expr}, (key, member) -> if({key} = {literal(subpath[0])}, {masked}, member))"


def _masked_value(expr: str, subpath: Sequence[str], mask: Mask) -> str:
    if subpath:
        masked = f"to_variant_object({_masked_members(as_map(expr), subpath, mask)})"
    else:
        masked = f"cast({mask.stand_in(as_text(expr))} AS variant)"
    return f"coalesce({masked}, {expr})"
