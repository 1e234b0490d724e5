"""Resolve the parts needed to decode a listed file: the file itself and, for a Shapefile, its sidecars."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from geosluice.functions.paths import SIDECAR_SUFFIXES, bundle_key, file_format, suffix
from geosluice.functions.sql import is_one_of
from geosluice.sources.shapefile import REQUIRED_SIDECARS

FILE_COLUMN = """file struct<source: string, file_id: bigint, modified_at: timestamp_ltz,
    datasets: array<string>>"""
# Dataset name for files decoded without a configuration.
UNNAMED_DATASET = ""

_DEFAULT_DATASETS_EXPR = f"array('{UNNAMED_DATASET}')"


def with_parts(listing_df: DataFrame, formats: Collection[str]) -> DataFrame:
    """Add a ``parts`` column and drop sidecar rows. Parts include sidecars only if ``formats`` has Shapefiles."""
    file_struct = f"struct({', '.join(listing_df.columns)})"
    parts = f"array({file_struct})"
    if "shapefile" in formats:
        sidecars = (
            f"""min(if({suffix("file_path")} = '{ext}', {file_struct}, NULL))
                OVER (PARTITION BY {bundle_key("file_path")})"""
            for ext in REQUIRED_SIDECARS
        )
        bundle = f"array_compact(array({file_struct}, {', '.join(sidecars)}))"
        parts = f"if({suffix('file_path')} = 'shp', {bundle}, {parts})"
    is_sidecar = is_one_of(suffix("file_path"), SIDECAR_SUFFIXES)
    return listing_df.selectExpr("*", f"{parts} AS parts").filter(f"NOT {is_sidecar}")


def explode_file_parts(
    files: DataFrame, datasets_expr: str = _DEFAULT_DATASETS_EXPR
) -> DataFrame:
    """Explode the output of :func:`with_parts` into one row per part, ready for a store to read.

    The listing columns describe the part, while ``file`` and ``format`` describe its parent data file.
    ``datasets_expr`` is a SQL expression for the names of the datasets that include the file.
    """
    return files.selectExpr(
        file_column_expr(datasets_expr),
        f"{file_format('file_path')} AS format",
        "inline(parts)",
    )


def file_column_expr(datasets_expr: str = _DEFAULT_DATASETS_EXPR) -> str:
    """Return SQL that builds the ``file`` column from a listing row. Every decoded row includes this column."""
    return f"struct(file_path AS source, file_id, modified_at, {datasets_expr} AS datasets) AS file"
