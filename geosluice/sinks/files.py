"""Read and write DataFrames as folders of Parquet, GeoParquet or JSON Lines files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from geosluice.functions.json_values import JSON_NULL, normalize_numbers
from geosluice.functions.sql import identifier
from geosluice.sinks.geoparquet import write_geoparquet

# Column metadata that marks a string as JSON text, to be written as a JSON value rather than a quoted string.
JSON_TEXT = {"encoding": "json"}

_JSON_OPTIONS = {
    "ignoreNullFields": True,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


@dataclass(frozen=True)
class FileLayout:
    """File format, compression and partitioning of a table.

    ``max_records`` limits the records per file; 0 means unlimited. ``folders`` names the partition
    columns, which must be non-null strings.
    """

    format: str = "parquet"
    compression: str | None = None
    max_records: int = 0
    folders: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.format not in ("parquet", "geoparquet", "jsonl"):
            raise ValueError(
                f"the format must be parquet, geoparquet or jsonl, not {self.format!r}"
            )
        if self.max_records < 0:
            raise ValueError("the number of records per file cannot be negative")
        if self.format == "geoparquet" and (self.max_records or self.folders):
            raise ValueError(
                "GeoParquet is written without subfolders and without a bound on records"
            )
        object.__setattr__(self, "folders", tuple(self.folders))

    @property
    def source(self) -> str:
        """The name of Spark's data source for the format."""
        return "json" if self.format == "jsonl" else "parquet"

    @property
    def writer_options(self) -> dict[str, object]:
        """The options for a batch or streaming writer."""
        settings = {
            "compression": self.compression,
            "maxRecordsPerFile": self.max_records,
        }
        options = {name: value for name, value in settings.items() if value}
        return options | _JSON_OPTIONS if self.format == "jsonl" else options


PARQUET = FileLayout("parquet")
GEOPARQUET = FileLayout("geoparquet")
JSON_LINES = FileLayout("jsonl")


def as_file_rows(df: DataFrame, layout: FileLayout) -> DataFrame:
    """Prepare rows for the layout's writer, URL-encoding partition values to be safe on any file system."""

    def build_column_expr(field: StructField) -> str:
        column = identifier(field.name)
        if field.name in layout.folders:
            return f"url_encode({column}) AS {column}"
        return (
            f"{_json_value(field)} AS {column}" if layout.format == "jsonl" else column
        )

    return df.selectExpr(*map(build_column_expr, df.schema))


def _json_value(field: StructField) -> str:
    """Build the SQL expression for a field's JSON output value.

    The writer omits SQL nulls, which is correct for missing properties; other nulls must be JSON nulls.
    """
    column = identifier(field.name)
    if _is_json_text(field):
        return f"coalesce(parse_json({column}), {JSON_NULL})"
    if isinstance(field.dataType, StringType | NumericType | BooleanType):
        return f"coalesce(cast({column} AS variant), {JSON_NULL})"
    if isinstance(field.dataType, ArrayType):
        return f"coalesce(to_variant_object({column}), {JSON_NULL})"
    return column


def _is_json_text(field: StructField) -> bool:
    return JSON_TEXT.items() <= field.metadata.items()


def write_files(df: DataFrame, path: str, layout: FileLayout) -> None:
    """Write the DataFrame to a folder that does not exist yet."""
    if layout.format == "geoparquet":
        write_geoparquet(df, path, layout.compression or "zstd")
        return
    writer = as_file_rows(df, layout).write
    writer.save(
        path, layout.source, partitionBy=list(layout.folders), **layout.writer_options
    )


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType, layout: FileLayout
) -> DataFrame:
    """Read the output of :func:`write_files`. Partitioned layouts support only one path at a time."""
    df = spark.read.load(list(paths), layout.source, schema)
    for name in layout.folders:
        df = df.withColumn(
            name, F.expr(f"coalesce(url_decode({identifier(name)}), '')")
        )
    for field in filter(_is_json_text, schema if layout.format == "jsonl" else ()):
        df = df.withColumn(
            field.name, F.expr(normalize_numbers(identifier(field.name)))
        )
        df = df.withMetadata(field.name, field.metadata)
    return df.selectExpr(*map(identifier, schema.names)) if layout.folders else df


def list_files(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """List the partition values, ``path`` and ``size_bytes`` of each written file without opening it."""

    def partition_value(levels_up: int) -> str:
        raw_value = f"split_part(split_part(path, '/', {-1 - levels_up}), '=', -1)"
        # Spark escapes the URL-encoded value again, and uses the Hive default partition for empty values.
        encoded = f"url_decode(replace({raw_value}, '+', '%2B'))"
        return (
            f"if({raw_value} = '__HIVE_DEFAULT_PARTITION__', '', url_decode({encoded}))"
        )

    depth = len(layout.folders)
    partition_exprs = (
        f"{partition_value(depth - i)} AS {identifier(name)}"
        for i, name in enumerate(layout.folders)
    )
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(*partition_exprs, "path", "length AS size_bytes")
