"""GeoPackage files: one row per feature of every layer.

SQLite is used only to fetch rows through a cursor. Spark filters them by geometry blob and
distributes the remaining rows across tasks, so a large file's geometry is decoded in parallel.
"""

from __future__ import annotations

import base64
import json
import math
import shutil
import sqlite3
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from geosluice.functions.geometry_blobs import parse_blob_shape, blob_status

ROW_COLUMNS = {
    "position": pa.int64(),
    "layer": pa.string(),
    "properties_json": pa.string(),
    "blob": pa.binary(),
}
PLAN_COLUMNS = {
    "first": pa.int64(),
    "layer_number": pa.int64(),
    "from_rowid": pa.int64(),
    "to_rowid": pa.int64(),
}

_ROWS_PER_FETCH = 2_000
_IN_MEMORY_BYTES = 32 << 20


def decode_geopackage(rows: DataFrame) -> DataFrame:
    """Decode rows that have a geometry. All other columns, including ``fid``, become properties."""
    filtered_df = rows.filter(f"error IS NOT NULL OR {blob_status('blob')} = 'kept'")
    return filtered_df.withColumn("shape", parse_blob_shape("blob")).selectExpr(
        "file",
        "position",
        "'gpkg' AS driver",
        "layer",
        "properties_json",
        "shape",
        "coalesce(error, if(shape IS NULL, 'broken WKB in layer ' || layer, NULL)) AS error",
    )


class RowRange(NamedTuple):
    """Consecutive rows starting at position ``first``, covering part of a layer, one layer, or all layers."""

    first: int = 0
    layer_number: int | None = None
    from_rowid: int | None = None
    to_rowid: int | None = None

    def read(self, database: sqlite3.Connection) -> Iterator[dict]:
        """Yield the rows in this range as batches with the :data:`ROW_COLUMNS` schema."""
        encode = json.JSONEncoder(separators=(",", ":"), ensure_ascii=False).encode
        position = self.first
        where_sql = (
            ""
            if self.from_rowid is None
            else f" WHERE _rowid_ BETWEEN {self.from_rowid} AND {self.to_rowid}"
        )
        layers = _list_layers(database)
        for layer, table, geometry_column in (
            layers if self.layer_number is None else [layers[self.layer_number]]
        ):
            cursor = database.execute(f"SELECT * FROM {table}{where_sql}")
            column_names = [column[0] for column in cursor.description]
            blob_index = [name.lower() for name in column_names].index(
                geometry_column.lower()
            )
            attributes = [
                (i, name) for i, name in enumerate(column_names) if i != blob_index
            ]
            while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                yield {
                    "position": range(position, position + len(rows)),
                    "layer": [layer] * len(rows),
                    "properties_json": [
                        encode({name: _json_value(row[i]) for i, name in attributes})
                        for row in rows
                    ],
                    "blob": [
                        row[blob_index] if type(row[blob_index]) is bytes else None
                        for row in rows
                    ],
                }
                position += len(rows)


def plan_row_ranges(
    database: sqlite3.Connection, range_count: int
) -> Iterator[RowRange]:
    """Yield about ``range_count`` evenly sized row ranges. Layers without rowids, such as views, are not split."""
    tables = [table for _, table, _ in _list_layers(database)]
    row_counts = [
        database.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        for table in tables
    ]
    rows_per_range = max(-(-sum(row_counts) // range_count), 1)
    layer_offset = 0
    for layer_number, (table, row_count) in enumerate(zip(tables, row_counts)):
        if [row[2::2] for row in database.execute(f"PRAGMA table_list({table})")] != [
            ("table", 0)
        ]:
            yield RowRange(layer_offset, layer_number)
        else:
            start = -(2**63)
            end_query = f"SELECT _rowid_ FROM {table} WHERE _rowid_ >= ? ORDER BY 1 LIMIT 1 OFFSET ?"
            for row_offset in range(0, row_count, rows_per_range):
                (end,) = database.execute(
                    end_query, [start, rows_per_range - 1]
                ).fetchone() or [2**63 - 1]
                yield RowRange(layer_offset + row_offset, layer_number, start, end)
                start = end + 1
        layer_offset += row_count


@contextmanager
def connect(
    file: pa.NativeFile, mounted_path: str | None = None
) -> Iterator[sqlite3.Connection]:
    """Open the database without modifying or locking it.

    Mounted files are read in place. Other files are loaded into memory if small, or copied to a
    task-local temporary file that is deleted when the connection closes.
    """
    header = file.read_at(100, 0)
    if not header.startswith(b"SQLite format 3\0"):
        raise ValueError("not an SQLite database")
    page_size = int.from_bytes(header[16:18], "big")
    if file.size() % (page_size if page_size > 1 else 65_536):
        raise ValueError("the database is cut short")
    with ExitStack() as stack:
        if not mounted_path and file.size() > _IN_MEMORY_BYTES:
            temp_file = stack.enter_context(tempfile.NamedTemporaryFile(suffix=".gpkg"))
            file.seek(0)
            shutil.copyfileobj(file, temp_file, _IN_MEMORY_BYTES)
            temp_file.flush()
            mounted_path = temp_file.name
        database_uri = (
            f"{Path(mounted_path).as_uri()}?mode=ro&immutable=1"
            if mounted_path
            else ":memory:"
        )
        database = stack.enter_context(closing(sqlite3.connect(database_uri, uri=True)))
        if not mounted_path:
            image = bytearray(file.read_at(file.size(), 0))
            # SQLite cannot open an in-memory database image whose header indicates WAL mode.
            image[18:20] = image[18:20].replace(b"\2", b"\1")
            database.deserialize(image)
        database.execute("PRAGMA trusted_schema = OFF")
        try:
            yield database
        except MemoryError:
            # SQLite reports a corrupt length as out of memory, so distinguish corruption from a real OOM.
            if database.execute("PRAGMA quick_check(1)").fetchone() == ("ok",):
                raise
            raise ValueError("the database is corrupt") from None


def _list_layers(database: sqlite3.Connection) -> list[tuple[str, str, str]]:
    """Return each layer's name, quoted SQL identifier and geometry column."""
    cursor = database.execute(
        "SELECT table_name, column_name FROM gpkg_geometry_columns"
    )
    return [
        (str(name), '"{}"'.format(str(name).replace('"', '""')), str(column))
        for name, column in cursor
    ]


def _json_value(value: object) -> object:
    if type(value) is bytes:
        return base64.b64encode(value).decode()
    return None if type(value) is float and not math.isfinite(value) else value
