"""Shapefiles: one row per shape, matched by position to its ``.dbf`` row.

Slices of matching shapes and rows are planned by scanning the record headers, which works for any
file size and does not need the optional index. Any task can read and decode a slice.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geosluice.functions.shape_arrays import SHAPE_TYPE, Part, to_arrow
from geosluice.sources import dbase
from geosluice.sources.binary_rows import read_rows
from geosluice.sources.rings import group_rings

# The index and the projection are not needed to decode a file.
REQUIRED_SIDECARS = ("dbf", "cpg")
PLAN_COLUMNS = {
    **dict.fromkeys(("first", "records", "start", "end"), pa.int64()),
    "encoding": pa.string(),
}
SLICE_COLUMNS = {
    "first": pa.int64(),
    **dict.fromkeys(("shapes", "header", "rows"), pa.binary()),
    "encoding": pa.string(),
}

# Shape type codes; 10 is added for Z and 20 for M.
_NULL = 0
_POINT = 1
_LINE = 3
_POLYGON = 5
_MULTIPOINT = 8
_FILE_CODE = struct.pack(">i", 9994)
_FILE_HEADER_BYTES = 100
_RECORD_HEADER_BYTES = 8
_POINT_BYTES = 16
_COLUMNS = {"position": pa.int64(), "properties_json": pa.string(), "shape": SHAPE_TYPE}


def decode_shapefiles(slices: DataFrame) -> DataFrame:
    """Decode slices into records. ``position`` is the zero-based index in the file, counting deleted records."""
    return read_rows(slices, _read_slice, _COLUMNS).selectExpr(
        "*", "'shapefile' AS driver"
    )


class Slice(NamedTuple):
    """A range of ``records`` shape/row pairs from index ``first``, spanning ``.shp`` bytes ``start`` to ``end``."""

    first: int
    records: int
    start: int
    end: int
    encoding: str

    def read(self, shp: pa.NativeFile, dbf: pa.NativeFile) -> dict:
        """Read this slice as a single row with the :data:`SLICE_COLUMNS` schema."""
        _, header_size, row_size = dbase.read_table_layout(
            dbf.read_at(dbase.LAYOUT_BYTES, 0)
        )
        return {
            "first": [self.first],
            "shapes": [shp.read_at(self.end - self.start, min(self.start, shp.size()))],
            "header": [dbf.read_at(header_size, 0)],
            "rows": [
                dbf.read_at(
                    self.records * row_size, header_size + self.first * row_size
                )
            ],
            "encoding": [self.encoding],
        }


def plan_slices(
    piece_bytes: int,
    shp: pa.NativeFile,
    dbf: pa.NativeFile | None = None,
    cpg: pa.NativeFile | None = None,
) -> Iterator[Slice]:
    """Yield slices of about ``piece_bytes`` of shapes or rows. A shape/row count mismatch is treated as corruption."""
    header = shp.read_at(_FILE_HEADER_BYTES, 0)
    if not header.startswith(_FILE_CODE):
        raise ValueError("not a Shapefile")
    file_length = 2 * struct.unpack_from(">I", header, 24)[0]
    if not _FILE_HEADER_BYTES <= file_length <= shp.size():
        raise ValueError("the shp is cut short")
    if dbf is None:
        raise ValueError("the dbf is missing")
    row_count, header_size, row_size = dbase.read_table_layout(
        dbf.read_at(dbase.LAYOUT_BYTES, 0)
    )
    if (
        header_size <= 32
        or not row_size
        or dbf.size() < header_size + row_count * row_size
    ):
        raise ValueError("the dbf is cut short or not a dBASE table")

    encoding = dbase.declared_encoding(cpg and cpg.read_at(_FILE_HEADER_BYTES, 0))
    first, start = 0, _FILE_HEADER_BYTES
    while start < file_length:
        buffer = shp.read_at(
            min(piece_bytes + _RECORD_HEADER_BYTES, file_length - start), start
        )
        offsets = _find_record_offsets(buffer, piece_bytes // row_size + 1)
        if len(offsets) < 2 or start + offsets[-1] > file_length:
            raise ValueError("a shape is cut short")
        if first + len(offsets) - 1 > row_count:
            raise ValueError("the shp has more shapes than the dbf has rows")
        yield Slice(first, len(offsets) - 1, start, start + offsets[-1], encoding)
        first = first + len(offsets) - 1
        start = start + offsets[-1]
    if first < row_count:
        raise ValueError("the shp has fewer shapes than the dbf has rows")


def _find_record_offsets(data: bytes, max_records: int) -> list[int]:
    """Return the start offsets of records whose headers are in ``data``, plus the last record's end offset."""
    offsets, offset = [0], 0
    while offset + _RECORD_HEADER_BYTES <= len(data) and len(offsets) <= max_records:
        offset += (
            _RECORD_HEADER_BYTES + 2 * struct.unpack_from(">I", data, offset + 4)[0]
        )
        offsets.append(offset)
    return offsets


def _read_slice(
    first: int, shapes: bytes, header: bytes, rows: bytes, encoding: str
) -> Iterator[dict]:
    offsets = _find_record_offsets(shapes, len(rows))
    active_indices, properties = dbase.read_records(header, rows, encoding)
    parts = [
        _read_shape(shapes[offsets[i] + _RECORD_HEADER_BYTES : offsets[i + 1]])
        for i in active_indices.tolist()
    ]
    yield {
        "position": first + active_indices,
        "properties_json": properties,
        "shape": to_arrow(parts),
    }


def _read_shape(shape: bytes) -> list[Part] | None:
    """Decode a shape as 2D geometry, returning ``None`` for a null shape."""
    (type_code,) = struct.unpack_from("<I", shape)
    base_type = type_code % 10
    if type_code == _NULL:
        return None
    if type_code > 30 or base_type not in (_POINT, _LINE, _POLYGON, _MULTIPOINT):
        raise ValueError(f"shape type {type_code} is not supported")

    def read_points(count: int, offset: int) -> bytes:
        if offset + count * _POINT_BYTES > len(shape):
            raise ValueError("a shape is cut short")
        return shape[offset : offset + count * _POINT_BYTES]

    if base_type == _POINT:
        return [Part("Point", [[read_points(1, 4)]])]
    if base_type == _MULTIPOINT:
        points = read_points(struct.unpack_from("<I", shape, 36)[0], 40)
        return [Part("MultiPoint", [[points]] if points else [])]

    line_count, point_count = struct.unpack_from("<2I", shape, 36)
    starts = struct.unpack_from(f"<{line_count}I", shape, 44)
    points = read_points(point_count, 44 + 4 * line_count)
    ranges = pairwise((*starts, point_count))
    lines = [
        line
        for start, end in ranges
        if (line := points[start * _POINT_BYTES : end * _POINT_BYTES])
    ]
    if base_type == _LINE:
        return [
            Part(
                "MultiLineString" if len(lines) > 1 else "LineString",
                [lines] if lines else [],
            )
        ]
    polygons = group_rings(
        [np.frombuffer(line, "<f8").reshape(-1, 2) for line in lines]
    )
    members = [[ring.tobytes() for ring in polygon] for polygon in polygons]
    return [Part("MultiPolygon" if len(members) > 1 else "Polygon", members)]
