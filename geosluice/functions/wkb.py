"""Convert between ISO well-known binary (WKB) and shapes, using Arrow UDFs as Spark cannot decode bytes to doubles."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from geosluice.functions.geometry import COLLECTION, COLLECTION_END, SHAPE_SCHEMA
from geosluice.functions.shape_arrays import Part, from_arrow, to_arrow

# WKB type codes; 1000 is added for Z, 2000 for M and 3000 for both.
WKB_TYPES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
    7: "GeometryCollection",
}
_WKB_TYPE_CODES = {name: code for code, name in WKB_TYPES.items()}
# (input dimensions, output dimensions) per coordinate, keyed by type code // 1000.
_COORDINATE_DIMENSIONS = {0: (2, 2), 1: (3, 3), 2: (3, 2), 3: (4, 3)}
_NAN_ORDINATE = bytes.fromhex("000000000000F87F")


def from_wkb(wkb: Column) -> Column:
    """Decode WKB to a shape, dropping M values. Return null for malformed input, mixed dimensions or infinities."""
    # Mark the UDF nondeterministic so that a filter on the result does not make Spark decode every value twice.
    return F.arrow_udf(_decode_wkb_column, SHAPE_SCHEMA).asNondeterministic()(wkb)


def to_wkb(shape: Column | str) -> Column:
    """Encode a shape as little-endian WKB, preserving exact coordinates. An empty Point is encoded with NaNs."""
    return F.arrow_udf(_encode_wkb_column, "binary")(shape)


def _decode_wkb_column(column: pa.Array) -> pa.Array:
    def decode(wkb: bytes | None) -> list[Part] | None:
        try:
            parts, _ = _read(wkb or b"", 0)
        except (struct.error, LookupError, ValueError, RecursionError):
            return None
        return (
            parts
            if len(parts) == 1
            or len({part.width for part in parts if part.polygons}) < 2
            else None
        )

    return to_arrow([decode(wkb) for wkb in column.to_pylist()])


def _read(wkb: bytes, offset: int) -> tuple[list[Part], int]:
    """Parse the geometry at ``offset`` and return its parts and end offset."""
    byte_order = "><"[wkb[offset]]
    (type_code,) = struct.unpack_from(byte_order + "I", wkb, offset + 1)
    geom_type, (in_dims, out_dims) = (
        WKB_TYPES[type_code % 1000],
        _COORDINATE_DIMENSIONS[type_code // 1000],
    )
    offset += 5

    def read_count() -> int:
        nonlocal offset
        offset += 4
        return struct.unpack_from(byte_order + "I", wkb, offset - 4)[0]

    def read_coords(count: int) -> bytes:
        nonlocal offset
        start, offset = offset, offset + 8 * in_dims * count
        if offset > len(wkb):
            raise ValueError("the positions are cut short")
        if byte_order == "<" and in_dims == out_dims:
            return wkb[start:offset]
        return (
            np.frombuffer(wkb[start:offset], byte_order + "f8")
            .reshape(-1, in_dims)[:, :out_dims]
            .astype("<f8")
            .tobytes()
        )

    if geom_type == "Point":
        point = read_coords(1)
        polygons = (
            [] if all(map(math.isnan, struct.unpack_from("<2d", point))) else [[point]]
        )
    elif geom_type in ("LineString", "Polygon"):
        lines = [
            line
            for _ in range(read_count() if geom_type == "Polygon" else 1)
            if (line := read_coords(read_count()))
        ]
        polygons = [lines] if lines else []
    else:
        members = []
        for _ in range(read_count()):
            parts, offset = _read(wkb, offset)
            members += parts
        if geom_type == COLLECTION:
            return [Part(COLLECTION), *members, Part(COLLECTION_END)], offset
        if any("Multi" + member.type != geom_type for member in members):
            raise ValueError(f"a {geom_type} holds a member of another type")
        (out_dims,) = {member.width for member in members if member.polygons} or {
            out_dims
        }
        # The shape schema cannot represent empty members of a multi-geometry, so they are dropped.
        polygons = [polygon for member in members for polygon in member.polygons]
        if polygons and geom_type != "MultiPolygon":
            lines = [line for (line,) in polygons]
            polygons = [[b"".join(lines)] if geom_type == "MultiPoint" else lines]
    return [Part(geom_type, polygons, out_dims)], offset


def _encode_wkb_column(shapes: pa.Array) -> pa.Array:
    def encode(parts: list[Part]) -> bytes | None:
        dims = next((part.width for part in parts if part.polygons), 2)
        return next(_encode_geometries(iter(parts), dims), (None,))[0]

    return pa.array([encode(parts) for parts in from_arrow(shapes)], pa.binary())


def _encode_geometries(
    parts: Iterator[Part], dims: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(wkb, has_coords)`` for each geometry up to the end of the enclosing collection."""

    def encode_header(geom_type: str) -> bytes:
        return struct.pack("<BI", 1, _WKB_TYPE_CODES[geom_type] + 1000 * (dims == 3))

    def encode_list(items: list[bytes]) -> bytes:
        return struct.pack("<I", len(items)) + b"".join(items)

    def encode_line(coords: bytes) -> bytes:
        return struct.pack("<I", len(coords) // (8 * dims)) + coords

    for geom_type, polygons, _ in parts:
        if geom_type == COLLECTION_END:
            return
        if geom_type == COLLECTION:
            members = list(_encode_geometries(parts, dims))
            has_coords = any(member_has_coords for _, member_has_coords in members)
            yield encode_header(geom_type) + encode_list(
                [member for member, _ in members] if has_coords else []
            ), has_coords
            continue
        base_type, lines = geom_type.removeprefix("Multi"), (
            polygons[0] if polygons else []
        )
        if base_type == "Point":
            bodies = [
                line[offset : offset + 8 * dims]
                for line in lines
                for offset in range(0, len(line), 8 * dims)
            ]
        elif base_type == "LineString":
            bodies = list(map(encode_line, lines))
        else:
            bodies = [encode_list(list(map(encode_line, rings))) for rings in polygons]
        if geom_type != base_type:
            body = encode_list([encode_header(base_type) + member for member in bodies])
        else:
            body = (
                bodies[0]
                if bodies
                else _NAN_ORDINATE * dims if geom_type == "Point" else encode_list([])
            )
        yield encode_header(geom_type) + body, bool(polygons)
