"""Convert shapes (see :mod:`geosluice.functions.geometry`) between raw coordinate bytes and Arrow lists."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHAPE_TYPE = pa.list_(
    pa.struct(
        {
            "type": pa.string(),
            "coordinates": pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))),
        }
    )
)


class Part(NamedTuple):
    """One part of a shape. Each line is a buffer of little-endian doubles, ``width`` per position."""

    type: str
    polygons: Sequence[Sequence[bytes]] = ()
    width: int = 2


def to_arrow(shapes: Sequence[Sequence[Part] | None]) -> pa.Array:
    """Convert shapes to an Arrow array without creating a Python object per coordinate.

    Shapes with a non-finite coordinate become null.
    """
    parts = [part for shape in shapes if shape for part in shape]
    polygons = [polygon for part in parts for polygon in part.polygons]
    lines = list(chain.from_iterable(polygons))
    dims = np.array(
        [part.width for part in parts for polygon in part.polygons for _ in polygon],
        np.int64,
    )
    point_counts = np.array([len(line) for line in lines], np.int64) // (8 * dims)
    values = np.frombuffer(b"".join(lines), "<f8")

    nested = pa.array(values)
    invalid_cumsum = _offsets(~np.isfinite(values))
    for sizes in (
        dims.repeat(point_counts),
        point_counts,
        list(map(len, polygons)),
        [len(part.polygons) for part in parts],
    ):
        offsets = _offsets(sizes)
        nested = pa.ListArray.from_arrays(offsets, nested)
        invalid_cumsum = invalid_cumsum[offsets]
    types = pa.array([part.type for part in parts], pa.string())
    offsets = _offsets([len(shape or ()) for shape in shapes])
    null_mask = pa.array(
        (np.diff(offsets) == 0) | (np.diff(invalid_cumsum[offsets]) > 0)
    )
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays([types, nested], ["type", "coordinates"]),
        mask=null_mask,
    )


def from_arrow(shapes: pa.Array) -> list[list[Part]]:
    """Convert the output of :func:`to_arrow` back to lists of parts; null shapes become empty lists."""
    types, coordinates = shapes.flatten().flatten()
    lines = coordinates.flatten().flatten()
    points = lines.flatten()
    value_offsets, point_offsets = _list_offsets(points), _list_offsets(lines)
    data = points.flatten().to_numpy().astype("<f8").tobytes()
    items = [
        data[start:end]
        for start, end in pairwise((8 * value_offsets[point_offsets]).tolist())
    ]
    for level in (coordinates.flatten(), coordinates):
        items = [
            items[start:end] for start, end in pairwise(_list_offsets(level).tolist())
        ]
        point_offsets = point_offsets[_list_offsets(level)]
    dims = np.append(np.diff(value_offsets), 2)[point_offsets[:-1]]
    parts = list(map(Part, types.to_pylist(), items, dims.tolist()))
    return [parts[start:end] for start, end in pairwise(_list_offsets(shapes).tolist())]


def _list_offsets(list_array: pa.Array) -> np.ndarray:
    return _offsets(list_array.value_lengths().fill_null(0).to_numpy())


def _offsets(sizes: Sequence[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int32)), dtype=np.int32)
