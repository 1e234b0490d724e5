"""OpenStreetMap PBF files: decoded to the same rows as OSM XML.

Each file is first split into its independent blocks, which is cheap. Spark then distributes the
blocks across tasks, so decoding a single large extract uses the whole cluster.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geosluice.sources.binary_rows import read_rows
from geosluice.sources.protobuf import (
    RaggedArray,
    Message,
    integer,
    decode_varints,
    parse_message,
    parse_submessage,
    parse_submessages,
)

# Field numbers from the OSM PBF specification.
_HEADER_TYPE, _HEADER_DATA_SIZE = 1, 3
_BLOB_RAW, _BLOB_ZLIB = 1, 3
_BLOCK_STRINGS, _BLOCK_GROUPS = 1, 2
_BLOCK_GRANULARITY = 17
_BLOCK_DATE_GRANULARITY = 18
_BLOCK_LAT_OFFSET = 19
_BLOCK_LON_OFFSET = 20
_STRING = 1
_GROUP_NODES = 1
_GROUP_DENSE = 2
_GROUP_WAYS = 3
_GROUP_RELATIONS = 4
_ID = 1
_KEYS = 2
_VALUES = 3
_INFO = 4
_DENSE_INFO = 5
_LAT, _LON, _DENSE_TAGS = 8, 9, 10
_WAY_REFS = 8
_MEMBER_ROLES = 8
_MEMBER_IDS = 9
_MEMBER_TYPES = 10
_VERSION = 1
_TIMESTAMP = 2
_CHANGESET = 3
_UID = 4
_USER = 5

# The format limits a header to 64 KiB and a block to 32 MiB, which is under 2**24 elements.
_MAX_HEADER_BYTES = 1 << 16
_POSITION_BITS_PER_BLOCK = 24
_MEMBER_TYPE_CODES = ("n", "w", "r")
_BLOCK_COLUMNS = {"block_index": pa.int64(), "blob": pa.binary()}
_ELEMENT_COLUMNS = {
    "position": pa.int64(),
    "type": pa.string(),
    "id": pa.int64(),
    "lon": pa.float64(),
    "lat": pa.float64(),
    "tags": pa.list_(pa.struct({"k": pa.string(), "v": pa.string()})),
    "node_refs": pa.list_(pa.int64()),
    "members": pa.list_(
        pa.struct({"ref": pa.int64(), "role": pa.string(), "type": pa.string()})
    ),
    "osm_version": pa.int32(),
    "changeset": pa.int64(),
    "edited_micros": pa.int64(),
    "uid": pa.int64(),
    "user_name": pa.string(),
}


def decode_osm_pbf(files: DataFrame) -> DataFrame:
    """Decode the elements of every block. A corrupt block adds an error row alongside the file's other rows."""
    blocks_df = read_rows(
        files.select("file", "file_bytes"), _split_blocks, _BLOCK_COLUMNS
    )
    return read_rows(
        blocks_df.hint("rebalance", "file", "block_index"),
        _read_block,
        _ELEMENT_COLUMNS,
    )


def iter_block_ranges(file: pa.NativeFile) -> Iterator[tuple[bytes, int, int]]:
    """Yield each block's type and the start and end offsets of its payload, reading only the headers."""
    end = 0
    while end < file.size() or end == 0:
        (header_size,) = struct.unpack(">I", file.read_at(4, end))
        start = end + 4 + header_size
        if header_size > _MAX_HEADER_BYTES or start > file.size():
            raise ValueError("not a PBF file, or a block header is cut short")
        header = parse_message(file.read_at(header_size, end + 4))
        if end == 0 and header[_HEADER_TYPE] != [b"OSMHeader"]:
            raise ValueError("the header block is missing")
        end = start + integer(header, _HEADER_DATA_SIZE)
        if not start <= end <= file.size():
            raise ValueError("a block is cut short")
        yield header[_HEADER_TYPE][-1], start, end


def _split_blocks(file_bytes: bytes) -> Iterator[dict]:
    for index, (block_type, start, end) in enumerate(
        iter_block_ranges(pa.BufferReader(file_bytes))
    ):
        if block_type == b"OSMHeader":
            _decompress_block(file_bytes[start:end])
        elif block_type == b"OSMData":
            yield {"block_index": [index], "blob": [file_bytes[start:end]]}


def _decompress_block(blob: bytes) -> Message:
    blob_message = parse_message(blob)
    if _BLOB_RAW in blob_message:
        return parse_submessage(blob_message, _BLOB_RAW)
    if _BLOB_ZLIB in blob_message:
        return parse_message(zlib.decompress(blob_message[_BLOB_ZLIB][-1]))
    raise ValueError("a block is neither raw nor zlib-compressed")


def _read_block(block_index: int, blob: bytes) -> Iterator[dict]:
    block = _decompress_block(blob)
    string_table = pa.array(
        parse_submessage(block, _BLOCK_STRINGS).get(_STRING, [b""]), pa.string()
    )
    groups = parse_submessages([block], _BLOCK_GROUPS)
    batches = []
    for group in groups:
        for field in (_GROUP_NODES, _GROUP_DENSE):
            if nodes := parse_submessages([group], field):
                batches.append(
                    (
                        "node",
                        _decode_nodes(
                            nodes, field == _GROUP_DENSE, block, string_table
                        ),
                    )
                )
    if ways := parse_submessages(groups, _GROUP_WAYS):
        batches.append(("way", _decode_ways(ways, block, string_table)))
    if relations := parse_submessages(groups, _GROUP_RELATIONS):
        batches.append(("relation", _decode_relations(relations, block, string_table)))

    position = block_index << _POSITION_BITS_PER_BLOCK
    for element_type, columns in batches:
        count = len(columns["id"])
        yield {
            **columns,
            "type": pa.repeat(element_type, count),
            "position": position + np.arange(count),
        }
        position += count


def _decode_nodes(
    nodes: Sequence[Message], dense: bool, block: Message, string_table: pa.Array
) -> dict:
    """Decode plain nodes (one message each) or dense nodes (one delta-encoded message), reading both as lists."""
    ids = decode_varints(nodes, _ID).undelta()

    def decode_degrees(field: int, offset_field: int, max_degrees: int) -> np.ndarray:
        raw_values = decode_varints(nodes, field).undelta().values
        nanodegrees = (
            integer(block, offset_field)
            + integer(block, _BLOCK_GRANULARITY, 100) * raw_values
        )
        if len(raw_values) != len(ids.values) or np.any(
            np.abs(nanodegrees) > max_degrees * 10**9
        ):
            raise ValueError("a node is not located")
        return nanodegrees / 1e9

    return {
        "id": ids.values,
        "lon": decode_degrees(_LON, _BLOCK_LON_OFFSET, 180),
        "lat": decode_degrees(_LAT, _BLOCK_LAT_OFFSET, 90),
        "tags": (
            _decode_dense_tags(nodes, len(ids.values), string_table)
            if dense
            else _decode_tags(nodes, string_table)
        ),
        **_decode_edit_metadata(nodes, ids, block, string_table, dense),
    }


def _decode_ways(
    ways: Sequence[Message], block: Message, string_table: pa.Array
) -> dict:
    ids = decode_varints(ways, _ID)
    refs = decode_varints(ways, _WAY_REFS).undelta()
    return {
        "id": ids.values,
        "tags": _decode_tags(ways, string_table),
        "node_refs": pa.ListArray.from_arrays(refs.offsets, refs.values),
        **_decode_edit_metadata(ways, ids, block, string_table),
    }


def _decode_relations(
    relations: Sequence[Message], block: Message, string_table: pa.Array
) -> dict:
    ids = decode_varints(relations, _ID)
    refs = decode_varints(relations, _MEMBER_IDS).undelta()
    members = _build_struct_lists(
        refs.offsets,
        ref=pa.array(refs.values),
        role=string_table.take(
            decode_varints(relations, _MEMBER_ROLES).aligned_with(refs)
        ),
        type=pa.array(_MEMBER_TYPE_CODES).take(
            decode_varints(relations, _MEMBER_TYPES).aligned_with(refs)
        ),
    )
    return {
        "id": ids.values,
        "tags": _decode_tags(relations, string_table),
        "members": members,
        **_decode_edit_metadata(relations, ids, block, string_table),
    }


def _decode_edit_metadata(
    elements: Sequence[Message],
    ids: RaggedArray,
    block: Message,
    string_table: pa.Array,
    dense: bool = False,
) -> dict:
    info_messages = [
        parse_submessage(element, _DENSE_INFO if dense else _INFO)
        for element in elements
    ]

    def decode_field(field: int) -> np.ndarray:
        values = decode_varints(info_messages, field)
        return (
            values.undelta() if dense and field != _VERSION else values
        ).aligned_with(ids)

    return {
        "osm_version": np.maximum(decode_field(_VERSION), 0),
        "changeset": decode_field(_CHANGESET),
        "edited_micros": decode_field(_TIMESTAMP)
        * integer(block, _BLOCK_DATE_GRANULARITY, 1000)
        * 1000,
        "uid": decode_field(_UID),
        "user_name": string_table.take(decode_field(_USER)),
    }


def _decode_tags(elements: Sequence[Message], string_table: pa.Array) -> pa.Array:
    keys = decode_varints(elements, _KEYS)
    values = decode_varints(elements, _VALUES).aligned_with(keys)
    return _build_struct_lists(
        keys.offsets, k=string_table.take(keys.values), v=string_table.take(values)
    )


def _decode_dense_tags(
    nodes: Sequence[Message], node_count: int, string_table: pa.Array
) -> pa.Array:
    """Decode dense tags, stored as alternating key and value ids with a zero key terminating each node's list."""
    ids = decode_varints(nodes, _DENSE_TAGS).values
    if not len(ids):
        return pa.nulls(node_count, _ELEMENT_COLUMNS["tags"])
    # A zero after an odd-length run of non-zero ids is an empty value, not a delimiter. A key follows every zero.
    zeros = np.flatnonzero(ids == 0)
    delimiters = zeros[np.diff(zeros, prepend=-1) % 2 == 1]
    pairs = np.delete(ids, delimiters)
    offsets = np.concatenate(([0], (delimiters - np.arange(len(delimiters))) // 2))
    return _build_struct_lists(
        offsets, k=string_table.take(pairs[0::2]), v=string_table.take(pairs[1::2])
    )


def _build_struct_lists(offsets: np.ndarray, **fields: pa.Array) -> pa.Array:
    items = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, items)
