"""Find split points in large files so that separate tasks can read and decode the pieces.

A piece is a byte range plus the prefix and suffix that make it a complete file in its format, so
splitting is transparent to the decoders. Splitting does not validate the file: unparseable
content stays in the last piece, whose decoder then reports the error.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from geosluice.sources.osm_pbf import iter_block_ranges

PLAN_COLUMNS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "prefix": pa.binary(),
    "suffix": pa.binary(),
}

_LARGEST_VALUE_BYTES = 2**31 - (32 << 20)
_MAX_MARKUP_BYTES = 256 << 20
_CONTEXT_BYTES = 256
_FEATURE_COLLECTION_PREFIX = b'{"type":"FeatureCollection","features":['
_XML_MARKUP = re.compile(rb"""(?sx) <(?: (?P<closing> /[^<>]*+>)
        | [^!?/<>] (?: [^<>"']++ | "[^<"]*+" | '[^<']*+' )*+ (?: (?<=/)> | (?P<opening> >) )
        | !--.*?--> | !\[CDATA\[.*?\]\]> | \?.*?\?> | !DOCTYPE[^>\[]*+>
        | (?P<unfinished>) )""")
# Byte translation tables: which bytes are JSON delimiters, and how each changes the nesting depth.
_IS_JSON_DELIMITER = bytes(byte in b'",[]{}' for byte in range(256))
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
).tobytes()


class Piece(NamedTuple):
    """The byte range from ``start`` to ``end``, wrapped in ``prefix`` and ``suffix`` when read."""

    start: int
    end: int
    prefix: bytes = b""
    suffix: bytes = b""

    def read(self, file: pa.NativeFile) -> bytes:
        """Read the piece as a standalone file."""
        if self.end - self.start > _LARGEST_VALUE_BYTES:
            raise ValueError("no record ends within 2 GB")
        return (
            self.prefix
            + file.read_at(self.end - self.start, min(self.start, file.size()))
            + self.suffix
        )


def split_file(
    file: pa.NativeFile, format_name: str, piece_bytes: int
) -> Iterator[Piece]:
    """Split a GeoJSON, XML or PBF file at record boundaries into pieces of about ``piece_bytes``."""
    if file.size() <= piece_bytes:
        return iter([Piece(0, file.size())])
    return {"geojson": _split_geojson, "osm_pbf": _split_pbf}.get(
        format_name, _split_xml
    )(file, piece_bytes)


def _split_pbf(file: pa.NativeFile, distance: int) -> Iterator[Piece]:
    block_ends = _iter_block_ends(file)
    header = file.read_at(next(block_ends, 0), 0)
    start = 0
    for split_offset in _select_split_offsets(
        (end for end in block_ends if end < file.size()), distance
    ):
        yield Piece(start, split_offset, header if start else b"")
        start = split_offset
    yield Piece(start, file.size(), header if start else b"")


def _select_split_offsets(offsets: Iterable[int], distance: int) -> Iterator[int]:
    last_split = 0
    for offset in offsets:
        if offset - last_split >= distance:
            yield (last_split := offset)


def _iter_block_ends(file: pa.NativeFile) -> Iterator[int]:
    """Yield the end offset of each PBF block, reading only the block headers."""
    try:
        for _, _, end in iter_block_ranges(file):
            yield end
    except (ValueError, LookupError, struct.error):
        return


def _split_xml(file: pa.NativeFile, distance: int) -> Iterator[Piece]:
    spans = _scan_root_and_children(file, distance)
    start = 0
    header = b""
    if root_span := next(spans, None):
        tag = re.match(
            rb"<([^\s>]+)", file.read_at(root_span[1] - root_span[0], root_span[0])
        )
        # Null bytes indicate a wide encoding such as UTF-16, which a bytewise scan would misparse.
        for end in (
            _select_split_offsets((offset for offset, _ in spans), distance)
            if tag and 0 not in tag[1]
            else ()
        ):
            yield Piece(start, end, header, b"</%b>" % tag[1])
            start = end
            header = header or file.read_at(root_span[1], 0)
    yield Piece(start, file.size(), header)


def _scan_root_and_children(
    file: pa.NativeFile, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the byte range of the root's start tag, then of the first markup of each direct child.

    Only a sequential scan can distinguish a tag from text in a comment or CDATA section, or a
    record from a nested element of the same name. One chunk is held in memory at a time.
    """
    offset, depth, read_size = 0, 0, chunk_size
    while offset < file.size() and read_size <= max(chunk_size, _MAX_MARKUP_BYTES):
        chunk = file.read_at(read_size, offset)
        consumed = len(chunk)
        for markup in _XML_MARKUP.finditer(chunk):
            kind = markup.lastgroup
            if kind == "unfinished":
                consumed = markup.start()
                break
            if kind == "closing":
                if (depth := depth - 1) <= 0:
                    return
                continue
            if depth == 1 or depth == 0 and kind == "opening":
                yield offset + markup.start(), offset + markup.end()
            depth += kind == "opening"
        if not consumed and len(chunk) < read_size:
            return
        offset = offset + consumed
        read_size = chunk_size if consumed else 2 * read_size


def _split_geojson(file: pa.NativeFile, distance: int) -> Iterator[Piece]:
    """Split a GeoJSON file between features.

    The last piece keeps the original header and footer, so ``type`` is validated wherever it appears.
    """
    start, separators = _find_feature_separators(file, distance)
    if not separators:
        yield Piece(0, file.size())
        return
    header = file.read_at(start, 0)
    for separator in separators:
        yield Piece(start, separator, _FEATURE_COLLECTION_PREFIX, b"]}")
        start = separator + 1
    yield Piece(start, file.size(), header)


def _read_preceding_bytes(file: pa.NativeFile, offset: int) -> bytes:
    return file.read_at(min(offset, _CONTEXT_BYTES), max(offset - _CONTEXT_BYTES, 0))


def _find_feature_separators(
    file: pa.NativeFile, distance: int
) -> tuple[int, list[int]]:
    """Return the offsets of the ``features`` array's content and of each chunk's last comma between features.

    JSON nesting depth cannot be determined at an arbitrary offset, so quotes and brackets are counted
    from the start. This is much faster than parsing and holds one chunk in memory at a time.
    """
    depth = 0
    last_open_offset = 0
    features_offset = -1
    separators = []
    in_string = is_escaped = False
    for chunk_start in range(0, file.size(), distance):
        chunk = file.read_at(distance, chunk_start)
        chunk = b" " + chunk[1:] if is_escaped else chunk
        chunk = chunk.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
        is_escaped = chunk.endswith(b"\\")

        positions = np.flatnonzero(
            np.frombuffer(chunk.translate(_IS_JSON_DELIMITER), bool)
        )
        delimiters = np.frombuffer(chunk, np.uint8)[positions]
        is_quote = delimiters == ord('"')
        outside_string = np.logical_xor.accumulate(is_quote) == in_string
        depth_deltas = (
            np.frombuffer(delimiters.tobytes().translate(_DEPTH_DELTA), np.int8)
            * outside_string
        )
        in_member = outside_string & (
            np.cumsum(depth_deltas, dtype=np.int32) == 2 - depth
        )
        open_offsets = [
            last_open_offset,
            *(chunk_start + positions[in_member & (depth_deltas > 0)]).tolist(),
        ]
        for open_offset in open_offsets[1:]:
            if re.search(
                rb'[{,\s]"features"\s*:\s*\[\Z',
                _read_preceding_bytes(file, open_offset + 1),
            ):
                features_offset, separators = open_offset, []
        for comma in (
            chunk_start + positions[in_member & (delimiters == ord(","))][-1:]
        ).tolist():
            in_features = (
                max(offset for offset in open_offsets if offset < comma)
                == features_offset
            )
            neighbours = (
                _read_preceding_bytes(file, comma).rstrip()[-1:]
                + file.read_at(_CONTEXT_BYTES, comma + 1).lstrip()[:1]
            )
            if (
                in_features
                and neighbours == b"}{"
                and chunk_start + distance < file.size()
            ):
                separators.append(comma)
        depth = depth + int(depth_deltas.sum())
        last_open_offset = open_offsets[-1]
        in_string ^= np.count_nonzero(is_quote) % 2 == 1
    return features_offset + 1, separators
