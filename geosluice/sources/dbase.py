"""Parse the dBASE (``.dbf``) table that holds a Shapefile's attributes."""

from __future__ import annotations

import codecs
import datetime
import json
import math
import re
import struct

import numpy as np

LAYOUT_BYTES = 12

_DESCRIPTOR_BYTES = 32
_END_OF_DESCRIPTORS = 0x0D
_LOGICALS = {**dict.fromkeys(b"YyTt", True), **dict.fromkeys(b"NnFf", False)}


def read_table_layout(dbf: bytes) -> tuple[int, int, int]:
    """Return the row count, header size and row size."""
    return struct.unpack_from("<IHH", dbf, 4)


def declared_encoding(cpg: bytes | None) -> str:
    """Return the codec for the encoding name or code page number in a ``.cpg``, defaulting to UTF-8."""
    label = (cpg or b"").decode("ascii", "ignore").strip()
    label = re.sub(r"\A8859-?(\d+)\Z", r"iso8859-\1", label)
    label = re.sub(r"(?i)\A(?:ansi|oem)?\s*(\d+)\Z", r"cp\1", label)
    try:
        return codecs.lookup(label).name
    except (LookupError, ValueError):
        return "utf-8"


def read_records(
    header: bytes, row_bytes: bytes, encoding: str
) -> tuple[np.ndarray, list[str]]:
    """Return the indices of rows not marked as deleted, and each row's fields as a JSON object.

    Fields are decoded column by column, and each distinct value in a column is decoded only once.
    """

    def parse_text(raw: bytes) -> str:
        return raw.decode(encoding).rstrip("\0").strip(" ")

    parsers = {
        "N": _parse_number,
        "F": _parse_number,
        "D": _parse_date,
        "L": _parse_logical,
    }
    fields, field_offset = [], 1
    for descriptor_offset in range(_DESCRIPTOR_BYTES, len(header), _DESCRIPTOR_BYTES):
        if header[descriptor_offset] == _END_OF_DESCRIPTORS:
            break
        name, field_type, size = struct.unpack_from(
            "<11sB4xB", header, descriptor_offset
        )
        parse = parsers.get(chr(field_type), parse_text)
        fields.append(
            (
                parse_text(name.partition(b"\0")[0]),
                parse,
                slice(field_offset, field_offset + size),
            )
        )
        field_offset += size

    row_size = read_table_layout(header)[2]
    if field_offset > row_size:
        raise ValueError("the fields of the dbf do not fit its rows")
    table = np.frombuffer(row_bytes, np.uint8).reshape(-1, row_size)
    active_indices = np.flatnonzero(table[:, 0] != ord("*"))
    encode, columns = json.JSONEncoder().encode, []
    for name, parse, span in fields:
        cells = np.ndarray(
            len(active_indices),
            f"V{span.stop - span.start}",
            table[active_indices, span].tobytes(),
        ).tolist()
        key = encode(name)
        json_by_cell = {cell: f"{key}:{encode(parse(cell))}" for cell in set(cells)}
        columns.append(map(json_by_cell.get, cells))
    return active_indices, (
        ["{" + ",".join(row) + "}" for row in zip(*columns)]
        if columns
        else ["{}"] * len(active_indices)
    )


def _parse_number(raw: bytes) -> int | float | None:
    digits = raw.strip(b" \0")
    try:
        value = int(digits) if digits.lstrip(b"+-").isdigit() else float(digits)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def _parse_date(raw: bytes) -> str | None:
    try:
        return datetime.date(int(raw[:4]), int(raw[4:6]), int(raw[6:8])).isoformat()
    except ValueError:
        return None


def _parse_logical(raw: bytes) -> bool | None:
    return _LOGICALS.get(raw[0])
