"""Builders for small geospatial test files, encoded by hand from the format specifications."""

import json
import sqlite3
import struct
import zlib
from contextlib import closing
from itertools import accumulate, pairwise


def point(x=1.5, y=2.5):
    return {"type": "Point", "coordinates": [x, y]}


def feature(properties=None, geometry=None, **members):
    return {
        "type": "Feature",
        "properties": properties,
        "geometry": geometry or point(),
        **members,
    }


def feature_collection(*features, **members):
    return json.dumps(
        {"type": "FeatureCollection", "features": features, **members}
    ).encode()


def places(*ids, **properties):
    return feature_collection(
        *(feature({"id": place_id, **properties}) for place_id in ids)
    )


def gpx(body):
    return f'<?xml version="1.0"?><gpx xmlns="urn:example:gpx" version="1.1">{body}</gpx>'.encode()


def osm(body):
    return f"<?xml version='1.0' encoding='UTF-8'?>\n<osm version='0.6'>{body}</osm>\n".encode()


def square(x, y, size, clockwise=True):
    ring = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return ring if clockwise else ring[::-1]


def shape(shape_type, *parts):
    """Encode a Shapefile shape, zero-filling the extra values of Z and M types."""
    points = [position for part in parts for position in part]
    body = b"".join(struct.pack("<2d", *position) for position in points)
    if shape_type % 10 == 8:
        body = bytes(32) + struct.pack("<i", len(points)) + body
    elif shape_type % 10 in (3, 5):
        part_offsets = [0, *accumulate(map(len, parts))][:-1]
        body = (
            bytes(32)
            + struct.pack(f"<{len(parts) + 2}i", len(parts), len(points), *part_offsets)
            + body
        )
    return (
        struct.pack("<i", shape_type)
        + body
        + bytes(16 + 8 * len(points) if shape_type > 10 else 0)
    )


def shp(*shapes):
    records = b"".join(
        struct.pack(">2i", n, len(content) // 2) + content
        for n, content in enumerate(shapes, 1)
    )
    return (
        struct.pack(">i20xi", 9994, 50 + len(records) // 2)
        + struct.pack("<2i64x", 1000, 1)
        + records
    )


def dbf(fields, *rows, encoding="utf-8"):
    """Build a DBF file. ``fields`` are ``(name, type, size)``; each row starts with its deletion flag."""
    row_size = 1 + sum(size for *_, size in fields)
    data = struct.pack("<B3xIHH20x", 3, len(rows), 33 + 32 * len(fields), row_size)
    for name, field_type, size in fields:
        data += struct.pack("11sc4xB15x", name.encode(), field_type.encode(), size)
    data += b"\r"
    for deletion_flag, *cells in rows:
        data += deletion_flag.encode() + b"".join(
            c.encode(encoding).ljust(f[2]) for c, f in zip(cells, fields)
        )
    return data + b"\x1a"


def wkb(type_code, content, order="<"):
    """Encode a geometry as WKB. ``content`` is a position, nested lists of positions, or WKB-encoded members."""

    def pack(item):
        if isinstance(item, tuple):
            return struct.pack(f"{order}{len(item)}d", *item)
        if isinstance(item, list):
            return struct.pack(order + "I", len(item)) + b"".join(map(pack, item))
        return item

    return struct.pack(order + "BI", order == "<", type_code) + pack(content)


def blob(geometry, envelope=0, empty=False, order="<", srs=4326):
    flags = (order == "<") | envelope << 1 | empty << 4
    padding = bytes({1: 32, 2: 48, 3: 48, 4: 64}.get(envelope, 0))
    return b"GP" + struct.pack(order + "BBi", 0, flags, srs) + padding + geometry


def geopackage(layers):
    """Build a GeoPackage. ``layers`` maps each name to its column definitions (including ``geom``) and rows."""
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("PRAGMA page_size = 512")
        conn.execute(
            "CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT)"
        )
        conn.execute("CREATE TABLE not_a_layer AS SELECT 1 AS fid")
        for name, (columns, rows) in layers.items():
            conn.execute(f"CREATE TABLE [{name}] ({columns})")
            conn.execute("INSERT INTO gpkg_geometry_columns VALUES (?, 'geom')", [name])
            for row in rows:
                conn.execute(
                    f"INSERT INTO [{name}] VALUES ({','.join('?' * len(row))})", row
                )
        conn.commit()
        return conn.serialize()


def encode_varint(number):
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_zigzag(number):
    return 2 * number if number >= 0 else -2 * number - 1


def encode_deltas(numbers):
    return [
        encode_zigzag(current - previous)
        for previous, current in pairwise([0, *numbers])
    ]


def encode_message(*fields):
    """Encode ``(number, value)`` fields as a Protobuf message. Each value is an int, a list of ints, or bytes."""
    data = b""
    for number, value in fields:
        if isinstance(value, int):
            data += encode_varint(number << 3) + encode_varint(value)
        else:
            content = (
                b"".join(map(encode_varint, value))
                if isinstance(value, list)
                else value
            )
            data += (
                encode_varint(number << 3 | 2) + encode_varint(len(content)) + content
            )
    return data


def pbf_block(content, block_type=b"OSMData", compress=True):
    payload = (
        encode_message((2, len(content)), (3, zlib.compress(content)))
        if compress
        else encode_message((1, content))
    )
    header = encode_message((1, block_type), (3, len(payload)))
    return struct.pack(">I", len(header)) + header + payload


def pbf_data(strings, group, *block_fields, compress=True):
    string_table = encode_message(*((1, string.encode()) for string in ["", *strings]))
    return pbf_block(
        encode_message((1, string_table), (2, encode_message(*group)), *block_fields),
        compress=compress,
    )


PBF_HEADER = pbf_block(encode_message((4, b"OsmSchema-V0.6")), b"OSMHeader")

# The same synthetic elements as XML and PBF. Node 2 is duplicated, and node 99 is referenced but missing.
SAMPLE_OSM_XML = osm("""<bounds minlat="0" minlon="0" maxlat="1" maxlon="1"/>
    <way id="-1"><nd ref="-1"/><nd ref="99"/><nd ref="2"/><nd ref="3"/><nd ref="-1"/>
        <tag k="highway" v="path"/></way>
    <way id="2" version="4" changeset="77"><nd ref="2"/><nd ref="99"/></way><way id="3"/>
    <node id="-1" lon="-180" lat="90" version="3"
        timestamp="2020-09-13T12:26:40Z" uid="7" user="Zoë &amp; Co">
        <tag k="name" v=" 007 "/><tag k="Name" v="Gate"/></node>
    <node id="2" lon="5" lat="5" version="0" uid="0" user=""/>
    <node id="3" lon="0.0000001" lat="-0.5"><tag k="id" v="Gate"/></node>
    <node id="2" lon="11.000002" lat="-3.999999" version="1"><tag k="members" v=""/></node>
    <relation id="2"><member type="way" ref="-1" role="outer"/><member type="node" ref="99" role=""/>
        <member type="relation" ref="2" role=""/><tag k="type" v="route"/></relation>
    <relation id="4"/>""")
_WAYS = [
    (
        3,
        encode_message(
            (1, -1), (2, [1]), (3, [2]), (8, encode_deltas([-1, 99, 2, 3, -1]))
        ),
    ),
    (
        3,
        encode_message(
            (1, 2), (4, encode_message((1, 4), (3, 77))), (8, encode_deltas([2, 99]))
        ),
    ),
    (3, encode_message((1, 3))),
]
_DENSE_NODES = encode_message(
    (1, encode_deltas([-1, 2, 3])),
    (
        5,
        encode_message(
            (1, [3, 0, 0]),
            *(
                (n, encode_deltas([v, 0, 0]))
                for n, v in ((2, 1_600_000_000), (4, 7), (5, 1))
            ),
        ),
    ),
    (8, encode_deltas([900_000_000, 50_000_000, -5_000_000])),
    (9, encode_deltas([-1_800_000_000, 50_000_000, 1])),
    (10, [2, 3, 4, 5, 0, 0, 6, 5, 0]),
)
_PLAIN_NODE = encode_message(
    (1, encode_zigzag(2)),
    (2, [1]),
    (3, [0]),
    (4, encode_message((1, 1))),
    (8, 2),
    (9, 4),
)
_RELATIONS = [
    (
        4,
        encode_message(
            (1, 2),
            (2, [1]),
            (3, [2]),
            (8, [3, 0, 0]),
            (9, encode_deltas([-1, 99, 2])),
            (10, [1, 0, 2]),
        ),
    ),
    (4, encode_message((1, 4))),
]
SAMPLE_OSM_PBF = b"".join(
    [
        PBF_HEADER,
        pbf_data(["highway", "path"], _WAYS),
        pbf_data(
            ["Zoë & Co", "name", " 007 ", "Name", "Gate", "id"],
            [(2, _DENSE_NODES)],
            compress=False,
        ),
        pbf_data(
            ["members"],
            [(1, _PLAIN_NODE)],
            (17, 1000),
            (19, -4 * 10**9),
            (20, 11 * 10**9),
        ),
        pbf_data(["type", "route", "outer"], _RELATIONS),
    ]
)
