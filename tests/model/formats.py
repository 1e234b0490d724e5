"""Sequential reference readers for the six file formats. Any exception indicates a corrupt file."""

import base64
import io
import math
import sqlite3
import struct
import zlib
from contextlib import closing
from dataclasses import dataclass, field
from datetime import UTC, datetime
from fractions import Fraction
from itertools import accumulate, pairwise
from xml.etree import ElementTree

from tests.model.values import (
    load,
    lowered,
    is_valid_lon_lat,
    valid_geometry_or_none,
    shape,
)

WKB_TYPE_NAMES = "- Point LineString Polygon MultiPoint MultiLineString MultiPolygon GeometryCollection"


@dataclass
class Feature:
    driver: str | None
    properties: dict
    geometry: dict | None
    layer: str | None = None
    own: dict = field(default_factory=dict)
    edit: tuple = ()
    number: int | None = None


def take(stream, fmt):
    return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))


def read_geojson(data):
    document = load(data.decode("utf-8-sig"))
    assert document["type"] == (
        "FeatureCollection" if "features" in document else "Feature"
    )
    for feature in document.get("features", [document]):
        properties = lowered(feature.get("properties"))
        native_fields = {} if feature.get("id") is None else {"id": feature["id"]}
        yield Feature(
            "geojson",
            properties,
            valid_geometry_or_none(feature.get("geometry")),
            own=native_fields,
        )


def read_gpx(data):
    root = ElementTree.fromstring(data)
    assert root.tag.rpartition("}")[2] == "gpx"

    def parse_position(point):
        return [float(point.get("lon")), float(point.get("lat"))]

    def parse_elevation(point):
        return float(point.findtext("{*}ele")) if point.findtext("{*}ele") else None

    for point in root.findall("{*}wpt"):
        time = point.findtext("{*}time")
        properties = {
            "name": point.findtext("{*}name"),
            "elevation": parse_elevation(point),
            "time": time and datetime.fromisoformat(time).isoformat(),
        }
        yield Feature("gpx_waypoint", properties, shape("Point", parse_position(point)))
    for track in root.findall("{*}trk"):
        for index, segment in enumerate(track.findall("{*}trkseg")):
            points = segment.findall("{*}trkpt")
            properties = {
                "name": track.findtext("{*}name"),
                "segment_index": index,
                "elevations": list(map(parse_elevation, points)),
            }
            line = (
                None
                if len(points) == 1
                else shape("LineString", list(map(parse_position, points)))
            )
            yield Feature("gpx_track", properties, line)


def street_map(elements):
    """Yield features from OSM ``(type, id, tags, payload)`` tuples.

    The payload is a node's coordinates and edit metadata, a way's node refs, or a relation's members.
    """
    node_coords = {
        osm_id: payload[0]
        for element_type, osm_id, _, payload in elements
        if element_type == "node"
    }
    for element_type, osm_id, tags, payload in elements:
        feature = Feature(
            None,
            tags,
            None,
            own={"id": str(osm_id), "type": element_type, "members": None},
        )
        if element_type == "node":
            assert is_valid_lon_lat(*payload[0])
            feature.geometry = shape("Point", payload[0])
            feature.edit = tuple(value or None for value in payload[1:])
        elif element_type == "way":
            points = [node_coords[ref] for ref in payload if ref in node_coords]
            feature.geometry = shape("LineString", points) if len(points) > 1 else None
        else:
            feature.own["members"] = [
                dict(zip(("ref", "role", "type"), member)) for member in payload
            ]
        yield feature


def read_osm_xml(data):
    root = ElementTree.fromstring(data)
    assert root.tag == "osm"
    elements = []
    for element in root:
        if element.tag == "node":
            payload = (
                [float(element.get("lon")), float(element.get("lat"))],
                int(element.get("version", 0)),
                element.get("timestamp")
                and datetime.fromisoformat(element.get("timestamp")),
                int(element.get("uid", 0)),
                element.get("user"),
            )
        elif element.tag == "way":
            payload = [int(ref.get("ref")) for ref in element.findall("nd")]
        elif element.tag == "relation":
            members = element.findall("member")
            payload = [
                (int(m.get("ref")), m.get("role", ""), m.get("type")[0])
                for m in members
            ]
        else:
            continue
        tags = {tag.get("k"): tag.get("v") for tag in element.findall("tag")}
        elements.append((element.tag, int(element.get("id")), tags, payload))
    return street_map(elements)


def read_varint(stream):
    (byte,) = stream.read(1)
    return byte if byte < 128 else byte - 128 + (read_varint(stream) << 7)


def parse_message(data):
    stream, fields = io.BytesIO(data), {}
    while stream.tell() < len(data):
        key = read_varint(stream)
        value = read_varint(stream)
        assert key & 7 in (0, 2)
        fields.setdefault(key >> 3, []).append(
            take(stream, f"{value}s")[0] if key & 7 else value
        )
    return fields


def integers(fields, field_number):
    for value in fields.get(field_number, []):
        if isinstance(value, int):
            yield value
            continue
        stream = io.BytesIO(value)
        while stream.tell() < len(value):
            yield read_varint(stream)


def decode_deltas(fields, field_number):
    return list(
        accumulate(
            -(n + 1) // 2 if n % 2 else n // 2 for n in integers(fields, field_number)
        )
    )


def decode_pbf_nodes(block, group, string_table):
    def get_block_field(field_number, default):
        value = block.get(field_number, [default])[0]
        return value - 2**64 if value >= 2**63 else value

    def build_node(node_id, tags, lon, lat, version=0, timestamp=0, uid=0, user_sid=0):
        position = [(get_block_field(20, 0) + get_block_field(17, 100) * lon) / 1e9]
        position.append((get_block_field(19, 0) + get_block_field(17, 100) * lat) / 1e9)
        edited_at = timestamp and datetime.fromtimestamp(
            timestamp * get_block_field(18, 1000) / 1000, UTC
        )
        return (
            "node",
            node_id,
            tags,
            (position, version, edited_at, uid, string_table[user_sid]),
        )

    for msg in map(parse_message, group.get(1, [])):
        info = parse_message(msg.get(4, [b""])[0])
        edit_info = [info.get(field_number, [0])[0] for field_number in (1, 2, 4, 5)]
        yield build_node(
            *decode_deltas(msg, 1),
            decode_pbf_tags(msg, string_table),
            *decode_deltas(msg, 9),
            *decode_deltas(msg, 8),
            *edit_info,
        )
    for msg in map(parse_message, group.get(2, [])):
        info, tag_ids = parse_message(msg.get(5, [b""])[0]), integers(msg, 10)
        edit_columns = [
            list(integers(info, 1)),
            decode_deltas(info, 2),
            decode_deltas(info, 4),
            decode_deltas(info, 5),
        ]
        for i, (node_id, lon, lat) in enumerate(
            zip(*(decode_deltas(msg, n) for n in (1, 9, 8)))
        ):
            tags = {}
            while key := next(tag_ids, 0):
                tags[string_table[key]] = string_table[next(tag_ids)]
            yield build_node(
                node_id,
                tags,
                lon,
                lat,
                *(column[i] if column else 0 for column in edit_columns),
            )


def decode_pbf_tags(msg, string_table):
    return {
        string_table[key]: string_table[value]
        for key, value in zip(integers(msg, 2), integers(msg, 3))
    }


def read_osm_pbf(data):
    assert data
    stream, elements = io.BytesIO(data), []
    while stream.tell() < len(data):
        (header_size,) = take(stream, ">I")
        assert header_size < len(data)
        header = parse_message(stream.read(header_size))
        blob = parse_message(*take(stream, f"{header[3][0]}s"))
        block = parse_message(blob[1][0] if 1 in blob else zlib.decompress(blob[3][0]))
        if header[1] != [b"OSMData"]:
            continue
        string_table = [entry.decode() for entry in parse_message(block[1][0])[1]]
        for group in map(parse_message, block.get(2, [])):
            elements += decode_pbf_nodes(block, group, string_table)
            for msg in map(parse_message, group.get(3, [])):
                osm_id = (msg[1][0] + 2**63) % 2**64 - 2**63
                elements.append(
                    (
                        "way",
                        osm_id,
                        decode_pbf_tags(msg, string_table),
                        decode_deltas(msg, 8),
                    )
                )
            for msg in map(parse_message, group.get(4, [])):
                osm_id = (msg[1][0] + 2**63) % 2**64 - 2**63
                roles = [string_table[role_sid] for role_sid in integers(msg, 8)]
                members = zip(
                    decode_deltas(msg, 9),
                    roles,
                    ("nwr"[code] for code in integers(msg, 10)),
                )
                elements.append(
                    (
                        "relation",
                        osm_id,
                        decode_pbf_tags(msg, string_table),
                        list(members),
                    )
                )
    return street_map(elements)


def read_wkb(stream):
    byte_order = {b"\0": ">", b"\1": "<"}[stream.read(1)]
    dimension_code, type_code = divmod(take(stream, byte_order + "I")[0], 1000)
    geom_type = WKB_TYPE_NAMES.split()[type_code]

    def read_point():
        return list(
            take(stream, byte_order + ["2d", "3d", "2d8x", "3d8x"][dimension_code])
        )

    def read_array(read_item):
        return [read_item() for _ in range(take(stream, byte_order + "I")[0])]

    if geom_type == "Point":
        return shape(
            geom_type,
            [ordinate for ordinate in read_point() if not math.isnan(ordinate)],
        )
    if geom_type == "LineString":
        return shape(geom_type, read_array(read_point))
    if geom_type == "Polygon":
        return shape(geom_type, read_array(lambda: read_array(read_point)))
    members = read_array(lambda: read_wkb(stream))
    if geom_type == "GeometryCollection":
        return {"type": geom_type, "geometries": members}
    return shape(geom_type, [member["coordinates"] for member in members])


def read_gpkg_blob(blob):
    if blob is None or len(blob) < 8 or blob[:2] != b"GP" or blob[3] & 16:
        return None
    envelope_doubles = {1: 4, 2: 6, 3: 6, 4: 8}.get(blob[3] % 16 // 2, 0)
    return read_wkb(io.BytesIO(blob[8 + 8 * envelope_doubles :]))


def read_geopackage(data):
    assert data and len(data) % 512 == 0
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.deserialize(data)
        layers = conn.execute(
            "SELECT table_name, column_name FROM gpkg_geometry_columns"
        )
        for layer, geometry_column in layers.fetchall():
            cursor = conn.execute(f"SELECT * FROM [{layer}]")
            for row in cursor:
                properties = {
                    column[0].lower(): value
                    for column, value in zip(cursor.description, row)
                }
                if geometry := read_gpkg_blob(properties.pop(geometry_column.lower())):
                    for name, value in properties.items():
                        properties[name] = (
                            base64.b64encode(value).decode()
                            if type(value) is bytes
                            else value
                        )
                    yield Feature("gpkg", properties, geometry, layer)


def read_dbf(data, encoding):
    stream = io.BytesIO(data)
    record_count, header_size, _ = take(stream, "<4xIHH20x")
    fields = [take(stream, "11sc4xB15x") for _ in range((header_size - 33) // 32)]
    stream.seek(header_size)
    for _ in range(record_count):
        deleted, row = stream.read(1) == b"*", {}
        for name, field_type, size in fields:
            value = (
                take(stream, f"{size}s")[0]
                .decode("latin-1" if deleted else encoding)
                .strip(" ")
            )
            if field_type in b"NF":
                value = float(value) if value.strip("*") else None
            elif field_type == b"D":
                value = (
                    f"{value[:4]}-{value[4:6]}-{value[6:]}"
                    if value.strip("0")
                    else None
                )
            elif field_type == b"L":
                value = {"y": True, "t": True, "n": False, "f": False}.get(
                    value.lower()
                )
            row[name.rstrip(b"\0").decode().lower()] = value
        yield None if deleted else row


def area(ring):
    exact_points = [(Fraction(x), Fraction(y)) for x, y in ring]
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(exact_points)) / 2


def ring_contains_point(shell, point):
    x, y = point
    edges = [(a, b) for a, b in pairwise(shell) if (a[1] > y) != (b[1] > y)]
    return (
        sum(x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in edges) % 2
        == 1
    )


def group_rings(rings):
    shells = [i for i, ring in enumerate(rings) if area(ring) < 0]
    parents = []
    for i, ring in enumerate(rings):
        enclosing = [
            s
            for s in shells
            if i not in shells and all(ring_contains_point(rings[s], p) for p in ring)
        ]
        parents.append(max(enclosing, key=lambda shell: area(rings[shell]), default=i))
    return [
        [
            rings[i],
            *(
                rings[hole]
                for hole, parent in enumerate(parents)
                if parent == i != hole
            ),
        ]
        for i in sorted(set(parents))
    ]


def read_shape(stream):
    shape_type = take(stream, "<i")[0] % 10
    if shape_type in (0, 1):
        return shape("Point", list(take(stream, "<2d"))) if shape_type else None
    if shape_type == 8:
        return shape(
            "MultiPoint",
            [list(take(stream, "<2d")) for _ in range(*take(stream, "<32xi"))],
        )
    part_count, point_count = take(stream, "<32x2i")
    part_offsets = take(stream, f"<{part_count}i")
    points = [list(take(stream, "<2d")) for _ in range(point_count)]
    parts = [points[start:end] for start, end in pairwise([*part_offsets, point_count])]
    geom_type, members = (
        ("LineString", parts) if shape_type == 3 else ("Polygon", group_rings(parts))
    )
    return (
        shape(geom_type, members[0])
        if len(members) == 1
        else shape("Multi" + geom_type, members)
    )


def read_shapefile(shp, dbf, cpg):
    stream, geometries = io.BytesIO(shp), []
    assert take(stream, ">i20xi72x") == (9994, len(shp) / 2)
    while stream.tell() < len(shp):
        geometries.append(
            read_shape(io.BytesIO(stream.read(2 * take(stream, ">4xi")[0])))
        )
    rows = list(read_dbf(dbf, (cpg or b"utf-8").decode().strip()))
    pairs = enumerate(zip(geometries, rows, strict=True), 1)
    return [
        Feature("shapefile", row, geometry, number=n)
        for n, (geometry, row) in pairs
        if row is not None
    ]


READERS = {
    "geojson": read_geojson,
    "json": read_geojson,
    "gpx": read_gpx,
    "osm": read_osm_xml,
    "pbf": read_osm_pbf,
    "gpkg": read_geopackage,
    "shp": read_shapefile,
}
