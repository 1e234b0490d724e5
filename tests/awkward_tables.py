"""Small test tables in which nearly every row is an edge case.

All data is synthetic, including the names, phone numbers and corrupted files.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests import builders as b

START = datetime(2024, 3, 1, 23, 59, 58, tzinfo=UTC)
NAN = float("nan")

PROPERTIES = [
    None,
    "",
    "null",
    "[]",
    '[{"a": 1}]',
    '"text"',
    "{}",
    '{"a": 1} trailing',
    '{"a": 1}{"b": 2}',
    "{'a': 1}",
    '{"id": 1, "name":',
    '{"rating": NaN}',
    '{"name": "first", "Name": null, "ID": 7}',
    '{"NAME": 1, "name": 2, "NAME": 3, "id": "7"}',
    '{" Name ": "spaces", "ÉTAGE": 1, "\\u00e9tage": 2, "İ": 3, "ΟΔΟΣ": 4, "": 5}',
    '{"\\ud83c\\udf32": 1, "\\uff5e": {"\\ud83c\\udf32": 1, "\\uff5e": 2, "\\ud7ff": 3}, "z": 0}',
    '{"name": "tab\\t nl\\n bell\\u0007 esc\\u001B \\"q\\" \\\\u001B \\/ \\u007f \\u2028 ${x}"}',
    '{"capacity": 12.0, "rating": 4, "wheelchair": false, "height": 5e-05, "levels": 5.0}',
    '{"capacity": 1.2e1, "rating": 4.0e0, "wheelchair": "false", "height": 5E+22, "levels": "9"}',
    '{"capacity": 12.5, "rating": "5", "wheelchair": 0, "height": true, "levels": 4.999}',
    '{"capacity": 9223372036854775807, "rating": 4.5, "wheelchair": null, "code": 1.50}',
    '{"capacity": 9223372036854775808, "rating": null, "code": {"b": [1.0, null], "a": -0.0}}',
    '{"capacity": "007", "amenity": "  Cafe ", "code": "1.0E5 and 2.0", "id": 7.0}',
    '{"capacity": "1234567890123456789", "amenity": "cafe", "rating": 5, "building_id": 3}',
    '{"capacity": "12\\n", "amenity": " ", "name": ["a", 2.50], "geometry": "kept"}',
    '{"capacity": "١٢", "amenity": 5, "name": true, "temp_field": null, "NOTE": "x", "phone": 1}',
    '{"operator": {"b": 1, "a": 2.0}, "contact": {"phone": "+999 1", "Phone": "+999 2", "email": null}}',
    '{"operator": " Äx ", "contact": "+999 3", "building_id": "3"}',
    '{"operator": null, "contact": {"email": ["a"], "hours": {}, "x": 1, "x": 2}}',
    '{"a": {"b": "z", "c": null}, "a__b": "y", "a__c": 1, "a.b": 1, "e": {}, "l": [[], [{"k": [1]}]]}',
    '{"deep": ' + '{"d": [' * 12 + "1e-7" + "]}" * 12 + "}",
]

_RING = [[0, 0], [0, 1], [1, 1], [0, 0]]
_EMPTY_POINT = {"type": "Point", "coordinates": []}


def _make_geometry(geometry_type, coordinates):
    return {"type": geometry_type, "coordinates": coordinates}


def _make_geometry_collection(*members):
    return {"geometries": list(members), "type": "GeometryCollection"}


SHAPES = [
    b.point(-180, 90),
    b.point(180.0000001, 0),
    b.point(-2e-06, 12345678.9),
    b.point(1.00000005, -10.00000015),
    b.point(0.1 + 0.2, -1 / 3),
    b.point(1.2345678901234567e-25, 0),
    {"bbox": [0, 0, 1, 1], "coordinates": [1, 2, 3], "type": "Point", "geometries": 5},
    _EMPTY_POINT,
    *(
        _make_geometry("Point", invalid_coords)
        for invalid_coords in ([1], [1, 2, 3, 4], [[1, 2]], None, "")
    ),
    *(_make_geometry("Point", [non_numeric, 2]) for non_numeric in ("1", True, None)),
    _make_geometry("point", [1, 2]),
    _make_geometry("Circle", [1, 2]),
    _make_geometry("CollectionEnd", []),
    {"type": "Point"},
    {"coordinates": [1, 2]},
    _make_geometry("MultiPoint", [[1, 2]]),
    _make_geometry("MultiPoint", [[1, 2], []]),
    _make_geometry("LineString", [[1, 2]]),
    _make_geometry("LineString", [[1, 2], [3, 4, 5]]),
    _make_geometry("LineString", [[-10, 20], [3, 4]]),
    _make_geometry("MultiLineString", [[[1, 2], [3, 4]], [[5, 6]]]),
    _make_geometry("Polygon", []),
    _make_geometry("Polygon", [[]]),
    _make_geometry("Polygon", [_RING, _RING[:3]]),
    _make_geometry("Polygon", [[[0, 0, 0], [0, 1, 0], [1, 1, 0], [0, 0, 1]]]),
    _make_geometry("MultiPolygon", [[_RING, _RING], [_RING]]),
    _make_geometry("MultiPolygon", [[_RING], []]),
    _make_geometry("MultiPolygon", [[_RING], None]),
    _make_geometry_collection(),
    _make_geometry_collection(_EMPTY_POINT),
    _make_geometry_collection(None),
    _make_geometry_collection(_EMPTY_POINT, _make_geometry("Point", [1, 2, 3])),
    _make_geometry_collection(b.point(), _make_geometry("Point", [1, 2, 3])),
    _make_geometry_collection(
        _make_geometry_collection(_make_geometry_collection(), _EMPTY_POINT),
        _make_geometry_collection(_make_geometry_collection(b.point(200, 0))),
        b.point(),
    ),
    _make_geometry_collection(
        _make_geometry_collection(_make_geometry("Polygon", [[*_RING[:3], [2, 2]]]))
    ),
    {"type": "GeometryCollection", "coordinates": []},
]
GEOMETRIES = [
    *map(json.dumps, SHAPES),
    *(
        None,
        "null",
        " null ",
        "",
        "[]",
        "7",
        json.dumps(b.point())[:-2],
        json.dumps(b.point()) + "x",
    ),
]


def at(seconds):
    return START + timedelta(seconds=seconds)


def _features():
    choice = random.Random(1).choice
    timestamps = [at(seconds) for seconds in (0, 0.25, 1, 3, 61, 62, 63, 90_000)]
    rows = []
    for index in range(400):
        use_baseline = index >= 150 and choice([True, True, False])
        modified_at = choice(timestamps)
        rows.append(
            (
                (index * 37) % 401 - 20,
                choice(["places", "places", "buildings", "roads", "Places", "é/ 007"]),
                choice(["a/feed.geojson", "b/feed.geojson", "b/é +.json"]),
                modified_at,
                modified_at
                + timedelta(seconds=choice([-0.5, 1.5, 86_400, 86_400.000001])),
                choice(range(14)),
                choice([None, "", "1", "2", "15", "é"]),
                (
                    choice(PROPERTIES[12:14])
                    if use_baseline
                    else PROPERTIES[index % len(PROPERTIES)]
                ),
                GEOMETRIES[0] if use_baseline else GEOMETRIES[index % len(GEOMETRIES)],
            )
        )
    replayed_rows = [
        (1000 + n, *row[1:4], at(200_000), *row[5:]) for n, row in enumerate(rows[:9])
    ]
    null_geometry_rows = [
        (
            2000 + n,
            "zones",
            "c/hollow.geojson",
            at(n),
            at(-n - 0.5),
            0,
            key,
            properties,
            None,
        )
        for n, (key, properties) in enumerate(
            [("1", '{"a": 1}'), (None, None), ("1", '{"id": 1}')]
        )
    ]
    return rows + replayed_rows + null_geometry_rows


BLOBS = [
    None,
    b"",
    b"GP\0\1",
    b"gp" + b.blob(b.wkb(1, (1, 2)))[2:],
    b.blob(b.wkb(1, (1, 2)), empty=True, srs=-1),
    *(
        b.blob(b.wkb(1, (1e-5, 2e7), ">"), envelope=code, order=">", srs=-2)
        for code in range(8)
    ),
    b.blob(b.wkb(1, (NAN, NAN))),
    b.blob(b.wkb(1001, (1, 2, 3)) + b"padding"),
    b.blob(b.wkb(2002, [(1, 2, NAN), (3, 4, 9)])),
    b.blob(b.wkb(3003, [[(0, 0, 1, 9), (0, 1, 1, 9), (1, 1, 1, 9), (0, 0, 1, 9)]])),
    b.blob(b.wkb(3, [])),
    b.blob(b.wkb(4, [b.wkb(1, (1, 2), ">")])),
    b.blob(b.wkb(5, [b.wkb(2, b.square(0, 0, 1), ">"), b.wkb(2, [(1, 2), (3, 4)])])),
    b.blob(b.wkb(6, [b.wkb(3, [b.square(0, 0, 3), b.square(1, 1, 1)])], ">")),
    b.blob(b.wkb(7, [])),
    b.blob(b.wkb(7, [b.wkb(7, [b.wkb(1, (0.1 + 0.2, 2))], ">"), b.wkb(2, [])])),
]
MALFORMED_BLOBS = [
    b.blob(b""),
    b.blob(b"", envelope=4)[:30],
    b.blob(b.wkb(2, [(1, 2), (3, 4)]))[:-1],
    b.blob(b.wkb(2, b"\xff\xff\xff\x7f")),
    b.blob(b.wkb(99, (1, 2))),
    b.blob(b"\2" + b.wkb(1, (1, 2))[1:]),
]

_STATION_FIELDS = [
    ("NAME", "C", 12),
    ("LINE", "C", 4),
    ("Elev", "F", 8),
    ("OPENED", "D", 8),
    ("OK", "L", 1),
]
_STATION_ROWS = [
    (" ", " Zoë", "007", " 1.50e1", "19991231", "y"),
    ("*", "gone", "1", "1", "20000101", "T"),
    (" ", "", "", "********", "00000000", "?"),
    (" ", "Line", "2", "", "", "F"),
    (" ", "Fork", "2", "-0.00001", "", " "),
]
STATION_SHP = b.shp(
    b.shape(11, [(500_000.25, 12_000_000)]),
    b.shape(1, [(0, 0)]),
    b.shape(0),
    b.shape(28, [(1, 2)]),
    b.shape(13, [(1, 2), (3, 4)], [(5, 6), (7, 8)]),
)
STATION_DBF = b.dbf(_STATION_FIELDS, *_STATION_ROWS)
_PARCELS_SHP = b.shp(
    b.shape(5, b.square(0, 0, 1, clockwise=False)),
    b.shape(15, b.square(1, 1, 1, False), b.square(0, 0, 9)),
    b.shape(
        25,
        *(b.square(0, 0, 20), b.square(4, 4, 8), b.square(30, 0, 5)),
        *(
            b.square(5, 5, 1, False),
            b.square(50, 0, 1, False),
            b.square(2, 2, 14, False),
        ),
        b.square(31, 1, 1, False),
    ),
)
TRACE_GPX = b.gpx(
    """<metadata><name>not a record</name></metadata>
    <wpt lat="1" lon="2"><ele> -8.50 </ele><time>2023-01-01T10:00:00.25-05:00</time><name>007</name></wpt>
    <trk><name><![CDATA[<A>]]> &amp; é</name><trkseg/><trkseg><trkpt lat="1" lon="2"><ele>9</ele></trkpt>
        </trkseg><trkseg><trkpt lat="0" lon="179.9"><ele>1</ele></trkpt><trkpt lat="0" lon="-179.9"/>
        <trkpt lat="1e-5" lon="-179"><ele>3.5</ele></trkpt></trkseg></trk>
    <rte><rtept lat="1" lon="2"/></rte><trk/>
    <wpt lat="0" lon="0"><time>2023-01-01T10:00:00.000Z</time><link><name>inner</name></link></wpt>"""
)
LAYERS_GPKG = b.geopackage(
    {
        "water mains": (
            'fid INTEGER PRIMARY KEY, GEOM BLOB, "order" REAL, STATUS TEXT, photo BLOB',
            [
                (n, blob, n / 4e5, "Open ", bytes(range(70)))
                for n, blob in enumerate(BLOBS)
            ],
        ),
        "select": ("geom BLOB, É TEXT, é TEXT", [(BLOBS[5], "first", None)]),
    }
)


def _uploads():
    features_json = ",".join(
        f'{{"id": {json.dumps(key)}, "properties": {properties}, "geometry": {json.dumps(shape)}}}'
        for shape, properties, key in zip(
            SHAPES, PROPERTIES[12:] * 3, [None, "own", 2.50] * 20
        )
    )
    malformed_gpkg = b.geopackage(
        {"a": ("geom BLOB", [(BLOBS[5],), (MALFORMED_BLOBS[2],)])}
    )
    samples = {
        "geojson": f'{{"features": [{features_json}], "type": "FeatureCollection"}}'.encode(),
        "gpx": TRACE_GPX,
        "osm": b.SAMPLE_OSM_XML,
        "pbf": b.SAMPLE_OSM_PBF,
        "gpkg": LAYERS_GPKG,
    }
    files = {
        "places/p/single.json": json.dumps(b.feature(None, id=5)).encode(),
        "places/p/empty.geojson": b.feature_collection(),
        "places/p/other.json": b'{"status": "ok"}',
        "places/p/list.json": b"[1]",
        "places/p/bare.json": json.dumps(b.point()).encode(),
        "places/p/lines.geojson": b"\n".join([json.dumps(b.feature()).encode()] * 2),
        "places/p/latin.geojson": b.places("x").replace(b'"x"', b'"\xe9"'),
        "places/p/hole.geojson": b.feature_collection(b.feature(), None),
        "buildings/p/b.geojson": b.feature_collection(
            b.feature(
                {
                    "Building_ID": 2.0,
                    "height": 3,
                    "levels": 2.5,
                    "uses": ["a", "b"],
                    "metadata": 1,
                }
            ),
            b.feature(
                {"building_id": "2", "height": "3", "uses": ["a", 1], "TEMP_FIELD": 1}
            ),
            b.feature({"uses": [None], "levels": True}),
            b.feature({"uses": []}),
        ),
        "stations/p/a.b.SHP": STATION_SHP,
        "stations/p/a.b.shp": STATION_SHP,
        "stations/p/a.b.DBF": b.dbf(_STATION_FIELDS, *_STATION_ROWS, encoding="cp1252"),
        "stations/p/a.b.dbf": b"not the smaller path",
        "stations/p/a.b.cpg": b" windows-1252\r\n",
        "stations/p/a.b.prj": b'PROJCS["grid"]',
        "stations/p/alone.shp": STATION_SHP,
        "stations/q/alone.dbf": STATION_DBF,
        "stations/p/short table.shp": STATION_SHP,
        "stations/p/short table.dbf": STATION_DBF[:-9],
        "inbox/p/cut.shp": STATION_SHP[:-8],
        "inbox/p/cut.dbf": STATION_DBF,
        "inbox/p/whole.shp": STATION_SHP,
        "inbox/p/whole.dbf": STATION_DBF,
        "parcels/p/rings.shp": _PARCELS_SHP,
        "parcels/p/rings.dbf": b.dbf(
            [("PARCEL_NO", "N", 6)], (" ", "1"), (" ", ""), (" ", "3.0")
        ),
        "inbox/p/README": b"no suffix",
        "inbox/p.shp/notes.txt": b"",
        "inbox/p/swapped.gpx": b.SAMPLE_OSM_XML,
        "inbox/p/twice.gpx": TRACE_GPX + b"<gpx/>",
        "inbox/p/placeless.gpx": b.gpx('<wpt lat="1,5" lon="2"/>'),
        "traces/p/empty.gpx": b.gpx(""),
        "traces/p/latin.gpx": TRACE_GPX.decode()
        .replace("?>", ' encoding="ISO-8859-1"?>')
        .encode("latin-1"),
        "traces/p/wide.gpx": TRACE_GPX.decode().replace("007", "🌲").encode("utf-16"),
        "traces/p/half a pair.gpx": "<gpx>🌲".encode("utf-16")[:-2],
        "osm/p/off the map.osm": b.osm(
            '<node id="1" lat="0" lon="0"/><node id="2" lat="90.1" lon="0"/>'
        ),
        "osm/p/nowhere.osm": b.osm('<node id="1"/>'),
        "osm/p/ways only.osm": b.osm('<way id="1"><nd ref="2"/><nd ref="3"/></way>'),
        "osm/p/empty.pbf": b.PBF_HEADER,
        "osm/p/bad block.pbf": b.SAMPLE_OSM_PBF + b.pbf_block(b"\x0a\x7f"),
        "assets/p/broken.gpkg": malformed_gpkg,
    }
    for folder, (suffix, content) in zip(
        ["places", "traces", "osm", "osm", "assets"], samples.items()
    ):
        files[f"{folder}/p/_sample %20+é.{suffix}"] = content
        files[f"inbox/p/2024/q1/sample.{suffix.upper()}"] = content
        files[f"inbox/p/cut.{suffix}"] = content[:-4]
        files[f"inbox/p/void.{suffix}"] = b""
        files[f"inbox/p/foreign.{suffix}"] = b"an error page"
    history = [(path, 2, 10.9, content) for path, content in files.items()]

    for folder, suffix, build_content in (
        (
            "places",
            "geojson",
            lambda payload: b.places("shared", payload, "shared", None, name=payload),
        ),
        ("zones", "json", b.places),
        (
            "traces",
            "gpx",
            lambda payload: b.gpx(f'<wpt lat="1" lon="2"><name>{payload}</name></wpt>'),
        ),
    ):
        events = {
            "newer": [(2, 0, "a"), (5, 1, "b")],
            "same second": [(2, 0.1, "c"), (5, 0.9, "d")],
            "older": [(2, 9, "e"), (7, 3, "f")],
            "twice at once": [(5, 9, "g"), (5, 2, "h")],
            "deleted": [(2, 0, "i"), (7, 5, None)],
            "returned": [(2, 4, "j"), (5, 5, None), (7, 4, "k")],
            "repaired": [(2, 8, b"cut"), (5, 6, "l")],
            "spoiled": [(2, 0, "m"), (7, 9, b"cut")],
            "x/export": [(2, 5, "n")],
            "y/export": [(2, 3, "o"), (5, 4, "p")],
            "z/export": [(7, 5, "q")],
        }
        for name, changes in events.items():
            for delivery, seconds, payload in changes:
                content = (
                    build_content(payload) if isinstance(payload, str) else payload
                )
                history.append(
                    (f"{folder}/h/{name}.{suffix}", delivery, seconds, content)
                )
    history += [
        ("stations/h/late.shp", 2, 0, STATION_SHP),
        ("stations/h/late.dbf", 7, -9, STATION_DBF),
    ]
    return [
        (file_id, path, None, delivery, at(seconds), file_id % 2 or None, content)
        for file_id, (path, delivery, seconds, content) in enumerate(history)
    ]


def _build_shapefile_uploads():
    def build_dbf(*names, encoding="utf-8"):
        return b.dbf(
            [("NAME", "C", 8)], *((" ", name) for name in names), encoding=encoding
        )

    point_shp = b.shp(b.shape(1, [(1, 2)]))
    initial_dbf = build_dbf("first")
    updates_by_stem = {
        "dbf newer": [(2, "dbf", 11, build_dbf("second"))],
        "same second": [(2, "dbf", 10.9, build_dbf("unseen"))],
        "older, then shp": [
            (2, "dbf", 5, build_dbf("older")),
            (3, "shp", 21, point_shp),
            (4, "dbf", 6, build_dbf("again")),
        ],
        "late cpg": [
            (2, "dbf", 11, build_dbf("Zoë", encoding="cp1252")),
            (3, "CPG", 1, b"1252"),
        ],
        "cpg deleted": [(1, "cpg", 1, b"UTF-8"), (3, "cpg", 2, None)],
        "index only": [(2, "shx", 99, b""), (3, "prj", 99, b"")],
        "more rows": [(2, "dbf", 11, build_dbf("a", "b"))],
        "mended": [(2, "dbf", 12, build_dbf()), (3, "dbf", 11, build_dbf("mended"))],
        "emptied": [(2, "shp", 21, b.shp()), (2, "dbf", 10, build_dbf())],
        "dbf returns": [(2, "dbf", 0, None), (3, "dbf", 10, initial_dbf)],
        "shp returns": [(2, "shp", 0, None), (4, "shp", 20, point_shp)],
        "gone": [(3, "shp", 0, None)],
    }
    uploads = [
        (
            f"stations/p/{stem}.{suffix}",
            "p",
            delivery,
            START + timedelta(seconds=seconds),
            None,
            content,
        )
        for stem, updates in updates_by_stem.items()
        for delivery, suffix, seconds, content in [
            (1, "shp", 20, point_shp),
            (1, "dbf", 10, initial_dbf),
            *updates,
        ]
    ]
    return [(file_id, *upload) for file_id, upload in enumerate(uploads, -5)]


def _build_dataset_specs():
    return [
        (
            9,
            "places",
            ["places/**/*", None, "places/p/*"],
            ["ID", None],
            ["Name", "a.b"],
            ["NOTE"],
            None,
        ),
        (1, "places", ["nothing/*"], None, None, None, None),
        (12, "places", ["zones/**/*"], [], [], [], "wkt"),
        (2, "", ["**/a.?.*"], ["Geometry"], ["opened"], ["elev"], "WKT"),
        (
            3,
            "mixed é.x",
            ["inbox/**/*"],
            ["id"],
            ["name", "type", "features", "status"],
            ["id"],
            "geojson",
        ),
        (
            4,
            "../osm",
            ["osm/p/_sample %20+é.*"],
            None,
            ["members", "Name"],
            ["highway"],
            "wkt",
        ),
        (5, None, ["archive/*"], None, None, None, None),
        (6, "drafts", [], None, None, None, None),
        (7, "notes", ["inbox/*/*.txt"], ["k"], None, None, None),
    ]


def _build_listing():
    paths = [
        *(
            "a/x.geojson",
            "./a//x.geojson",
            "/srv/geo/b/../a/./x.geojson",
            "file:///srv/geo/a/x.geojson",
        ),
        *(
            "../../../x.geojson",
            "//b/x.geojson",
            "file:///a/../x.geojson",
            "s3://b//a/../X.GPX",
        ),
        *(
            "http://h/x%20y.osm.pbf",
            "ftp://h/x.shp",
            "a/x.dbf",
            "a/shp",
            "a.shp/",
            "...",
        ),
    ]
    timestamps = [
        (1_709_337_598.9, "2020-01-01T00:00:00Z"),
        (0.0, "2024-03-02T05:29:58.999999+05:30"),
        (NAN, "2024-03-01T23:59:59"),
        (float("inf"), "2024-03-01T18:59:57.1234567-05:00"),
        (-0.5, None),
        *(
            (None, invalid)
            for invalid in (
                None,
                "2024-02-30T00:00:00Z",
                "2024-03-01",
                "2024-03-01T24:00:00",
            )
        ),
    ]
    choice = random.Random(2).choice
    return [
        (
            choice(paths),
            choice("abcdefgA"),
            *choice([*timestamps, *timestamps[:4] * 3]),
            choice([None, 0, 2**40]),
        )
        for _ in range(150)
    ]


def _bookmarks():
    timestamps = [
        "2024-03-01T23:59:58",
        "2024-03-02T00:59:57.5+01:00",
        "2030-01-01T00:00:00Z",
        "never",
        "",
        None,
    ]
    choice = random.Random(3).choice
    file_names = ["x.geojson", "X.GPX", "x.gpx", "x.dbf", "x%20y.osm.pbf"]
    return [
        *(
            (choice(file_names), choice("abcdefz"), choice(timestamps))
            for _ in range(50)
        ),
        ("x.geojson", "only junk", "never"),
        ("export.geojson", "places", at(4).isoformat()),
        ("export.geojson", "places", "junk"),
        ("newer.geojson", "Places", at(99).isoformat()),
        ("sample.GPX", "mixed é.x", at(10).isoformat()[:19]),
    ]


def _build_osm_tables():
    rng = random.Random(4)
    extra_tags = [
        ("name", " a "),
        ("name", None),
        (None, "x"),
        ("Name", "é"),
        ("id", "007"),
        ("name", "b"),
        None,
    ]

    def make_attributes(*tags):
        all_tags = [*rng.sample(extra_tags, rng.randrange(4)), *tags] or rng.choice(
            [None, []]
        )
        edited_at = rng.choice([None, at(0), at(1)])
        return (
            all_tags,
            rng.choice([None, 1, 2]),
            1,
            edited_at,
            1,
            rng.choice([None, "", "Ann", "ann "]),
        )

    nodes, ways, relations = [], [], []
    for extract_id in (1, 2, -3):
        edge_case_coords = {
            20: (None, 1.0),
            21: (NAN, 1.0),
            22: (180.1, 0.0),
            23: (-180.0, 90.0),
        }
        for element_id in range(-1, 24):
            if element_id != 10 + extract_id:
                coords = edge_case_coords.get(
                    element_id, (round(rng.uniform(-9, 9), 7), element_id * 1e-6)
                )
                nodes.append((element_id, extract_id, *coords, *make_attributes()))
        way_refs = [
            [1, 2, 3],
            [5, 4, 3],
            [5, None, 1],
            [6, 7, 8, 6],
            [9, 11],
            [11, 9],
            [1, 12],
            [13, 20, 13],
        ]
        way_refs += [
            None,
            [],
            [None, 4],
            [14, 14],
            [15, 99, 16, 21, 23],
            [99, 17],
            [22, 18],
            [6, 19, 6],
        ]
        for element_id, refs in enumerate(way_refs):
            highway_tags = [
                ("highway", rng.choice(["path", "Path", "", None]))
            ] * rng.randrange(3)
            ways.append((element_id, extract_id, refs, *make_attributes(*highway_tags)))

        areas = [[2, 1, 0, 0, 3, 4, 5, 7, 8, 10, 11, 77], [0, 1, 2, 6], [3, 15], [1, 2]]
        member_lists = [
            [("way", way_id, rng.choice(["outer", "", None])) for way_id in area]
            for area in areas
        ]
        member_lists[0] += [
            ("way", 3, "inner"),
            ("way", 4, "Inner"),
            ("node", 1, "inner"),
        ]
        invalid_members = [
            None,
            ("way", None, ""),
            (None, 1, None),
            ("Way", 1, "x"),
            ("", 1, ""),
            ("node", 22, ""),
        ]
        member_lists += [
            None,
            [],
            invalid_members,
            [
                ("way", 12, ""),
                *invalid_members,
                ("way", 0, ""),
                ("way", 9, ""),
                ("way", 12, ""),
            ],
        ]
        children = {
            8: [8, 9],
            9: [10, 10, 77],
            10: [11],
            11: [12],
            12: [13, 0],
            13: [14],
            14: [9, 7],
        }
        member_lists += [
            [("relation", child_id, "") for child_id in child_ids]
            for child_ids in children.values()
        ]
        for element_id, members in enumerate(member_lists):
            relation_type = (
                "multipolygon"
                if element_id < 5
                else "route" if element_id < 9 else "site"
            )
            relations.append(
                (
                    element_id,
                    extract_id,
                    members,
                    *make_attributes(("type", "x"), ("type", relation_type)),
                )
            )
    nodes.append((1, 9, 0.0, 0.0, *make_attributes()))
    tables = {"osm_nodes": nodes, "osm_ways": ways, "osm_relations": relations}
    return {name: rows + rows[::3] for name, rows in tables.items()}


def build_edge_case_tables():
    """Return the rows of each edge-case table, keyed by table name."""
    layers = ["hydrants", "water mains", "Hydrants", "007", "é/=%", ""]
    layer_rows = [
        (
            n,
            f"assets/{n % 2}.gpkg",
            layers[n % 6],
            n % 4,
            blob,
            "label",
            [None, "", "Open"][n % 3],
        )
        for n, blob in enumerate((BLOBS + MALFORMED_BLOBS) * 2)
    ]
    return {
        "geo_files": _uploads(),
        "shapefile_uploads": _build_shapefile_uploads(),
        "dataset_specs": _build_dataset_specs(),
        "store_listing": _build_listing(),
        "bookmarks": _bookmarks(),
        "geo_features": _features(),
        "layer_rows": layer_rows,
        **_build_osm_tables(),
    }
