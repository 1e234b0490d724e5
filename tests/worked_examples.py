"""Small synthetic input tables and their hand-computed expected results."""

import math
from datetime import UTC, datetime
from hashlib import md5

from tests import builders as b


def at(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def make_osm_attributes(**tags):
    return [list(tags.items()), *[None] * 5]


NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
EQUATOR_WKT_COORDINATES = "(0.0000000 0.0000000, 1.0000000 0.0000000)"
POINT = b.wkb(1, (1, 2))

INPUT_TABLES = {
    "geo_files": [
        (1, "s/a.shp", None, 1, at(10.5), 3, b"shp"),
        (2, "s/a.DBF", None, 2, at(20), None, b"dbf!"),
        (3, "s/a.cpg", None, 1, at(5), 7, b" latin1\n"),
        (4, "s/a.prj", None, 1, at(5), 7, b"PROJCS["),
        (5, "s/a.shp", None, 3, at(10.9), None, b"newer"),
        (6, "t/a.shx", None, 2, at(1), 1, b"x"),
        (7, "t/b.gpx", None, 1, at(1), 1, b"g"),
        (8, "t/b.gpx", None, 2, at(2), 1, b"g"),
        (9, "t/b.gpx", None, 3, at(3), None, None),
    ],
    "dataset_specs": [
        (1, "x", ["*.shp", "**/a.sh?", "s/*.shp", "t/*.gpx"], None, None, None, None)
    ],
    "store_listing": [
        ("a/../x.json", "d", 100.7, None, 5),
        ("file:///srv/geo/x.json", "d", 90.0, None, 9),
        ("s3://b/x.json", "d", 0.0, "1970-01-01T01:00:40+01:00", 7),
        ("y.GPX", "d", None, "junk", None),
        ("z.txt", "d", 1.0, None, 3),
    ],
    "bookmarks": [
        ("x.json", "d", "1970-01-01T00:01:00"),
        ("x.json", "d", "1970-01-01T00:00:10Z"),
        ("y.GPX", "d", "junk"),
        ("gone.osm", "e", "1970-01-01T00:00:02Z"),
    ],
    "layer_rows": [
        (1, "p", "hydrants", 7, b.blob(POINT), "H", "Open"),
        (2, "p", "hydrants", 7, b.blob(b"", order=">"), "H", None),
        (3, "q", "water mains", 7, b.blob(POINT, empty=True, srs=-1), "M", "shut"),
        (4, "q", "Hydrants", 8, b"GP", "h", ""),
    ],
    "osm_nodes": [
        *[(1, 1, 0.0, 0.0, *make_osm_attributes(name="b"))] * 2,
        (2, 1, 1.0, 0.0, *make_osm_attributes(name="a")),
        (3, 1, 181.0, 0.0, *make_osm_attributes()),
        (9, 2, 5.0, 5.0, *make_osm_attributes()),
    ],
    "osm_ways": [
        (1, 1, [1, 9, 3, 2], *make_osm_attributes(highway="path")),
        (2, 1, [2, None], *make_osm_attributes(highway="path")),
    ],
    "osm_relations": [
        (
            1,
            1,
            [("way", 1, ""), ("way", 2, None), ("node", 9, "stop"), ("way", 1, "")],
            *make_osm_attributes(type="route"),
        )
    ],
}

EXPECTED_RESULTS = {
    "match_dataset_files": [
        (1, "s/a.shp", "**/a.sh?", 2, at(10), None),
        (1, "t/a.shx", "**/a.sh?", 1, at(1), 1),
    ],
    "shapefile_bundles": [
        ("s/a", "cpg,dbf,prj,shp", True, 24, at(20), "LATIN1", True),
        ("t/a", "shx", False, 1, at(1), "UTF-8", None),
    ],
    "stream_shapefile_bundles": [("s/a", 1, 2, None, 5), ("t/a", 2, None, "both", 1)],
    "audit_rewrites": [
        (5, "s/a.shp", 3, at(10), at(10), "missed"),
        (8, "t/b.gpx", 2, at(1), at(2), "touched"),
    ],
    "screen_gpkg_blobs": [
        ("hydrants", "kept", 4326, 2, 1),
        ("water mains", "flagged_empty", -1, 1, 1),
        ("Hydrants", "too_short", None, 1, 1),
    ],
    "map_project_columns": [
        (1, "hydrants", 7, "p", None, "Open"),
        (2, "hydrants", 7, "p", None, None),
        (3, "water mains", 7, None, "M", None),
        (4, "Hydrants", 8, "q", "h", ""),
    ],
    "map_rekey": [
        (1, 7, md5(b"p|hydrants|7").hexdigest(), 2),
        (2, 7, md5(b"p|hydrants|7").hexdigest(), 2),
        (3, 7, md5(b"q|water mains|7").hexdigest(), 1),
        (4, 8, md5(b"q|Hydrants|8").hexdigest(), 1),
    ],
    "file_manifest": [
        ("d", "/srv/geo/x.json", "x.json", at(100), 5),
        ("d", "s3://b/x.json", "x.json", at(40), 7),
        ("d", "/srv/geo/y.GPX", "y.GPX", NEW_YEAR, None),
        ("d", "/srv/geo/z.txt", "z.txt", at(1), 3),
    ],
    "changed_files": [
        ("d", "/srv/geo/x.json", at(100), at(60), "changed"),
        ("d", "/srv/geo/y.GPX", NEW_YEAR, None, "new"),
        ("d", "/srv/geo/z.txt", at(1), None, "new"),
    ],
    "advance_bookmarks": [
        ("d", "x.json", at(60), at(100), True),
        ("d", "y.GPX", None, NEW_YEAR, True),
        ("e", "gone.osm", at(2), at(2), False),
    ],
    "sync_backlog": [("d", 1, 1, 1, 1, 5, at(100), 0), ("e", 0, 0, 0, 0, 0, None, 1)],
    "bookmark_name_clashes": [("d", "x.json", 2, at(60), 1, "/srv/geo/x.json")],
    "stream_file_bookmarks": [("d", "x.json", at(100), at(40), 3)],
    "assemble_ways": [
        (1, 1, 4, 2, f"LINESTRING {EQUATOR_WKT_COORDINATES}"),
        (1, 2, 2, 1, None),
    ],
    "osm_relation_members": [
        (1, 1, 0, "route", "way", 1, "", True),
        (1, 1, 1, "route", "way", 2, None, True),
        (1, 1, 2, "route", "node", 9, "stop", False),
        (1, 1, 3, "route", "way", 1, "", True),
    ],
    "osm_reference_audit": [(1, 3, 2, 1, 1, 2, 1, 1), (2, 1, 0, 0, 0, 0, 0, 0)],
    "osm_tag_profile": [
        ("node", "name", 2, 0.5, 2, "a", 1),
        ("way", "highway", 2, 1.0, 1, "path", 2),
        ("relation", "type", 1, 1.0, 1, "route", 1),
    ],
    "osm_road_lengths": [(1, "path", 2, 2, 6_371_008.8 * math.pi / 180)],
    "osm_route_lines": [
        (
            1,
            1,
            None,
            3,
            2,
            f"MULTILINESTRING ({EQUATOR_WKT_COORDINATES}, {EQUATOR_WKT_COORDINATES})",
        )
    ],
}
