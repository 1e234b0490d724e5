"""Tests for folder sources, format decoders and large file splitting."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest

from geosluice import DatasetSpec, FolderStore, Target, read_dataset, validate_store
from geosluice.functions.paths import formats_for_globs
from geosluice.operators.records import ORIGIN, to_records
from geosluice.plans.validation import QUARANTINE, REPORT
from geosluice.queries import extraction, loads, street_maps
from geosluice.sources.dbase import declared_encoding
from geosluice.sources.decoding import decode_store
from geosluice.sources.rings import group_rings
from geosluice.sources.splitting import split_file
from geosluice.storage import StagingArea
from tests import builders as b
from tests.awkward_tables import LAYERS_GPKG, START, STATION_SHP, STATION_DBF, TRACE_GPX
from tests.model import store_jobs
from tests.support import (
    assert_rows,
    column,
    load_tables,
    write_files,
    collect_rows,
    write_table,
)


def decoded(spark, folder, files, *columns):
    write_files(folder, files)
    records = read_dataset(
        FolderStore(spark, folder), DatasetSpec(list(files)), decimals=1
    )
    return records.selectExpr("geometry", "to_json(features)", *columns)


def split_content(content, format_name, size):
    splits = split_file(pa.BufferReader(content), format_name, size)
    return [
        split.prefix + content[split.start : split.end] + split.suffix
        for split in splits
    ]


def test_folder_source_matches_table_source_and_is_not_modified(
    spark, awkward, tmp_path
):
    tables = load_tables(awkward)
    inbox = [row for row in tables.geo_files if row.file_path.startswith("inbox/")]
    for row in inbox:
        write_files(
            tmp_path, {row.file_path: row.file_bytes}, row.modified_at.timestamp()
        )
    assert_rows(
        loads.sync_mixed_folder(spark, "", folder=tmp_path),
        store_jobs.sync_mixed_folder(tables),
    )
    actual = {
        str(p.relative_to(tmp_path)): p.read_bytes()
        for p in tmp_path.rglob("*")
        if p.is_file()
    }
    assert actual == {row.file_path: row.file_bytes for row in inbox}


def test_listing_includes_hidden_empty_and_nested_files_with_second_precision(
    spark, tmp_path
):
    names = ["a/_x.json", "a/.y", "a/1/2/3/4/5/z %20+é:[1].gpx", "a/1/w"]
    write_files(tmp_path, {**dict.fromkeys(names, b""), "b/outside": b""}, seconds=5.9)
    listing = FolderStore(spark, tmp_path.as_uri()).listing(["a/**/*", "missing/*"])
    assert_rows(
        listing.selectExpr("file_path", "unix_micros(modified_at)"),
        [(n, 5_000_000) for n in names],
    )


def test_wide_nested_directory_tree_is_listed_in_parallel(spark, tmp_path):
    names = [f"a/b/c/d/{n}/{'e/' * (n % 3)}x.json" for n in range(900)]
    write_files(tmp_path, dict.fromkeys(names, b""))
    listing = FolderStore(spark, tmp_path).listing()
    assert (
        column(listing, "file_path") == sorted(names)
        and len(set(column(listing, "file_id"))) == 900
    )
    assert len(listing.inputFiles()) > 2


def test_globs_can_match_paths_outside_root(spark, tmp_path):
    write_files(
        tmp_path,
        {
            f"{folder}/x.json": b.places(folder)
            for folder in ("root", "a", "b %20", "c")
        },
    )
    folders = [".", f"{tmp_path}/a", f"file://{tmp_path}/b %20", "../c"]
    spec = DatasetSpec([f"{folder}/*.json" for folder in folders])
    records = read_dataset(FolderStore(spark, tmp_path / "root"), spec)
    assert_rows(
        records.select("metadata.source"), [(f"{folder}/x.json",) for folder in folders]
    )


def test_registered_views_return_dataset_records(spark, awkward):
    registered_df = extraction.register_datasets(spark, awkward).filter("status = 'ok'")
    expected = list(store_jobs.sync_all_datasets(load_tables(awkward)))
    for name in column(registered_df, "dataset"):
        view = spark.sql(f"SELECT geometry, metadata.source FROM `{name}`")
        assert_rows(view, [(row[2], row[4]) for row in expected if row[0] == name])


def test_missing_root_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderStore(spark, tmp_path / "unmounted").listing()


def test_formats_are_pruned_by_glob_patterns():
    assert formats_for_globs(["a/*.SHP", "b/**/x.osm.pbf", "c/*.txt"]) == {
        "shapefile",
        "osm_pbf",
    }
    assert (
        len(formats_for_globs(["a/*json"])) == len(formats_for_globs(["a.gpx/*"])) == 6
    )


def test_shapes_are_matched_to_dbf_rows_before_dropping_deleted_rows(spark, tmp_path):
    decoded_df = decoded(spark, tmp_path, {"s.shp": STATION_SHP, "s.dbf": STATION_DBF})
    assert {
        geometry: tuple(json.loads(fields).values())
        for geometry, fields in decoded_df.collect()
    } == {
        "POINT (500000.2 12000000.0)": (15, "007", "Zoë", True, "1999-12-31"),
        None: (None, "", "", None, None),
        "MULTIPOINT ((1.0 2.0))": (None, "2", "Line", False, None),
        "MULTILINESTRING ((1.0 2.0, 3.0 4.0), (5.0 6.0, 7.0 8.0))": (
            -0.00001,
            "2",
            "Fork",
            None,
            None,
        ),
    }


def test_chunked_shapefile_preserves_row_alignment_or_fails_atomically(spark, tmp_path):
    shapes = [b.shape(1, [(n, 0)]) for n in range(4_500)]
    dbf_bytes = b.dbf([("N", "N", 6)], *((" ", str(n)) for n in range(4_500)))
    files = {"a.shp": b.shp(*shapes), "b.shp": b.shp(*shapes[:-1], b.shape(31))}
    files |= {"a.dbf": dbf_bytes, "b.dbf": dbf_bytes}
    expected = [(f"POINT ({n}.0 0.0)", f'{{"n":{n}}}') for n in range(4_500)]
    assert_rows(decoded(spark, tmp_path, files), expected)


@pytest.mark.parametrize(
    ("cpg", "codec"),
    [
        (None, "utf-8"),
        (b"ANSI 1252\r\n", "cp1252"),
        (b"88591", "iso8859-1"),
        (b"what", "utf-8"),
    ],
)
def test_code_page_resolves_to_codec(cpg, codec):
    assert declared_encoding(cpg) == codec


def test_group_rings_accepts_touching_hole_but_not_ring_in_concavity():
    shell = [(0, 0), (0, 9), (3, 9), (3, 3), (9, 3), (9, 0), (0, 0)]
    hole = [(3, 3), (1, 2), (2, 1), (3, 3)]
    outside_ring = [(3, 3), (6, 4), (4, 6), (3, 3)]
    polygons = group_rings(
        [np.array(ring, float) for ring in (outside_ring, hole, shell)]
    )
    assert [[list(map(tuple, ring)) for ring in p] for p in polygons] == [
        [outside_ring],
        [shell, hole],
    ]


def test_osm_pbf_records_match_xml(spark, tmp_path):
    osm_columns = ("string(type)", "string(id)", "string(members)")
    xml_rows = collect_rows(
        decoded(spark, tmp_path, {"m.osm": b.SAMPLE_OSM_XML}, *osm_columns)
    )
    assert_rows(
        decoded(spark, tmp_path, {"m.pbf": b.SAMPLE_OSM_PBF}, *osm_columns), xml_rows
    )
    line = "LINESTRING (-180.0 90.0, 11.0 -4.0, 0.0 -0.5, -180.0 90.0)"
    assert (
        len(xml_rows) == 9
        and (line, '{"highway":"path"}', "way", "-1", None) in xml_rows
    )


def test_osm_import_writes_element_tables(spark, tmp_path):
    files = {
        "m.osm": b.SAMPLE_OSM_XML,
        "m.pbf": b.SAMPLE_OSM_PBF,
        "cut.pbf": b.SAMPLE_OSM_PBF[:-1],
    }
    uploads = [
        (n, path, None, 1, START, None, files[path]) for n, path in enumerate(files)
    ]
    write_table(tmp_path / "geo_files.parquet", "geo_files", uploads)
    audit = street_maps.import_osm_extracts(spark, str(tmp_path), tmp_path / "out")
    assert_rows(
        audit, [(0, "m.osm", 3, 3, 2, 0, 2, 2, 1), (1, "m.pbf", 3, 3, 2, 0, 2, 2, 1)]
    )

    read = Target(spark, tmp_path / "out").read
    assert_rows(
        read("node").filter("node_id = 2").select("lon", "osm_version"),
        [(11.000002, 1)] * 2,
    )
    way = (
        read("way")
        .filter("way_id = 2")
        .select("node_refs", "osm_version", "changeset", "uid")
    )
    assert_rows(way, [([2, 99], 4, 77, None)] * 2)
    member_types = (
        read("relation").filter("relation_id = 2").select("members.member_type")
    )
    assert_rows(member_types, [(["way", "node", "relation"],)] * 2)


def test_xml_is_decoded_with_declared_encoding(spark, tmp_path):
    def build_gpx(xml_encoding, name, codec):
        body = f'<gpx><wpt lon="1" lat="2"><name>{name}</name></wpt></gpx>'
        return f'<?xml version="1.0" encoding="{xml_encoding}"?>{body}'.encode(codec)

    names = {
        "windows-1252": "Café €",
        "ISO-8859-1": "Zoë +%",
        "Shift_JIS": "駅",
        "KOI8-R": "мост",
    }
    files = {
        f"{codec}.gpx": build_gpx(codec, name, codec) for codec, name in names.items()
    }
    files |= {
        "unknown.gpx": build_gpx("no-such", "x", "ascii"),
        "misfit.gpx": build_gpx("US-ASCII", "é", "utf-8"),
    }
    assert sorted(
        row[2]
        for row in decoded(spark, tmp_path, files, "string(features.name)").collect()
    ) == sorted(names.values())


def test_double_encoded_json_is_not_parsed_as_geometry_or_properties(spark, tmp_path):
    feature = b.feature('{"a": 1}', json.dumps(b.point()))
    files = {
        "a.json": b.feature_collection(feature, b.feature({"geometry": "text"})),
        "b.json": json.dumps(feature).encode(),
    }
    assert_rows(
        decoded(spark, tmp_path, files),
        [(None, "{}"), (None, "{}"), ("POINT (1.5 2.5)", '{"geometry":"text"}')],
    )


def test_reads_geopackage_saved_in_wal_mode(spark, tmp_path):
    row = (b.blob(b.wkb(1, (1, 2))), float("inf"))
    content = bytearray(b.geopackage({"a": ("geom BLOB, n REAL", [row])}))
    content[18:20] = b"\2\2"
    assert_rows(
        decoded(spark, tmp_path, {"a.gpkg": content}),
        [("POINT (1.0 2.0)", '{"n":null}')],
    )


def test_validation_tolerates_corruption_and_detects_truncation(spark, tmp_path):
    # Generate corrupt inputs by truncating these valid files or mutating random bytes.
    valid_files = {
        "geojson": b.places(1, 2),
        "gpx": TRACE_GPX,
        "osm": b.SAMPLE_OSM_XML.strip(),
        "pbf": b.SAMPLE_OSM_PBF,
        "gpkg": LAYERS_GPKG,
        "shp": STATION_SHP,
        "dbf": STATION_DBF,
    }
    rng, files = random.Random(5), {}
    for trial in range(60):
        for suffix, content in valid_files.items():
            mutated = bytearray(content)
            for _ in range(3):
                mutated[rng.randrange(len(mutated))] = rng.randrange(256)
            for kind, data in (("changed", mutated), ("cut", content[: -1 - trial])):
                stem = f"{kind}/{suffix}{trial}"
                if suffix in ("shp", "dbf"):
                    files |= {
                        f"{stem}.shp": valid_files["shp"],
                        f"{stem}.dbf": valid_files["dbf"],
                    }
                files[f"{stem}.{suffix}"] = data
    write_files(tmp_path / "in", files)

    target = validate_store(
        FolderStore(spark, tmp_path / "in"), Target(spark, tmp_path / "out")
    )
    report = target.read(REPORT)
    # The last byte of a DBF file is an optional EOF marker.
    assert column(
        report.filter("file_path LIKE 'cut/%' AND status = 'ok'"), "file_path"
    ) == ["cut/dbf0.shp"]
    with_reason_df = target.read(QUARANTINE).filter("length(reason) > 0")
    assert column(with_reason_df, "file_path") == column(
        report.filter("status = 'damaged'"), "file_path"
    )


EDGE_CASE_FEATURES = [
    b.feature(
        {
            "n": n,
            "text": '\\"},{"features":[' + "\\" * n,
            "features": [b.feature(), b.feature()],
        }
    )
    for n in range(12)
]
EDGE_CASE_COLLECTION = json.dumps(
    {
        "bbox": [0] * 99,
        "other": EDGE_CASE_FEATURES,
        "features": EDGE_CASE_FEATURES,
        "last": {"a": 1, "b": 2},
    }
    | {"type": "FeatureCollection"}
).encode()


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1_000])
def test_geojson_splits_only_at_feature_boundaries(size):
    splits = split_content(EDGE_CASE_COLLECTION, "geojson", size)
    assert len(splits) > 1
    assert [
        feature for split in splits for feature in json.loads(split)["features"]
    ] == EDGE_CASE_FEATURES


def test_splitting_files_preserves_records_and_order(spark, tmp_path):
    valid_files = {"geojson": EDGE_CASE_COLLECTION, "gpx": TRACE_GPX}
    valid_files |= {"osm": b.SAMPLE_OSM_XML, "pbf": b.SAMPLE_OSM_PBF}
    for format_name, content in zip(
        ("geojson", "gpx", "osm_xml", "osm_pbf"), valid_files.values()
    ):
        assert len(split_content(content, format_name, 100)) > 2
    write_files(
        tmp_path,
        {f"whole.{suffix}": content for suffix, content in valid_files.items()},
    )
    write_files(
        tmp_path,
        {f"cut.{suffix}": content[:-3] for suffix, content in valid_files.items()},
    )

    def read_records(split_bytes):
        store = FolderStore(spark, tmp_path, split_bytes)
        files = decode_store(store, store.listing(), StagingArea(spark))
        assert column(files.damaged(), "file.source") == [
            f"cut.{suffix}" for suffix in valid_files
        ]
        records = to_records(files.features(), DatasetSpec(["*"]))
        sorted_df = records.selectExpr("*", "string(type) AS kind").orderBy(
            "metadata", "kind", ORIGIN
        )
        return sorted_df.selectExpr(
            "_sdc_filename", "string(id)", "geometry", "to_json(features)"
        ).collect()

    unsplit_rows = read_records(1 << 20)
    assert len(unsplit_rows) == 35 and read_records(100) == unsplit_rows
