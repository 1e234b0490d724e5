"""Check that parsed records are independent of file size, split boundaries and read method."""

import json
import re

import pyarrow as pa
import pytest

from geosluice import DatasetSpec, FolderStore, Target, UploadStore, read_dataset
from geosluice.plans.bookkeeping import QUARANTINE
from geosluice.queries.datasets import WHOLE_STORE
from geosluice.queries.loads import sync_numbered_layers
from geosluice.sources import geopackage, osm_pbf, splitting
from geosluice.sources.parts import explode_file_parts, with_parts
from geosluice.sources.tables import read_table, stream_table
from geosluice.storage import StagingArea
from geosluice.streaming import files as streams
from geosluice.streaming.sink import run_available_now
from tests import builders as b
from tests.awkward_tables import START
from tests.support import (
    assert_rows,
    column,
    get_physical_plan,
    write_files,
    settings,
    write_table,
)
from tests.test_sources import split_content

DECOY_XML_TEMPLATE = """<!-- <{0} id="9"/> --><?note <{0} id="9"> ?>
    <extensions a="/>"><{0} id="9"/><![CDATA[</extensions><{0} ]]></extensions>"""
TRACE_GPX = b.gpx(
    "".join(
        f'<wpt lon="{n}" lat="0"><desc><![CDATA[<wpt id=3>]]></desc></wpt>'
        + DECOY_XML_TEMPLATE.format("wpt")
        for n in range(9)
    )
)
OSM_XML = b.osm(
    "".join(
        f'<node id="{n}" lon="{n}" lat="0"/>' + DECOY_XML_TEMPLATE.format("node")
        for n in range(9)
    )
)


def make_upload_store(spark, folder, files, piece_bytes):
    uploads = [
        (n, path, None, 1 + n % 2, START, None, files[path])
        for n, path in enumerate(files)
    ]
    write_table(folder / "geo_files.parquet", "geo_files", uploads)
    return UploadStore(read_table(spark, folder, "geo_files"), piece_bytes=piece_bytes)


def make_folder_store(spark, folder, files, piece_bytes):
    write_files(folder, files)
    return FolderStore(spark, folder, piece_bytes)


def pieces(store, glob, format_name):
    return store.read_pieces(
        explode_file_parts(with_parts(store.listing([glob]), [format_name]))
    )[format_name]


@pytest.mark.parametrize("make_store", [make_folder_store, make_upload_store])
@pytest.mark.parametrize("piece_bytes", [1, 150, 1 << 20])
def test_record_tags_in_comments_cdata_and_extensions_are_ignored(
    spark, tmp_path, make_store, piece_bytes
):
    long_prolog_gpx = TRACE_GPX.replace(
        b"<gpx", b"<!-- <gpx> " + b" " * 3_000 + b"--><gpx"
    )
    store = make_store(
        spark,
        tmp_path,
        {"a.gpx": TRACE_GPX, "b.gpx": long_prolog_gpx, "c.osm": OSM_XML},
        piece_bytes,
    )
    records_df = read_dataset(store, DatasetSpec(["*.gpx", "*.osm"]), decimals=0)
    assert_rows(
        records_df.select("geometry"), [(f"POINT ({n} 0)",) for n in range(9)] * 3
    )
    assert len(split_content(long_prolog_gpx, "gpx", 150)) > 5


@pytest.mark.parametrize("piece_bytes", [1, 1 << 20])
def test_non_geojson_or_malformed_json_yields_no_records_at_any_split_size(
    spark, tmp_path, piece_bytes
):
    features = json.dumps([b.feature({"n": n}) for n in range(3)])
    documents = {
        "settings": '{"type":"AppConfig","features":[{"flag":"dark"},{"flag":"beta"}]}',
        "untyped": f'{{"geometryType":"point","features":{features}}}',
        "comma": f'{{"type":"FeatureCollection","features":{features[:-1]},]}}',
        "sound": f'{{"features":{features},"features":{features},"type":"FeatureCollection"}}',
    }
    store = make_folder_store(
        spark,
        tmp_path,
        {f"{name}.json": text.encode() for name, text in documents.items()},
        piece_bytes,
    )
    assert (
        column(read_dataset(store, DatasetSpec(["*"])), "_sdc_filename")
        == ["sound.json"] * 3
    )


@pytest.mark.parametrize("make_store", [make_folder_store, make_upload_store])
def test_oversized_layers_load_fully_and_corrupt_files_are_quarantined(
    spark, tmp_path, monkeypatch, make_store
):
    monkeypatch.setattr(splitting, "_LARGEST_VALUE_BYTES", 3_000)
    monkeypatch.setattr(geopackage, "_IN_MEMORY_BYTES", 3_000)
    shapes = [b.shape(1, [(n, 0)]) for n in range(1, 601)]
    dbf_rows = [(" *"[n % 7 == 0], str(n)) for n in range(1, 601)]
    features = [(n * n, b.blob(b.wkb(1, (n, 0)))) for n in range(600)]
    layers = {
        "a b": ("fid INTEGER PRIMARY KEY, geom BLOB", features),
        "c": ("fid INT, geom BLOB", features[:2]),
    }
    files = {
        "x.y.Shp": b.shp(*shapes),
        "x.y.dbf": b.dbf([("N", "N", 4)], *dbf_rows),
        "z ?.GPKG": b.geopackage(layers),
    }
    # These three inputs are deliberately corrupt, each at its last record.
    files |= {
        "more.shp": files["x.y.Shp"],
        "more.dbf": b.dbf([("N", "N", 4)], *dbf_rows[:-1]),
    }
    files |= {"fewer.shp": b.shp(*shapes[:-1]), "fewer.dbf": files["x.y.dbf"]}
    files["late.gpkg"] = b.geopackage(
        {"a": (layers["c"][0], [*features, (-1, b.blob(b"\1"))])}
    )
    store = make_store(spark, tmp_path / "in", files, 2_000)

    records_df = sync_numbered_layers({"s": store}, tmp_path / "out").select(
        "source", "layer", "record_number", "geometry"
    )
    expected = [("x.y.Shp", "x.y", n, n) for n in range(1, 601) if n % 7]
    expected += [
        ("z ?.GPKG", name, n * n, n)
        for name, count in (("a b", 600), ("c", 2))
        for n in range(count)
    ]
    assert_rows(
        records_df, [(*row, f"POINT ({x}.0000000 0.0000000)") for *row, x in expected]
    )
    assert column(Target(spark, tmp_path / "out/s").read(QUARANTINE), "file_path") == [
        "fewer.shp",
        "late.gpkg",
        "more.shp",
    ]
    assert (
        max(
            column(
                pieces(store, "*", "shapefile").filter("error IS NULL"),
                "length(shapes)",
            )
        )
        < 2_100
    )


def test_geopackage_row_ranges_are_balanced_and_cover_views(tmp_path):
    rows = [(n**3, None) for n in range(-50, 50)]
    with geopackage.connect(
        pa.BufferReader(
            b.geopackage({"a": ("fid INTEGER PRIMARY KEY, geom BLOB", rows)})
        )
    ) as connection:
        connection.executescript(
            "CREATE VIEW v AS SELECT * FROM a; INSERT INTO gpkg_geometry_columns VALUES ('v', 'geom')"
        )
        positions_by_range = [
            [
                position
                for batch in row_range.read(connection)
                for position in batch["position"]
            ]
            for row_range in geopackage.plan_row_ranges(connection, 5)
        ]
    assert list(map(len, positions_by_range)) == [40, 40, 20, 100] and sum(
        positions_by_range, []
    ) == list(range(200))


@pytest.mark.parametrize("make_store", [make_folder_store, make_upload_store])
def test_large_geojson_is_split_in_batch_and_streaming_reads(
    spark, tmp_path, monkeypatch, make_store
):
    monkeypatch.setattr(splitting, "_LARGEST_VALUE_BYTES", 3_000)
    store = make_store(spark, tmp_path / "in", {"a.json": b.places(*range(300))}, 2_000)
    target = Target(spark)
    assert (
        pieces(store, "*", "geojson").count() > 10
        and read_dataset(store, WHOLE_STORE).count() == 300
    )
    if make_store is make_folder_store:
        run_available_now(
            streams.ingest_folder(
                tmp_path / "in", WHOLE_STORE, target, piece_bytes=2_000
            )
        )
    else:
        run_available_now(
            streams.ingest_uploads(
                stream_table(spark, tmp_path / "in", "geo_files"),
                WHOLE_STORE,
                target,
                piece_bytes=2_000,
            )
        )
    assert sorted(
        column(target.read(streams.RECORDS_TABLE), "int(features.id)")
    ) == list(range(300))


def test_lazy_read_decodes_each_block_once(spark, tmp_path, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    read_block = osm_pbf._read_block

    def read_block_spy(**kwargs):
        call_count.add(1)
        return read_block(**kwargs)

    monkeypatch.setattr(osm_pbf, "_read_block", read_block_spy)
    store = make_folder_store(spark, tmp_path, {"m.pbf": b.SAMPLE_OSM_PBF}, 1 << 20)
    assert (
        len(read_dataset(store, DatasetSpec(["*.pbf"])).collect()) == 9
        and call_count.value == 4
    )


def test_upload_filters_are_pushed_down_and_only_selected_files_are_shuffled(
    spark, tmp_path
):
    files = {
        f"{folder}/{n}.{suffix}": TRACE_GPX
        for n in range(20)
        for folder in ("traces", "other")
        for suffix in ("gpx", "txt")
    }
    store = make_upload_store(spark, tmp_path, files, 1 << 20)
    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(
        spark, static_plan_conf | {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        parts_df = explode_file_parts(
            with_parts(store.listing(["traces/*"]), ["gpx"])
        ).filter("format = 'gpx'")
        selected_df = store.read_pieces(parts_df)["gpx"]
        assert len(selected_df.collect()) == 20
        scan = next(
            line
            for line in get_physical_plan(selected_df).splitlines()
            if "FileScan" in line
        )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(delivery,1\).*StringStartsWith\(file_path,traces/\)",
        scan,
    )
    node = selected_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert (
        "file_bytes" in node.output().toString()
        and node.metrics().apply("shuffleRecordsWritten").value() == 20
    )


def test_upload_listing_is_materialized_for_reuse_within_a_run(spark, tmp_path):
    store = make_upload_store(
        spark, tmp_path, {"a.gpx": TRACE_GPX, "b.osm": OSM_XML}, 1 << 20
    )
    with StagingArea(spark) as staging:
        listing_df = store.listing(scratch=staging)
        assert not any("geo_files" in path for path in listing_df.inputFiles())
        assert sorted(column(listing_df, "file_path")) == ["a.gpx", "b.osm"]
        assert sorted(listing_df.collect()) == sorted(store.listing().collect())
