"""Test S3 and HTTP sources without a server. All hosts and credentials are fake."""

import io
import sys
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark import cloudpickle

from geosluice import FolderStore, NoFilesError, S3Settings, SyncConfig, Target
from geosluice.queries.loads import sync_sources
from geosluice.sources import binary_rows
from geosluice.sources.access import Transport
from geosluice.sources.parts import explode_file_parts, with_parts
from tests import builders as b
from tests.support import assert_rows, get_physical_plan, write_files

S3_SETTINGS = S3Settings("http://s3.example:9000", "made-up-key", "made-up-secret")
BASE_URL = "https://files.example/"
HTTP_FILES = {
    "a%20b.shp": b.shp(b.shape(1, [(1, 2)])),
    "a%20b.DBF": b.dbf([("N", "C", 5)], (" ", "Zoë"), encoding="cp1252"),
    "a%20b.dbf": b.dbf([("N", "C", 5)], (" ", "lower")),
    "a%20b.cpg": b"1252",
    "many.json": b.places(1, 2, 3),
    "l.gpkg": b.geopackage({"l": ("geom BLOB", [(b.blob(b.wkb(1, (1, 2))),)])}),
}
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_remote_store(spark, buckets_dir, honours_ranges=True):
    def fake_s3_filesystem(settings, bucket):
        if (settings.secret_access_key, bucket) != (
            S3_SETTINGS.secret_access_key,
            "landing",
        ):
            raise PermissionError(bucket)
        return fs.SubTreeFileSystem(str(buckets_dir), fs.LocalFileSystem())

    def fake_urlopen(request, timeout):
        headers = Message()
        content = HTTP_FILES.get(request.full_url.removeprefix(BASE_URL))
        if content is None:
            raise HTTPError(request.full_url, 404, "Not Found", headers, None)
        headers["Last-Modified"] = "Thu, 01 Jan 1970 00:01:00 GMT"
        if honours_ranges:
            headers["Content-Length"] = str(len(content))
            if range_header := request.get_header("Range"):
                start, end = map(int, range_header.removeprefix("bytes=").split("-"))
                return addinfourl(
                    io.BytesIO(content[start : end + 1]), headers, request.full_url, 206
                )
        return addinfourl(io.BytesIO(content), headers, request.full_url, 200)

    write_files(
        buckets_dir,
        {"landing/in/x %20.json": b.places(7), "landing/in/cut.gpx": b"<gpx"},
        seconds=5,
    )
    return FolderStore(
        spark,
        "s3://landing",
        100,
        s3=S3_SETTINGS,
        transport=Transport(fake_s3_filesystem, fake_urlopen),
    )


@pytest.mark.parametrize("honours_ranges", [True, False])
def test_s3_and_http_sources_load_like_local_folders(
    spark, tmp_path, caplog, honours_ranges
):
    urls = [
        BASE_URL + name for name in ("a%20b.shp", "many.json", "l.gpkg", "missing.gpx")
    ]
    store = make_remote_store(spark, tmp_path / "buckets", honours_ranges)
    records_df = sync_sources(
        store,
        {"bucket": ["s3://landing/in/*"], "web": urls},
        Target(spark, tmp_path / "out"),
    )
    assert_rows(
        records_df.selectExpr(
            "dataset", "source", "features", "unix_seconds(_sdc_last_modified)"
        ),
        [
            ("bucket", "s3://landing/in/x %20.json", '{"id":7}', 5),
            ("web", f"{BASE_URL}a%20b.shp", '{"n":"Zoë"}', 60),
            ("web", f"{BASE_URL}l.gpkg", "{}", 60),
            *(("web", f"{BASE_URL}many.json", f'{{"id":{n}}}', 60) for n in (1, 2, 3)),
        ],
    )
    output_bytes = b"".join(
        path.read_bytes() for path in (tmp_path / "out").rglob("*") if path.is_file()
    )
    assert (
        "cut.gpx" in caplog.text
        and "made-up" not in caplog.text
        and b"made-up" not in output_bytes
    )


def test_strict_first_run_reports_dataset_without_files_before_writing(spark, tmp_path):
    sources = {"bucket": ["in/*.json"], "mistyped": [f"{BASE_URL}missing.gpx"]}
    with pytest.raises(NoFilesError, match="mistyped"):
        sync_sources(
            make_remote_store(spark, tmp_path / "buckets"),
            sources,
            Target(spark, tmp_path / "out"),
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_source_and_target_share_s3_settings(spark, monkeypatch):
    monkeypatch.setenv("S3_ENDPOINT_URL", "http://overridden.example")
    monkeypatch.setenv("S3_ACCESS_KEY_ID", S3_SETTINGS.access_key_id)
    monkeypatch.setenv("S3_SECRET_ACCESS_KEY", S3_SETTINGS.secret_access_key)
    monkeypatch.setattr(fs, "S3FileSystem", dict)
    config = SyncConfig.from_settings(
        {"files": [], "s3": {"endpoint_url": S3_SETTINGS.endpoint_url}}
    )
    assert config.s3.completed(spark) == S3_SETTINGS and "made-up" not in repr(
        S3_SETTINGS
    )
    assert S3_SETTINGS.file_system("landing") == {
        "access_key": "made-up-key",
        "secret_key": "made-up-secret",
        "endpoint_override": "http://s3.example:9000",
        "region": None,
    }
    assert config.s3.for_spark(spark, "s3://tables/geo") == "s3a://tables/geo"
    assert S3Settings.of_session(spark, "s3a://tables/geo") == S3_SETTINGS
    assert S3Settings.of_session(spark, "s3a://another/geo") == S3Settings()


def test_small_files_are_planned_and_fetched_by_one_python_worker(spark, tmp_path):
    write_files(tmp_path, {"a.json": b.places(1), "b.json": b.places(2)})
    store = FolderStore(spark, tmp_path)
    splits_df = store.read_pieces(
        explode_file_parts(with_parts(store.listing(), ["geojson"]))
    )["geojson"]
    assert get_physical_plan(splits_df).count("MapInArrow") == 1
    assert {row.file.source: row.file_bytes for row in splits_df.collect()} == {
        path.name: path.read_bytes() for path in tmp_path.iterdir()
    }


def test_reader_flushes_small_results_in_bounded_batches():
    batch = pa.record_batch({"file": range(3_000), "number": range(3_000)})
    schema = pa.schema({"double": pa.int64(), "error": pa.string()})
    results = list(
        binary_rows._read_batches(
            iter([batch]), lambda number: [{"double": [2 * number]}], schema
        )
    )
    assert max(result.num_rows for result in results) <= 128
    expected = [{"file": n, "double": 2 * n, "error": None} for n in range(3_000)]
    assert pa.Table.from_batches(results).to_pylist() == expected
