"""End-to-end sync tests on local folders: output, skipped files and failure recovery."""

import json
from dataclasses import replace
from hashlib import md5

import pytest

from geosluice import (
    PARQUET,
    Catalog,
    DamagedFileError,
    DatasetSpec,
    FolderStore,
    SyncConfig,
    Target,
    discover,
    primary_keys,
    read_state,
    register_views,
    sync,
)
from geosluice.__main__ import main
from geosluice.plans.bookkeeping import (
    BATCH_FILES,
    QUARANTINE,
    REJECTED_PREFIX,
    UNSUPPORTED,
    list_dataset_tables,
)
from geosluice.plans.catalog import CatalogColumn
from geosluice.queries.incremental import sync_changed_sidecars
from geosluice.storage import Folder
from tests import builders as b
from tests.support import assert_rows, column, read_jsonl_table, write_files
from tests.support import settings as session_settings

PLACES_SPEC = DatasetSpec(["**/*.json"], "places", primary_keys=["ID"])
CONFIG = SyncConfig([PLACES_SPEC], decimals=1)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "in"


@pytest.fixture
def run(spark, folder, tmp_path):
    """Return a function that runs a sync, sharing only persisted state between runs."""

    def run_sync(config=CONFIG, **options):
        return sync(
            FolderStore(spark, folder),
            config,
            Target(spark, tmp_path / "out"),
            **options,
        )

    return run_sync


def ids(target):
    return column(target.read("places"), "string(id)")


def test_writes_json_records_with_promoted_fields_at_top_level(run, folder):
    feature = b.feature({"Name": None, "Note": "x", "tags": {"a": [1]}}, id=7)
    write_files(
        folder,
        {
            "p/a.json": b.feature_collection(
                feature, {"type": "Feature", "geometry": None}
            )
        },
        seconds=1.9,
    )
    spec = replace(
        PLACES_SPEC,
        expose_fields=["name"],
        skip_fields=["NOTE"],
        geometry_format="geojson",
    )
    target = run(SyncConfig([spec]))
    lineage = {
        "metadata": {"source": "p/a.json", "driver": "geojson"},
        "_sdc_last_modified": "1970-01-01T00:00:01.000000+00:00",
        "_sdc_filename": "a.json",
    }
    assert read_jsonl_table(target, "places") == [
        {
            "name": None,
            "id": 7,
            "geometry": b.point(),
            "features": {"tags": {"a": [1]}},
            **lineage,
        },
        {"geometry": None, "features": {}, **lineage},
    ]
    assert primary_keys(target.read("places")) == ["id"]


def test_incremental_sync_decodes_only_new_and_updated_files(run, folder):
    write_files(
        folder,
        {"a.json": b.places(1), "b.json": b.places(2), "none.json": b.places()},
        seconds=100,
    )
    run()
    write_files(
        folder,
        {"a.json": b"would be damaged if it were read", "none.json": b""},
        seconds=100.5,
    )
    write_files(folder, {"b.json": b.places(2, 3)}, seconds=101)
    write_files(folder, {"old.json": b.places(4)}, seconds=1)
    assert ids(run()) == ["1", "2", "2", "3", "4"]
    rerun_target = run()
    assert (
        ids(rerun_target) == ["1", "2", "2", "3", "4"]
        and QUARANTINE not in rerun_target.tables
    )
    assert len(rerun_target.tables["places"].folders) == 2


def test_sync_can_be_retried_after_publish_failure(run, folder, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped for this test")

    write_files(folder, {"a.json": b.places(1)})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_text", fail_publish)
        run()
    assert ids(run()) == ["1"]


def test_corrupt_and_unsupported_files_are_reported_and_not_bookmarked(
    run, folder, caplog
):
    write_files(folder, {"a.json": b.places(1), "cut.json": b"{", "notes.txt": b""})
    target = run(SyncConfig([replace(PLACES_SPEC, paths=["*"])]))
    assert [record["file_path"] for record in read_jsonl_table(target, QUARANTINE)] == [
        "cut.json"
    ]
    assert [
        record["file_path"] for record in read_jsonl_table(target, UNSUPPORTED)
    ] == ["notes.txt"]
    assert "notes.txt" in caplog.text and "cut.json" in caplog.text
    assert column(read_state(target), "file_name") == ["a.json"]


def test_rerun_warns_for_each_skipped_file_but_writes_nothing(run, folder, caplog):
    write_files(
        folder,
        {
            "a.json": b.places(1),
            "cut.json": b"{",
            **{f"{n}.txt": b"" for n in range(1_200)},
        },
    )
    config = SyncConfig([replace(PLACES_SPEC, paths=["*"])])
    assert run(config).tables == run(config).tables
    assert caplog.text.count("Not loading") == 2 * 1_201


def test_retired_command_lists_unreferenced_folders(run, folder, tmp_path, capsys):
    write_files(folder, {"a.json": b.places(1)})
    first, second = run(), run(full_refresh=True)
    main(["retired", f"--target={tmp_path}/out"])
    old_folders = sorted(
        first.folder.path(name)
        for table in first.tables.values()
        for name in table.folders
    )
    assert (
        capsys.readouterr().out.split() == old_folders
        and second.retired_folders(keep_versions=2) == []
    )


def test_shapefile_is_reloaded_when_only_sidecar_changes(spark, folder, tmp_path):
    def write_and_sync(files, mtime):
        write_files(folder, files, mtime)
        return (
            sync_changed_sidecars(spark, "", tmp_path / "out", folder)
            .select("delivery", "changed_parts", "features")
            .collect()
        )

    def build_dbf(*names):
        return b.dbf([("N", "C", 4)], *((" ", name) for name in names))

    assert write_and_sync(
        {"s.shp": b.shp(b.shape(0)), "s.dbf": build_dbf("a")}, 10
    ) == [(1, "dbf,shp", '{"n":"a"}')]
    assert write_and_sync({"s.dbf": build_dbf("é"), "s.prj": b""}, 11) == [
        (2, "dbf", '{"n":"é"}')
    ]
    assert write_and_sync({"s.cpg": b"1252"}, 1) == [(3, "cpg", '{"n":"Ã©"}')]
    assert write_and_sync({"s.dbf": build_dbf("too", "many")}, 12) == [
        (3, "cpg", '{"n":"Ã©"}')
    ]


def test_masks_apply_to_promoted_properties_and_are_case_insensitive(run, folder):
    # The name, phone number and fax number are synthetic test data.
    write_files(
        folder,
        {
            "a.json": b.places(
                1, Operator="Pat Doe", Phone="555-0100", contact={"fax": "555-0199"}
            )
        },
    )
    masks = dict.fromkeys(
        ["features.operator", "features.Phone", "Features.Contact.fax"], "md5"
    )
    dataset = {
        "table_name": "places",
        "paths": ["*"],
        "expose_fields": ["operator", "contact"],
    }
    (record,) = read_jsonl_table(
        run(
            SyncConfig.from_settings(
                {"files": [dataset], "stream_maps": {"places": {"__mask__": masks}}}
            )
        ),
        "places",
    )
    actual = [record["operator"], record["features"]["phone"], record["contact"]["fax"]]
    assert actual == [
        md5(plaintext).hexdigest()
        for plaintext in (b"Pat Doe", b"555-0100", b"555-0199")
    ]


def test_view_names_differing_only_by_case_require_case_sensitive_session(
    spark, folder
):
    write_files(folder, {"a.json": b.places(1), "b.json": b.places(2)})
    store = FolderStore(spark, folder)
    specs = [DatasetSpec(["a.json"], "twin"), DatasetSpec(["b.json"], "Twin")]
    with pytest.raises(ValueError, match="only in case"):
        register_views(store, specs)
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        register_views(store, specs)
        assert [
            column(spark.table(name), "_sdc_filename") for name in ("twin", "Twin")
        ] == [["a.json"], ["b.json"]]


@pytest.mark.parametrize(("bookmark_by", "finished"), [("path", ["1"]), ("name", [])])
def test_strict_sync_resumes_after_committed_files(
    spark, run, folder, tmp_path, bookmark_by, finished
):
    config = replace(CONFIG, strict=True, bookmark_by=bookmark_by)
    write_files(
        folder, {"a/x.json": b.places(1), "b/cut.json": b"{", "c/x.json": b.places(3)}
    )
    with pytest.raises(DamagedFileError, match="b/cut.json"):
        run(config)
    partial_target = Target(spark, tmp_path / "out")
    assert ids(partial_target) == finished and read_state(
        partial_target
    ).count() == len(finished)
    write_files(folder, {"b/cut.json": b.places(2)})
    assert ids(run(config)) == ["1", "2", "3"]


def test_full_refresh_replaces_rows_and_bookmarks_only_on_success(
    spark, run, folder, tmp_path
):
    write_files(folder, {"a.json": b.places(1), "b.json": b.places(2)}, seconds=100)
    run()
    write_files(folder, {"a.json": b.places(3), "b.json": b"{"}, seconds=50)
    with pytest.raises(DamagedFileError):
        run(replace(CONFIG, strict=True, bookmark_by="path"), full_refresh=True)
    assert ids(Target(spark, tmp_path / "out")) == ["1", "2"]
    with pytest.raises(ValueError, match="full refresh"):
        run(replace(CONFIG, bookmark_by="path"))
    target = run(full_refresh=True)
    assert ids(target) == ["3"]
    assert_rows(
        read_state(target).selectExpr("file_name", "unix_seconds(bookmark)"),
        [("a.json", 50)],
    )


def test_external_state_is_applied_and_propagated(spark, run, folder, tmp_path):
    write_files(folder, {"seen.json": b.places(1), "new.json": b.places(2)}, seconds=60)
    state = spark.sql("""SELECT 'places' AS dataset, '1970-01-01T00:01:00' AS bookmark,
        explode(array('seen.json', 'vanished.json')) AS file_name""")
    target = run(state=state)
    assert ids(target) == ["2"]
    assert column(read_state(target), "file_name") == [
        "new.json",
        "seen.json",
        "vanished.json",
    ]
    other_target = Target(spark, tmp_path / "elsewhere")
    assert (
        ids(
            sync(
                FolderStore(spark, folder),
                CONFIG,
                other_target,
                state=read_state(target),
            )
        )
        == []
    )


def test_upsert_compares_keys_as_strings_and_rejects_null_keys(run, folder):
    config = replace(CONFIG, load_mode="upsert")
    write_files(folder, {"a.json": b.places(1, 2, None, v="old")})
    run(config)
    write_files(folder, {"b.json": b.places("1", v="new")}, seconds=1)
    target = run(config)
    assert_rows(
        target.read("places").selectExpr("id", "string(features.v)"),
        [("1", "new"), ("2", "old")],
    )
    assert len(read_jsonl_table(target, REJECTED_PREFIX + "places")) == 1


def test_catalog_limits_decoded_datasets_and_output_columns(run, folder):
    write_files(folder, {"a.json": b.places(1), "cut.gpx": b"<gpx"})
    config = replace(CONFIG, datasets=[PLACES_SPEC, DatasetSpec(["*.gpx"], "traces")])
    target = run(config, catalog=Catalog([CatalogColumn("places", "geometry")]))
    assert list_dataset_tables(target) == ["places"] and QUARANTINE not in target.tables
    assert list(read_jsonl_table(target, "places")[0]) == [
        "id",
        "geometry",
        "_sdc_last_modified",
    ]


def test_discovered_catalog_sets_table_and_view_schemas(spark, run, folder, tmp_path):
    rows = [
        {"id": 1, "ref.old": 2.0, "mixed": 1},
        {"id": 2.0, "ref.old": 0.5, "mixed": "x"},
    ]
    write_files(folder, {"a.json": b.feature_collection(*map(b.feature, rows))})
    store = FolderStore(spark, folder)
    spec = replace(PLACES_SPEC, expose_fields=["ref.old", "mixed"])
    discover(store, [spec]).write(spark, tmp_path / "catalog.json")
    catalog = Catalog.read(spark, tmp_path / "catalog.json")

    table = run(SyncConfig([spec], layout=PARQUET), catalog=catalog).read("places")
    assert table.dtypes[:3] == [
        ("ref.old", "double"),
        ("mixed", "variant"),
        ("id", "bigint"),
    ]
    register_views(store, [spec], catalog)
    assert_rows(spark.sql("SELECT sum(id), sum(`ref.old`) FROM places"), [(3, 2.5)])


def test_cli_runs_batch_export_with_stream_maps_and_flattening(spark, folder, tmp_path):
    # The operator's name is synthetic test data.
    properties = {"operator": "Pat Doe", "roof": {"solar": {"kw": 2}, "tilt": 30}}
    write_files(folder, {"a.json": b.places(*range(5), **properties)})
    settings = {
        "files": [{"paths": ["*.json"], "primary_keys": ["id"]}],
        "stream_maps": {
            "a": {"__alias__": "poi", "__filter__": "as_integer(id) >= config.least"}
            | {"__mask__": {"features.operator": "sha256"}, "geometry": None}
        },
        "stream_map_config": {"least": 2},
        "flattening_enabled": True,
        "flattening_max_depth": 2,
        "batch_config": {
            "encoding": {"format": "jsonl", "compression": "gzip"},
            "batch_size": 2,
        },
    }
    (tmp_path / "config.json").write_text(json.dumps(settings))
    common_args = [
        f"--source={folder}",
        f"--config={tmp_path}/config.json",
        f"--catalog={tmp_path}/catalog.json",
    ]
    main(["discover", *common_args])
    main(["sync", *common_args, f"--target={tmp_path}/out"])

    target = Target(spark, tmp_path / "out")
    records = read_jsonl_table(target, "poi")
    assert sorted(record["id"] for record in records) == [2, 3, 4]
    assert (
        records[0]["features__roof__solar"],
        records[0]["features__roof__tilt"],
    ) == ('{"kw":2}', 30)
    assert "geometry" not in records[0] and "Pat Doe" not in json.dumps(records)
    assert [entry["dataset"] for entry in read_jsonl_table(target, BATCH_FILES)] == [
        "poi",
        "poi",
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"files": [{"table_name": "a"}]},
        {"files": [{"paths": "*.json"}]},
        {"files": [{"paths": ["*"], "primary_key": ["id"]}]},
        {"files": [{"paths": ["*"], "primary_keys": "id"}]},
        {"files": [{"paths": ["*"], "geometry_format": "wkb"}]},
        {"files": [{"paths": ["*"], "field_types": {"a": "money"}}]},
        {"files": [], "load_mode": "replace_files"},
        {"files": [], "flattening_enabled": True},
        {"files": [], "batch_config": {"batch_size": 0}},
        {"files": [], "stream_maps": {"a": {"__fitler__": "TRUE"}}},
    ],
)
def test_invalid_config_is_rejected_at_parse_time(settings):
    with pytest.raises(ValueError):
        SyncConfig.from_settings(settings)


def test_top_level_settings_are_dataset_defaults():
    files = [
        {"paths": ["a"]},
        {"paths": ["b"], "geometry_format": "wkt", "skip_fields": []},
    ]
    config = SyncConfig.from_settings(
        {"files": files, "geometry_format": "geojson", "skip_fields": ["X"]}
    )
    assert [(s.geometry_format, s.skip_fields) for s in config.datasets] == [
        ("geojson", ("x",)),
        ("wkt", ()),
    ]
