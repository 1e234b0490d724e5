"""Tests for versioned targets, file layouts, batch files and staging tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from geosluice import FileLayout, Target
from geosluice.queries import exports, features, layers
from geosluice.sinks import target as target_module
from geosluice.sinks.batches import BatchConfig
from geosluice.storage import CHECKPOINT_DIR_KEY, StagingArea, get_shared_root
from tests.awkward_tables import MALFORMED_BLOBS
from tests.model import feed_jobs
from tests.model import values as v
from tests.support import (
    assert_rows,
    column,
    read_jsonl_table,
    load_tables,
    read_jsonl_file,
)


def values(spark, columns, rows):
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t({columns})")


def test_readers_see_previous_version_until_commit(spark, tmp_path):
    target = Target(spark, tmp_path).publish(a=spark.range(1), b=spark.range(1))
    with target.change() as txn:
        txn.replace("a", spark.range(5, 6))
        txn.append("b", spark.range(5, 6))
        assert column(Target(spark, tmp_path).read("a"), "id") == [0]
    reader = Target(spark, tmp_path)
    assert (column(reader.read("a"), "id"), column(reader.read("b"), "id")) == (
        [5],
        [0, 5],
    )


def test_rollback_removes_only_uncommitted_files(spark, tmp_path):
    target = Target(spark, tmp_path).publish(a=spark.range(1))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="stored as bigint"), target.change() as txn:
        txn.append("a", spark.range(1))
        txn.append("a", spark.sql("SELECT 'text' AS id"))
    assert set(tmp_path.rglob("*")) == paths_before and target.version == 1


def test_stale_writer_cannot_overwrite_committed_version(spark, tmp_path):
    writer = Target(spark, tmp_path)
    stale_writer = Target(spark, tmp_path)
    writer.publish(a=spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.publish(a=spark.range(2))


def test_target_loads_latest_version(spark, tmp_path):
    writer = Target(spark, tmp_path)
    for version in range(1, 12):
        with writer.change() as txn:
            txn.notes["number"] = version
        assert Target(spark, tmp_path).notes == {"number": version}


def test_merges_respect_ordering_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(target_module, "_MERGES_BETWEEN_COMPACTIONS", 2)
    target = Target(spark, tmp_path)
    batches = [
        "('a', 5, 'first'), ('b', 1, 'first')",
        "('a', 4, 'late'), ('b', 1, 'tie')",
        "('c', 1, 'new')",
    ]
    for rows in [*batches, "('a', 3, 'later still')"]:
        batch = values(spark, "k, age, v", rows)
        with target.change() as txn:
            txn.merge("ordered", batch, ["k"], ["age"])
            txn.merge("plain", batch, ["k"], removed=values(spark, "k", "('b')"))
    assert_rows(
        target.read("ordered"), [("a", 5, "first"), ("b", 1, "tie"), ("c", 1, "new")]
    )
    assert_rows(target.read("plain"), [("a", 3, "later still"), ("c", 1, "new")])
    assert len(target.tables["ordered"].folders) == 2


@pytest.mark.parametrize("file_format", ["parquet", "jsonl"])
def test_table_names_and_partition_values_round_trip_without_path_traversal(
    spark, tmp_path, file_format
):
    df = values(spark, "k, n", "('', 1), ('007', 2), ('é/= +%2F', 3), ('..', NULL)")
    target = Target(spark, tmp_path / "t").publish(
        FileLayout(file_format, folders=["k"]), **{"../*": df}
    )
    assert_rows(target.read("../*"), df.collect())
    assert [path.name for path in tmp_path.iterdir()] == ["t"]


def test_jsonl_batches_are_size_limited_split_by_dataset_and_in_manifest(
    spark, sample, tmp_path
):
    config = BatchConfig(str(tmp_path), "feed", batch_size=25)
    for _ in range(2):
        paths_before = set(tmp_path.rglob("part-*.gz"))
        exports.export_batches_jsonl(spark, sample, config)
    manifest = read_jsonl_table(Target(spark, tmp_path), config.list_table)
    paths = [Path(entry["path"].removeprefix("file:")) for entry in manifest]
    assert (
        paths_before
        and set(paths) == set(tmp_path.glob("feed/**/part-*.gz")) - paths_before
    )

    exported = []
    for entry, path in zip(manifest, paths):
        batch = read_jsonl_file(path)
        assert (entry["format"], entry["compression"]) == ("jsonl", "gzip")
        assert len(batch) <= 25 and {record["dataset"] for record in batch} == {
            entry["dataset"]
        }
        exported += [
            (r["record_id"], r["features"], r["geometry"], r["metadata"]["source"])
            for r in batch
        ]
    assert sorted(exported) == sorted(
        (
            row.record_id,
            feed_jobs.bag(row),
            v.wkt(feed_jobs.geometry(row)),
            row.source_path,
        )
        for row in load_tables(sample).geo_features
    )


def test_parquet_batch_report_matches_written_files(spark, awkward, tmp_path):
    config = BatchConfig(str(tmp_path), "layers", "parquet", "gzip", batch_size=4)
    report = exports.export_batches_parquet(spark, awkward, config)
    manifest = v.group_by(
        read_jsonl_table(Target(spark, tmp_path), config.list_table),
        lambda entry: entry["layer"],
    )
    expected = []
    decoded = feed_jobs.iter_valid_layer_rows(load_tables(awkward))
    for layer, rows in v.group_by(decoded, lambda pair: pair[0].layer).items():
        footers = [
            pq.read_metadata(entry["path"].removeprefix("file:"))
            for entry in manifest[layer]
        ]
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "GZIP"
        }
        sources = {row.source_path for row, _ in rows}
        wkt_length = sum(len(v.wkt(geom)) for _, geom in rows)
        expected.append(
            (
                layer,
                len(rows),
                len(sources),
                wkt_length,
                len(footers),
                min(len(rows), 4),
            )
        )
    assert_rows(report, expected)


def test_tile_export_replaces_previous_export(spark, sample, awkward, tmp_path):
    exports.export_by_tile(spark, sample, tmp_path)
    report = exports.export_by_tile(spark, awkward, tmp_path)
    assert_rows(report, feed_jobs.export_by_tile(load_tables(awkward)))
    assert list(tmp_path.glob("tiles/000002-*/dataset=places/tile=-18_9/part-*"))


def test_invalid_rows_are_written_to_error_tables(spark, awkward, tmp_path):
    features.validate_geometries(spark, awkward, tmp_path)
    layers.decode_gpkg_geometry(spark, awkward, tmp_path)
    audit = features.primary_key_audit(spark, awkward, tmp_path).collect()
    target = Target(spark, tmp_path)
    assert set(column(target.read("clean"), "status")) == {"ok"}
    assert "[]" in column(
        target.read("quarantine").filter("status = 'unreadable'"), "geometry_json"
    )
    assert target.read("broken_wkb").count() == 2 * len(MALFORMED_BLOBS)
    violation_count = sum(
        row.row_count - row.distinct_keys + row.repeated_keys for row in audit
    )
    assert target.read("key_violations").count() == violation_count


def test_staging_area_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    (checkpoint_dir / "someone else's").touch()
    paths_before = set(checkpoint_dir.iterdir())
    with StagingArea(spark) as staging:
        partitions = staging.stage_by(values(spark, "k", "(''), ('a b+é/%')"), "k")
        assert {name: column(df, "k") for name, df in partitions.items()} == {
            k: [k] for k in ("", "a b+é/%")
        }
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
