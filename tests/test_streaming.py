"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import random

import pytest

from geosluice import Target
from geosluice.queries import files_sql, state_sql, streams
from geosluice.streaming import features, files
from geosluice.streaming.sink import CHECKPOINT_FOLDER
from tests import builders as b
from tests.model import feed_jobs, store_jobs
from tests.support import (
    assert_rows,
    column,
    load_tables,
    write_files,
    run_sql,
    write_table,
)


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = output / CHECKPOINT_FOLDER / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (streams.stream_landing_files, "geo_files", store_jobs.stream_landing_files),
        (
            streams.stream_shapefile_bundles,
            "geo_files",
            files_sql.STREAM_SHAPEFILE_BUNDLES,
        ),
        (
            streams.stream_file_bookmarks,
            "store_listing",
            state_sql.STREAM_FILE_BOOKMARKS,
        ),
        (
            streams.stream_upsert_features,
            "geo_features",
            feed_jobs.stream_upsert_features,
        ),
        (
            streams.stream_export_features,
            "geo_features",
            feed_jobs.stream_export_features,
        ),
        (
            streams.stream_ingest_metrics,
            "geo_features",
            feed_jobs.stream_ingest_metrics,
        ),
    ],
    ids=["landing", "bundles", "bookmarks", "upsert", "export", "metrics"],
)
def test_job_resumes_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, job, table, expected
):
    tables = load_tables(awkward)
    output = tmp_path / "out"
    rows = list(getattr(tables, table))
    random.Random(0).shuffle(rows)

    write_table(tmp_path / f"{table}.parquet" / "first.parquet", table, rows[0::2])
    job(spark, str(tmp_path), str(output))
    delete_last_commit(output)
    write_table(tmp_path / f"{table}.parquet" / "second.parquet", table, rows[1::2])
    result = job(spark, str(tmp_path), str(output))

    assert_rows(
        result,
        expected(tables) if callable(expected) else run_sql(awkward, expected)[1],
    )
    state_suffixes = {
        path.suffix for path in (output / CHECKPOINT_FOLDER).glob("state/*/*/*")
    }
    assert not state_suffixes or ".changelog" in state_suffixes
    if job is streams.stream_upsert_features:
        rejected_df = (
            Target(spark, output).read(features.REJECTED_TABLE).select("record_id")
        )
        assert_rows(
            rejected_df, [(row.record_id,) for row in rows if row.feature_id is None]
        )


def test_landing_folder_files_are_ingested_exactly_once(spark, tmp_path):
    folder = tmp_path / "landing zone"
    output = tmp_path / "out"
    write_files(
        folder, {"p/a +%20.json": b.places(1), "p/cut.gpx": b"<gpx", "notes.txt": b"x"}
    )
    streams.stream_landing_files(spark, "", output, folder)
    write_files(
        folder, {"q/old.osm": b.osm('<node id="1" lat="0" lon="0"/>')}, seconds=1_000
    )
    records = streams.stream_landing_files(spark, "", output, folder)
    assert column(records, "source") == ["p/a +%20.json", "q/old.osm"]
    assert column(Target(spark, output).read(files.QUARANTINE_TABLE), "file_path") == [
        "p/cut.gpx"
    ]
