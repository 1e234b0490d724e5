"""Command-line entry point, run with ``python -m geosluice`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from geosluice import (
    Catalog,
    FolderStore,
    SyncConfig,
    Target,
    discover,
    sync,
    validate_store,
)
from geosluice.sources.tables import SCHEMAS
from geosluice.storage import read_file


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "geosluice", description="Turn geospatial files into tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    sync_parser = subparsers.add_parser(
        "sync", help="load new and changed files into a target"
    )
    discover_parser = subparsers.add_parser(
        "discover", help="write a catalog of columns, types and keys"
    )
    validate_parser = subparsers.add_parser(
        "validate", help="report the health of every file"
    )
    for subparser in (sync_parser, discover_parser, validate_parser):
        subparser.add_argument(
            "--source", default=".", help="folder or URL that globs start from"
        )
    for subparser in (sync_parser, discover_parser):
        subparser.add_argument(
            "--config", required=True, help="JSON file that lists the datasets"
        )
    validate_parser.add_argument(
        "--target", required=True, help="folder that receives the report"
    )
    sync_parser.add_argument(
        "--target", help="folder that receives the tables, unless the config names one"
    )
    discover_parser.add_argument("--catalog", required=True, help="JSON file to create")
    sync_parser.add_argument("--catalog", help="deliver only what this catalog selects")
    sync_parser.add_argument(
        "--state", help="JSON lines of dataset, file_name and bookmark to start from"
    )
    sync_parser.add_argument(
        "--full-refresh", action="store_true", help="reload all and retire older rows"
    )
    retired_parser = subparsers.add_parser(
        "retired", help="list the folders that a target no longer needs"
    )
    retired_parser.add_argument(
        "--target", required=True, help="folder that holds the tables"
    )
    retired_parser.add_argument(
        "--keep-versions", type=int, default=1, help="newest versions to leave readable"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.builder.appName("geosluice").getOrCreate()
    if args.command == "retired":
        for path in Target(spark, args.target).retired_folders(args.keep_versions):
            print(path)
        return
    if args.command == "validate":
        validate_store(FolderStore(spark, args.source), Target(spark, args.target))
        return
    config = SyncConfig.from_settings(json.loads(read_file(spark, args.config)))
    store = FolderStore(spark, args.source, s3=config.s3)
    if args.command == "discover":
        discover(store, config.datasets).write(spark, args.catalog)
        return
    if not (root := args.target or config.default_target):
        raise SystemExit(
            "sync needs --target, or batch_config.storage.root in its config"
        )
    state = args.state and spark.read.json(
        args.state, SCHEMAS["bookmarks"], mode="FAILFAST"
    )
    catalog = args.catalog and Catalog.read(spark, args.catalog)
    target = Target(spark, root, s3=config.s3)
    sync(
        store,
        config,
        target,
        state=state,
        catalog=catalog,
        full_refresh=args.full_refresh,
    )


if __name__ == "__main__":
    main()
