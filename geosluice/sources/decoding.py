"""Dispatch files to their decoders, either eagerly into staged tables or lazily.

A corrupt file produces no features, even if most of it is readable.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.paths import matches_any
from geosluice.functions.properties import parse_properties
from geosluice.functions.sql import is_one_of
from geosluice.operators.relational import (
    with_reusable_shuffle,
    create_literal_frame,
    skew_aware_join,
    summarize,
    union_all,
    with_columns,
)
from geosluice.session import run_concurrently
from geosluice.sources.features import (
    ELEMENT_COLUMNS,
    ROW_COLUMNS,
    ROW_KIND,
    STREET_MAP_KINDS,
    to_features,
)
from geosluice.sources.geojson import decode_geojson
from geosluice.sources.geopackage import decode_geopackage
from geosluice.sources.gpx import decode_gpx
from geosluice.sources.osm_pbf import decode_osm_pbf
from geosluice.sources.osm_xml import decode_osm_xml
from geosluice.sources.parts import UNNAMED_DATASET, explode_file_parts, with_parts
from geosluice.sources.shapefile import decode_shapefiles
from geosluice.sources.stores import FileStore
from geosluice.storage import StagingArea

DECODERS = {
    "geojson": decode_geojson,
    "gpx": decode_gpx,
    "osm_xml": decode_osm_xml,
    "osm_pbf": decode_osm_pbf,
    "shapefile": decode_shapefiles,
    "geopackage": decode_geopackage,
}
OSM_FORMATS = frozenset({"osm_xml", "osm_pbf"})

# These formats are decoded in splits, so a corrupt file may have produced rows that must be filtered out.
_SPLITTABLE_FORMATS = frozenset({"osm_pbf", "shapefile", "geopackage"})
_POSITION_BITS_PER_PIECE = 42


class DecodedFiles:
    """Files decoded in one pass and staged by dataset, regardless of how many datasets use each file.

    ``pieces`` maps each format to its decoder's input rows. If ``only_properties`` is given,
    geometry and all other properties are dropped. The ``has_*`` methods use staging metadata,
    so they do not trigger a Spark job.
    """

    def __init__(
        self,
        spark: SparkSession,
        pieces: dict[str, DataFrame],
        scratch: StagingArea,
        only_properties: Collection[str] | None = None,
    ) -> None:
        self.spark = spark

        def decode_and_stage(file_format: str) -> dict[str, str]:
            df = _decode_pieces(file_format, pieces[file_format]).unionByName(
                empty_df, allowMissingColumns=True
            )
            if only_properties is not None:
                df = _prune_rows(df, only_properties)
            df = df.selectExpr("*", "explode(file.datasets) AS dataset")
            return scratch.write_by(df, f"{ROW_KIND} || ' ' || dataset")

        # One job per format keeps query plans small and avoids blocking on another format's shuffles.
        empty_df = union_all(
            create_literal_frame(spark, columns)
            for columns in (ROW_COLUMNS, ELEMENT_COLUMNS)
        )
        paths = defaultdict(list)
        self._partly_decoded = set()
        for file_format, partition_paths in zip(
            pieces,
            run_concurrently(
                spark,
                (partial(decode_and_stage, file_format) for file_format in pieces),
            ),
        ):
            for partition_key, path in partition_paths.items():
                kind, _, dataset = partition_key.partition(" ")
                paths[dataset, kind].append(path)
                if kind == "error" and _is_split_input(
                    file_format, pieces[file_format]
                ):
                    self._partly_decoded.add(dataset)
        self._staged: dict[str, dict[str, DataFrame]] = {}
        reader = spark.read.schema(empty_df.schema)
        for (dataset, kind), folders in paths.items():
            self._staged.setdefault(dataset, {})[kind] = reader.parquet(*folders)

    def features(self, dataset: str = UNNAMED_DATASET) -> DataFrame:
        """Return the features from the dataset's valid files."""
        return self._sound(
            to_features(self.spark, self._staged.get(dataset, {})), dataset
        )

    def elements(self, dataset: str = UNNAMED_DATASET) -> DataFrame:
        """Return the OSM elements from the dataset's valid files, leaving way node references unresolved."""
        staged_dfs = (
            df
            for kind, df in self._staged.get(dataset, {}).items()
            if kind in STREET_MAP_KINDS
        )
        return self._sound(
            union_all([create_literal_frame(self.spark, ELEMENT_COLUMNS), *staged_dfs]),
            dataset,
        )

    def damaged(self) -> DataFrame:
        """Return ``(file, reason)`` for each corrupt file."""
        error_dfs = [
            dfs_by_kind["error"]
            for dfs_by_kind in self._staged.values()
            if "error" in dfs_by_kind
        ]
        df = union_all(error_dfs or [create_literal_frame(self.spark, ROW_COLUMNS)])
        return summarize(df, ["file"], "min(error) AS reason")

    def has_rows(self, dataset: str | None = None) -> bool:
        """Return whether ``dataset``, or any dataset if None, has non-error rows."""
        return any(
            set(dfs_by_kind) - {"error"}
            for name, dfs_by_kind in self._staged.items()
            if dataset in (name, None)
        )

    def has_street_map(self, dataset: str) -> bool:
        """Return whether the dataset's features include the OSM element columns."""
        return any(kind in STREET_MAP_KINDS for kind in self._staged.get(dataset, ()))

    def has_damage(self) -> bool:
        """Return whether any file is corrupt."""
        return any("error" in dfs_by_kind for dfs_by_kind in self._staged.values())

    def _sound(self, df: DataFrame, dataset: str) -> DataFrame:
        return (
            _exclude_damaged_files(df, self._staged[dataset]["error"])
            if dataset in self._partly_decoded
            else df
        )


def decode_store(
    store: FileStore,
    listing_df: DataFrame,
    scratch: StagingArea,
    formats: Collection[str] = tuple(DECODERS),
) -> DecodedFiles:
    """Decode all listed files in the given formats."""
    parts_df = explode_file_parts(with_parts(listing_df, formats)).filter(
        is_one_of("format", formats)
    )
    return DecodedFiles(
        store.spark, store.read_pieces(scratch.stage(parts_df)), scratch
    )


def read_features(
    store: FileStore,
    listing_df: DataFrame,
    globs: Sequence[str],
    formats: Collection[str],
) -> DataFrame:
    """Lazily read features from the listed files that match a glob and one of the given formats.

    Nothing is staged, but a query still decodes each split only once: joining ways to their nodes
    and filtering out corrupt files both reuse a single shuffle of the decoded rows.
    """
    parts_df = explode_file_parts(
        with_parts(listing_df, formats).filter(matches_any("file_path", globs))
    )
    pieces = store.read_pieces(parts_df.filter(is_one_of("format", formats)))
    return union_all(
        [to_features(store.spark, {}), *starmap(_lazy_features, pieces.items())]
    )


def _lazy_features(name: str, pieces: DataFrame) -> DataFrame:
    spark = pieces.sparkSession
    is_split = _is_split_input(name, pieces)
    decoded_df = union_all(
        [create_literal_frame(spark, ROW_COLUMNS), _decode_pieces(name, pieces)]
    )
    if is_split or name in OSM_FORMATS:
        decoded_df = with_reusable_shuffle(decoded_df, "file", "position")
    kinds = STREET_MAP_KINDS if name in OSM_FORMATS else ["feature"]
    features_df = to_features(
        spark, {kind: decoded_df.filter(f"{ROW_KIND} = '{kind}'") for kind in kinds}
    )
    return (
        _exclude_damaged_files(features_df, decoded_df.filter("error IS NOT NULL"))
        if is_split
        else features_df
    )


def _is_split_input(name: str, pieces: DataFrame) -> bool:
    return name in _SPLITTABLE_FORMATS or "piece" in pieces.columns


def _prune_rows(df: DataFrame, property_names: Collection[str]) -> DataFrame:
    properties_expr = f"map_filter({parse_properties('properties_json')}, (name, _) -> {is_one_of('name', property_names)})"
    column_exprs = {
        "properties_json": f"to_json({properties_expr})",
        "tags": f"filter(tags, tag -> {is_one_of('tag.k', property_names)})",
    }
    column_exprs |= {
        name: f"if(FALSE, {name}, NULL)"
        for name in ("geometry_json", "shape", "lon", "lat", "node_refs")
    }
    return with_columns(df, **column_exprs)


def _decode_pieces(name: str, files_df: DataFrame) -> DataFrame:
    """Decode each file split independently, then offset positions to preserve the order within the file."""
    if "piece" not in files_df.columns:
        return DECODERS[name](files_df)
    decoded_df = DECODERS[name](
        with_columns(files_df, file="struct(file AS whole, piece)")
    )
    position_expr = f"shiftleft(file.piece, {_POSITION_BITS_PER_PIECE}) + position"
    return with_columns(decoded_df, file="file.whole", position=position_expr)


def _exclude_damaged_files(df: DataFrame, errors_df: DataFrame) -> DataFrame:
    corrupt_files_df = errors_df.selectExpr("file.file_id").distinct()
    return skew_aware_join(
        df.selectExpr("*", "file.file_id"), corrupt_files_df, ["file_id"], "left_anti"
    ).drop("file_id")
