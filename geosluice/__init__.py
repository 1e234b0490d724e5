"""Load GeoJSON, Shapefile, GPX, OSM XML, OSM PBF and GeoPackage files as Spark tables."""

from geosluice.operators.masks import Mask
from geosluice.operators.records import DatasetSpec, primary_keys
from geosluice.operators.table_maps import MapConfig, TableMap, register_sql_functions
from geosluice.plans.bookkeeping import read_state
from geosluice.plans.catalog import Catalog
from geosluice.plans.config import SyncConfig
from geosluice.plans.discovery import discover
from geosluice.plans.registry import read_dataset, register_views
from geosluice.plans.sync import DamagedFileError, NoFilesError, sync
from geosluice.plans.validation import validate_store
from geosluice.s3 import S3Settings
from geosluice.sinks.files import GEOPARQUET, JSON_LINES, PARQUET, FileLayout
from geosluice.sinks.target import Target
from geosluice.sources.folders import FolderStore
from geosluice.sources.stores import UploadStore

__all__ = [
    "GEOPARQUET",
    "JSON_LINES",
    "PARQUET",
    "Catalog",
    "DamagedFileError",
    "DatasetSpec",
    "FileLayout",
    "FolderStore",
    "MapConfig",
    "Mask",
    "NoFilesError",
    "S3Settings",
    "SyncConfig",
    "TableMap",
    "Target",
    "UploadStore",
    "discover",
    "primary_keys",
    "read_dataset",
    "read_state",
    "register_sql_functions",
    "register_views",
    "sync",
    "validate_store",
]
