"""The catalog of each dataset's columns and whether they are selected for sync."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.sql import identifier
from geosluice.operators.records import (
    ORIGIN,
    REPLICATION_KEY,
    DatasetSpec,
    primary_keys,
)
from geosluice.storage import publish_file, read_file

# Catalog types that map to a primitive Spark type. Objects, arrays and mixed values remain variants.
_FIELD_TYPES = {
    "string": "string",
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
}


@dataclass(frozen=True)
class CatalogColumn:
    """A catalog entry for one dataset column."""

    dataset: str
    column_name: str
    column_type: str = "mixed"
    is_key: bool = False
    selected: bool = True


@dataclass(frozen=True)
class Catalog:
    """Column definitions for all datasets. A dataset is extracted if any of its columns is selected."""

    columns: Sequence[CatalogColumn]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Catalog:
        """Load a catalog file."""
        return cls(
            [
                CatalogColumn(**entry)
                for entry in json.loads(read_file(spark, path))["columns"]
            ]
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save as a new JSON file. An existing file may contain edits, so it is never overwritten."""
        publish_file(
            spark, path, json.dumps(asdict(self), indent=1, ensure_ascii=False)
        )

    def selected(self, dataset: str) -> set[str]:
        """Return the names of the dataset's selected columns."""
        return {
            c.column_name for c in self.columns if c.dataset == dataset and c.selected
        }

    def deliver(self, dataset: str, records: DataFrame) -> DataFrame:
        """Project the selected columns, plus the primary and replication keys that loaders depend on."""
        output_columns = self.selected(dataset) | {
            *primary_keys(records),
            REPLICATION_KEY,
            ORIGIN,
        }
        return records.selectExpr(
            *(identifier(name) for name in records.columns if name in output_columns)
        )

    def typed(self, spec: DatasetSpec) -> DatasetSpec:
        """Return the spec with discovered types added for fields that have no declared type."""
        discovered_types = {
            column.column_name: _FIELD_TYPES[column.column_type]
            for column in self.columns
            if column.dataset == spec.name and column.column_type in _FIELD_TYPES
        }
        return replace(spec, field_types={**discovered_types, **spec.field_types})
