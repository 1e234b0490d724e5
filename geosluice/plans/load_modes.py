"""Merge-based load modes: upsert by primary key and replace by source file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import VariantType

from geosluice.functions.sql import identifier
from geosluice.operators.records import (
    ORIGIN,
    primary_keys,
    cast_fields,
    with_primary_keys,
)
from geosluice.operators.relational import top_row_per_key
from geosluice.plans.bookkeeping import REJECTED_PREFIX
from geosluice.sinks.files import FileLayout
from geosluice.sinks.target import Transaction
from geosluice.storage import StagingArea

_SOURCE = "_sdc_source"


def upsert(txn: Transaction, name: str, records: DataFrame, layout: FileLayout) -> None:
    """Upsert the latest record for each primary key and reject records with a null key.

    Keys without a declared type are compared as strings.
    """
    if not (keys := primary_keys(records)):
        raise ValueError(f"table {name!r} needs primary keys to be upserted")
    variant_keys = [
        key for key in keys if isinstance(records.schema[key].dataType, VariantType)
    ]
    records = with_primary_keys(
        cast_fields(records, dict.fromkeys(variant_keys, "string")), keys
    )
    has_key = " AND ".join(f"{identifier(key)} IS NOT NULL" for key in keys)
    with StagingArea(records.sparkSession) as staging:
        records = staging.stage(records)
        txn.merge(
            name,
            top_row_per_key(records.filter(has_key), keys, [ORIGIN]).drop(ORIGIN),
            keys,
            layout=layout,
        )
        txn.append(
            REJECTED_PREFIX + name,
            records.filter(f"NOT ({has_key})").drop(ORIGIN),
            layout,
        )


def replace_files(
    txn: Transaction,
    name: str,
    records: DataFrame,
    layout: FileLayout,
    affected_files: DataFrame,
) -> None:
    """Replace all existing rows from each ``file_path`` in ``affected_files`` with ``records``."""
    rows = records.selectExpr("*", f"{ORIGIN}.source AS {_SOURCE}").drop(ORIGIN)
    txn.merge(
        name,
        rows,
        [_SOURCE],
        removed=affected_files.selectExpr(f"file_path AS {_SOURCE}"),
        layout=layout,
    )
