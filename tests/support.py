"""Test helpers for loading tables without Spark and comparing results regardless of row order."""

import gzip
import json
import math
import os
from collections import namedtuple
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geosluice.sources.tables import SCHEMAS


def get_data_folder(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_table(path, name, rows):
    """Write tuples to a Parquet file using the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


@cache
def load_tables(folder):
    """Load each table as a list of named tuples."""
    tables = {}
    for name in SCHEMAS:
        table = pq.read_table(f"{folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        tables[name] = [row_type(**row) for row in table.to_pylist()]
    return SimpleNamespace(**tables)


def run_sql(folder, sql):
    """Run a DuckDB query over the tables and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def write_files(folder, files, seconds=1_700_000_000):
    """Write files under a folder, all with the same modification time."""
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (seconds, seconds))


def read_jsonl_table(target, table):
    """Read the records of a JSON Lines table directly from its files, without Spark."""
    folders = [Path(target.folder.path(name)) for name in target.tables[table].folders]
    return [
        record
        for folder in folders
        for path in folder.rglob("part-*")
        for record in read_jsonl_file(path)
    ]


def read_jsonl_file(path):
    content = (
        gzip.decompress(path.read_bytes())
        if path.suffix == ".gz"
        else path.read_bytes()
    )
    return [json.loads(line) for line in content.splitlines()]


def column(df, expression):
    """Evaluate a SQL expression and return its values sorted by ``repr``."""
    return sorted((row[0] for row in df.selectExpr(expression).collect()), key=repr)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def collect_rows(df):
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in df.collect()
    ]


def _sort_rows(rows):
    rows = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        rows, key=lambda row: [f"{x:.6g}" if type(x) is float else repr(x) for x in row]
    )


def _values_equal(left, right):
    if type(left) is float and type(right) is float:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual = _sort_rows(collect_rows(df))
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )
