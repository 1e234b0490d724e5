"""Run binary format readers over Arrow batches with ``mapInArrow``."""

from __future__ import annotations

import sqlite3
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

Reader = Callable[..., Iterable[dict[str, object]]]
Step = tuple[Reader, dict[str, pa.DataType]]

# Exceptions that malformed input can raise. Any other exception is a job error and fails the task.
_FORMAT_ERRORS = (
    ValueError,
    LookupError,
    OverflowError,
    struct.error,
    zlib.error,
    sqlite3.Error,
)
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 64
# Batches from small files use far more memory than their buffer sizes suggest, so also cap the batch count.
_BATCH_PARTS = 128


def read_rows(
    files_df: DataFrame, reader: Reader, columns: dict[str, pa.DataType]
) -> DataFrame:
    """Apply ``reader`` to each row of ``files_df`` and return the decoded rows.

    ``reader`` receives every column except ``file`` as a keyword argument and yields dicts of
    equal-length columns; omitted columns are null. Each output row keeps its ``file``. Malformed
    data stops that input and emits one row with the reason in ``error``. Error rows pass through.
    """
    return read_rows_chained(files_df, (reader, columns))


def read_rows_chained(files_df: DataFrame, *steps: Step) -> DataFrame:
    """Chain :func:`read_rows` steps, each consuming the previous output, in one Python worker per task."""
    readers = [
        (reader, pa.schema({**columns, "error": pa.string()}))
        for reader, columns in steps
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for reader, schema in readers:
            batches = _read_batches(batches, reader, schema)
        yield from batches
        # Workers are reused across tasks and would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    return files_df.mapInArrow(
        read_partition,
        StructType([files_df.schema["file"], *from_arrow_schema(readers[-1][1])]),
    )


def as_columns(rows: Iterable[dict]) -> Iterator[dict]:
    """Convert row dicts to the columnar batches that a reader yields."""
    for batch in batched(rows, _BATCH_ROWS):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def _read_batches(
    batches: Iterator[pa.RecordBatch], reader: Reader, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, file_indices, buffered_bytes = [], [], 0
        for index, reader_kwargs in enumerate(_as_dicts(batch.drop_columns(["file"]))):
            for decoded_batch in _read_one(reader, reader_kwargs, schema):
                buffer.append(decoded_batch)
                file_indices += [index] * decoded_batch.num_rows
                buffered_bytes += decoded_batch.get_total_buffer_size()
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_PARTS:
                    yield _concat_with_file_column(
                        buffer, batch.column("file").take(file_indices)
                    )
                    buffer, file_indices, buffered_bytes = [], [], 0
        if buffer:
            yield _concat_with_file_column(
                buffer, batch.column("file").take(file_indices)
            )


def _as_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, batch.num_rows, _BATCH_ROWS):
        yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _read_one(
    reader: Reader, reader_kwargs: dict, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    error = reader_kwargs.pop("error", None)
    if error is None:
        try:
            for columns in reader(**reader_kwargs):
                if (batch := _as_batch(columns, schema)).num_rows:
                    yield batch
        except _FORMAT_ERRORS as exc:
            error = f"{type(exc).__name__}: {exc}"
    if error is not None:
        yield _as_batch({"error": [error]}, schema)


def _as_batch(columns: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[name], data_type)
            if name in columns
            else pa.nulls(num_rows, data_type)
        )
        for name, data_type in zip(schema.names, schema.types)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _concat_with_file_column(
    batches: list[pa.RecordBatch], file_column: pa.Array
) -> pa.RecordBatch:
    return pa.concat_batches(batches).add_column(0, "file", file_column)
