"""Store a tokenized corpus in seekable Zstandard files with random access to individual documents.

Each file contains consecutive documents. Its frames store whole documents as little-endian token
ids of two bytes, or four if the vocabulary requires it, and its last frame is the document index.
The Parquet table ``manifest`` lists the files in order. It is written last and file names are
unique, so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosluice.llm.arrays import blocks, lengths_to_offsets, concat_ranges, run_offsets
from geosluice.llm.seekable import FrameReader, write_frames
from geosluice.llm.text_encoder import TextEncoder
from geosluice.llm.texts import to_binary_array, select_id_and_text
from geosluice.operators.relational import summarize
from geosluice.session import prepare_session
from geosluice.storage import Folder, StagingArea, make_location_resolver

_INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("no_id", "?"), ("frame", "<u4"), ("length", "<u4")]
)
_FILE_SCHEMA = (
    "file string, task int, sequence int, n_tokens bigint, doc_ids array<bigint>"
)
_TEXT_BYTES_PER_FILE = 24 << 20
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    frame_tokens: int = 1 << 15,
    level: int = 1,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the tokens in ascending ``doc_id`` order.

    ``tokenizer_file`` is the path to a ``tokenizers`` library file on the submitting machine. No
    special tokens are added. A frame holds up to ``frame_tokens`` tokens, or one longer document.

    A null or empty text produces only ``eos_id``. Null document ids sort first. Rows with duplicate
    ids are all kept, ordered by text hash. Empty input produces an empty manifest, and other
    columns are ignored. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if target.exists("manifest"):
        raise FileExistsError(target.path("manifest"))
    encoder = TextEncoder(tokenizer_file)
    resolve_location = make_location_resolver(spark, folder)
    token_dtype = "<u2" if max(encoder.largest_id, eos_id) < 1 << 16 else "<u4"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, (fs, base_path) = (
            TaskContext.get().partitionId(),
            resolve_location(),
        )
        fs.create_dir(base_path)
        for sequence, batch in enumerate(_rebatch_by_file(batches)):
            encoded = encoder.encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(
                encoded.values.to_numpy().astype(token_dtype), offsets[1:], eos_id
            )
            file_name = (
                f"tokens-{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex}.zst"
            )
            with fs.open_output_stream(
                f"{base_path}/{file_name}", compression=None
            ) as file:
                frames = _build_frames(
                    batch["doc_id"],
                    token_ids,
                    offsets + np.arange(len(offsets)),
                    frame_tokens,
                )
                write_frames(file, frames, level)
            order_columns = [
                pa.array([value], pa.int32()) for value in (partition_id, sequence)
            ]
            doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
            yield pa.record_batch(
                [[file_name], *order_columns, [len(token_ids)], doc_ids],
                ["file", "task", "sequence", "n_tokens", "doc_ids"],
            )

    sort_keys = "doc_id", F.xxhash64("text")
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with StagingArea(spark) as staging:
        written_files = staging.stage(
            sorted_docs.mapInArrow(write_partition, _FILE_SCHEMA)
        )
        file_offsets = written_files.selectExpr(
            "file", "sum(n_tokens) OVER (ORDER BY task, sequence) - n_tokens AS start"
        )
        written_files.join(file_offsets, "file").drop("task", "sequence").write.parquet(
            target.path("manifest")
        )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per document; ``start`` is its token offset in the corpus.

    If ``doc_ids`` (a DataFrame with ``doc_id``) is given, only frames containing those documents are
    read; unknown and null ids match nothing. If ``packed`` is true, ``ids`` is a binary value of
    little-endian unsigned 32-bit integers instead of an array. A frame checksum mismatch fails the job.
    """
    resolve_location = make_location_resolver(spark, folder)
    manifest = prepare_session(spark).read.parquet(f"{folder}/manifest")
    if doc_ids is None:
        requests = manifest.selectExpr(
            "file", "start", "cast(NULL AS array<bigint>) AS wanted"
        )
    else:
        doc_locations = manifest.selectExpr(
            "file", "start", "explode(doc_ids) AS doc_id"
        )
        requested_docs = doc_locations.join(
            doc_ids.select("doc_id"), "doc_id", "left_semi"
        )
        requests = summarize(
            requested_docs, ["file", "start"], "collect_set(doc_id) AS wanted"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_location()
        for request in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{request['file']}") as file:
                yield from _read_documents(
                    FrameReader(file), request["start"], request["wanted"], packed
                )

    # Each row is small but represents a file read, so set an explicit partition count to prevent coalescing.
    repartitioned = requests.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "start"
    )
    ids_type = "binary" if packed else "array<int>"
    return repartitioned.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


def _rebatch_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine input batches into one batch per output file."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= _TEXT_BYTES_PER_FILE:
            yield pa.concat_batches(buffered)
            buffered = []
    if any(map(len, buffered)):
        yield pa.concat_batches(buffered)


def _build_frames(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, frame_tokens: int
) -> Iterator[bytes]:
    index = np.zeros(len(doc_ids), _INDEX_ENTRY)
    index["doc_id"], index["no_id"], index["length"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        np.diff(offsets),
    )
    for frame_id, rows in enumerate(blocks(offsets, frame_tokens)):
        index["frame"][rows] = frame_id
        yield token_ids[offsets[rows.start] : offsets[rows.stop]].tobytes()
    yield index.tobytes()


def _read_documents(
    reader: FrameReader, start: int, doc_ids: list[int] | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    index = np.frombuffer(reader[-1], _INDEX_ENTRY)
    offsets = lengths_to_offsets(index["length"])
    lengths = np.diff(offsets)
    frame_offsets = offsets[run_offsets(index["frame"])]
    selected_rows = np.arange(len(index))
    if doc_ids is not None:
        selected_rows = selected_rows[
            np.isin(index["doc_id"], doc_ids) & ~index["no_id"]
        ]
    for block in blocks(lengths_to_offsets(lengths[selected_rows]), _IDS_PER_BATCH):
        rows, chunks = selected_rows[block], []
        for frame_rows in np.split(rows, run_offsets(index["frame"][rows])[1:-1]):
            frame_id = index["frame"][frame_rows[0]]
            decompressed, (frame_start, frame_end) = (
                reader[frame_id],
                frame_offsets[frame_id : frame_id + 2],
            )
            frame_token_ids = np.frombuffer(
                decompressed, f"<u{len(decompressed) // (frame_end - frame_start)}"
            )
            chunks.append(
                frame_token_ids[
                    concat_ranges(
                        offsets[frame_rows] - frame_start, lengths[frame_rows]
                    )
                ]
            )
        token_ids = np.concatenate(chunks, dtype="<i4")
        doc_offsets = lengths_to_offsets(lengths[rows])
        yield pa.record_batch(
            {
                "doc_id": pa.array(index["doc_id"][rows], mask=index["no_id"][rows]),
                "start": start + offsets[rows],
                "n_tokens": lengths[rows],
                "ids": (
                    to_binary_array(token_ids, doc_offsets)
                    if packed
                    else pa.ListArray.from_arrays(doc_offsets, token_ids)
                ),
            }
        )
