"""Utilities for processing a text column as bytes, code points or words in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosluice.llm.arrays import (
    GOLDEN,
    blocks,
    lengths_to_offsets,
    parent_indices,
    mix64,
)
from geosluice.session import prepare_session

BLOCK_BYTES = 1 << 18

_INVERSE_GOLDEN = np.uint64(pow(int(GOLDEN), -1, 1 << 64))


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select only the id and sanitized text, so other columns cannot collide with intermediate ones."""
    prepare_session(docs.sparkSession)
    return docs.select(
        F.col(id_col).cast("bigint").alias(id_col), sanitize_text("text").alias("text")
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of whole texts in an Arrow UDF. It must return one value per text."""

    def map_blocks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[rows]) for rows in blocks(utf8_buffers(texts)[1], block_bytes)]
        )
        # Python workers are reused across jobs and would otherwise retain this job's peak memory.
        pa.default_memory_pool().release_unused()
        return results

    prepare_session(SparkSession.active())
    return F.arrow_udf(map_blocks, return_type)(sanitize_text(text))


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` bytes of ``text``, or a single row."""
    for batch in batches:
        for rows in blocks(utf8_buffers(batch["text"])[1], max_bytes):
            yield batch[rows]


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per slice of ``data`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts, and the per-text offsets."""
    codes = np.frombuffer(
        str(utf8_buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return codes, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def lowercase_code_points(
    texts: pa.Array, keep_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and offsets. Zero replaces rejected characters and terminates each text."""
    codes, offsets = code_points(texts)
    codes = codes.astype(np.intp)
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(unique_codes.max(initial=0) + 1, np.uint32)
    lookup[unique_codes] = [
        (ord(char.lower()[0]) or 0xFFFD) if keep_char(char) else 0
        for char in map(chr, unique_codes)
    ]
    return np.insert(lookup.take(codes), offsets[1:], 0), offsets + np.arange(
        len(offsets)
    )


def word_hashes(
    texts: pa.Array, is_word_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased run of word characters, and the per-text offsets."""
    codes, offsets = lowercase_code_points(texts, is_word_char)
    is_word_start = codes != 0
    is_word_start[1:] &= codes[:-1] == 0
    starts = np.flatnonzero(is_word_start)
    # Use one polynomial hash per block; dividing by the power at a word's start makes it position-independent.
    terms = np.cumprod(np.broadcast_to(GOLDEN, len(codes))) * codes
    inverse_powers = np.cumprod(np.broadcast_to(_INVERSE_GOLDEN, len(codes)))
    return mix64(
        np.add.reduceat(terms, starts) * inverse_powers[starts]
    ), np.searchsorted(starts, offsets)


def byte_pair_table(strings: Iterable[bytes]) -> np.ndarray:
    """Return a 256x256 boolean table marking the byte pairs that are adjacent in any of the strings."""
    data, offsets = utf8_buffers(pa.array(strings, pa.binary()))
    table = np.zeros((256, 256), bool)
    same_string = np.diff(parent_indices(offsets)) == 0
    table[data[:-1][same_string], data[1:][same_string]] = True
    return table


def encode_by_word(
    texts: pa.Array, can_split: np.ndarray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of each text, calling ``encode`` only on blocks of distinct words.

    Texts are split into words wherever ``can_split[byte, next byte]`` says tokenization is unaffected.
    """
    data, offsets = utf8_buffers(texts)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = can_split[data[:-1], data[1:]]
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries).astype(np.int32)
    words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
    encoded = [
        encode(words.dictionary[rows])
        for rows in blocks(utf8_buffers(words.dictionary)[1], 2 * BLOCK_BYTES)
    ]
    ids = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded]).take(
        words.indices
    )
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(boundaries, offsets.astype(np.int32))),
        ids.values,
    )
