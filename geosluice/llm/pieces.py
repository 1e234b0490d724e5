"""SentencePiece encoding and decoding using suffix arrays, with output identical to the reference library.

The distinct words of a batch are concatenated and indexed by a suffix array. Binary search finds
each piece's range of occurrences. These form the edges of a lattice, which are sorted by position
and relaxed for all words at once. A unigram model selects the edge with the best path score. BPE
has no such score, so an edge is selected if no merge would cross its boundary with the selected
piece ending at its start. This works because a sequence is the BPE encoding if and only if every
adjacent pair of pieces remains separate.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from geosluice.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from geosluice.llm.piece_vocabulary import SPACE_MARK, PieceVocabulary
from geosluice.llm.texts import (
    to_binary_array,
    code_points,
    encode_by_word,
    map_texts,
    utf8_buffers,
)
from geosluice.session import prepare_session

# Each distinct word is encoded once per block, so larger blocks are faster but use more memory.
_BLOCK_BYTES = 8 << 20
# Few words are longer than this, so a scalar loop is faster for edges beyond this depth.
_MAX_VECTORIZED_DEPTH = 48
_ROWS_PER_DECODE = 256


def encode(text: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Encode the whole text as piece ids, without BOS or EOS tokens. Null or empty text produces no ids."""
    return map_texts(
        text, partial(encode_texts, vocabulary), "array<int>", _BLOCK_BYTES
    )


def decode(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of piece ids to text. A null array decodes to an empty string.

    Control ids are skipped. Null and out-of-vocabulary ids decode as the unknown piece,
    and byte pieces that are not valid UTF-8 decode as U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decode_ids(vocabulary, id_lists)

    prepare_session(SparkSession.active())
    return F.make_valid_utf8(F.arrow_udf(decode_batch, "binary")(ids).cast("string"))


def encode_and_verify(text: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Return a struct of the ``ids`` and a ``round_trip`` flag for whether they decode to the original text.

    The round trip fails if the model collapses spaces, or if the text contains U+2581, the space marker.
    """

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = encode_texts(vocabulary, texts)
        chunks = (
            slice(start, start + _ROWS_PER_DECODE)
            for start in range(0, len(texts), _ROWS_PER_DECODE)
        )
        matches = [
            pc.equal(decode_ids(vocabulary, ids[chunk]), texts[chunk].cast(pa.binary()))
            for chunk in chunks
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.concat_arrays(matches)], ["ids", "round_trip"]
        )

    return map_texts(
        text,
        encode_and_verify_batch,
        "ids array<int>, round_trip boolean",
        _BLOCK_BYTES,
    )


def encode_texts(vocabulary: PieceVocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode each text in a batch as a list of piece ids."""
    texts = texts.cast(pa.string())
    if vocabulary.squeezes_spaces:
        texts = pc.utf8_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
    prefixes = pc.if_else(pc.equal(texts, ""), "", vocabulary.prefix)
    texts = pc.binary_join_element_wise(
        prefixes, pc.replace_substring(texts, SPACE_MARK, " "), ""
    )
    return encode_by_word(
        texts, vocabulary.separable, partial(_encode_words, vocabulary)
    )


def decode_ids(vocabulary: PieceVocabulary, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of piece ids to bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(vocabulary.texts)), ids, vocabulary.unknown)
    data, piece_offsets = utf8_buffers(vocabulary.surfaces.take(ids))
    offsets = piece_offsets[
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    texts = to_binary_array(data, offsets)
    strip_mask = offsets[:-1] < offsets[1:]
    if vocabulary.prefix:
        starts = offsets[:-1][strip_mask]
        first_ids = ids[np.searchsorted(piece_offsets, starts, "right") - 1]
        strip_mask[strip_mask] = (data[starts] == ord(" ")) & ~np.isin(
            first_ids, [vocabulary.unknown, *vocabulary.byte_ids]
        )
        return pc.if_else(strip_mask, pc.binary_replace_slice(texts, 0, 1, b""), texts)
    return texts


def build_suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` characters.

    Each pass packs as many ranks from the previous pass as fit into one integer sort key.
    """
    ranks = np.cumsum(np.bincount(codes) > 0).take(codes)
    sorted_depth = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        keys = np.zeros(len(codes), np.int64)
        ranks_per_key = min(63 // rank_bits, -(-depth // sorted_depth))
        for offset in range(0, ranks_per_key * sorted_depth, sorted_depth):
            keys <<= rank_bits
            keys[: max(len(codes) - offset, 0)] |= ranks[offset:]
        order = np.argsort(keys)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return order.astype(np.int32)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)


def occurrence_ranges(
    codes: np.ndarray,
    suffixes: np.ndarray,
    pattern_codes: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array index of each pattern's first match, and its match count."""
    sizes = np.diff(offsets)
    text = np.concatenate([codes.astype(np.int32), np.full(sizes.max(), -1, np.int32)])
    bounds = np.repeat([[0], [len(suffixes)]], len(sizes), axis=1)
    for depth in range(sizes.max()):
        active = np.flatnonzero((bounds[0] < bounds[1]) & (sizes > depth))
        # Search for both bounds at once: the upper bound of a code point is the lower bound of the next.
        targets = pattern_codes[offsets[active] + depth].astype(np.int32) + np.array(
            [[0], [1]], np.int32
        )
        low = bounds[[0, 0]][:, active]
        high = bounds[[1, 1]][:, active]
        while (searching := low < high).any():
            middle = (low + high) >> 1
            below = searching & (
                text.take(suffixes.take(middle, mode="clip") + depth) < targets
            )
            low = np.where(below, middle + 1, low)
            high = np.where(below, high, middle)
        bounds[:, active] = low
    return bounds[0], bounds[1] - bounds[0]


def _encode_words(vocabulary: PieceVocabulary, words: pa.Array) -> pa.ListArray:
    codes, offsets = code_points(words)
    relax = _relax_by_merges if vocabulary.by_merges else _relax_by_score
    winners = np.zeros(len(codes) + 1, np.int32)
    relax(vocabulary, *_build_lattice_edges(vocabulary, codes, offsets), winners)

    is_end = np.zeros(len(winners), bool)
    positions = offsets[1:]
    starts = offsets[:-1]
    while len(positions):
        is_end[positions] = True
        positions = positions - vocabulary.sizes[winners[positions]]
        positions, starts = positions[positions > starts], starts[positions > starts]
    ends = np.flatnonzero(is_end)

    ids = winners[ends]
    token_counts = np.ones(len(ends), np.int64)
    is_unknown = ids == vocabulary.unknown
    fallback_bytes, byte_offsets = utf8_buffers(
        pa.array(map(chr, codes[ends[is_unknown] - 1]), pa.string())
    )
    token_counts[is_unknown] = np.diff(byte_offsets)
    ids = ids.repeat(token_counts)
    ids[is_unknown.repeat(token_counts)] = vocabulary.byte_ids[fallback_bytes]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(token_counts)[np.searchsorted(ends, offsets, "right")], ids
    )


def _build_lattice_edges(
    vocabulary: PieceVocabulary, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the piece id, start, end and depth (position within the word) of every match, sorted by depth.

    Out-of-vocabulary characters match the unknown piece.
    """
    suffixes = build_suffix_array(codes, vocabulary.sizes.max())
    range_starts, counts = occurrence_ranges(
        codes, suffixes, vocabulary.characters, vocabulary.offsets
    )
    known_chars = vocabulary.characters[
        vocabulary.offsets[:-1][np.diff(vocabulary.offsets) == 1]
    ]
    unknown_positions = np.flatnonzero(~np.isin(codes, known_chars))
    starts = np.concatenate(
        [suffixes[concat_ranges(range_starts, counts)], unknown_positions],
        dtype=np.int32,
    )
    pieces = np.append(vocabulary.usable, np.int32(vocabulary.unknown)).repeat(
        np.append(counts, len(unknown_positions))
    )

    lengths = np.diff(offsets)
    ends = starts + vocabulary.sizes[pieces]
    within_word = np.flatnonzero(
        ends <= offsets[1:].astype(np.int32).repeat(lengths)[starts]
    )
    depths = concat_ranges(np.zeros_like(lengths), lengths).astype(
        np.min_scalar_type(lengths.max())
    )[starts[within_word]]
    order = np.argsort(depths, kind="stable")
    edge_indices = within_word[order]
    return pieces[edge_indices], starts[edge_indices], ends[edge_indices], depths[order]


def _relax_by_merges(
    vocabulary: PieceVocabulary,
    pieces: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    depths: np.ndarray,
    winners: np.ndarray,
) -> None:
    level_offsets = run_offsets(depths)[: _MAX_VECTORIZED_DEPTH + 1]
    winners[ends[: level_offsets[1]]] = pieces[: level_offsets[1]]
    for level in map(slice, level_offsets[1:], level_offsets[2:]):
        pairs = pa.array(
            winners[starts[level]].astype(np.int64) << 32 | pieces[level]
        ).dictionary_encode()
        distinct_pairs = pairs.dictionary.to_numpy()
        is_valid = vocabulary.stay_apart(
            distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF
        )[pairs.indices.to_numpy()]
        winners[ends[level][is_valid]] = pieces[level][is_valid]
    is_valid_pair = cache(vocabulary.pair_stays_apart)
    for piece, start, end in zip(
        *(memoryview(column[level_offsets[-1] :]) for column in (pieces, starts, ends))
    ):
        if is_valid_pair(winners.item(start), piece):
            winners[end] = piece


def _relax_by_score(
    vocabulary: PieceVocabulary,
    pieces: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    depths: np.ndarray,
    winners: np.ndarray,
) -> None:
    level_offsets = run_offsets(depths)
    best_scores = np.full(len(winners), -np.inf)
    for level in map(slice, level_offsets, level_offsets[1:]):
        scores = vocabulary.scores[pieces[level]] + (
            best_scores[starts[level]] if level.start else 0
        )
        is_better = scores > best_scores[ends[level]]
        best_scores[ends[level][is_better]], winners[ends[level][is_better]] = (
            scores[is_better],
            pieces[level][is_better],
        )
