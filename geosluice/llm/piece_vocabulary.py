"""Load a SentencePiece model file into arrays, with the lookup tables needed to replay its BPE merges."""

from __future__ import annotations

import struct
from pathlib import Path

import numpy as np
import pyarrow as pa

from geosluice.llm.arrays import search_sorted, lengths_to_offsets
from geosluice.llm.texts import byte_pair_table, code_points
from geosluice.sources.protobuf import (
    integer,
    parse_message,
    parse_submessage,
    parse_submessages,
)

# Field numbers and enum values from the published SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10


class PieceVocabulary:
    """The vocabulary of a BPE or unigram model with byte fallback and no character normalization map."""

    def __init__(self, model_file: str) -> None:
        model = parse_message(Path(model_file).read_bytes())
        trainer = parse_submessage(model, _TRAINER)
        normalizer = parse_submessage(model, _NORMALIZER)
        entries = parse_submessages([model], _PIECES)
        kinds = np.array([integer(entry, _KIND, _NORMAL) for entry in entries])
        self.byte_ids = np.flatnonzero(kinds == _BYTE)
        model_type = integer(trainer, _MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or len(self.byte_ids) != 256
            or not set(kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            or any(normalizer.get(_CHARACTER_MAP, ()))
            or integer(trainer, _SPACE_AS_SUFFIX)
            or not integer(normalizer, _ESCAPE_SPACES, 1)
        ):
            raise ValueError(
                "the model must be BPE or unigram, with byte fallback, plain pieces and no character map"
            )
        self.by_merges = model_type == _BPE
        self.prefix = " " * integer(normalizer, _DUMMY_PREFIX, 1)
        self.squeezes_spaces = bool(integer(normalizer, _SQUEEZE_SPACES, 1))
        self.unknown = int(np.flatnonzero(kinds == _UNKNOWN)[0])

        self.texts = [
            entry[_TEXT][-1].decode().replace(SPACE_MARK, " ") for entry in entries
        ]
        self.surfaces = pa.array(map(_surface_bytes, self.texts, kinds), pa.binary())
        self.sizes = np.where(
            kinds == _NORMAL, [len(text) for text in self.texts], 1
        ).astype(np.int32)
        self.scores = np.array(
            [
                struct.unpack("<f", entry.get(_SCORE, [bytes(4)])[-1])[0]
                for entry in entries
            ]
        )
        self.scores[self.unknown] = self.scores.min() - _UNKNOWN_PENALTY
        piece_ids = {
            self.texts[piece_id]: piece_id
            for piece_id in np.flatnonzero(kinds == _NORMAL).tolist()
        }
        self._score_of = {
            text: float(self.scores[piece_id]) for text, piece_id in piece_ids.items()
        }
        self.separable = ~byte_pair_table(text.encode() for text in piece_ids) & (
            np.arange(256) >> 6 != 0b10
        )
        self.usable = (
            self._index_merges(piece_ids)
            if self.by_merges
            else np.array(list(piece_ids.values()), np.int32)
        )
        self.characters, self.offsets = code_points(
            pa.array(self.texts).take(self.usable)
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of pieces, whether BPE encodes their concatenation as exactly that pair.

        The merges of both pieces are replayed in score order, left first on a tie, until both are
        complete or a merge across their boundary takes priority.
        """
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        i = self._first_step[left]
        j = self._first_step[right]
        while len(pending):
            pair_indices, can_merge = search_sorted(
                self._pairs, self._last[i] * len(self.texts) + self._first[j]
            )
            cross_scores = self._pair_scores[pair_indices]
            left_scores = self._next_score[i]
            right_scores = self._next_score[j]
            crosses_boundary = (
                can_merge
                & (cross_scores > left_scores)
                & (cross_scores >= right_scores)
            )
            is_separate[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            pending = pending[active]
            i = (i + (left_scores >= right_scores))[active]
            j = (j + (left_scores < right_scores))[active]
        return is_separate

    def pair_stays_apart(self, left: int, right: int) -> bool:
        """Evaluate :meth:`stay_apart` for a single pair."""
        pair = [self.texts[left], self.texts[right]]
        return (
            self.unknown in (left, right)
            or self._merge_steps("".join(pair))[-1][0] == pair
        )

    def _merge_steps(self, text: str) -> list[tuple[list[str], float]]:
        """Return the symbols before each merge with that merge's score, followed by the final symbols."""
        symbols, steps = list(text), []
        while True:
            scores = [
                self._score_of.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            steps.append((symbols, best_score := max(scores, default=-np.inf)))
            if best_score == -np.inf:
                return steps
            i = scores.index(best_score)
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]

    def _index_merges(self, piece_ids: dict[str, int]) -> np.ndarray:
        """Index each piece's merge history and return the ids of the pieces reachable by merging."""
        if not set("".join(piece_ids)) <= piece_ids.keys():
            raise ValueError("every character of a piece must be a piece")
        histories = [[(self.unknown, self.unknown, -np.inf)]] * len(self.texts)
        reachable, pair_scores = [], {-1: -np.inf}
        for text, piece_id in piece_ids.items():
            steps = self._merge_steps(text)
            histories[piece_id] = [
                (piece_ids[symbols[0]], piece_ids[symbols[-1]], score)
                for symbols, score in steps
            ]
            if len(steps[-1][0]) == 1:
                reachable.append(piece_id)
            for split in range(1, len(text)):
                if text[:split] in piece_ids and text[split:] in piece_ids:
                    pair_scores[
                        piece_ids[text[:split]] * len(self.texts)
                        + piece_ids[text[split:]]
                    ] = self._score_of[text]
        self._first_step = lengths_to_offsets([len(history) for history in histories])
        self._first, self._last, self._next_score = map(
            np.array, zip(*(step for history in histories for step in history))
        )
        self._pairs, self._pair_scores = map(
            np.array, zip(*sorted(pair_scores.items()))
        )
        return np.array(reachable, np.int32)


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {_NORMAL: text, _UNKNOWN: _UNKNOWN_SURFACE}.get(kind, "").encode()
