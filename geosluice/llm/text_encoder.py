"""The ids that the ``tokenizers`` library gives, without encoding the same word over and over."""

from __future__ import annotations

import os
from itertools import count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from geosluice.llm.arrays import lengths_to_offsets
from geosluice.llm.texts import (
    to_binary_array,
    byte_pair_table,
    encode_by_word,
    utf8_buffers,
)

_WORDS_PER_STRING = 64


class TextEncoder:
    """A tokenizer that never truncates, pads or adds special tokens.

    A plain byte-level tokenizer is shown each distinct word of a block once. Any other kind
    gets the whole texts.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(tokenizer.get_vocab().values())
        self._separable = None
        if _is_plain_byte_level(tokenizer):
            added = {
                number: token.content.encode()
                for number, token in tokenizer.get_added_tokens_decoder().items()
            }
            tokens = _token_bytes(tokenizer) | added
            self._sizes = np.array(
                [len(tokens.get(number, b"")) for number in range(self.largest_id + 1)]
            )
            letter = np.array([bytes([value]).isalpha() for value in range(256)])
            byte = np.arange(256)
            after_letters = np.outer(letter, ~letter & (byte < 128))
            before_space = np.outer(byte > ord(" "), byte == ord(" "))
            self._separable = (after_letters | before_space) & ~byte_pair_table(
                tokens.values()
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        # A task has one core, whereas the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._separable is not None:
            return encode_by_word(texts, self._separable, self._encode_words)
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array([np.array(own, np.int32) for own in ids], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Run together the words that the tokenizer will part again, and find them by their bytes."""
        data, offsets = utf8_buffers(words)
        breaks = np.concatenate(
            [
                [True],
                ~self._separable[data[offsets[1:-1] - 1], data[offsets[1:-1]]],
                [True],
            ]
        )
        breaks[::_WORDS_PER_STRING] = True
        strings = to_binary_array(data, offsets[breaks]).view(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.concatenate([encoding.ids for encoding in encodings], dtype=np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets), ids
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and set(splitter.alphabet()) <= tokenizer.get_vocab().keys()
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> dict[int, bytes]:
    """A byte-level vocabulary spells a visible byte as itself, and the others from U+0100 on."""
    alphabet = set(tokenizer.pre_tokenizer.alphabet())
    stand_ins = dict(
        zip(count(256), (value for value in range(256) if chr(value) not in alphabet))
    )
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return {
        number: token.translate(stand_ins).encode("latin-1", "replace")
        for token, number in vocabulary.items()
    }
