"""Vectorised word tokenization for blocks of UTF-8 text."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ratewatch.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    lengths_to_offsets,
    parent_indices,
)


def _build_byte_class_table(*classes: bytes) -> bytes:
    """Build a translation table from each byte to its 1-based class id, or 0 if unclassified."""
    class_ids = {
        byte: i for i, members in enumerate(classes, start=1) for byte in members
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# Byte class tables for split_words. All non-ASCII characters are treated as letters.
ALPHANUMERIC = _build_byte_class_table(_WORD_BYTES)
ALPHANUMERIC_AND_PUNCTUATION = _build_byte_class_table(
    _WORD_BYTES, string.punctuation.encode()
)
NON_SPACE = _build_byte_class_table(
    bytes(set(range(256)) - set(string.whitespace.encode()))
)


@dataclass(frozen=True)
class Words:
    """The words of multiple texts, flattened and dictionary-encoded.

    Word ``i`` is ``distinct[codes[i]]``, and text ``t`` has words ``offsets[t]:offsets[t + 1]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one integer per distinct word) over the words of each text."""
        return np.diff(lengths_to_offsets(word_values[self.codes])[self.offsets])


def split_words(
    texts: pa.Array, classes: bytes = ALPHANUMERIC, lower_case: bool = True
) -> Words:
    """Split texts into maximal runs of same-class bytes. ``lower_case`` affects ASCII only."""
    data, text_offsets = strings_to_buffers(texts)
    raw = data.tobytes().lower() if lower_case else data.tobytes()
    class_ids = np.frombuffer(raw.translate(classes), np.uint8)

    is_boundary = np.ones(len(class_ids) + 1, bool)
    np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = class_ids[boundaries[:-1]] != 0

    words = buffers_to_strings(np.frombuffer(raw, np.uint8), boundaries).filter(is_word)
    return Words.of(words, np.searchsorted(boundaries[:-1][is_word], text_offsets))
