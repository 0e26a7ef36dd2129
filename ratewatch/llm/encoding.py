"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratewatch.llm.words import NON_SPACE, split_words

_CACHE_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 256
_SEPARATOR = b" ~ "

# A tokenizer is treated as whitespace-insensitive if this text encodes the same whole and by word.
_PROBE_TEXT = " It's  a\tb\vc\fd\r\n\nNew York, 12 345 . ΟΔΟΣ e ́ <|endoftext|> x\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


class Encoder:
    """Tokenizer wrapper that encodes texts without truncating them or adding special tokens.

    If the tokenizer is whitespace-insensitive, each distinct word is encoded once and then served
    from a bounded cache, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        full_text_ids, per_word_ids = (
            self._each(pa.array(texts))
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self.encodes_by_word = full_text_ids.flatten().equals(per_word_ids.flatten())
        self._words = pa.array([], pa.binary())
        self._ids = self._each(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if not self.encodes_by_word:
            ids = self._each(texts)
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        words = split_words(texts, NON_SPACE, lower_case=False)
        ids = self._cached(words.distinct)
        token_counts = words.sum_by_text(ids.value_lengths().to_numpy())
        return ids.take(words.codes).flatten().to_numpy(), token_counts

    def _cached(self, words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *self._together(new_words)])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            n_retained = (len(self._words) - len(new_words)) // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return ids

    def _together(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode words in batches, using a separator token to mark the end of each word.

        Falls back to one call per word unless the separator id occurs exactly once per word.
        """
        separator_ids = self._each(pa.array([_SEPARATOR])).flatten().to_numpy()
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            joined = _SEPARATOR.join([*batch.to_pylist(), b""])
            ids = self._each(pa.array([joined])).flatten().to_numpy()
            ends = (
                np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
            )
            if len(ends) == len(batch):
                offsets = np.append(0, ends - np.arange(len(ends)))
                yield pa.ListArray.from_arrays(offsets, ids[ids != separator_ids])
            else:
                yield self._each(batch)

    def _each(self, texts: pa.Array) -> pa.ListArray:
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        )
        # Only the batch API skips computing offsets. Passing one text per call keeps it on one core.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = (encode([text])[0].ids for text in decoded)
        return pa.array(ids, pa.list_(pa.uint32()), size=len(texts))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return a per-process encoder, so that successive tasks reuse its cache."""
    return Encoder(definition)
