"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document. Each row is a segment that covers a block of documents and
lists the positions of every term. This keeps posting lists short even for frequent terms, and
avoids shuffling postings during indexing or search.

A phrase lookup starts from its rarest term in the segment. That term's positions, minus its offset
in the phrase, are the candidate starts. These are then filtered against the other terms' posting
lists, rarest first.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Null
text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, floor, inline

from ratewatch.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    slices_by_size,
)
from ratewatch.llm.bit_packing import required_bit_width, pack, unpack
from ratewatch.llm.frames import (
    KEY_TYPE,
    document_key,
    stored,
    with_exclusive_prefix_sum,
)
from ratewatch.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    map_batches,
    iter_text_blocks,
    text_bytes,
)
from ratewatch.llm.words import Words, split_words

_SEGMENT_SCHEMA = (
    f"keys array<{KEY_TYPE}>, n_words array<bigint>, "
    "terms binary, frequencies binary, positions binary"
)
_CANDIDATE_BATCH_SIZE = 1 << 19


def build_index(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Index every word in the ``text`` column and write the segments to a new Parquet directory."""

    def build_segments(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words = split_words(block["text"])
            n_words = len(words.codes)
            width = required_bit_width(n_words + 1)
            postings = np.sort(words.codes.astype(np.int64) << 32 | np.arange(n_words))
            yield pa.record_batch(
                {
                    "keys": _to_single_list_array(block["key"]),
                    "n_words": _to_single_list_array(pa.array(words.counts)),
                    "terms": pc.binary_join(
                        _to_single_list_array(words.distinct), b" "
                    ),
                    "frequencies": [pack(np.bincount(words.codes), width)],
                    "positions": [pack(postings & 0xFFFFFFFF, width)],
                }
            )

    texts = documents.select(document_key().alias("key"), text_bytes())
    return stored(map_batches(texts, build_segments, _SEGMENT_SCHEMA), path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``key`` and ``n_words`` of every indexed row."""
    return index.select(inline(arrays_zip(col("keys").alias("key"), "n_words")))


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int = 13,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find document passages that match phrases from ``items`` (``item_id``, ``text``).

    Each run of ``window`` consecutive words in an item is a phrase. A shorter item is a single
    phrase, and an item without words has none. A phrase matches where its words occur in order,
    with at most ``slop`` other words in between. Overlapping matches of the same item are merged
    into a passage.

    Returns the document ``key``, ``item_id``, the word positions ``start`` and ``end`` (zero-based,
    end exclusive), and ``is_exact``, which is true if the passage contains a phrase with no words
    inserted.

    Items are broadcast in blocks of at most ``block_bytes`` of text plus one item, and the index is
    scanned once per block.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "The window must be positive, and the slop must not be negative."
        )
    items = items.select("item_id", text_bytes()).distinct()
    items = with_exclusive_prefix_sum(
        items, ["item_id", "text"], F.length("text") + 8, "bytes_before"
    )
    items = stored(
        items.withColumn("block_no", floor(col("bytes_before") / block_bytes))
    )
    block_numbers = sorted(
        n for (n,) in items.select("block_no").distinct().collect()
    ) or [0]
    blocks = (
        items.filter(items.block_no == n).select("item_id", "text")
        for n in block_numbers
    )
    return reduce(
        DataFrame.union, (_search_index(index, block, window, slop) for block in blocks)
    )


def _search_index(
    index: DataFrame, items: DataFrame, window: int, slop: int
) -> DataFrame:
    broadcast_items = index.sparkSession.sparkContext.broadcast(items.toArrow())

    def search(batches: Batches) -> Batches:
        item_ids, texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        phrases = _Phrases.of(split_words(texts), window)
        for batch in batches:
            for segment in map(_Segment.of, batch.to_struct_array()):
                doc_idx, item_idx, start, end, is_exact = segment.passages(
                    phrases, slop
                )
                yield pa.record_batch(
                    [
                        segment.keys.take(doc_idx),
                        item_ids.take(item_idx),
                        start,
                        end,
                        is_exact,
                    ],
                    names=["key", "item_id", "start", "end", "is_exact"],
                )

    id_type = items.schema["item_id"].dataType.simpleString()
    schema = (
        f"key {KEY_TYPE}, item_id {id_type}, start bigint, end bigint, is_exact boolean"
    )
    passages = stored(map_batches(index, search, schema))
    broadcast_items.destroy()
    return passages


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


@dataclass(frozen=True)
class _Phrases:
    """Query phrases: phrase ``p`` of ``item[p]`` spans ``length[p]`` words from ``first[p]``."""

    words: Words
    item: np.ndarray
    first: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int) -> _Phrases:
        length = np.minimum(words.counts, window)
        n_phrases = np.where(length > 0, words.counts - length + 1, 0)
        item_idx = parent_indices(n_phrases)
        return cls(
            words,
            item_idx,
            concat_ranges(words.offsets[:-1], n_phrases),
            length[item_idx],
        )


@dataclass(frozen=True)
class _Segment:
    """A decoded segment. ``postings`` holds sorted ``term_id << 32 | position``, then a sentinel."""

    keys: pa.Array
    document_offsets: np.ndarray
    terms: pa.Array
    term_offsets: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> _Segment:
        document_offsets = lengths_to_offsets(row["n_words"].values.to_numpy())
        n_words = int(document_offsets[-1])
        width = required_bit_width(n_words + 1)
        terms = pc.split_pattern(row["terms"], " ").values[:n_words]
        frequencies = unpack(row["frequencies"].as_py(), width, len(terms))
        postings = parent_indices(frequencies) << 32 | unpack(
            row["positions"].as_py(), width, n_words
        )
        postings = np.append(postings, 1 << 62)
        return cls(
            row["keys"].values,
            document_offsets,
            terms,
            lengths_to_offsets(frequencies),
            postings,
        )

    def passages(self, phrases: _Phrases, slop: int) -> tuple[np.ndarray, ...]:
        """Return each merged match's document index, item index, start, end and exact-match flag."""
        merged = np.zeros((4, 0), np.int64)
        for matches in self._matches(phrases, slop):
            merged = _merge_overlapping_matches(np.hstack([merged, matches]))
        item_idx, start, end, is_exact = merged
        doc_idx = self._document_at(start)
        doc_offset = self.document_offsets[doc_idx]
        return (
            doc_idx,
            item_idx,
            start - doc_offset,
            end - doc_offset,
            is_exact.astype(bool),
        )

    def _matches(self, phrases: _Phrases, slop: int) -> Iterator[np.ndarray]:
        code_to_term = (
            pc.index_in(phrases.words.distinct, self.terms).fill_null(-1).to_numpy()
        )
        term_ids = code_to_term.astype(np.int64)[phrases.words.codes]
        n_unknown = lengths_to_offsets(term_ids < 0)
        has_all_terms = (
            n_unknown[phrases.first + phrases.length] == n_unknown[phrases.first]
        )
        if not has_all_terms.any():
            return
        item_idx, first, length = (
            a[has_all_terms] for a in (phrases.item, phrases.first, phrases.length)
        )

        # One row per phrase. Short phrases are padded with their last term, which drops no matches.
        offsets = np.minimum(np.arange(length.max()), length[:, None] - 1)
        terms = term_ids[first[:, None] + offsets]
        frequency = np.diff(self.term_offsets)[terms]
        rarest_first = np.take_along_axis(offsets, frequency.argsort(axis=1), axis=1)

        for chunk in slices_by_size(
            frequency.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_idx, start = self._possible_starts(
                terms[chunk], rarest_first[chunk], slop
            )
            phrase_idx += chunk.start
            end = self._earliest_ends(terms, length, phrase_idx, start)
            n_inserted = end - start - length[phrase_idx]
            is_match = (n_inserted <= slop) & (
                self._document_at(start) == self._document_at(end - 1)
            )
            yield np.stack([item_idx[phrase_idx], start, end, n_inserted == 0])[
                :, is_match
            ]

    def _possible_starts(
        self, terms: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect offset-adjusted posting lists, letting terms shift right by up to ``slop``."""
        offset = rarest_first[:, 0]
        rarest = terms[np.arange(len(terms)), offset]
        n_postings = self.term_offsets[rarest + 1] - self.term_offsets[rarest]
        positions = (
            self.postings[concat_ranges(self.term_offsets[rarest], n_postings)]
            & 0xFFFFFFFF
        )
        phrase_idx = parent_indices(n_postings * (slop + 1))
        start = (positions[:, None] - np.arange(slop + 1)).ravel() - offset[phrase_idx]
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]

        for next_rarest in rarest_first.T:
            offset = next_rarest[phrase_idx]
            gap = (
                self._next_position(terms[phrase_idx, offset], start + offset)
                - start
                - offset
            )
            within_slop = gap <= np.where(offset > 0, slop, 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _earliest_ends(
        self,
        terms: np.ndarray,
        length: np.ndarray,
        phrase_idx: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        """Return each phrase's earliest end position by greedily matching its terms in order."""
        end = start
        for offset, term in enumerate(terms.T):
            end = np.where(
                offset < length[phrase_idx],
                self._next_position(term[phrase_idx], end) + 1,
                end,
            )
        return end

    def _next_position(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the term's first position at or after ``position``, or a past-the-end sentinel."""
        next_posting = self.postings[
            np.searchsorted(self.postings, term << 32 | position)
        ]
        return np.minimum(next_posting - (term << 32), 1 << 31)

    def _document_at(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_offsets, position, side="right") - 1


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches per item. Rows are item index, start, end and exact-match flag."""
    if matches.size == 0:
        return matches
    item_idx, start, end, is_exact = matches[:, np.lexsort(matches[1::-1])]
    max_end = np.maximum.accumulate(item_idx << 32 | end)
    first_indices, _ = find_runs(
        lengths_to_offsets((item_idx << 32 | start)[1:] >= max_end[:-1])
    )
    end, is_exact = np.maximum.reduceat([end, is_exact], first_indices, axis=1)
    return np.stack([item_idx[first_indices], start[first_indices], end, is_exact])
