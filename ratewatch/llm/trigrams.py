"""Convert texts to word-id trigrams using a vocabulary of any size.

The most frequent words are broadcast, so most trigrams are resolved map-side. The rest are
deferred, and their word ids are resolved by a join with the remainder of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from ratewatch.llm.arrays import lengths_to_offsets
from ratewatch.llm.frames import scratch_dir, stored, with_exclusive_prefix_sum
from ratewatch.llm.parcels import pack_records, iter_rows, unpack_records
from ratewatch.llm.tasks import Batches, map_batches, iter_text_blocks
from ratewatch.llm.words import ALPHANUMERIC_AND_PUNCTUATION, Words, split_words

START, END, UNKNOWN, FIRST_WORD = range(4)

_MAX_BROADCAST_WORD_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """Broadcast frequent words (ids below ``first_joined``) and a DataFrame of all other words."""

    frequent: Broadcast
    rare: DataFrame
    first_joined: int
    n_ids: int


@dataclass(frozen=True)
class Trigrams:
    """Rows of ``doc_id`` and ``text``, plus the packed trigrams resolved by the vocabulary join."""

    texts: DataFrame
    frequent: Broadcast
    joined: DataFrame | None = None

    def map(self, func: Callable[..., Batches], schema: str) -> DataFrame:
        """Apply ``func(doc_id, u, v, w, *features)`` in blocks, covering each trigram once.

        Only joined trigrams have features. Without ``joined``, non-broadcast words are ``UNKNOWN``.
        """
        frequent = self.frequent
        broadcast_only = self.joined is None

        def map_text_blocks(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches):
                columns = _trigrams(block, *_words_and_ids(block, frequent.value))
                if not broadcast_only:
                    _, u, v, w = columns
                    is_resolved = (u != UNKNOWN) & (v != UNKNOWN) & (w != UNKNOWN)
                    columns = [column[is_resolved] for column in columns]
                yield from func(*columns)

        def map_payloads(batches: Batches) -> Batches:
            for row in iter_rows(batches):
                yield from func(*unpack_records(row["payload"]))

        df = map_batches(self.texts, map_text_blocks, schema)
        return (
            df
            if broadcast_only
            else df.union(map_batches(self.joined, map_payloads, schema))
        )


def count_words(texts: DataFrame) -> DataFrame:
    def count_per_block(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words = split_words(block["text"], ALPHANUMERIC_AND_PUNCTUATION)
            yield pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.codes)}
            )

    partial_counts = map_batches(texts, count_per_block, "word binary, n bigint")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, n_broadcast: int, path: str) -> Vocabulary:
    """Assign each ``word`` an id by descending count ``n``, since small ids compress best."""
    is_long = length("word") > _MAX_BROADCAST_WORD_BYTES
    ranked = with_exclusive_prefix_sum(
        counts, [is_long, desc("n"), "word"], lit(1), "rank"
    )
    words = stored(
        ranked.select("word", (F.col("rank") + FIRST_WORD).alias("id")), path
    )
    frequent = words.filter(
        (F.col("id") < FIRST_WORD + n_broadcast) & ~is_long
    ).toArrow()
    frequent = frequent.sort_by("id")["word"].combine_chunks()
    broadcast_words = counts.sparkSession.sparkContext.broadcast(frequent)
    first_rare_id = FIRST_WORD + len(frequent)
    rare = words.filter(F.col("id") >= first_rare_id)
    return Vocabulary(broadcast_words, rare, first_rare_id, FIRST_WORD + words.count())


def extract_trigrams(
    texts: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    v_cols: tuple[str, ...] = (),
    w_cols: tuple[str, ...] = (),
) -> Trigrams:
    """Extract all trigrams, materialising those that need the vocabulary join under ``path``.

    Joined trigrams carry the vocabulary columns ``v_cols`` for ``v`` and ``w_cols`` for ``w`` as
    features. These are 0 for broadcast or unknown words.
    """
    frequent = vocabulary.frequent
    first_rare_id = vocabulary.first_joined
    if first_rare_id == vocabulary.n_ids:
        return Trigrams(texts, frequent)

    def pack_unresolved(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words, ids = _words_and_ids(block, frequent.value)
            missing = np.flatnonzero(ids == UNKNOWN)
            if len(missing):
                # Until the join, these placeholder ids index the block's unresolved words.
                ids[missing] = first_rare_id + np.arange(len(missing))
                _, u, v, w = columns = _trigrams(block, words, ids)
                needs_join = (
                    (u >= first_rare_id) | (v >= first_rare_id) | (w >= first_rare_id)
                )
                payload = pack_records(*(column[needs_join] for column in columns))
                keys = pa.ListArray.from_arrays(
                    [0, len(missing)], words.distinct.take(missing)
                )
                yield pa.record_batch({"payload": [payload], "words": keys})

    def resolve_ids(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            records = unpack_records(row["payload"].as_py())
            matches = row["found"].values
            doc_id, ids = records[0], records[1:]
            # Slot 0 is a sentinel for words whose ids are already resolved.
            _, v, w = slots = np.maximum(ids - first_rare_id + 1, 0)
            lookup = {
                col: np.zeros(slots.max() + 1, np.int64)
                for col in ("id", *v_cols, *w_cols)
            }
            lookup["id"][:] = UNKNOWN
            for col, values in lookup.items():
                values[matches.field("place").to_numpy() + 1] = matches.field(
                    col
                ).to_numpy()
            ids = np.where(slots > 0, lookup["id"][slots], ids)
            features = [lookup[col][v] for col in v_cols] + [
                lookup[col][w] for col in w_cols
            ]
            yield pa.record_batch({"payload": [pack_records(doc_id, *ids, *features)]})

    with scratch_dir(texts.sparkSession) as tmp_dir:
        blocks = map_batches(
            texts, pack_unresolved, "payload binary, words array<binary>"
        )
        blocks = stored(
            blocks.withColumn("block", monotonically_increasing_id()), tmp_dir
        )
        unresolved_words = blocks.select(
            "block", posexplode("words").alias("place", "word")
        )
        entries = collect_list(struct("place", "id", *v_cols, *w_cols)).alias("found")
        matches = (
            unresolved_words.join(vocabulary.rare, "word").groupBy("block").agg(entries)
        )
        enriched = blocks.join(matches, "block", "left")
        enriched = enriched.select("payload", coalesce("found", array()).alias("found"))
        joined = stored(map_batches(enriched, resolve_ids, "payload binary"), path)
    return Trigrams(texts, frequent, joined)


def _words_and_ids(
    block: pa.RecordBatch, frequent: pa.Array
) -> tuple[Words, np.ndarray]:
    """Return the block's words and the id of each distinct word (``UNKNOWN`` if not broadcast)."""
    words = split_words(block["text"], ALPHANUMERIC_AND_PUNCTUATION)
    indices = pc.index_in(frequent, words.distinct).fill_null(-1).to_numpy()
    ids = np.full(len(words.distinct), UNKNOWN, np.uint32)
    ids[indices[indices >= 0]] = FIRST_WORD + np.flatnonzero(indices >= 0)
    return words, ids


def _trigrams(
    block: pa.RecordBatch, words: Words, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return ``(doc_id, u, v, w)`` arrays with one entry per start marker, token and end marker."""
    markers = np.tile([START, END], len(block))
    w = np.insert(ids.take(words.codes), np.repeat(words.offsets, 2)[1:-1], markers)
    starts = lengths_to_offsets(words.counts + 2)[:-1]
    v = np.roll(w, 1)
    v[starts] = START
    u = np.roll(v, 1)
    u[starts] = START
    return np.repeat(block["doc_id"].to_numpy(), words.counts + 2), u, v, w
