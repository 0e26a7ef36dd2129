"""A sharded trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

With counts c, discounts D, and ``backoff(u v)`` the discounted fraction of a context's count::

    P(w | u v) = (c(u v w) - D) / c(u v) + backoff(u v) * P(w | v)
               = backoff(u v) * (boost(u v w) + P(w | v))

Counts are sharded by bigram hash to avoid skew from frequent words. The shard for ``v w`` stores
``boost(u v w)`` for every ``u``, which also gives the continuation count of ``v w``, and
``backoff(v w)``, which is needed to score the next word. Scoring a text therefore takes one shard
lookup per trigram, followed by a sum. Per-word statistics are broadcast for frequent words only;
for all other words they are joined onto the trigrams and shuffled with them.

Tokens are runs of letters and digits, with A to Z lower-cased, and runs of ASCII punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    least,
    lit,
    nullif,
    xxhash64,
)

from ratewatch.llm.arrays import (
    parent_indices,
    concat_ranges,
    find_runs,
    splitmix64_hash,
)
from ratewatch.llm.frames import scratch_dir, stored
from ratewatch.llm.parcels import (
    KeyIndex,
    map_shards,
    pack_records,
    iter_rows,
    split_by_shard,
    sum_by_key,
    sum_records,
    merge_packed_records,
    unpack_records,
)
from ratewatch.llm.tasks import Batches, map_batches, text_bytes
from ratewatch.llm.trigrams import (
    END,
    FIRST_WORD,
    START,
    UNKNOWN,
    Trigrams,
    Vocabulary,
    build_vocabulary,
    extract_trigrams,
    count_words,
)
from ratewatch.operators.grouping import broadcast_if_small
from ratewatch.sources.tables import create_local_df

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SHARD_BLOCK_SCHEMA = "shard bigint, kind bigint, payload binary"
_COUNTS, _BOOSTS, _BACKOFFS, _QUESTIONS = range(4)
_SUM_COLUMNS = ("log_probability", "n_predicted", "n_tokens")

# Per-word statistics: the total continuation count of the bigrams starting with the word, how many
# of those have counts of 1, 2 and 3+, and the number of bigrams ending with the word.
_AS_CONTEXT = ("total", "n_once", "n_twice", "n_more")
_AS_NEXT = ("n_ended",)
_WORD_STAT_COLUMNS = (*_AS_CONTEXT, *_AS_NEXT)

# Floats are encoded as integer multiples of this unit, so that sums are order-independent.
_FIXED_POINT_UNIT = 2.0**-24
_NULL_ID_SENTINEL = -(1 << 63)

_DOCUMENT_SAMPLING_INTERVAL = 32
_LOOKUPS_PER_TASK = 1 << 24


@dataclass(frozen=True)
class LowerOrderModel:
    """The bigram and unigram levels of the model.

    ``figures`` has one row of word statistics per broadcast id, and a final zero row for other ids.
    ``even_share`` is the discounted unigram mass redistributed to each id except the start token.
    ``unknown_share`` is the fraction of the unknown-token probability assigned to each
    out-of-vocabulary token.
    """

    figures: np.ndarray
    bigram_discounts: np.ndarray
    unigram_discounts: np.ndarray
    n_pairs: int
    even_share: float
    unknown_share: float

    def probability(
        self,
        v: np.ndarray,
        w: np.ndarray,
        continuations: np.ndarray,
        joined_stats: np.ndarray,
    ) -> np.ndarray:
        """Compute ``P(w | v)``, given the number of distinct words that precede ``v w``.

        ``joined_stats`` holds the statistics of the non-broadcast words, if there are any.
        """
        v_stats, w_stats = (
            self.figures.take(ids, axis=0, mode="clip").T for ids in (v, w)
        )
        stats = np.array([*v_stats[:-1], w_stats[-1]], np.int64)
        total, n_once, n_twice, n_more, n_ended = (
            stats + joined_stats if len(joined_stats) else stats
        )
        weight = (
            n_ended - self.unigram_discounts[np.minimum(n_ended, 3)] + self.even_share
        )
        discounts = self.bigram_discounts
        discounted_count = continuations - discounts[np.minimum(continuations, 3)]
        backoff_mass = (
            discounts[1] * n_once + discounts[2] * n_twice + discounts[3] * n_more
        )
        unigram_prob = weight / max(self.n_pairs, 1)
        return np.where(
            total > 0,
            (discounted_count + backoff_mass * unigram_prob) / np.maximum(total, 1),
            unigram_prob,
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """The vocabulary with word statistics, broadcast :class:`LowerOrderModel`, and shard blocks."""

    vocabulary: Vocabulary
    lower_orders: Broadcast
    shards: DataFrame
    n_shards: int


def fit_kneser_ney(
    documents: DataFrame,
    min_count: int = 2,
    *,
    tokens_per_shard: int = 1 << 20,
    min_shards: int = 48,
    broadcast_words: int = 1 << 20,
) -> KneserNeyModel:
    """Fit the model on all trigrams in ``text``; null and empty texts count as empty documents.

    The vocabulary contains the tokens that occur at least ``min_count`` times. The rest map to a
    single unknown token, whose probability is split evenly among them and one unseen token so that
    gibberish does not get a low perplexity. With no training text, the distribution is uniform.

    Up to ``broadcast_words`` frequent words are looked up in memory and the rest with a join. This
    trades memory for speed and does not affect scores.
    """
    spark = documents.sparkSession
    with scratch_dir(spark) as words_dir:
        with scratch_dir(spark) as counts_dir:
            with scratch_dir(spark) as texts_dir:
                texts = documents.select(lit(0).alias("doc_id"), text_bytes())
                texts = stored(texts, f"{texts_dir}/texts")
                word_counts = stored(count_words(texts), f"{texts_dir}/words")
                vocab_counts = word_counts.filter(col("n") >= min_count)
                vocabulary = build_vocabulary(
                    vocab_counts, broadcast_words, f"{words_dir}/ids"
                )
                n_tokens, n_distinct = word_counts.agg(F.sum("n"), F.count("*")).first()
                n_shards = max(
                    min_shards, math.ceil((n_tokens or 0) / tokens_per_shard)
                )
                trigrams = extract_trigrams(texts, vocabulary, f"{texts_dir}/joined")
                counts = stored(
                    _count_trigrams(trigrams, n_shards), f"{counts_dir}/trigrams"
                )
            counts_of_counts = counts.agg(
                *(F.sum(col("n_with_count")[i]) for i in range(4))
            )
            discounts = modified_discounts([n or 0 for n in counts_of_counts.first()])
            shards = stored(_boosts_and_backoffs(counts, discounts, n_shards))
        word_stats = stored(
            _compute_word_stats(shards, n_shards), f"{words_dir}/figures"
        )
        n_unknown = n_distinct - (vocabulary.n_ids - FIRST_WORD)
        lower_orders = spark.sparkContext.broadcast(
            _fit_lower_orders(word_stats, vocabulary, n_unknown)
        )
        rare_words = stored(
            vocabulary.rare.join(word_stats.select("id", *_WORD_STAT_COLUMNS), "id")
        )
    return KneserNeyModel(
        replace(vocabulary, rare=rare_words), lower_orders, shards, n_shards
    )


def compute_perplexities(
    documents: DataFrame, model: KneserNeyModel, n_passes: int = 3
) -> DataFrame:
    """Return ``n_tokens`` and ``perplexity`` per ``doc_id``; perplexity includes the end token.

    A null or empty text is scored as just the end token. Rows with the same id, including null,
    are scored as one document. Shards are processed in ``n_passes`` passes, which reduces peak
    shuffle storage at the cost of reading the texts once per pass.
    """
    texts = documents.select(
        coalesce("doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id"), text_bytes()
    )
    n_replicas = _estimate_shard_replicas(texts, model)
    pass_masks = (np.arange(model.n_shards) % n_passes == i for i in range(n_passes))
    with scratch_dir(documents.sparkSession) as tmp_dir:
        trigrams = extract_trigrams(
            texts, model.vocabulary, tmp_dir, _AS_CONTEXT, _AS_NEXT
        )
        partial_sums = [
            stored(_score_trigrams(trigrams, model, n_replicas * mask))
            for mask in pass_masks
        ]
    return _sum_by_document(reduce(DataFrame.union, partial_sums)).select(
        nullif("doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id"),
        "n_tokens",
        exp(-col("log_probability") * _FIXED_POINT_UNIT / col("n_predicted")).alias(
            "perplexity"
        ),
    )


def modified_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    n = np.array(counts_of_counts, float)
    if n.all():
        counts = np.arange(1, 4)
        discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (discounts > 0).all():
            return np.array([0.0, *discounts])
    return np.array([0.0, *FALLBACK_DISCOUNTS])


def _hash_to_shard(first: np.ndarray, second: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each bigram to a shard using multiplicative hashing."""
    bigram_hash = first.astype(np.uint32) * np.uint32(0x85EBCA6B) ^ second.astype(
        np.uint32
    )
    return (bigram_hash * np.uint32(0x9E3779B1) >> 1) // np.uint32(
        2**31 // n_shards + 1
    )


def _pack_shard_blocks(
    kind: int, records: Sequence[np.ndarray], n_shards: int
) -> Batches:
    """Pack key columns and a final value column into blocks, sharded by the first two keys."""
    rows = [
        {
            "shard": shard,
            "kind": kind,
            "payload": pack_records(*(column[indices] for column in records)),
        }
        for shard, indices in split_by_shard(
            _hash_to_shard(*records[:2], n_shards), *records[:-1]
        )
    ]
    return [pa.RecordBatch.from_pylist(rows)] if rows else []


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _FIXED_POINT_UNIT).astype(np.int64)


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5]


def _count_trigrams(trigrams: Trigrams, n_shards: int) -> DataFrame:
    """Count trigrams, returning one block of ``u v w`` keys and counts per shard."""

    def count_batch(
        _: np.ndarray, u: np.ndarray, v: np.ndarray, w: np.ndarray
    ) -> Batches:
        indices = np.flatnonzero(w != START)
        records = sum_records(u[indices], v[indices], w[indices], np.ones_like(indices))
        return _pack_shard_blocks(_COUNTS, records, n_shards)

    def merge_counts(_: int, rows: Iterator[dict]) -> Batches:
        *keys, counts = merge_packed_records(row["payload"] for row in rows)
        payload = pack_records(*keys, counts)
        yield pa.record_batch(
            {"payload": [payload], "n_with_count": [_counts_of_counts(counts)]}
        )

    partial_counts = trigrams.map(count_batch, _SHARD_BLOCK_SCHEMA)
    return map_shards(
        partial_counts, merge_counts, "payload binary, n_with_count array<bigint>"
    )


def _boosts_and_backoffs(
    counts: DataFrame, discounts: np.ndarray, n_shards: int
) -> DataFrame:
    """Build up to two blocks per shard: boosts keyed by ``v w u`` and log backoffs by ``v w``."""

    def estimate_weights(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            u, v, w, count = unpack_records(row["payload"])
            starts, lengths = find_runs(u, v)
            discount = discounts[np.minimum(count, 3)]
            backoff_mass = np.add.reduceat(discount, starts)
            total = np.add.reduceat(count, starts)
            boost = ((count - discount) / np.repeat(backoff_mass, lengths)).astype(
                np.float32
            )
            yield from _pack_shard_blocks(
                _BOOSTS, (v, w, u, boost.view(np.int32)), n_shards
            )
            penalty = -_to_fixed_point(np.log(backoff_mass / total))
            yield from _pack_shard_blocks(
                _BACKOFFS, (u[starts], v[starts], penalty), n_shards
            )

    def merge_blocks(shard: int, rows: Iterator[dict]) -> Batches:
        payloads_by_kind = {}
        for row in rows:
            payloads_by_kind.setdefault(row["kind"], []).append(row["payload"])
        for kind, payloads in payloads_by_kind.items():
            payload = pack_records(*merge_packed_records(payloads))
            yield pa.record_batch(
                {"shard": [shard], "kind": [kind], "payload": [payload]}
            )

    return map_shards(
        map_batches(counts.select("payload"), estimate_weights, _SHARD_BLOCK_SCHEMA),
        merge_blocks,
        _SHARD_BLOCK_SCHEMA,
    )


def _compute_word_stats(shards: DataFrame, n_shards: int) -> DataFrame:
    """Compute statistics per word ``id`` from the bigram continuation counts.

    ``tallies`` holds seven counters. Index 0 sums the counts of the bigrams starting with the word.
    Indices 1 to 5 give how many of those bigrams have that count, where 5 means 5 or more. Index 6
    is the number of bigrams ending with the word.
    """

    def compute_partial_stats(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            bigrams = unpack_records(row["payload"])[:2]
            starts, continuations = find_runs(*bigrams)
            v, w = bigrams[:, starts]
            ones = np.ones_like(v)
            updates = [
                (v, 0, continuations),
                (v, np.minimum(continuations, 5), ones),
                (w, 6, ones),
            ]
            for word, counter_index, increment in updates:
                records = sum_records(
                    np.zeros_like(word), word, counter_index * ones, increment
                )
                yield from _pack_shard_blocks(_COUNTS, records, n_shards)

    def merge_stats(_: int, rows: Iterator[dict]) -> Batches:
        _, word, counter_index, totals = merge_packed_records(
            row["payload"] for row in rows
        )
        starts, lengths = find_runs(word)
        counters = np.zeros((len(starts), 7), np.int64)
        counters[parent_indices(lengths), counter_index] = totals
        counter_lists = pa.ListArray.from_arrays(
            np.arange(0, counters.size + 1, 7), counters.ravel()
        )
        yield pa.record_batch({"id": word[starts], "tallies": counter_lists})

    partial_stats = map_batches(
        shards.filter(col("kind") == _BOOSTS),
        compute_partial_stats,
        _SHARD_BLOCK_SCHEMA,
    )
    n = col("tallies")
    stat_columns = dict(
        zip(_WORD_STAT_COLUMNS, [n[0], n[1], n[2], n[3] + n[4] + n[5], n[6]])
    )
    return map_shards(
        partial_stats, merge_stats, "id bigint, tallies array<bigint>"
    ).withColumns(stat_columns)


def _fit_lower_orders(
    word_stats: DataFrame, vocabulary: Vocabulary, n_unknown: int
) -> LowerOrderModel:
    """Estimate the discounts from all words and collect the statistics of the broadcast words."""
    n_ended = col("n_ended")
    bigram_counts_of_counts, unigram_counts_of_counts, n_bigrams = word_stats.agg(
        array([F.sum(col("tallies")[count]) for count in range(1, 5)]),
        array([count_if(least(n_ended, lit(5)) == count) for count in range(1, 6)]),
        F.sum(n_ended),
    ).first()
    bigram_discounts = modified_discounts([n or 0 for n in bigram_counts_of_counts])
    unigram_discounts = modified_discounts(unigram_counts_of_counts[:4])
    backoff_mass = unigram_discounts[[1, 2, 3, 3, 3]] @ unigram_counts_of_counts

    frequent_stats = word_stats.filter(col("id") < vocabulary.first_joined).select(
        "id", *_WORD_STAT_COLUMNS
    )
    ids, *columns = (column.to_numpy() for column in frequent_stats.toArrow().columns)
    max_value = max(column.max(initial=0) for column in columns)
    table = np.zeros(
        (vocabulary.first_joined + 1, len(columns)), np.min_scalar_type(max_value)
    )
    table[ids] = np.transpose(columns)
    shares = (backoff_mass or 1.0) / (vocabulary.n_ids - 1), 1 / (n_unknown + 1)
    return LowerOrderModel(
        table, bigram_discounts, unigram_discounts, n_bigrams or 0, *shares
    )


def _estimate_shard_replicas(texts: DataFrame, model: KneserNeyModel) -> np.ndarray:
    """Estimate each shard's replica count, so that lookups on hot shards are split across tasks.

    Load is estimated from a sample of the documents, using only the broadcast vocabulary. This
    affects how work is distributed, but not the scores.
    """
    n_shards = model.n_shards

    def count_lookups(*columns: np.ndarray) -> Batches:
        *_, v, w = columns
        shards, counts = np.unique(_hash_to_shard(v, w, n_shards), return_counts=True)
        yield pa.record_batch({"shard": shards.astype(np.int64), "n": counts})

    sample = texts.filter(xxhash64("doc_id") % _DOCUMENT_SAMPLING_INTERVAL == 0)
    loads = Trigrams(sample, model.vocabulary.frequent).map(
        count_lookups, "shard bigint, n bigint"
    )
    loads = loads.groupBy("shard").sum("n").collect()
    n_replicas = np.ones(n_shards, np.int64)
    mean_load = sum(load for _, load in loads) / n_shards
    max_load = min(2 * mean_load, _LOOKUPS_PER_TASK / _DOCUMENT_SAMPLING_INTERVAL)
    for shard, load in loads:
        n_replicas[shard] = math.ceil(load / max_load)
    return n_replicas


def _score_trigrams(
    trigrams: Trigrams, model: KneserNeyModel, n_replicas: np.ndarray
) -> DataFrame:
    """Score trigrams against the shards with at least one replica, and sum by document."""
    lower_orders = model.lower_orders
    n_shards = model.n_shards

    def build_lookups(*columns: np.ndarray) -> Batches:
        shard = _hash_to_shard(*columns[2:4], n_shards)
        active_indices = np.flatnonzero((n_replicas > 0).take(shard))
        shard, doc_id, u, v, w, *joined_stats = (
            column[active_indices] for column in (shard, *columns)
        )
        replica = splitmix64_hash(doc_id).view(np.int64) % n_replicas[shard]
        records = v, w, u, doc_id, *joined_stats
        rows = [
            (
                *divmod(salted_shard, n_shards),
                _QUESTIONS,
                pack_records(*(column[indices] for column in records)),
            )
            for salted_shard, indices in split_by_shard(
                replica * n_shards + shard, v, w, u
            )
        ]
        if rows:
            yield pa.record_batch(
                list(zip(*rows)), names=["copy", "shard", "kind", "payload"]
            )

    def score_lookups(_: int, rows: Iterator[dict]) -> Batches:
        shard = _Shard()
        for row in rows:
            records = unpack_records(row["payload"])
            if row["kind"] != _QUESTIONS:
                shard.load(row["kind"], records)
                continue
            v, w, u, doc_id = records[:4]
            terms = shard.log_terms(v, w, u, records[4:], lower_orders.value)
            doc_ids, sums = sum_by_key(
                doc_id, np.stack([terms, w != START, w > END], axis=1)
            )
            yield pa.record_batch([doc_ids, *sums.T], names=["doc_id", *_SUM_COLUMNS])

    replicas = zip(
        parent_indices(n_replicas).tolist(), concat_ranges(0, n_replicas).tolist()
    )
    replicas = create_local_df(
        model.shards.sparkSession, replicas, "shard bigint, copy bigint"
    )
    lookups = trigrams.map(build_lookups, f"copy bigint, {_SHARD_BLOCK_SCHEMA}")
    blocks = model.shards.join(broadcast_if_small(replicas), "shard").unionByName(
        lookups
    )
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *_SUM_COLUMNS))
    return _sum_by_document(
        map_shards(blocks, score_lookups, schema, ["shard", "copy"], ["kind"])
    )


class _Shard:
    """Lookup tables for one shard. Each value array ends with a default of 0 for missing keys.

    A table stays empty if no block is loaded for it.
    """

    def __init__(self):
        self.load(_BACKOFFS, np.zeros((3, 0), np.int64))
        self.load(_BOOSTS, np.zeros((4, 0), np.int64))

    def load(self, kind: int, records: np.ndarray) -> None:
        index = KeyIndex(*records[:-1])
        values = np.append(records[-1], 0)
        if kind == _BACKOFFS:
            self._contexts, self._backoffs = index, values
        else:
            self._trigrams, self._boosts = index, values.astype(np.int32).view(
                np.float32
            )
            self._continuations = np.append(find_runs(*records[:2])[1], 0)

    def log_terms(
        self,
        v: np.ndarray,
        w: np.ndarray,
        u: np.ndarray,
        joined_stats: np.ndarray,
        lower_orders: LowerOrderModel,
    ) -> np.ndarray:
        """Compute ``log(boost(u v w) + P(w | v)) + log(backoff(v w))`` in fixed point.

        The trigrams must be sorted by ``v w u``.
        """
        starts, lengths = find_runs(v, w)
        v, w = v[starts], w[starts]
        bigram_indices = self._trigrams.find(v, w)
        bigram_prob = lower_orders.probability(
            v, w, self._continuations[bigram_indices], joined_stats[:, starts]
        )
        bigram_prob[w == START] = 1.0
        penalty = self._backoffs[self._contexts.find(v, w)]
        penalty[w == UNKNOWN] -= _to_fixed_point(np.log(lower_orders.unknown_share))
        boost = self._boosts[
            self._trigrams.rank(2, np.repeat(bigram_indices, lengths), u)
        ]
        return _to_fixed_point(
            np.log(boost + np.repeat(bigram_prob, lengths))
        ) - np.repeat(penalty, lengths)


def _sum_by_document(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
