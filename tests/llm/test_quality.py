import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, sequence

from ratewatch.llm.jobs import quality_report
from ratewatch.llm.kneser_ney import fit_kneser_ney, compute_perplexities
from ratewatch.llm.parcels import KeyIndex, pack_records, sum_records, unpack_records
from ratewatch.llm.quality import evaluate_quality, trusted_documents
from ratewatch.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_documents_df,
    generate_text,
    read_sample_rows,
    make_input_df,
)


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney, implemented directly from the recursive definition."""

    def __init__(self, texts):
        token_counts = Counter(token for text in texts for token in self.split(text))
        self.known = {token for token, n in token_counts.items() if n >= 2}
        self.n_unknown = len(token_counts) - len(self.known)
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        for context_length in (2, 1, 0):
            for (*context, word), n in counts.items():
                self.followers[tuple(context)][word] = n
            self.discounts[context_length] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, n) for n in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    @staticmethod
    def split(text):
        return re.findall(
            rb"[0-9a-z\x80-\xff]+|[!-/:-@\[-`{-~]+", (text or "").encode().lower()
        )

    @staticmethod
    def estimate(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def discount(self, context, count):
        return self.discounts[len(context)][min(count, 3)]

    def trigrams(self, text):
        tokens = [
            "<s>",
            "<s>",
            *(t if t in self.known else "?" for t in self.split(text)),
            "</s>",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, context, word):
        backoff_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.known) + 2)
        )
        if context not in self.sums:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[context].get(word, 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * backoff_prob
        ) / total

    def perplexity(self, *texts):
        ngrams = [ngram for text in texts for ngram in self.trigrams(text)]
        oov_weights = {"?": 1 / (self.n_unknown + 1)}
        probabilities = [
            self.probability((u, v), w) * oov_weights.get(w, 1) for u, v, w in ngrams
        ]
        return math.exp(-np.log(probabilities).mean())


@given(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(-(2**63), 2**63 - 1))))
def test_packed_records_round_trip(records):
    columns = np.array(sorted(records), np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack_records(pack_records(*columns)), columns)


@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**21, 2**32, 2**32 + 1, 2**45])] * 3))
)
def test_aggregates_and_looks_up_wide_composite_keys(keys):
    expected = Counter(keys[::2])
    columns = np.array(keys, np.int64).reshape(-1, 3).T
    *distinct_keys, counts = sum_records(
        *columns[:, ::2], np.ones(len(keys[::2]), np.int64)
    )
    assert list(zip(*distinct_keys)) == sorted(expected)
    actual = np.append(counts, 0)[KeyIndex(*distinct_keys).find(*columns)]
    assert actual.tolist() == [expected[key] for key in keys]


def test_sharded_scores_match_reference_model_with_bigram_skew(spark):
    train_texts = [generate_text(200, seed, n_kinds=2000) for seed in range(80)]
    texts = (
        train_texts[:5]
        + [generate_text(seed, seed + 100) for seed in range(40)]
        + ["of the " * 300] * 200
    )
    reference = ReferenceKneserNeyModel(train_texts)
    assert reference.discounts[2] != [0, 0.5, 1, 1.5]
    vocabulary = [*reference.known, "?", "</s>"]
    assert sum(
        reference.probability((b"of", b"the"), w) for w in vocabulary
    ) == pytest.approx(1)

    train_df = make_documents_df(spark, enumerate(train_texts))
    model = fit_kneser_ney(train_df, tokens_per_shard=900, min_shards=1)
    assert model.n_shards == 18
    scores_df = compute_perplexities(
        make_documents_df(spark, enumerate(texts)), model, n_passes=2
    )
    actual = [row.perplexity for row in scores_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-6
    )
    assert len(set(actual[-200:])) == 1


def test_scores_are_independent_of_broadcast_vocabulary(spark):
    # Synthetic words, one of which is too long to be broadcast.
    train_texts = [f"a {'x' * 70} b"] * 2 + [
        generate_text(200, seed, n_kinds=2000) for seed in range(80)
    ]
    texts = [
        *train_texts[:5],
        "",
        f"a {'y' * 70} b",
        *(generate_text(seed, seed + 100) for seed in range(40)),
    ]
    train_df, documents_df = (
        make_documents_df(spark, enumerate(corpus)) for corpus in (train_texts, texts)
    )
    results = []
    for broadcast_words in (0, 50):
        model = fit_kneser_ney(train_df, min_shards=4, broadcast_words=broadcast_words)
        assert len(model.vocabulary.frequent.value) == broadcast_words
        scores_df = compute_perplexities(documents_df, model, n_passes=2).orderBy(
            "doc_id"
        )
        results.append([row.perplexity for row in scores_df.collect()])
    assert results[0] == results[1]
    assert results[0] == pytest.approx(
        list(map(ReferenceKneserNeyModel(train_texts).perplexity, texts)), rel=1e-6
    )


def test_keeps_separate_counts_for_millions_of_words_seen_twice(spark):
    # Disjoint synthetic texts of 1,000 words each, giving a vocabulary too large for 21-bit IDs.
    words = sequence(col("id") * 1000, col("id") * 1000 + 999).cast("array<string>")
    documents_df = spark.range(2200).select(
        col("id").alias("doc_id"), array_join(words, " ")
    )
    documents_df = documents_df.toDF("doc_id", "text")
    model = fit_kneser_ney(documents_df.union(documents_df))
    scores = compute_perplexities(
        documents_df.where("doc_id % 111 = 0"), model, n_passes=1
    ).collect()
    (perplexity,) = {row.perplexity for row in scores}
    assert perplexity < 2
    assert [row.n_tokens for row in scores] == [1000] * 20
    reversed_df = make_documents_df(
        spark, [(1, " ".join(map(str, range(999_999, 999_000, -1))))]
    )
    assert compute_perplexities(reversed_df, model, n_passes=1).first().perplexity > 1e6


def test_keeps_documents_up_to_90th_perplexity_percentile_per_language(
    spark, sample_dir
):
    report_pdf = quality_report(spark, sample_dir).toPandas()
    assert len(report_pdf) == len(read_sample_rows(sample_dir, "documents"))
    for _, group in report_pdf.groupby("lang"):
        assert group.threshold.to_numpy() == pytest.approx(
            np.percentile(group.perplexity, 90)
        )
        assert (group.keep == (group.perplexity <= group.threshold)).all()


def test_perplexity_separates_held_out_documents_by_quality(spark, large_dir):
    documents_df = read_corpus_table(spark, large_dir, "documents")
    labels_df = read_corpus_table(spark, large_dir, "labels")
    model = fit_kneser_ney(
        trusted_documents(documents_df, labels_df.where("doc_id % 4 != 0"))
    )
    quality_df = evaluate_quality(
        documents_df.where("doc_id % 4 = 0"), model, n_passes=1
    )
    keep_rates = (
        quality_df.join(labels_df, "doc_id").toPandas().groupby("quality").keep.mean()
    )
    assert keep_rates[1] > 0.97
    assert keep_rates[0] < 0.4


def test_trusted_documents_require_good_labels(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 0),
    ]
    documents_df = make_documents_df(spark, [(i, "x") for i in range(7)])
    trusted_df = trusted_documents(documents_df, make_input_df(spark, "labels", labels))
    assert to_multiset(trusted_df, "doc_id") == {(1,): 1, (2,): 1}


def test_handles_edge_case_rows(awkward):
    reference = ReferenceKneserNeyModel([row[1] for row in EDGE_CASE_DOCUMENTS])
    quality_df = evaluate_quality(
        awkward, fit_kneser_ney(awkward), keep_percent=100, n_passes=1
    )
    assert to_multiset(quality_df, "doc_id", "lang") == to_multiset(
        awkward, "doc_id", "lang"
    )
    for row in quality_df.collect():
        texts = [
            text for doc_id, text, *_ in EDGE_CASE_DOCUMENTS if doc_id == row.doc_id
        ]
        assert row.perplexity == pytest.approx(reference.perplexity(*texts), rel=1e-6)
        assert row.keep == (row.doc_id not in (1, 2, 3))


def test_handles_empty_inputs(spark, no_documents):
    model = fit_kneser_ney(no_documents)
    assert evaluate_quality(no_documents, model, n_passes=1).collect() == []
    (row,) = compute_perplexities(
        make_documents_df(spark, [(1, "any text")]), model, n_passes=1
    ).collect()
    assert row.perplexity == pytest.approx(
        ReferenceKneserNeyModel([]).perplexity("any text")
    )
