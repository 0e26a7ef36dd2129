from collections import Counter

import pytest

from ratewatch.llm import mixing
from ratewatch.llm.jobs import round_robin_mix_plan, words_taken_by_mix
from ratewatch.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_documents_df,
    read_sample_rows,
)


def sum_sizes_by_source(source_text_pairs):
    sizes = Counter()
    for source, text in source_text_pairs:
        sizes[source] += len((text or "").encode().split())
    return sizes


def reference_mix_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: remaining * weight / uncapped_weight
            for s, weight in weights.items()
            if s not in capped
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def make_mix_plan(spark, sizes, weights, **options):
    return mixing.plan_mix(
        create_local_df(spark, sizes, "source string, source_size bigint"),
        create_local_df(spark, weights, "source string, weight double"),
        **options,
    )


def test_report_matches_reference_targets(spark, sample_dir):
    documents = read_sample_rows(sample_dir, "documents")
    sizes = sum_sizes_by_source((row["source"], row["text"]) for row in documents)
    targets = reference_mix_targets(sizes)
    rows = words_taken_by_mix(spark, sample_dir).collect()
    assert len(rows) == len(documents)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.n_copies * row.size
        assert abs(row.n_copies - row.target / row.source_size) < 1
    sampled_sizes = {
        source: sum(row.taken for row in rows if row.source == source)
        for source in sizes
    }
    assert sampled_sizes == pytest.approx(targets, rel=0.05)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = [("tiny", 10), ("small", 120), ("large", 870)]
    plan_df = make_mix_plan(spark, sizes, [(source, 1.0) for source, _ in sizes])
    assert dict(to_multiset(plan_df, "source", "target").keys()) == {
        "tiny": 30,
        "small": 360,
        "large": 610,
    }


def test_caps_targets_when_total_is_unreachable(spark):
    weights = [("a", 1.0), ("a", 1.0), ("b", 1.0), ("c", -1.0), ("absent", 5.0)]
    plan_df = make_mix_plan(
        spark, [("a", 10), ("b", 20), ("c", 5), ("d", 5)], weights, total_share=100
    )
    assert dict(to_multiset(plan_df, "source", "rate").keys()) == {
        "a": 3,
        "b": 3,
        "c": 0,
        "d": 0,
    }


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark):
    documents_df = make_documents_df(
        spark, [(i, "x", None, "ab"[i % 2]) for i in range(8000)]
    )
    rates = [("a", 2.25, 0), ("b", 0.1, 0)]
    plan_df = create_local_df(spark, rates, "source string, rate double, seed int")
    copy_counts = to_multiset(mixing.mix(documents_df, plan_df), "source", "doc_id")
    histogram = Counter((source, n) for (source, _), n in copy_counts.items())
    assert set(histogram) == {("a", 2), ("a", 3), ("b", 1)}
    assert histogram["a", 3] == pytest.approx(1000, abs=90)
    assert histogram["b", 1] == pytest.approx(400, abs=60)
    assert copy_counts == to_multiset(
        mixing.mix(documents_df.repartition(5), plan_df), "source", "doc_id"
    )
    reseeded_plan_df = plan_df.withColumn("seed", plan_df.seed + 1)
    assert copy_counts != to_multiset(
        mixing.mix(documents_df, reseeded_plan_df), "source", "doc_id"
    )


def test_handles_edge_case_rows(awkward):
    plan_df = round_robin_mix_plan(mixing.document_sizes(awkward, mixing.word_count()))
    expected = reference_mix_targets(
        sum_sizes_by_source((row[3], row[1]) for row in EDGE_CASE_DOCUMENTS)
    )
    assert dict(to_multiset(plan_df, "source", "target").keys()) == pytest.approx(
        expected
    )
    mixed_df = mixing.mix(awkward, plan_df)
    assert set(to_multiset(mixed_df)) <= set(to_multiset(awkward))
    assert to_multiset(mixed_df.filter("source = 'a'"), "doc_id") == {
        (1,): 3,
        (2,): 3,
        (4,): 6,
        (None,): 3,
    }


def test_handles_empty_input(no_documents):
    plan_df = round_robin_mix_plan(
        mixing.document_sizes(no_documents, mixing.word_count())
    )
    assert mixing.mix(no_documents, plan_df).collect() == []
