import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from ratewatch.llm.jobs import spot_signature_classes
from ratewatch.llm.spot_signatures import (
    STOP_WORDS,
    jaccard_similarity,
    similarity_clusters,
    spot_fingerprint,
    with_fingerprint,
)
from ratewatch.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    to_multiset,
    make_documents_df,
    reference_connected_components,
    generate_text,
    read_sample_rows,
)
from tests.support import count_shuffled_rows

ANCHORS = {word.encode() for word in STOP_WORDS}


def plain_spots(text, chain_length=2, spot_distance=1):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    content_words = [word for word in words if word not in ANCHORS]
    signatures, offset = Counter(), 0
    for word in words:
        window = content_words[offset : offset + chain_length * spot_distance]
        if word not in ANCHORS:
            offset += 1
        elif len(window) == chain_length * spot_distance:
            signatures[word, *window[spot_distance - 1 :: spot_distance]] += 1
    return signatures if signatures.total() >= 8 else signatures + Counter(words)


def jaccard(left, right):
    return (left & right).total() / (left | right).total() if left or right else 1.0


def generate_variants(seed, n):
    rng = random.Random(seed)
    words = generate_text(rng.randrange(20, 200), seed).split()
    for _ in range(n):
        pos = rng.randrange(len(words))
        words = (
            words[:pos]
            + generate_text(rng.randrange(12), rng.random()).split()
            + words[pos + 3 :]
        )
        yield " ".join(words)


def compute_similarities(spark, pairs, threshold=0.0, **options):
    left, right = (
        spot_fingerprint(spark, name, **options)["signatures"] for name in "ab"
    )
    signatures_df = (
        create_local_df(spark, pairs, "a string, b string")
        .select(left, right)
        .toDF("a", "b")
    )
    return [
        row[0]
        for row in signatures_df.select(
            jaccard_similarity(col("a"), col("b"), threshold)
        ).collect()
    ]


@pytest.mark.parametrize("options", [{}, {"chain_length": 3, "spot_distance": 2}])
def test_jaccard_similarity_matches_multiset_reference(spark, options):
    texts = [
        *generate_variants(1, 8),
        *(row[1] for row in EDGE_CASE_DOCUMENTS),
        LONG_TEXT,
        LONG_TEXT[:-999],
    ]
    pairs = list(zip(texts, texts[1:]))
    expected = [
        jaccard(plain_spots(a, **options), plain_spots(b, **options)) for a, b in pairs
    ]
    assert compute_similarities(spark, pairs, **options) == expected


def test_similarity_ignores_boilerplate_and_prunes_by_size(spark):
    article = generate_text(300, 5) + " last words"
    pairs = [
        (article, f"Home | News | Login {article} Contact | Jobs"),
        (article, article * 3),
    ]
    assert compute_similarities(spark, pairs, threshold=0.5) == [1.0, 0.0]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_pruned_search_matches_brute_force_clusters(spark, threshold):
    texts = [text for seed in range(12) for text in generate_variants(seed, 25)] + [
        "",
        "of",
        "of of",
        "OF",
    ]
    texts = random.Random(0).sample(texts[:-4], 150) + texts[-4:]
    signatures = list(map(plain_spots, texts))
    doc_ids = range(len(texts))
    pairs = combinations(doc_ids, 2)
    edges = [
        (a, b) for a, b in pairs if jaccard(signatures[a], signatures[b]) >= threshold
    ]
    clusters_df = similarity_clusters(
        make_documents_df(spark, enumerate(texts)), threshold
    )
    assert edges and dict(
        clusters_df.drop("fingerprint").collect()
    ) == reference_connected_components(doc_ids, edges)


def make_text_with_shared_passage(doc_id, n_own_spots):
    """Build a text with 80 shared signatures and `n_own_spots` signatures unique to it."""
    passage = (f"the shared{i} passage{i}" for i in range(80))
    return " ".join(
        [*passage, *(f"the text{doc_id} own{i}" for i in range(n_own_spots))]
    )


def test_shared_passage_clusters_exactly_the_texts_meeting_threshold(spark):
    texts = [
        make_text_with_shared_passage(i, n_own_spots=6 + i % 20) for i in range(60)
    ]
    signatures = list(map(plain_spots, texts))
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if jaccard(signatures[a], signatures[b]) >= 0.8
    ]
    clusters_df = similarity_clusters(make_documents_df(spark, enumerate(texts)))
    assert jaccard(signatures[0], signatures[8]) == 0.8
    assert dict(
        clusters_df.drop("fingerprint").collect()
    ) == reference_connected_components(doc_ids, edges)


def test_shared_passage_does_not_cause_quadratic_shuffle(spark, session_conf, tmp_path):
    def measure_shuffle(n_texts):
        texts = [
            make_text_with_shared_passage(i, n_own_spots=11) for i in range(n_texts)
        ]
        documents_df = make_documents_df(spark, enumerate(texts))

        def run_clustering():
            assert (
                similarity_clusters(documents_df).filter("doc_id != class_id").count()
                == 0
            )

        return count_shuffled_rows(spark, tmp_path / str(n_texts), run_clustering)

    with session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_shuffle(400) < 5 * measure_shuffle(100)


def test_exact_duplicates_in_sample_share_a_cluster(spark, sample_dir):
    cluster_by_doc_id = dict(
        spot_signature_classes(spark, sample_dir).drop("fingerprint").collect()
    )
    cluster_by_text = {}
    for row in read_sample_rows(sample_dir, "documents"):
        cluster_id = cluster_by_doc_id[row["doc_id"]]
        assert cluster_by_text.setdefault(row["text"], cluster_id) == cluster_id
    assert (
        0.8 * len(cluster_by_text)
        < len(set(cluster_by_doc_id.values()))
        < len(cluster_by_text)
    )


def test_handles_edge_case_rows_and_empty_table(awkward, no_documents):
    assert with_fingerprint(awkward).columns == [*awkward.columns, "signatures"]
    clusters_df = similarity_clusters(awkward)
    assert to_multiset(clusters_df, "doc_id") == to_multiset(awkward, "doc_id")
    duplicates = to_multiset(
        clusters_df.filter("NOT doc_id <=> class_id"), "doc_id", "class_id"
    )
    assert set(duplicates) == {(2, 1), (3, 1), (None, 1), (5, 4)}
    assert similarity_clusters(no_documents).collect() == []
