import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from ratewatch.llm.components import component_roots
from ratewatch.llm.jobs import simhash_components
from ratewatch.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from ratewatch.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    reference_connected_components,
    read_sample_rows,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    unsigned = np.array([fp % 2**64 for fp in fingerprints], np.uint64)
    neighbours = (
        np.flatnonzero(np.bitwise_count(unsigned ^ fp) <= max_distance)
        for fp in unsigned
    )
    return [(i, j) for i, indices in enumerate(neighbours) for j in indices]


def test_sample_components_match_all_pairs_reference(spark, large_dir):
    documents = read_sample_rows(large_dir, "documents")
    ids = [row["doc_id"] for row in documents]
    fingerprints = [reference_simhash(row["text"]) for row in documents]
    roots = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in find_close_pairs(fingerprints, 2)]
    )
    assert len(set(roots.values())) < len(set(fingerprints))
    expected = Counter(
        (doc_id, f"{fp:016x}", roots[doc_id]) for doc_id, fp in zip(ids, fingerprints)
    )
    assert to_multiset(simhash_components(spark, large_dir)) == expected


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    (expected,) = spark.range(1).select(xxhash64(lit("two wÖrds"))).first()
    assert simhash("Two\tWÖRDS".encode()) == expected


@pytest.mark.parametrize(
    ("max_distance", "slice_size"), [(2, 8), *((d, 256) for d in range(8))]
)
def test_byte_index_components_match_brute_force(spark, max_distance, slice_size):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    masks = (
        sum(2**bit for bit in rng.sample(range(64), rng.randrange(9)))
        for _ in range(1200)
    )
    fingerprints = sorted(
        {(rng.choice(centres[:2] * 20 + centres) ^ mask) - 2**63 for mask in masks}
    )
    fingerprints_df = create_local_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = link_similar_fingerprints(
        fingerprints_df, max_distance, slice_size
    ).collect()
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_close_pairs(fingerprints, max_distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_connected_components_handle_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, i) for i in range(500, 700)),
        (800, 800),
        (999, 500),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = component_roots(create_local_df(spark, edges, "a bigint, b bigint"))
    assert to_multiset(roots_df) == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_edge_case_rows(awkward):
    rows = near_duplicate_groups(awkward).collect()
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in rows) == Counter(
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    duplicates = {(row.doc_id, row.component_id) for row in rows if not row.is_first}
    assert duplicates == {(2, 1), (3, 1), (None, 1), (5, 4)}

    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert Counter(
        row[0]
        for row in (to_multiset(awkward) - to_multiset(deduplicated_df)).elements()
    ) == dict.fromkeys([2, 3, 4, 5, None], 1)


def test_handles_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
