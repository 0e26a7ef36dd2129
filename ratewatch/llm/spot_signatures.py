"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose and rare in boilerplate such as menus and banners. Each occurrence
is an anchor, and an anchor plus the chain of content words that follows it is a signature.
Documents are compared by the Jaccard similarity of their signature sets, with pruning by set size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    log,
    row_number,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from ratewatch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64_hash,
    to_struct_array,
)
from ratewatch.llm.components import component_roots
from ratewatch.llm.frames import stored, with_struct_fields
from ratewatch.llm.tasks import map_texts
from ratewatch.llm.words import split_words
from ratewatch.operators.grouping import join_null_safe

# Articles, auxiliaries, conjunctions and prepositions of English, French, German and Spanish.
STOP_WORDS = tuple("""
    a an the is are was were be been has have had it this that and or of to in on at by for with as
    le la les un une des du de est sont et ou que qui en dans pour par sur au
    der die das den dem ein eine ist sind und oder zu von mit im auf für nicht sich als
    el los las una es son y del con por para se su al
    """.split())

# Floating-point tolerance, so that a product such as 0.8 * 35 is not treated as slightly above 28.
_TOLERANCE = 1e-9


def spot_fingerprint(
    spark: SparkSession,
    column: str = "text",
    anchors: Sequence[str] = STOP_WORDS,
    chain_length: int = 2,
    spot_distance: int = 1,
    min_spots: int = 8,
) -> Column:
    """Return a struct of the full text's ``signatures`` and their 128-bit hex ``fingerprint``.

    A chain takes every ``spot_distance``-th word after its anchor, skipping other anchors, until it
    has ``chain_length`` words. Repeated signatures are numbered, so the set represents a multiset.
    A text with fewer than ``min_spots`` chains, such as a list or text in another language, also
    gets one signature per word. Texts without words, including null, all get the empty set.
    """
    if chain_length < 1 or spot_distance < 1:
        raise ValueError("The chain length and the spot distance must be positive.")
    anchor_words = [anchor.encode().lower() for anchor in anchors]
    chain_offsets = spot_distance * np.arange(1, chain_length + 1) - 1

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        text_idx, hashes = _extract_signatures(
            texts, pa.array(anchor_words, pa.binary()), chain_offsets, min_spots
        )
        order = np.lexsort([hashes, text_idx])
        text_idx, hashes = text_idx[order], hashes[order]
        occurrence_idx = concat_ranges(0, find_runs(text_idx, hashes)[1]).astype(
            np.uint64
        )
        signatures = splitmix64_hash(hashes + occurrence_idx).view("<i8")
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        digests = [
            xxh3_128_hexdigest(sig_set)
            for sig_set in np.split(signatures, offsets[1:-1])
        ]
        signature_sets = pa.ListArray.from_arrays(offsets, signatures)
        return to_struct_array(fingerprint=digests, signatures=signature_sets)

    return map_texts(
        spark,
        compute_fingerprints,
        "fingerprint string, signatures array<bigint>",
        column,
    )


def with_fingerprint(documents: DataFrame, **options) -> DataFrame:
    """Add both :func:`spot_fingerprint` fields as columns, overwriting any with the same name."""
    return with_struct_fields(
        documents, spot_fingerprint(documents.sparkSession, **options)
    )


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Compute the Jaccard similarity of two signature sets, or 1 if both are empty.

    The ratio of the set sizes is an upper bound on the similarity. If that ratio is below
    ``threshold``, the comparison is skipped and the result is 0.
    """
    sizes = F.size(left), F.size(right)
    union_size = F.size(array_union(left, right))
    return (
        when(greatest(*sizes) == 0, 1.0)
        .when(least(*sizes) / greatest(*sizes) < threshold, 0.0)
        .otherwise((sizes[0] + sizes[1] - union_size) / union_size)
    )


def similarity_clusters(
    documents: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``class_id`` (its cluster's minimum id).

    Clusters are the connected components of document pairs with similarity of at least
    ``threshold``. There are no false negatives, but large groups of near-duplicates avoid an
    all-pairs comparison: each set is first compared only with the leaders of its posting lists, and
    then only with sets in other clusters.

    All rows are kept, including duplicates, and other columns are ignored. ``class_id`` is null
    only if no member of the cluster has an id. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    fingerprinted = stored(
        with_fingerprint(documents.select("doc_id", "text"), **options).drop("text")
    )
    signature_sets = stored(
        fingerprinted.drop("doc_id").dropDuplicates(["fingerprint"])
    )
    postings = stored(_build_postings(signature_sets, threshold))
    roots = component_roots(
        _verify_pairs(_leader_candidate_pairs(postings), signature_sets, threshold)
    )
    cross_pairs = _cross_cluster_candidate_pairs(
        stored(_with_root(postings, roots)), threshold
    )
    with_roots = _with_root(
        fingerprinted,
        component_roots(
            roots.union(_verify_pairs(cross_pairs, signature_sets, threshold))
        ),
    )
    clusters = with_roots.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return join_null_safe(with_roots, clusters, ["root"]).select(
        "doc_id", "fingerprint", "class_id"
    )


def _build_postings(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to a few posting lists so that any two similar sets share one.

    Uses prefix filtering: similar sets share one of their rarest signatures, so only those are
    indexed. The lists are partitioned by set size, and similar sets fall in the same or adjacent
    partitions.
    """
    size = F.size("signatures").alias("size")
    exploded = signature_sets.select(
        "fingerprint", size, explode("signatures").alias("signature")
    )
    shared_signatures = exploded.groupBy("signature").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("fingerprint").orderBy(
        desc("count"), "signature"
    )
    ranked = join_null_safe(exploded, shared_signatures, ["signature"], "inner")
    ranked = ranked.withColumn("n_from_here", row_number().over(frequency_window))

    partition = _size_partition(threshold)
    posting_keys = array(
        [struct("signature", (partition + i).alias("partition")) for i in (0, 1)]
    )
    prefixes = ranked.filter(col("n_from_here") >= threshold * col("size") - _TOLERANCE)
    return prefixes.select(
        explode(posting_keys).alias("list"), "fingerprint", "size", "n_from_here"
    )


def _size_partition(threshold: float) -> Column:
    """Bucket set sizes into partitions whose bounds grow by a factor just over ``1 / threshold``."""
    return floor(log("size") / (1e-6 - math.log(threshold)))


def _leader_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with its posting list's leader: the set with the lowest share of rarer signatures."""
    centrality = struct(col("n_from_here") / col("size"), "fingerprint")
    leaders = postings.groupBy("list").agg(
        F.max(centrality)["fingerprint"].alias("one")
    )
    pairs = postings.withColumnRenamed("fingerprint", "other").join(
        stored(leaders), "list"
    )
    return pairs.filter(col("one") != col("other")).select("one", "other")


def _cross_cluster_candidate_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Pair sets from different clusters that share a posting list and pass the positional filter.

    A set's remaining signature count gives an upper bound on the size of any set it can match
    (``max_match_size``). The larger set of a pair probes for the smaller, so only sets within their
    own bound need to be join targets. Among texts that share only a common passage, those targets
    are all similar, and the leader pass has already merged them into one cluster. Each probe is
    checked against a cluster's aggregate bounds before it is joined to any member.
    """
    size = col("size")
    max_match_size = col("n_from_here") * (1 + 1 / threshold) - size + _TOLERANCE
    targets = postings.filter(size <= max_match_size).select(
        "list", "root", "fingerprint", size, max_match_size
    )
    targets = targets.toDF("list", "wanted", "host", "host_size", "host_reach")
    bounds = F.min("host_size").alias("host_size"), F.max("host_reach").alias(
        "host_reach"
    )
    cluster_bounds = stored(targets.groupBy("list", "wanted").agg(*bounds))

    in_bounds = (col("host_size") <= least(size, max_match_size)) & (
        size <= col("host_reach")
    )
    probes = postings.filter(col("list.partition") == _size_partition(threshold))
    probes = probes.join(cluster_bounds, "list").filter(
        in_bounds & (col("root") != col("wanted"))
    )
    candidates = (
        probes.drop("host_size", "host_reach")
        .join(targets, ["list", "wanted"])
        .filter(in_bounds)
    )
    ordered_pair = least("fingerprint", "host"), greatest("fingerprint", "host")
    return candidates.select(*ordered_pair).toDF("one", "other")


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = pairs.distinct()
    for side in ("one", "other"):
        pairs = pairs.join(signature_sets.toDF(side, f"{side}_set"), side)
    is_similar = (
        jaccard_similarity(col("one_set"), col("other_set"), threshold) >= threshold
    )
    return pairs.filter(is_similar).select("one", "other")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _extract_signatures(
    texts: pa.Array, anchors: pa.Array, chain_offsets: np.ndarray, min_spots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every signature in a block of texts."""
    words = split_words(texts)
    text_idx = words.text_numbers
    hashes = np.fromiter(map(xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64)[
        words.codes
    ]
    is_anchor = pc.is_in(words.distinct, anchors).to_numpy(zero_copy_only=False)[
        words.codes
    ]

    anchor_pos = np.flatnonzero(is_anchor)
    content_pos = np.flatnonzero(~is_anchor)
    next_content = anchor_pos - np.arange(len(anchor_pos))
    is_complete = (
        next_content + chain_offsets[-1]
        < np.searchsorted(content_pos, words.offsets[1:])[text_idx[anchor_pos]]
    )
    anchor_pos = anchor_pos[is_complete]
    next_content = next_content[is_complete]
    chain_hashes = hashes[anchor_pos]
    for offset in chain_offsets:
        chain_hashes = (
            splitmix64_hash(chain_hashes) + hashes[content_pos[next_content + offset]]
        )

    use_unigrams = (
        np.bincount(text_idx[anchor_pos], minlength=len(texts)) < min_spots
    )[text_idx]
    return np.append(text_idx[anchor_pos], text_idx[use_unigrams]), np.append(
        chain_hashes, hashes[use_unigrams]
    )
