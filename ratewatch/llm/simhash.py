"""Near-duplicate removal with 64-bit SimHash fingerprints and a byte-position index.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
search indexes fingerprints by (position, byte), counts the posting lists that each pair shares,
keeps the pairs that reach that minimum, and verifies their distance.

A single index over the whole corpus would have only 2,048 posting lists, so the number of pairs
would grow quadratically with corpus size. The index is therefore partitioned into cells: buckets
of fingerprints that match at several byte positions. The positions are chosen so that every
similar pair shares a cell, so there are no false negatives.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ratewatch.llm.arrays import (
    parent_indices,
    concat_ranges,
    find_runs,
    slices_by_size,
)
from ratewatch.llm.components import component_roots
from ratewatch.llm.frames import document_key, unique_column_name, stored
from ratewatch.llm.tasks import Batches, map_batches, map_texts
from ratewatch.operators.grouping import join_null_safe

N_BYTES = 8
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_PAIR_BATCH_SIZE = 1 << 20


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``key``, ``fingerprint`` as a signed integer, ``component_id`` (the minimum
    ``doc_id`` in the group) and ``is_first``, which flags that document.

    The output has one row per input row, including duplicates, so empty input returns no rows. Long
    texts are not truncated, and other columns are ignored. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Rows with the same id are each grouped by their own
    text. Null ids sort last, so ``component_id`` is null only if no member has an id.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint = map_texts(
        documents.sparkSession, compute_fingerprints, "bigint", "text"
    )
    fingerprinted = stored(
        documents.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )

    # Deduplicate fingerprints so that each is searched once, however many copies a text has.
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct = stored(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = component_roots(link_similar_fingerprints(distinct, max_distance))
    with_roots = distinct.join(roots, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
    )
    canonical_keys = with_roots.groupBy("root").agg(
        F.min("first")["key"].alias("first")
    )
    labels = join_null_safe(with_roots.drop("first"), canonical_keys, ["root"])
    return join_null_safe(fingerprinted, labels, ["fingerprint"]).select(
        "key.doc_id",
        "key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each of the :func:`near_duplicate_groups`.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "place")
    groups = near_duplicate_groups(documents, **options)
    canonical_keys = stored(
        groups.filter("is_first").select(col("key").alias(key_col)).distinct()
    )
    tiebreaker = xxhash64(struct("*").dropFields("text").cast("string"))
    keyed = documents.select(
        "*", document_key().alias(key_col), tiebreaker.alias(rank_col)
    )
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, rank_col)
    )


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Repeated shingles count once per
    occurrence. A text with too few words is a single shingle, and a text without words returns 0.
    """
    words = text.lower().split()
    length = min(shingle_words, len(words))
    n_shingles = len(words) - length + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        columns = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + length)
        )
        shingles = map(b" ".join, zip(*columns))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority = np.packbits(2 * bit_counts > n_shingles, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, slice_size: int = 256
) -> DataFrame:
    """Return edges ``(one, other)`` with the same connected components as all similar pairs.

    Each task reduces its pairs to a spanning forest to avoid emitting every pair in a dense group.
    Large cells are split into slices of about ``slice_size``, and each pair of slices forms a tile.
    """
    masks = _cell_masks(max_distance)
    mask = explode(array(*(lit(mask).cast("long") for mask in masks))).alias("mask")
    members = fingerprints.select("fingerprint", mask)
    members = members.withColumn("cell", col("fingerprint").bitwiseAND(col("mask")))
    cell_sizes = members.groupBy("mask", "cell").count().filter(col("count") > 1)
    members = join_null_safe(members, cell_sizes, ["mask", "cell"], "inner")

    n_slices = greatest(ceil(col("count") / slice_size), lit(2))
    slice_id = pmod(xxhash64("fingerprint"), n_slices)
    members = members.withColumn("partner", explode(sequence(lit(0), n_slices - 1)))
    tiles = (
        members.filter(col("partner") != slice_id)
        .groupBy(
            "mask", "cell", least(slice_id, "partner"), greatest(slice_id, "partner")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            n_members = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for chunk in slices_by_size(n_members**2, _PAIR_BATCH_SIZE):
                values = batch["members"][chunk].flatten().to_numpy()
                tile_idx = parent_indices(n_members[chunk])
                cell_masks = batch["mask"][chunk].to_numpy()[tile_idx]
                left, right = _find_similar_pairs(
                    values, tile_idx, cell_masks, max_distance
                )
                roots = _local_component_roots(len(values), left, right)
                is_child = roots != np.arange(len(values))
                yield pa.record_batch(
                    {"one": values[is_child], "other": values[roots[is_child]]}
                )

    return map_batches(
        tiles.select("mask", "members"), find_edges, "one bigint, other bigint"
    )


def _cell_masks(max_distance: int) -> list[int]:
    """Build byte masks such that any ``max_distance`` bit flips leave at least one mask unaffected.

    Each mask covers fewer bytes than a similar pair shares, so the pair also shares a posting list.
    """
    if not 0 <= max_distance < N_BYTES:
        raise ValueError(f"The distance must be 0 to {N_BYTES - 1} bits.")
    n_groups = min(max_distance + 2, N_BYTES)
    masks = set()
    for groups in combinations(range(n_groups), n_groups - max_distance):
        positions = [
            position for position in range(N_BYTES) if position % n_groups in groups
        ]
        masks.add(
            sum(
                0xFF << 8 * position
                for position in positions[: N_BYTES - max_distance - 1]
            )
        )
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _find_similar_pairs(
    values: np.ndarray, tile_idx: np.ndarray, cell_masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of similar pairs within each tile. Cell mask bytes need no postings."""
    is_cell_byte = cell_masks.view(np.uint8).reshape(-1, N_BYTES) != 0
    member_idx, position = np.nonzero(~is_cell_byte)
    byte = values.view(np.uint8).reshape(-1, N_BYTES)[member_idx, position]
    posting_keys = (tile_idx[member_idx] * N_BYTES + position) << 8 | byte
    order = np.argsort(posting_keys, kind="stable")
    member_idx = member_idx[order]

    starts, lengths = find_runs(posting_keys[order])
    next_idx = np.arange(len(member_idx)) + 1
    n_after = np.repeat(starts + lengths, lengths) - next_idx
    pair_keys = (
        np.repeat(member_idx, n_after) * len(values)
        + member_idx[concat_ranges(next_idx, n_after)]
    )
    pairs, counts = np.unique(pair_keys, return_counts=True)
    n_shared = counts + is_cell_byte.sum(axis=1)[pairs // len(values)]

    left, right = np.divmod(pairs[n_shared >= N_BYTES - max_distance], len(values))
    is_similar = (
        np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= max_distance
    )
    return left[is_similar], right[is_similar]


def _local_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the minimum node in its connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        edge_roots = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        roots = roots[roots]
    return roots
