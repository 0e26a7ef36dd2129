"""Pack many small integer records into a few compressed rows for shuffling.

One Spark row per n-gram would be several times larger than the source text. Instead, each task
sorts its records and emits a single (``shard``, ``payload``) row per shard.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewatch.llm.arrays import parent_indices, find_runs
from ratewatch.llm.tasks import Batches, map_batches

# Header layout: record count and column count, then each column's minimum value and byte width.
_HEADER = struct.Struct("<QB")
_COLUMN = struct.Struct("<qB")
_MERGE_THRESHOLD = 1 << 21


def sort_key(*columns: np.ndarray) -> np.ndarray:
    """Combine non-negative columns of any bit width into one integer sort key per record.

    Keys from different calls are not comparable.
    """
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        if _max_bit_length(key) + _max_bit_length(column) > 63:
            key = np.unique(key, return_inverse=True)[1]
        if _max_bit_length(key) + _max_bit_length(column) > 63:
            column = np.unique(column, return_inverse=True)[1]
        key = key << _max_bit_length(column) | column
    return key


def pack_records(*columns: np.ndarray) -> bytes:
    """Split two or more 64-bit integer columns into byte planes and compress them.

    The first two columns are delta-encoded, so records sorted by them compress best.
    """
    records = np.array(columns, "<i8")
    deltas = np.diff(records[:2], prepend=0)
    records[0], records[1] = deltas[0], np.where(deltas[0] == 0, deltas[1], records[1])
    header = _HEADER.pack(records.shape[1], len(records))
    planes = []
    for column in records:
        min_value = int(column.min()) if len(column) else 0
        column -= min_value
        width = (_max_bit_length(column.view("<u8")) + 7) // 8
        header += _COLUMN.pack(min_value, width)
        planes += [column.view(np.uint8)[i::8] for i in range(width)]
    return header + pa.compress(np.concatenate(planes), "zstd", asbytes=True)


def unpack_records(payload: bytes) -> np.ndarray:
    """Decode a :func:`pack_records` payload into its original columns."""
    n_records, n_columns = _HEADER.unpack_from(payload)
    data_offset = _HEADER.size + n_columns * _COLUMN.size
    layout = list(_COLUMN.iter_unpack(payload[_HEADER.size : data_offset]))
    n_planes = sum(width for _, width in layout)
    decompressed = pa.decompress(payload[data_offset:], n_planes * n_records, "zstd")
    planes = iter(np.frombuffer(decompressed, np.uint8).reshape(n_planes, n_records))
    records = np.zeros((n_columns, n_records), "<i8")
    for column, (min_value, width) in zip(records, layout):
        for i in range(width):
            column.view(np.uint8)[i::8] = next(planes)
        column += min_value
    first, second_cumsum = records[:2].cumsum(axis=1)
    starts, lengths = find_runs(first)
    second = second_cumsum - np.repeat(
        second_cumsum[starts] - records[1, starts], lengths
    )
    records[0], records[1] = first, second
    return records


def split_by_shard(
    shards: np.ndarray, *keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with the indices of its records, sorted by the key columns."""
    key = sort_key(*keys)
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for start, length in zip(*find_runs(shards[order])):
        indices = order[start : start + length]
        yield int(shards[indices[0]]), indices[np.argsort(key[indices])]


def merge_packed_records(payloads: Iterable[bytes]) -> np.ndarray:
    """Merge one or more payloads into sorted distinct keys, summing the last column per key.

    Memory usage scales only with the number of distinct keys.
    """
    chunks, n_pending = [], 0
    for payload in payloads:
        chunks.append(unpack_records(payload))
        n_pending += chunks[-1].shape[1]
        if n_pending >= _MERGE_THRESHOLD:
            chunks = [sum_records(*np.hstack(chunks))]
            n_pending = 0
    return sum_records(*np.hstack(chunks))


def sum_records(*columns: np.ndarray) -> np.ndarray:
    """Sum the last column, grouped and sorted by all other columns."""
    *keys, values = columns
    key = sort_key(*keys)
    order = np.argsort(key)
    starts, _ = find_runs(key[order])
    first_indices = order[starts]
    return np.array(
        [
            *(column[first_indices] for column in keys),
            np.add.reduceat(values[order], starts),
        ]
    )


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts, _ = find_runs(keys)
    return keys[starts], np.add.reduceat(values[order], starts)


class KeyIndex:
    """Lookup index over sorted composite keys with non-negative columns.

    Each level combines one column with the rank of the preceding key prefix, so the full key does
    not need to fit in 64 bits.
    """

    def __init__(self, *columns: np.ndarray):
        self._levels = []
        rank = np.zeros(len(columns[0]), np.int64)
        for column in columns:
            # Reserve one extra rank and one extra value as sentinels for missing keys.
            shape = int(rank.max(initial=-1)) + 2, int(column.max(initial=-1)) + 2
            keys = np.ravel_multi_index((rank, column), shape)
            starts, lengths = find_runs(keys)
            self._levels.append(
                (np.append(keys[starts], np.iinfo(np.int64).max), shape[1])
            )
            rank = parent_indices(lengths)

    def rank(
        self, level: int, prefix_rank: np.ndarray | int, query: np.ndarray
    ) -> np.ndarray:
        """Extend the prefix ranks by one column. Missing keys get the last rank plus one."""
        keys, radix = self._levels[level]
        query = prefix_rank * radix + np.minimum(query, radix - 1)
        indices = keys.searchsorted(query)
        return np.where(keys[indices] == query, indices, len(keys) - 1)

    def find(self, *columns: np.ndarray) -> np.ndarray:
        """Return the dense ranks of the given keys or key prefixes."""
        rank = 0
        for level, column in enumerate(columns):
            rank = self.rank(level, rank, column)
        return rank


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Convert rows to dictionaries lazily, since each row may be large."""
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def map_shards(
    packed_df: DataFrame,
    function: Callable[[int, Iterator[dict]], Batches],
    schema: str,
    by: Sequence[str] = ("shard",),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition packed rows and call ``function`` with each group's shard id and row iterator."""

    def process_partition(batches: Batches) -> Batches:
        for key, rows in groupby(
            iter_rows(batches), lambda row: [row[name] for name in by]
        ):
            yield from function(key[0], rows)

    partitioned = packed_df.repartition(*by).sortWithinPartitions(*by, *order_by)
    return map_batches(partitioned, process_partition, schema)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=1)).bit_length()
