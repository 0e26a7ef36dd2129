"""Read and write a corpus as bit-packed token files.

The output directory holds ``.tokens`` files (see :mod:`ratewatch.llm.token_shard`) and a Parquet
``manifest`` that lists them in order. Each task attempt uses unique file names, and Spark commits
only the names from successful attempts, so executor loss cannot drop or duplicate a document.
The directory can be on any file system that PyArrow supports.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from ratewatch.executors import locate
from ratewatch.llm.arrays import buffers_to_strings, slices_by_size
from ratewatch.llm.bit_packing import required_bit_width
from ratewatch.llm.encoding import Encoder, shared_encoder
from ratewatch.llm.frames import stored, with_exclusive_prefix_sum
from ratewatch.llm.tasks import Batches, map_batches, iter_text_blocks, text_bytes
from ratewatch.llm.token_shard import ShardReader, ShardWriter
from ratewatch.sources.filesystem import FileSystem

_FILE_SUMMARY_SCHEMA = "file_name string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_ids bigint"
_ID_BATCH_SIZE = 1 << 20


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_file: int = 1 << 26,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write the token ids ordered by ``doc_id``.

    Ids use the minimum bit width that fits the vocabulary and ``end_id``. A file rolls over after
    the text block that brings it to ``ids_per_file``. Returns the manifest: each file's name, first
    and last document id, counts, and ``start``, its global token offset.

    Null or empty text encodes to just ``end_id``, text is never truncated, and other columns are
    ignored. All rows are written: rows with the same ``doc_id`` are adjacent and ordered by text
    hash, and null ids sort last. Empty input produces an empty manifest. Raises
    ``FileExistsError`` if the directory already has a manifest.
    """
    spark = documents.sparkSession
    fs = FileSystem(spark)
    path = fs.qualified(path)
    if fs.exists(f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files.")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Batches) -> Batches:
        arrow_fs, base_path = locate(path)
        blocks = iter_text_blocks(batches)
        for file_idx, first in enumerate(blocks):
            encoder = shared_encoder(tokenizer_json.value)
            name = f"{TaskContext.get().partitionId():08}-{file_idx:05}-{uuid.uuid4().hex}.tokens"
            arrow_fs.create_dir(base_path)
            with arrow_fs.open_output_stream(f"{base_path}/{name}") as stream:
                summary = _write_shard(
                    stream, chain([first], blocks), encoder, end_id, ids_per_file
                )
            row = {"file_name": pa.array([name])}
            yield pa.record_batch(
                row | {k: pa.array([v], pa.int64()) for k, v in summary.items()}
            )

    sort_keys = [col("doc_id").asc_nulls_last(), col("text_hash")]
    texts = documents.select(col("doc_id").cast("long"), text_bytes())
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    file_summaries = stored(
        map_batches(sorted_texts, write_partition, _FILE_SUMMARY_SCHEMA)
    )
    manifest = with_exclusive_prefix_sum(
        file_summaries, ["file_name"], col("n_ids"), "start"
    )
    return stored(manifest, f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or with ``as_bytes`` a binary column of little-endian uint32 values.
    """
    path = FileSystem(spark).qualified(path)

    def read_partition(batches: Batches) -> Batches:
        arrow_fs, base_path = locate(path)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with arrow_fs.open_input_file(
                f"{base_path}/{entry['file_name']}"
            ) as stream:
                yield from _iter_document_batches(
                    ShardReader(stream), entry["start"], as_bytes
                )

    manifest = spark.read.parquet(f"{path}/manifest").select("file_name", "start")
    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_partition, schema
    )


def _write_shard(
    stream, blocks: Iterator, encoder: Encoder, end_id: int, ids_per_file: int
) -> dict:
    writer = ShardWriter(stream, required_bit_width(max(encoder.n_ids, end_id + 1)))
    for block in blocks:
        ids, lengths = encoder.encode(block["text"])
        terminated_ids = np.insert(ids, lengths.cumsum(), end_id)
        writer.add(block["doc_id"].to_pylist(), terminated_ids, lengths + 1)
        if writer.n_ids >= ids_per_file:
            break
    return writer.finish()


def _iter_document_batches(
    shard: ShardReader, base_offset: int, as_bytes: bool
) -> Batches:
    lengths = np.diff(shard.offsets)
    for doc_slice in slices_by_size(lengths, _ID_BATCH_SIZE):
        offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1]
        flat_ids = shard.ids(offsets[0], offsets[-1])
        if as_bytes:
            ids = buffers_to_strings(
                flat_ids, (offsets - offsets[0]) * flat_ids.itemsize
            )
        else:
            ids = pa.ListArray.from_arrays(
                offsets - offsets[0], flat_ids.astype(np.int32)
            )
        yield pa.record_batch(
            [
                shard.doc_ids[doc_slice],
                base_offset + offsets[:-1],
                lengths[doc_slice],
                ids,
            ],
            names=["doc_id", "start", "n_tokens", "ids"],
        )
