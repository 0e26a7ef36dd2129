"""Helpers for running vectorised Python over text in Spark tasks, in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ratewatch.executors import ship_package
from ratewatch.llm.arrays import slices_by_size
from ratewatch.llm.frames import null_to_empty

BLOCK_BYTES = 4 * 1024 * 1024

Batches = Iterable[pa.RecordBatch]


def text_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes aliased as ``text``, treating null as an empty string."""
    return null_to_empty(col_name).cast("binary").alias("text")


def iter_text_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield blocks of at most ``BLOCK_BYTES`` of text. An oversized text gets its own block."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks, so release unused memory before going idle.
        # The system pool covers the C heap, which NumPy and the tokenizer use.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(apply, schema)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    col_name: str,
) -> Column:
    """Apply ``func`` to blocks of texts as an Arrow UDF. It must return one value per text."""
    ship_package(spark)

    def apply(texts):
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(block["text"]) for block in blocks])

    return arrow_udf(apply, return_type)(text_bytes(col_name))
