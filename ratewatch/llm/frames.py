"""Shared DataFrame helpers for the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from ratewatch.sources.filesystem import FileSystem
from ratewatch.workspace import materialize, resolve_output_folder, get_shared_folder

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_MATERIALIZE_CONF = {
    # Clean up shuffle files when the query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000k",
}

# A row can be several megabytes, so the writer must check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder, by default in the shared workspace, and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and has a known size.
    """
    spark = df.sparkSession
    path = resolve_output_folder(spark, path)
    with _settings(spark, _MATERIALIZE_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a folder in the shared workspace for large intermediate tables; delete it on exit."""
    return FileSystem(spark).scratch_folder(get_shared_folder(spark))


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def null_to_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def document_key() -> Column:
    """Build a join key from the id and text hash. It is never null, so needs no null-safe join."""
    # Cast to the exact stored type so that a join on the key can reuse an earlier shuffle.
    return struct("doc_id", xxhash64(null_to_empty("text"))).cast(KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    tmp_col = unique_column_name(df, "result")
    df = df.withColumn(tmp_col, struct_col)
    fields = df.schema[tmp_col].dataType.names
    return df.withColumns({field: col(tmp_col)[field] for field in fields}).drop(
        tmp_col
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value``, a non-null integer column, over all preceding rows of the table.

    The rows are range-partitioned, and only one total per partition is collected. The partitions
    are checkpointed because their bounds are sampled and must not change between the two reads.
    """
    partition_col = unique_column_name(df, "slice_no")
    partitioned = df.repartitionByRange(*order_by).withColumn(
        partition_col, spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = dict(partitioned.groupBy(partition_col).agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    partition_window = Window.partitionBy(partition_col).orderBy(*order_by)
    running_sum = F.sum(value).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = lit(list(offsets))[col(partition_col)] + running_sum - value
    return partitioned.withColumn(output_col, prefix_sum).drop(partition_col)
