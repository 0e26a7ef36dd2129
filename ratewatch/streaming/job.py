"""Base class and helpers for streaming jobs: checkpointing, batch handling and output tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ratewatch.sources.stored_table import MergeTable
from ratewatch.sources.tables import SCHEMAS

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def create_file_stream_reader(
    spark: SparkSession, schema: str, max_files_per_batch: int | None
) -> DataStreamReader:
    """Create a streaming reader for files arriving in a directory."""
    # Copied files may keep an old modification time, so raise maxFileAge to avoid skipping them.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the given input table's schema."""
    return create_file_stream_reader(
        spark, SCHEMAS[table_name], max_files_per_batch
    ).parquet(landing_dir)


class StreamingJob(ABC):
    """Base class for jobs that apply micro-batches to tables in a dedicated ``output_dir``.

    On restart, Spark replays the uncommitted batch with the same ID and rows, so :meth:`apply`
    must be idempotent, neither losing nor duplicating data. No job sets a watermark, because
    rows that arrive a year late must still be counted.
    """

    is_stateful = False

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of new rows or updated aggregates."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of :meth:`changes` to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or else ``availableNow``."""
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        )
        writer = writer.option("checkpointLocation", f"{self.output_dir}/checkpoint")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        # State grows with the number of practices, so default to RocksDB to keep it on disk.
        with _temporary_conf(
            self.spark, _STATE_PROVIDER, self.spark.conf.get(_STATE_PROVIDER, _ROCKSDB)
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process everything that arrived since the last run, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_stateful:
            # Each action on a stateful batch would update the state again, and Spark disables
            # adaptive query execution for it. Materializing the batch avoids both problems.
            path = f"{self.output_dir}/latest_changes"
            batch_df.write.mode("overwrite").parquet(path)
            batch_df = self.spark.read.schema(batch_df.schema).parquet(path)
        self.apply(batch_df, batch_id)


def add_increments_idempotently(
    table: MergeTable, increments_df: DataFrame, key_cols: Sequence[str], batch_id: int
) -> DataFrame:
    """Return the table's totals plus the increments, unless ``batch_no`` shows they are applied."""
    table.recover()
    totals_df = table.read().select(*increments_df.columns)
    if table.read().filter(col("batch_no") >= batch_id).isEmpty():
        totals_df = totals_df.union(increments_df)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in key_cols
    ]
    return (
        totals_df.groupBy(*key_cols)
        .agg(*sum_exprs)
        .withColumn("batch_no", lit(batch_id))
    )


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
