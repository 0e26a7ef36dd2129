"""Mutable, crash-safe tables stored as plain Parquet.

Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, collect_set, inline, max_by, struct
from pyspark.sql.types import ArrayType, StructType

from ratewatch.operators.grouping import KeySet, overlay
from ratewatch.sources.filesystem import FileSystem, MissingInputError
from ratewatch.sources.tables import create_local_df

_READY, _PUBLISHING = "ready", "publishing"


class MergeTable:
    """A table that supports merges. Any Parquet reader can read its data at ``<path>/current``.

    A merge uses dynamic partition overwrite to rewrite only the affected partitions. A crash during
    the overwrite could lose a partition, so the new rows are first written to a staging directory,
    from which the next writer can recover.

    ``partition_by`` must be a non-null, low-cardinality column, such as a month.
    ``rows_path`` overrides the default data location.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        rows_path: str | None = None,
    ):
        self._spark = spark
        self._files = FileSystem(spark)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._current = rows_path or f"{path}/current"
        self._staged = f"{path}/staged"
        self._state = f"{path}/state"

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        if self._is_half_published():
            raise MissingInputError(
                f"{self._current} is half-written. Run its job again."
            )
        if self.is_new():
            return create_local_df(self._spark, [], self._schema.toDDL())
        return self._scan(self._current)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if unpartitioned."""
        self.recover()
        rows = rows.select(*self._schema.names).to(self._schema)
        if self.is_new():
            self._publish(rows, "static")
            return
        rows.write.mode("overwrite").parquet(self._staged)
        self._files.write_line(self._state, _PUBLISHING)
        self.recover()

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_rows, updates)``.

        Retrying after a failure is safe if ``merge_fn`` is idempotent. ``updates`` is evaluated
        more than once, so materialize it first if it is expensive to compute.
        """
        self.recover()
        self.overwrite(merge_fn(self.read_partitions_of(updates), updates))

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Replace existing rows that match ``updates`` on ``keys`` and insert the new rows."""
        self.merge(updates, lambda existing, updates: overlay(existing, updates, keys))

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing data for the partitions present in ``rows``."""
        if self._partition_by is None or self.is_new():
            return self.read()
        partition_values = rows.agg(collect_set(self._partition_by)).first()[0]
        return self.read().filter(col(self._partition_by).isin(partition_values))

    def recover(self) -> None:
        """Complete a pending or interrupted write, if any, by publishing the staged rows."""
        if self._is_half_published():
            self._publish(self._scan(self._staged), "dynamic")

    def is_new(self) -> bool:
        """Return whether no write has completed yet, ignoring partial output from failed writes."""
        return not self._files.exists(self._state) and not self._files.exists(
            self._staged
        )

    def _is_half_published(self) -> bool:
        if self._files.exists(self._state):
            return self._files.first_line(self._state) == _PUBLISHING
        return self._files.exists(self._staged)

    def _scan(self, path: str) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .parquet(path)
            .select(*self._schema.names)
        )

    def _publish(self, rows: DataFrame, overwrite_mode: str) -> None:
        _overwrite(rows, self._current, self._partition_by, overwrite_mode)
        self._files.write_line(self._state, _READY)


class BatchTable:
    """An append-only table partitioned by batch. Rerunning a batch overwrites its partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = partition_by

    def write(self, rows: DataFrame, batch_no: int) -> None:
        batch_dir = f"{self._path}/batch_no={batch_no}"
        _overwrite(rows.select(*self._columns), batch_dir, self._partition_by, "static")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch number less than ``before``."""
        return self.read_numbered(before).drop("batch_no")

    def read_numbered(self, before: int | None = None) -> DataFrame:
        """Read the same rows as :meth:`read`, including the ``batch_no`` column."""
        FileSystem(self._spark).make_folder(self._path)
        rows = self._spark.read.schema(f"{self._schema}, batch_no bigint").parquet(
            self._path
        )
        if before is not None:
            rows = rows.filter(col("batch_no") < before)
        return rows.select(*self._columns, "batch_no")


class VersionedTable:
    """A merge-on-read table of small groups of rows, keyed by its non-null first column.

    Each revision writes only the changed groups, in full, and readers select the latest version of
    each group. Every ``compact_after`` revisions, compaction writes a full snapshot so that readers
    can skip earlier revisions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, compact_after: int = 64
    ):
        key_field, *value_fields = StructType.fromDDL(schema)
        grouped_schema = StructType([key_field]).add(
            "rows", ArrayType(StructType(value_fields))
        )
        self._key = key_field.name
        self._values = [field.name for field in value_fields]
        self._revisions = BatchTable(spark, f"{path}/revisions", grouped_schema.toDDL())
        self._files = FileSystem(spark)
        self._state = f"{path}/state"
        self._compact_after = compact_after

    def read(self, keys: KeySet | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given keys."""
        return self._latest_groups(keys).select(self._key, inline("rows"))

    def revise(self, keys: KeySet, rows: DataFrame) -> None:
        """Replace the groups for ``keys`` with ``rows``. Keys with no matching rows are cleared."""
        groups = rows.groupBy(self._key).agg(
            collect_list(struct(*self._values)).alias("rows")
        )
        groups = keys.rows.join(groups, self._key, "left")
        base_rev, next_rev = self._live_revisions()
        if next_rev - base_rev >= self._compact_after:
            base_rev = next_rev
            groups = overlay(self._latest_groups(None), groups, [self._key])
        self._revisions.write(groups.sortWithinPartitions(self._key), next_rev)
        self._files.write_line(self._state, f"{base_rev} {next_rev + 1}")

    def _live_revisions(self) -> tuple[int, ...]:
        """Return the numbers of the first live revision and the next uncommitted revision."""
        state = (
            self._files.first_line(self._state)
            if self._files.exists(self._state)
            else "0 0"
        )
        return tuple(map(int, state.split()))

    def _latest_groups(self, keys: KeySet | None) -> DataFrame:
        base_rev, next_rev = self._live_revisions()
        df = self._revisions.read_numbered(before=next_rev).filter(
            col("batch_no") >= base_rev
        )
        if keys is not None:
            df = keys.pick_from(df)
        return df.groupBy(self._key).agg(max_by("rows", "batch_no").alias("rows"))


def _overwrite(
    rows: DataFrame, path: str, partition_by: str | None, overwrite_mode: str
) -> None:
    writer = rows.write
    if partition_by is not None:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )
