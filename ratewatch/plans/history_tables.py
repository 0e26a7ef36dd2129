"""Import file deliveries into the prescribing and list-size tables that other jobs read."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from ratewatch.functions.months import calendar_month, month_partition_label
from ratewatch.functions.values import parse_number
from ratewatch.operators.grouping import join_null_safe
from ratewatch.sources.delivery import DETAIL_COLUMNS, Delivery
from ratewatch.sources.filesystem import FileSystem
from ratewatch.sources.outputs import write_parquet
from ratewatch.sources.stored_table import MergeTable
from ratewatch.sources.tables import (
    HAS_CODE_COLUMN,
    PERIOD,
    SCHEMAS,
    create_local_df,
    table_path,
)
from ratewatch.workspace import materialize

log = logging.getLogger(__name__)

HISTORY_TABLES = ("prescribing", "list_sizes")


@dataclass(frozen=True)
class ImportCounts:
    n_kept: int
    n_removed: int
    n_added: int

    def __str__(self) -> str:
        return (
            f"{self.n_kept} rows kept, {self.n_removed} removed, {self.n_added} added"
        )


class HistoryTable:
    """An input table, partitioned by month, that records the source ID of each imported row."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        fs = FileSystem(spark)
        path = table_path(data_dir, name)
        metadata_dir = f"{data_dir}/imports/{name}"
        if fs.exists(path) and not fs.exists(metadata_dir):
            raise FileExistsError(
                f"{path} was not made by an import. Import into another folder."
            )
        fs.make_folder(metadata_dir)
        schema = f"{SCHEMAS[name]}, {HAS_CODE_COLUMN} boolean, source_id string, {PERIOD} string"
        self._spark = spark
        self._table = MergeTable(spark, metadata_dir, schema, PERIOD, rows_path=path)

    def start_from(self, history: DataFrame) -> None:
        """Seed the table from ``history`` if it has never been written."""
        if self._table.is_new():
            seed_df = self._table.read().unionByName(history, allowMissingColumns=True)
            self._table.overwrite(
                seed_df.withColumn(PERIOD, month_partition_label("month"))
            )

    def merge(self, incoming: DataFrame, source_ids: Mapping[int, str]) -> ImportCounts:
        """Upsert a delivery, replacing existing rows with the same practice and calendar month.

        Rows previously imported from the same sources are also removed, so the merge is idempotent
        even with invalid keys. Files have no receipt timestamp, so ``received_at`` is the time of
        their first import.
        """
        self._table.recover()
        n_before = self._table.read().count()
        incoming = incoming.withColumn(PERIOD, month_partition_label("month"))
        existing = self._table.read_partitions_of(incoming)

        is_reimported = coalesce(
            col("source_id").isin(*source_ids.values()), lit(False)
        )
        reimported_by_source = existing.filter(is_reimported).groupBy("source_id")
        first_received_at = dict(
            reimported_by_source.agg(F.min("received_at")).collect()
        )
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        source_metadata = [
            (entry_no, name, first_received_at.get(name, now))
            for entry_no, name in source_ids.items()
        ]
        schema = "entry_no bigint, source_id string, received_at timestamp_ntz"
        inserts = incoming.join(
            broadcast(create_local_df(self._spark, source_metadata, schema)), "entry_no"
        )

        merge_keys = ["practice_code", PERIOD]
        incoming_keys = (
            incoming.filter(calendar_month("month").isNotNull())
            .select(*merge_keys)
            .dropna()
            .distinct()
        )
        unmatched = join_null_safe(
            existing.filter(~is_reimported), incoming_keys, merge_keys, "left_anti"
        )
        self._table.overwrite(unmatched.union(inserts.select(*unmatched.columns)))
        n_added = incoming.count()
        n_kept = self._table.read().count() - n_added
        return ImportCounts(n_kept, n_before - n_kept, n_added)


def import_delivery(
    spark: SparkSession,
    data_dir: str,
    delivery: Delivery,
    lookup: DataFrame | None = None,
) -> dict[str, ImportCounts]:
    """Merge a delivery into both history tables and write the lookup, if given.

    Only the month partitions present in the delivery are rewritten.
    """
    numeric_cols = {name: parse_number(name) for name in ("quantity", "cost")}
    prescribing = delivery.prescribing(DETAIL_COLUMNS).withColumns(numeric_cols)
    counts = {}
    for name, df in zip(
        HISTORY_TABLES, (prescribing, delivery.list_sizes(with_origin=True))
    ):
        counts[name] = HistoryTable(spark, data_dir, name).merge(
            df, delivery.source_ids()
        )
        log.info("Imported into %s: %s", name, counts[name])
    if lookup is not None:
        write_parquet(materialize(lookup), table_path(data_dir, "imd_lookup"))
    return counts
