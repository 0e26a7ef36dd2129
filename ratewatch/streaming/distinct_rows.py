"""Deduplicate streamed antibacterial rows, however often or late the duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, every, lit, xxhash64

from ratewatch.functions.months import month_partition_label
from ratewatch.operators.grouping import KeySet
from ratewatch.operators.tidy import filter_antibacterial_rows, replace_null_markers
from ratewatch.sources.stored_table import BatchTable
from ratewatch.streaming.job import StreamingJob

_SCHEMA = (
    "practice_code string, month string, bnf_code string, items string, description string, "
    "quantity double, cost double, row_hash bigint, period string"
)


class DistinctRows(StreamingJob):
    """Append rows that are not already stored, comparing all columns except ``received_at``.

    The output table is the only state. Each batch is first checked against the stored row hashes
    for its months, and full rows are compared only on a hash match. Streaming ``dropDuplicates``
    would store every row again in the state store and send all copies of a hot key to one task.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._rows = BatchTable(
            spark, f"{output_dir}/rows", _SCHEMA, partition_by="period"
        )

    def changes(self, prescribing: DataFrame) -> DataFrame:
        return replace_null_markers(filter_antibacterial_rows(prescribing)).drop(
            "received_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        period = month_partition_label("month")
        row_hash = xxhash64(*batch_df.columns).alias("row_hash")
        periods = (
            batch_df.select("month").distinct().agg(collect_set(period)).first()[0]
        )
        existing_df = self._rows.read(before=batch_id).filter(
            col("period").isin(periods)
        )
        hash_matches_df = KeySet(batch_df.select(row_hash), "row_hash").pick_from(
            existing_df.select("row_hash")
        )
        candidates_df = KeySet(hash_matches_df, "row_hash").pick_from(existing_df)

        # A single aggregation deduplicates both within the batch and against existing rows.
        incoming_df = batch_df.withColumn("is_new", lit(True))
        combined_df = incoming_df.union(
            candidates_df.select(*batch_df.columns, lit(False))
        )
        new_df = (
            combined_df.groupBy(*batch_df.columns)
            .agg(every("is_new").alias("is_new"))
            .filter("is_new")
        )
        self._rows.write(new_df.select("*", row_hash, period.alias("period")), batch_id)

    def result(self) -> DataFrame:
        return self._rows.read().drop("row_hash", "period")
