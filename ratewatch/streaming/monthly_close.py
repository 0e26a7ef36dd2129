"""Monthly totals per region as of the publication deadline, with late data tracked separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from ratewatch.functions.months import calendar_month, month_index
from ratewatch.functions.values import number_or_zero
from ratewatch.operators.areas import with_areas
from ratewatch.operators.tidy import (
    PRACTICE_MONTH_KEY,
    filter_antibacterial_rows,
    replace_null_markers,
)
from ratewatch.operators.totals import drop_null_items
from ratewatch.sources.stored_table import BatchTable, MergeTable
from ratewatch.streaming.job import StreamingJob, add_increments_idempotently

_TOTALS_SCHEMA = (
    "icb_code string, month date, on_time_rows bigint, on_time_items double, late_rows bigint, "
    "late_items double, batch_no bigint"
)
_LATE_SCHEMA = "practice_code string, month date, bnf_code string, items double, received_at timestamp_ntz"


class MonthlyClose(StreamingJob):
    """Aggregate on-time and late rows by region and month, writing late rows to a side table.

    A month closes ``closes_after`` months after it starts, so by default January closes on
    1 April. Lateness depends only on ``received_at``, never on processing order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        practices: DataFrame,
        closes_after: int = 3,
    ):
        super().__init__(spark, output_dir)
        self._practices = practices
        self._closes_after = closes_after
        self._totals = MergeTable(spark, f"{output_dir}/totals", _TOTALS_SCHEMA)
        self._late = BatchTable(spark, f"{output_dir}/late_rows", _LATE_SCHEMA)

    def changes(self, prescribing: DataFrame) -> DataFrame:
        cleaned_df = replace_null_markers(
            drop_null_items(filter_antibacterial_rows(prescribing)), ["practice_code"]
        )
        typed_df = cleaned_df.select(
            "practice_code",
            calendar_month("month").alias("month"),
            "bnf_code",
            number_or_zero("items").alias("items"),
            "received_at",
        )
        is_late = (
            month_index("received_at") - month_index("month") >= self._closes_after
        )
        return typed_df.withColumn("is_late", is_late)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("is_late")
        self._late.write(batch_df.filter(is_late), batch_id)

        agg_exprs = {}
        for status, condition in (("on_time", ~is_late), ("late", is_late)):
            agg_exprs[f"{status}_rows"] = count_if(condition)
            agg_exprs[f"{status}_items"] = F.sum(
                when(condition, col("items")).otherwise(0.0)
            )
        # Pre-aggregate per practice so that high-volume practices do not skew the join.
        monthly = batch_df.filter(col("month").isNotNull()).groupBy(*PRACTICE_MONTH_KEY)
        monthly = monthly.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        increments_df = with_areas(monthly, self._practices).select(
            "icb_code", "month", *agg_exprs
        )
        self._totals.overwrite(
            add_increments_idempotently(
                self._totals, increments_df, ["icb_code", "month"], batch_id
            )
        )

    def result(self) -> DataFrame:
        return self._totals.read().drop("batch_no")

    def late_rows(self) -> DataFrame:
        return self._late.read()
