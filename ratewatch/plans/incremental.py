"""Jobs that incrementally load the input tables into :mod:`ratewatch.plans.stores`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratewatch.functions.months import truncate_to_month
from ratewatch.operators.funnel import funnel
from ratewatch.operators.grouping import overlay
from ratewatch.operators.history import split_by_arrival
from ratewatch.operators.reviews import compare_funnels
from ratewatch.operators.tidy import PRACTICE_MONTH_KEY
from ratewatch.operators.totals import aggregate_pooled_rate, practice_months
from ratewatch.plans import inputs, stores
from ratewatch.plans.files import land_delivery
from ratewatch.plans.history_tables import HISTORY_TABLES, HistoryTable, import_delivery
from ratewatch.sources.delivery import Delivery
from ratewatch.sources.lookup import read_lookup
from ratewatch.sources.tables import read_table, read_tables
from ratewatch.workspace import materialize, resolve_output_folder


def refresh_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert a file delivery's reissued and new months into the practice-month store.

    A new store is first seeded from the history. The result includes the merge actions for the
    named ``delivery``. By default, the name is derived from the entries and their contents.
    """
    work_dir = resolve_output_folder(spark, output_dir)
    store = stores.PracticeMonthStore(spark, f"{work_dir}/practice_months")
    if store.table.is_new():
        store.apply(inputs.load_practice_months(spark, data_dir), "history")
    landed_delivery = land_delivery(spark, data_dir, work_dir)
    delivery = delivery or landed_delivery.name()
    store.apply(_materialize_practice_months(landed_delivery), delivery)
    return store.read_with_actions(delivery)


def import_into_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup: str | None = None,
) -> DataFrame:
    """Import the delivery into a copy of the history tables and compute metrics over all rows.

    ``lookup`` is an optional path to a deprivation lookup; the metrics do not require it.
    """
    work_dir = resolve_output_folder(spark, output_dir)
    history_dir = f"{work_dir}/history"
    for name in HISTORY_TABLES:
        HistoryTable(spark, history_dir, name).start_from(
            read_table(spark, data_dir, name)
        )
    delivery = land_delivery(spark, data_dir, work_dir)
    import_delivery(spark, history_dir, delivery, read_lookup(spark, lookup))
    return funnel(inputs.load_totals_per_row(spark, history_dir)).drop(
        "ucl95", "lcl95", "ucl998", "lcl998"
    )


def flag_changes_after_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the practices whose outlier flag changes when the delivery is merged."""
    existing = materialize(inputs.load_practice_months(spark, data_dir))
    incoming = _materialize_practice_months(
        land_delivery(spark, data_dir, resolve_output_folder(spark, output_dir))
    )
    snapshots = {
        "old": existing,
        "new": overlay(existing, incoming, PRACTICE_MONTH_KEY),
    }
    comparison = compare_funnels(
        {
            name: funnel(materialize(aggregate_pooled_rate(df)))
            for name, df in snapshots.items()
        }
    )
    return comparison.filter(~col("old_outlier").eqNullSafe(col("new_outlier")))


def upsert_list_sizes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Upsert list sizes in arrival order, keeping one current value per practice and month."""
    store = stores.ListSizeStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_list_sizes"
    )
    list_sizes = read_table(spark, data_dir, "list_sizes")
    for delivery in split_by_arrival(list_sizes, "received_at", n_deliveries):
        store.apply(delivery)
    return store.table.read()


def membership_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = 2,
) -> DataFrame:
    """Merge the change feed into an SCD Type 2 history of each practice's network and region."""
    store = stores.MembershipStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/membership"
    )
    moves = read_table(spark, data_dir, "practice_moves")
    for delivery in split_by_arrival(moves, "recorded_at", n_deliveries):
        store.apply(delivery)
    return store.read()


def incremental_metrics_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the funnel after each monthly load so that past flags can be audited.

    Earlier load months are backfilled in one batch, then the latest is loaded incrementally.
    """
    store = stores.MetricsHistoryStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/metrics_history"
    )
    prescribing, list_sizes = read_tables(spark, data_dir, "prescribing", "list_sizes")
    latest_load_month = prescribing.agg(
        truncate_to_month(F.max("received_at"))
    ).first()[0]
    store.load(prescribing, list_sizes, before=latest_load_month)
    store.load(prescribing, list_sizes)
    return store.table.read()


def _materialize_practice_months(delivery: Delivery) -> DataFrame:
    prescribing = delivery.measured_prescribing(extras={})
    return materialize(practice_months(prescribing, delivery.list_sizes()))
