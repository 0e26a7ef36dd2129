"""Jobs that fit and apply the statistical models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ratewatch.functions.drug_codes import ANTIBACTERIAL_CLASSES
from ratewatch.models import (
    case_mix,
    early_warning,
    flag_effect,
    forecast,
    multilevel,
    peers,
    shrinkage,
    styles,
    two_way,
)
from ratewatch.plans import inputs
from ratewatch.sources.outputs import write_parquet
from ratewatch.sources.tables import create_local_df, read_table, read_tables
from ratewatch.workspace import materialize, resolve_output_folder


def case_mix_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare practices with predictions from deprivation and age mix, and save the model."""
    tables = read_tables(spark, data_dir, "practices", "lsoa_scores", "population")
    features = materialize(
        case_mix.case_mix(inputs.load_totals_per_month(spark, data_dir), *tables)
    )
    coefficients = case_mix.fit(features)
    coefficients_df = create_local_df(
        spark, coefficients.items(), "term string, coefficient double"
    )
    write_parquet(
        coefficients_df.coalesce(1),
        f"{resolve_output_folder(spark, output_dir)}/coefficients.parquet",
    )
    return case_mix.compare_to_expected(features, coefficients)


def shrunken_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stabilise small practices' monthly rates by shrinking them towards the national rate."""
    return shrinkage.shrunken_rates(inputs.load_practice_months(spark, data_dir))


def practice_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous practice-months after adjusting for practice and month effects."""
    return two_way.practice_month_effects(inputs.load_practice_months(spark, data_dir))


def similar_practices(
    spark: SparkSession, data_dir: str, n_peers: int = 10
) -> DataFrame:
    """Benchmark each practice against its nearest neighbours by patient age and sex profile."""
    profiles = peers.patient_profiles(
        *read_tables(spark, data_dir, "population", "age_sex_weights")
    )
    return peers.find_similar_practices(
        profiles, inputs.load_totals_per_month(spark, data_dir), n_peers
    )


def prescribing_style_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = 4,
) -> DataFrame:
    """Cluster practices by antibacterial class mix and write the cluster centroids."""
    profiles = materialize(
        styles.class_profiles(inputs.antibacterials(spark, data_dir))
    )
    clustered, centroids = styles.fit_clusters(profiles, n_clusters)
    shares = [
        (cluster, drug_class, share)
        for cluster, centroid in enumerate(centroids.tolist(), 1)
        for drug_class, share in zip(ANTIBACTERIAL_CLASSES, centroid, strict=True)
    ]
    centroids_df = create_local_df(
        spark, shares, "cluster int, drug_class string, share double"
    )
    write_parquet(
        centroids_df.coalesce(1),
        f"{resolve_output_folder(spark, output_dir)}/cluster_profiles.parquet",
    )
    return clustered.drop("profile")


def forecast_practice_rates(
    spark: SparkSession, data_dir: str, first_month: dt.date = dt.date(2024, 11, 1)
) -> DataFrame:
    """Forecast practice rates over the publication lag, backtesting on two holdout months."""
    return forecast.backtest(
        materialize(inputs.load_practice_months(spark, data_dir)), first_month
    )


def predict_high_prescribers(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Predict high-outlier practices on the oral measure, backtesting on a holdout year."""
    return early_warning.backtest(
        inputs.load_oral_practice_months(spark, data_dir), year
    )


def multilevel_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose variance by region, network and practice, and estimate each unit's effect."""
    practices = read_table(spark, data_dir, "practices")
    return multilevel.multilevel_model(
        inputs.load_practice_months(spark, data_dir), practices
    )


def improvement_after_flagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate whether rates fall after a flag, net of seasonality and regression to the mean."""
    months = materialize(inputs.load_practice_months(spark, data_dir))
    follow_ups = flag_effect.build_follow_ups(
        months, *read_tables(spark, data_dir, "imd_lookup", "population")
    )
    return flag_effect.estimate_flag_effect(materialize(follow_ups))
