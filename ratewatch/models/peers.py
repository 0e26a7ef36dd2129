"""Benchmark each practice against the peers with the most similar patient age and sex profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from ratewatch.functions.values import null_to_zero
from ratewatch.models.neighbours import nearest_neighbours
from ratewatch.operators.grouping import broadcast_if_small
from ratewatch.workspace import materialize

BAND_COLUMNS = ("age_band", "sex")


def patient_profiles(population_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return each practice's ``profile``: its share of patients in each band that has a weight."""
    bands = sorted(set(weights_df.select(*BAND_COLUMNS).collect()))
    matched_df = population_df.join(
        broadcast_if_small(weights_df), list(BAND_COLUMNS), "left_semi"
    )
    patients_df = matched_df.filter(col("patients") > 0)
    band_conditions = [
        (col("age_band") == age_band) & (col("sex") == sex) for age_band, sex in bands
    ]
    shares = [
        null_to_zero(F.sum(when(in_band, col("patients")))) / F.sum("patients")
        for in_band in band_conditions
    ]
    profile = array(*shares).cast("array<double>")
    return patients_df.groupBy("practice_code").agg(profile.alias("profile"))


def find_similar_practices(
    profiles_df: DataFrame, totals_df: DataFrame, n_peers: int = 10
) -> DataFrame:
    """Return each practice's nearest peers, with ``rate_gap`` as its rate minus the peer's."""
    peers_df = nearest_neighbours(profiles_df, "practice_code", "profile", n_peers)
    peers_df = peers_df.withColumnsRenamed(
        {"neighbour_no": "peer_no", "neighbour": "peer_code"}
    )
    rates_df = materialize(totals_df.select("practice_code", "rate_per_1000"))
    peer_rates_df = rates_df.toDF("peer_code", "peer_rate")
    comparison_df = peers_df.join(rates_df, "practice_code", "left").join(
        peer_rates_df, "peer_code", "left"
    )
    rate_gap = col("rate_per_1000") - col("peer_rate")
    return comparison_df.select(*peers_df.columns, rate_gap.alias("rate_gap"))
