"""Predict next year's high-outlier practices from historical data.

A logistic regression is trained on every past pair of consecutive years, using the first year's
features and the second year's outlier flag as the label. It then scores the latest past year.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, greatest, lit, median, when

from ratewatch.functions.rates import HIGH, rate_per_1000, ratio
from ratewatch.functions.values import null_to_zero
from ratewatch.models.features import Standardiser, linear_predictor, tamed
from ratewatch.operators.funnel import funnel
from ratewatch.operators.totals import drop_null_rates, sums, with_rate
from ratewatch.workspace import materialize

# Each feature is the relative difference between a yearly rate and a reference: the mean rate or
# the practice's upper control limit. Bad list sizes distort the raw rate but have no predictive
# value, so tamed_rate clips extreme months and steady_rate uses mean items over median list size.
FEATURES = {
    "plain_lead": ("rate_per_1000", "mean_rate"),
    "tamed_lead": ("tamed_rate", "mean_rate"),
    "steady_lead": ("steady_rate", "mean_rate"),
    "margin_to_limit": ("tamed_rate", "ucl998"),
}

# Precision of a normal prior on the standardised coefficients (L2 regularisation). The features are
# highly collinear, so a hundred training examples could not identify the coefficients without it.
_PRIOR_PRECISION = 4.0


def build_practice_year_features(monthly_df: DataFrame) -> DataFrame:
    """Return the :data:`FEATURES` and ``was_high`` flag for each practice-year that has a rate."""
    rate = col("rate_per_1000")
    list_size = col("list_size")
    median_rate = median(rate).over(Window.partitionBy("practice_code", "year"))
    monthly_df = monthly_df.withColumn("year", F.year("month")).withColumn(
        "tamed", tamed(rate, median_rate)
    )
    yearly_df = monthly_df.groupBy("practice_code", "year").agg(
        *sums(),
        avg("tamed").alias("tamed_rate"),
        rate_per_1000(avg("items"), median(when(list_size > 0, list_size))).alias(
            "steady_rate"
        ),
    )
    yearly_df = drop_null_rates(funnel(materialize(with_rate(yearly_df)), by=["year"]))
    features = [
        _relative_difference(*col_pair).alias(name)
        for name, col_pair in FEATURES.items()
    ]
    was_high = col("outlier") == HIGH
    return yearly_df.select(
        "practice_code", "year", was_high.alias("was_high"), *features
    )


def predict_high_outlier_risk(features_df: DataFrame, year: int) -> DataFrame:
    """Predict the high-outlier ``risk`` in ``year`` for each practice with a rate the year before.

    ``features_df`` comes from :func:`build_practice_year_features`; only earlier years are used.
    """
    history_df = features_df.filter(col("year") < year)
    labels_df = history_df.select(
        "practice_code",
        (col("year") - 1).alias("year"),
        col("was_high").cast("double").alias("label"),
    )
    train_df = materialize(history_df.join(labels_df, ["practice_code", "year"]))
    # Floating-point sums depend on row order, so round to keep the risks deterministic.
    risk = F.round(_fit_risk(train_df), 6)
    return history_df.filter(col("year") == year - 1).select(
        "practice_code", risk.alias("risk")
    )


def backtest(monthly_df: DataFrame, year: int) -> DataFrame:
    """Hold out a year and return each practice's predicted ``risk`` and actual ``was_high``."""
    features_df = build_practice_year_features(monthly_df)
    actuals_df = features_df.filter(col("year") == year).select(
        "practice_code", "was_high"
    )
    return actuals_df.join(
        predict_high_outlier_risk(features_df, year), "practice_code"
    )


def _fit_risk(train_df: DataFrame) -> Column:
    scaler = Standardiser.fit(train_df, list(FEATURES))
    n_high = train_df.filter(col("label") == 1).count()
    if not scaler.means or n_high in (0, scaler.n_rows):
        return lit((n_high + 1) / (scaler.n_rows + 2))
    regression = LogisticRegression(regParam=_PRIOR_PRECISION / scaler.n_rows, tol=1e-9)
    features = array_to_vector(array(*scaler.columns()))
    model = regression.fit(train_df.withColumn("features", features))
    return 1 / (
        1 + exp(-linear_predictor(scaler.unscale(model.intercept, model.coefficients)))
    )


def _relative_difference(rate_col: str, reference_col: str) -> Column:
    """Return the relative difference: -1 at a zero rate, 0 at the reference, near 1 far above."""
    rate = greatest(rate_col, lit(0.0))
    return null_to_zero(ratio(rate - col(reference_col), rate + F.abs(reference_col)))
