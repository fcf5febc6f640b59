"""Forecast next-day rainfall totals with ridge regression on ``ln(1 + mm)``.

Rain still falling at midnight is the strongest predictor, so the model uses end-of-day features
in addition to the daily total and the city's historical average.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    expm1,
    greatest,
    lead,
    lit,
    log1p,
    max_by,
    when,
)

from hyetal.functions import utc
from hyetal.operators.daily import sum_per_day
from hyetal.operators.rules import filter_plausible_rainfall
from hyetal.session import checkpoint_with_metrics

FEATURES = (
    "day_level",
    "evening_level",
    "last_level",
    "ends_wet",
    "city_level",
    "city_weight",
)
EVENING_FROM_HOUR = 18
# Days of history at which a city's own mean gets a shrinkage weight of 0.5.
CITY_HALF_WEIGHT_DAYS = 10
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class NextDayModel:
    """A linear model with an intercept and weights keyed by the names in ``FEATURES``."""

    intercept: float
    weights: dict[str, float]

    def forecast(self, features: DataFrame) -> DataFrame:
        """Predict the next day's ``forecast_mm`` for each row of ``daily_features``."""
        log_forecast = sum(
            (col(name) * w for name, w in self.weights.items()), lit(self.intercept)
        )
        forecast_mm = expm1(greatest(log_forecast, lit(0.0))).alias("forecast_mm")
        return features.select("city", "day", "total_mm", forecast_mm, "next_mm")


# Fallback when there is no training data: predict that tomorrow's total equals today's.
PERSISTENCE_BASELINE = NextDayModel(0.0, {"day_level": 1.0})


def daily_features(hourly: DataFrame) -> DataFrame:
    """Compute daily totals, features free of look-ahead leakage, and the ``next_mm`` target."""
    is_evening = utc.period_of_day("hour_ts", utc.HOUR) >= EVENING_FROM_HOUR
    daily = sum_per_day(
        filter_plausible_rainfall(hourly),
        evening_mm=F.sum(when(is_evening, col("rainfall_mm"))),
        last_mm=max_by("rainfall_mm", "hour_ts"),
    )
    city_window = Window.partitionBy("city").orderBy("day")
    smoothed_count = count("*").over(city_window) + CITY_HALF_WEIGHT_DAYS
    has_next_day = lead("day").over(city_window) == date_add("day", 1)
    return daily.select(
        "city",
        "day",
        "total_mm",
        log1p("total_mm").alias("day_level"),
        log1p(coalesce("evening_mm", lit(0))).alias("evening_level"),
        log1p("last_mm").alias("last_level"),
        (col("last_mm") > 0).cast("double").alias("ends_wet"),
        (F.sum(log1p("total_mm")).over(city_window) / smoothed_count).alias(
            "city_level"
        ),
        (1 - CITY_HALF_WEIGHT_DAYS / smoothed_count).alias("city_weight"),
        when(has_next_day, lead("total_mm").over(city_window)).alias("next_mm"),
    )


def fit_next_day(features: DataFrame) -> NextDayModel:
    """Fit the model in one pass on the ``daily_features`` rows with a non-null ``next_mm``."""
    training_df, metrics = checkpoint_with_metrics(
        features.filter(col("next_mm").isNotNull()).select(
            array_to_vector(array(*FEATURES)).alias("features"),
            log1p("next_mm").alias("label"),
        ),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if metrics["lowest"] is None:
        return PERSISTENCE_BASELINE
    if metrics["lowest"] == metrics["highest"]:
        return NextDayModel(metrics["lowest"], {})
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(training_df)
    weights = dict(zip(FEATURES, map(float, model.coefficients), strict=True))
    return NextDayModel(model.intercept, weights)
