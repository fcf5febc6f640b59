"""Models fitted on the stored readings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from hyetal.functions import utc
from hyetal.models import climates, gamma, next_day, next_hour, suspects
from hyetal.operators.daily import sum_per_day
from hyetal.operators.rules import filter_plausible_rainfall
from hyetal.queries.dashboard import hourly_first_reading
from hyetal.session import checkpoint
from hyetal.sources.inputs import read_input

# Forecast models are trained on the days before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2025, 7, 20)


def fit_rain_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a gamma distribution to each city's wet-day totals, to assess how unusual a day is."""
    return gamma.fit_gamma(
        sum_per_day(filter_plausible_rainfall(hourly_first_reading(spark, folder)))
    )


def cluster_city_climates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cities into five climates by rainfall frequency and intensity."""
    return climates.cluster_climates(
        climates.climate_features(hourly_first_reading(spark, folder))
    )


def predict_next_hour_rain(
    spark: SparkSession, folder: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the next-hour rain probability and outcome for each hour from ``first_day`` on."""
    readings_df = read_input(spark, folder, "rainfall")
    cutoff_ts = utc.midnight(first_day)
    train_df = next_hour.hourly_states(readings_df.filter(col("record_ts") < cutoff_ts))
    holdout_df = next_hour.hourly_states(
        readings_df.filter(col("record_ts") >= cutoff_ts - timedelta(hours=1))
    )
    transitions_df = checkpoint(next_hour.fit_transitions(train_df))
    return next_hour.predict_wet(
        holdout_df.filter(col("hour_ts") >= cutoff_ts), transitions_df
    )


def forecast_next_day_total(
    spark: SparkSession, folder: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the forecast and actual next-day totals for each day from ``first_day`` on."""
    features_df = checkpoint(
        next_day.daily_features(hourly_first_reading(spark, folder))
    )
    model = next_day.fit_next_day(features_df.filter(date_add("day", 1) < first_day))
    return model.forecast(features_df.filter(col("day") >= first_day))


def score_suspect_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Score each plausible reading for spike and stuck-gauge anomalies relative to its city."""
    return suspects.score_readings(read_input(spark, folder, "rainfall"))
