"""Predict each city's next-hour rain probability with a Markov chain over hourly states.

A state consists of the rainfall intensity at the hour's first and last readings, the last reading's
offset within the hour, and whether the previous hour was wet. Fitting is a single aggregation, and
the model is a table with one row per state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    max_by,
    when,
)

from hyetal.functions import utc
from hyetal.operators.hourly import get_earliest_per_hour
from hyetal.operators.rules import RAINFALL_IN_RANGE, filter_plausible_rainfall

# Upper bounds in mm of the dry, trace, light and moderate classes. Higher values are heavy.
INTENSITY_BOUNDS = (0, 0.2, 0.6, 2.5)
LATENESS_STEP = 20 * utc.MINUTE
# Pseudo-count that smooths rare states toward the prior for their last reading's intensity class.
PRIOR_WEIGHT = 10

_STATE_COLUMNS = ["last_class", "first_class", "lateness", "hour_before"]


def hourly_states(readings: DataFrame) -> DataFrame:
    """Compute each plausible hour's state and ``next_wet`` (null if the next hour is missing)."""
    valid_reading_ts = when(~RAINFALL_IN_RANGE.broken(), col("record_ts"))
    hourly = get_earliest_per_hour(
        readings,
        last_ts=F.max(valid_reading_ts),
        last_mm=max_by("rainfall_mm", valid_reading_ts),
    )
    city_window = Window.partitionBy("city").orderBy("hour_ts")

    def is_wet_at_offset(hours: int) -> Column:
        target_ts = utc.add_micros("hour_ts", hours * utc.HOUR)
        has_target_hour = lead("hour_ts", hours).over(city_window) == target_ts
        return when(has_target_hour, lead("rainfall_mm", hours).over(city_window) > 0)

    return filter_plausible_rainfall(hourly).select(
        "city",
        "hour_ts",
        _intensity_class("last_mm").alias("last_class"),
        _intensity_class("rainfall_mm").alias("first_class"),
        utc.floor_div(utc.micros_between("hour_ts", "last_ts"), LATENESS_STEP).alias(
            "lateness"
        ),
        coalesce(is_wet_at_offset(-1).cast("int"), lit(-1)).alias("hour_before"),
        is_wet_at_offset(1).alias("next_wet"),
    )


def fit_transitions(states: DataFrame) -> DataFrame:
    """Count each state's observed transitions (``seen``) and those into a wet hour (``wet``)."""
    labeled_states = states.filter(col("next_wet").isNotNull())
    return labeled_states.groupBy(*_STATE_COLUMNS).agg(
        count("*").alias("seen"), count_if("next_wet").alias("wet")
    )


def predict_wet(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Predict ``p_next_wet`` for every hour, falling back to the prior for unseen states."""
    priors = transitions.groupBy("last_class").agg(
        ((F.sum("wet") + 1) / (F.sum("seen") + 2)).alias("prior")
    )
    probability = (col("wet") + PRIOR_WEIGHT * col("prior")) / (
        col("seen") + PRIOR_WEIGHT
    )
    # Safe to broadcast: both tables have at most one row for each of the 5 * 5 * 3 * 3 states.
    return (
        states.join(broadcast(transitions), _STATE_COLUMNS, "left")
        .join(broadcast(priors), "last_class", "left")
        .fillna({"seen": 0, "wet": 0, "prior": 0.5})
        .select("city", "hour_ts", probability.alias("p_next_wet"), "next_wet")
    )


def _intensity_class(rainfall_col: str) -> Column:
    return sum((col(rainfall_col) > bound).cast("int") for bound in INTENSITY_BOUNDS)
