"""Fit a gamma distribution to each city's wet-day totals by maximum likelihood.

The sufficient statistics are two means per city. The shape is estimated with Newton's method,
using the initial estimate from T. Minka, "Estimating a Gamma distribution" (2002). The iterations
are column expressions, so all cities are solved at once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log1p, sqrt

MIN_WET_DAYS = 10
# The initial estimate is within 1.5%, and each step doubles the number of correct digits.
NEWTON_STEPS = 4

# Asymptotic series: for large y, ln(y) - digamma(y) is the sum of coefficient / y**power.
_SERIES_COEFFICIENTS = {
    1: 1 / 2,
    2: 1 / 12,
    4: -1 / 120,
    6: 1 / 252,
    8: -1 / 240,
    10: 1 / 132,
}
# Shift added to the argument via the digamma recurrence before evaluating the series.
_RECURRENCE_SHIFT = 8


def fit_gamma(daily: DataFrame, min_wet_days: int = MIN_WET_DAYS) -> DataFrame:
    """Estimate shape and scale for each city with enough wet days and non-constant totals."""
    wet_days = daily.filter(col("total_mm") > 0)
    city_window = Window.partitionBy("city")
    mean = F.sum("total_mm").over(city_window).cast("double") / count("*").over(
        city_window
    )
    # The spread below equals ln(mean) - mean(ln), but is numerically stable when totals are close.
    deviation = col("total_mm").cast("double") / col("mean_mm") - 1
    fitted = (
        wet_days.withColumn("mean_mm", mean)
        .groupBy("city")
        .agg(
            count("*").alias("wet_days"),
            F.max("mean_mm").alias("mean_mm"),
            avg(deviation - log1p(deviation)).alias("spread"),
            (F.min("total_mm") < F.max("total_mm")).alias("varies"),
        )
        .filter(col("varies") & (col("wet_days") >= min_wet_days))
    )

    spread = col("spread")
    shape = col("gamma_shape")
    initial_shape = (3 - spread + sqrt((spread - 3) ** 2 + 24 * spread)) / (12 * spread)
    next_shape = shape - (
        _log_minus_digamma(shape) - spread
    ) / _log_minus_digamma_derivative(shape)
    for estimate in [initial_shape] + [next_shape] * NEWTON_STEPS:
        fitted = fitted.withColumn("gamma_shape", estimate)
    scale = (col("mean_mm") / shape).alias("gamma_scale")
    return fitted.select("city", "wet_days", "mean_mm", "gamma_shape", scale)


def _log_minus_digamma(k: Column) -> Column:
    recurrence = sum(1 / (k + n) for n in range(_RECURRENCE_SHIFT)) - log1p(
        _RECURRENCE_SHIFT / k
    )
    return recurrence + sum(
        c / (k + _RECURRENCE_SHIFT) ** power
        for power, c in _SERIES_COEFFICIENTS.items()
    )


def _log_minus_digamma_derivative(k: Column) -> Column:
    recurrence = _RECURRENCE_SHIFT / (k * (k + _RECURRENCE_SHIFT)) - sum(
        1 / (k + n) ** 2 for n in range(_RECURRENCE_SHIFT)
    )
    return recurrence - sum(
        power * c / (k + _RECURRENCE_SHIFT) ** (power + 1)
        for power, c in _SERIES_COEFFICIENTS.items()
    )
