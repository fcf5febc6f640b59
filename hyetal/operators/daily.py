"""Daily totals and the dashboard metrics derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, struct, when

from hyetal.functions import rain, utc
from hyetal.functions.utc import DayRange


def sum_per_day(hourly: DataFrame, **aggregates: Column) -> DataFrame:
    """Sum hourly values per city and UTC day, and compute any additional ``aggregates``.

    Days without data are omitted. Totals use a wider type than readings, since the sum of 24 valid
    hours can overflow the reading type.
    """
    return hourly.groupBy("city", utc.day_of("hour_ts").alias("day")).agg(
        rain.total("rainfall_mm").alias("total_mm"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )


def fill_missing_days(
    daily: DataFrame, cities: DataFrame, date_range: DayRange
) -> DataFrame:
    """Return one row per city and day in ``date_range``, zero-filling missing metrics."""
    dates = utc.date_sequence(lit(date_range.start), lit(date_range.end))
    date_spine = cities.select("city", explode(dates).alias("day"))
    metric_cols = [name for name in daily.columns if name not in ("city", "day")]
    return date_spine.join(daily, ["city", "day"], "left").fillna(0, metric_cols)


def count_dry_wet(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Count dry and wet days for each city in ``cities``.

    ``daily`` must not be zero-filled: a day without data is unknown, not dry.
    """
    counts = daily.groupBy("city").agg(*_day_counts())
    city_counts = cities.select("city").join(counts, "city", "left").fillna(0)
    return city_counts.withColumn("total_days", col("dry_days") + col("wet_days"))


def unpivot_dry_wet(counts: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``wet_days`` and ``dry_days`` into two labelled rows for a pie chart."""
    value_cols = [col("wet_days").alias("Wet days"), col("dry_days").alias("Dry days")]
    return counts.unpivot(list(id_cols), value_cols, "day_type", "day_count")


def summarise_period(series: DataFrame) -> DataFrame:
    """Summarise a zero-filled series per city: total, peak, earliest peak day and axis maximum."""
    peak = F.max("total_mm")
    peak_sort_key = struct((-col("total_mm")).alias("rank"), "day")
    return series.groupBy("city").agg(
        rain.total("total_mm").alias("period_mm"),
        peak.alias("peak_mm"),
        F.min(peak_sort_key)["day"].alias("peak_day"),
        rain.axis_max(peak).alias("axis_max"),
    )


def series_peak(series: DataFrame, value_col: str) -> DataFrame:
    """Return each city's peak ``value_col`` and chart axis maximum for a daily or hourly series."""
    peak = F.max(value_col).cast(rain.TOTAL_MM)
    return series.groupBy("city").agg(
        peak.alias("peak_mm"), rain.axis_max(peak).alias("axis_max")
    )


def headline_metrics(latest: DataFrame, daily: DataFrame, today: date) -> DataFrame:
    """Return one row per city in ``latest`` with the headline metric of each dashboard view.

    ``daily`` holds the totals for the selected range, with each day's hourly peak as ``peak_mm``.
    """
    is_today = col("day") == lit(today)
    metrics = daily.groupBy("city").agg(
        F.max(when(is_today, col("total_mm"))).alias("today_mm"),
        F.max(when(is_today, col("peak_mm"))).alias("today_peak_mm"),
        rain.total("total_mm").alias("period_mm"),
        *_day_counts(),
    )
    live = latest.select("city", col("rainfall_mm").alias("live_mm"))
    return live.join(metrics, "city", "left").fillna(
        0, ["today_mm", "period_mm", "wet_days", "dry_days"]
    )


def _day_counts() -> list[Column]:
    day_type = rain.day_type(col("total_mm"))
    return [count_if(day_type == name).alias(f"{name}_days") for name in ("dry", "wet")]
