"""Data completeness and freshness checks, gap interpolation and missed rainfall detection."""

from datetime import datetime, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from hyetal.functions import rain, utc
from hyetal.functions.utc import DayRange
from hyetal.operators.daily import fill_missing_days
from hyetal.operators.packed_days import totals_per_day
from hyetal.operators.readings import get_distinct_cities, filter_by_date_range
from hyetal.operators.rules import filter_plausible_rainfall

STALE_AFTER = timedelta(hours=1)
_BITS_PER_WORD = 64


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of missing hours between each city's first and last reading."""
    covered = readings.select(
        "city", utc.hour_start("record_ts").alias("hour_ts")
    ).distinct()
    return (
        _with_gap_before(covered)
        .filter(col("gap_hours") > 0)
        .select(
            "city",
            utc.add_micros("hour_ts", -col("gap_hours") * utc.HOUR).alias(
                "first_missing"
            ),
            utc.add_micros("hour_ts", -utc.HOUR).alias("last_missing"),
            col("gap_hours").alias("missing_hours"),
        )
    )


def interpolate(hourly: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Linearly interpolate the missing hours in gaps of up to ``max_gap_hours``.

    Implausible values are treated as missing, so they are replaced and do not affect estimates.
    """
    previous_mm = lag("rainfall_mm").over(Window.partitionBy("city").orderBy("hour_ts"))
    gap, step = col("gap_hours"), col("step")
    missing = (
        _with_gap_before(
            filter_plausible_rainfall(hourly).withColumn("before_mm", previous_mm)
        )
        .filter(gap.between(1, max_gap_hours))
        .withColumn("step", explode(sequence(lit(1), gap)))
    )
    weighted_sum = col("before_mm") * step + col("rainfall_mm") * (gap + 1 - step)
    return missing.select(
        "city",
        utc.add_micros("hour_ts", -step * utc.HOUR).alias("hour_ts"),
        gap.cast("int"),
        (weighted_sum.cast("double") / (gap + 1)).alias("estimate_mm"),
    )


def compute_completeness(readings: DataFrame, date_range: DayRange) -> DataFrame:
    """Count readings, covered polling slots and covered hours per city and day."""
    daily = (
        filter_by_date_range(readings, date_range)
        .groupBy("city", utc.day_of("record_ts").alias("day"))
        .agg(
            count("*").alias("readings"),
            _count_distinct_periods(utc.POLLING_SLOT).alias("slots_covered"),
            _count_distinct_periods(utc.HOUR).alias("hours_covered"),
        )
    )
    hours = col("hours_covered")
    status = when(hours == 24, "full").when(hours == 0, "none").otherwise("partial")
    return fill_missing_days(
        daily, get_distinct_cities(readings), date_range
    ).withColumn("status", status)


def compute_freshness(
    locations: DataFrame, readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Classify each city as ``fresh``, ``stale``, ``never`` (no readings yet) or ``unlisted``.

    Future-dated readings are ignored, so clock skew cannot mask a station that stopped reporting.
    """
    listed = locations.select(
        rain.city_key("city", "country").alias("city"), lit(True).alias("listed")
    ).distinct()
    past_ts = when(col("record_ts") <= lit(as_of), col("record_ts"))
    last_seen = readings.groupBy("city").agg(F.max(past_ts).alias("last_record_ts"))
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("last_record_ts").isNull(), "never")
        .when(col("last_record_ts") < lit(as_of - STALE_AFTER), "stale")
        .otherwise("fresh")
    )
    joined = listed.join(last_seen, "city", "full")
    return joined.select("city", "last_record_ts", status.alias("status"))


def find_missed_rain_days(readings: DataFrame) -> DataFrame:
    """Find days with a zero total where a reading after the first of its hour recorded rain."""
    is_wet = col("rainfall_mm") > 0
    aggregates = {
        "readings": count("*"),
        "wet_readings": count_if(is_wet),
        "wet_hours": _count_distinct_periods(utc.HOUR, when(is_wet, col("record_ts"))),
        "max_mm": F.max("rainfall_mm"),
    }
    is_missed = (col("total_mm") == 0) & (col("wet_readings") > 0)
    return (
        totals_per_day(readings, **aggregates)
        .filter(is_missed)
        .select("city", "day", *aggregates)
    )


def _with_gap_before(hourly: DataFrame) -> DataFrame:
    """Add ``gap_hours``, the number of missing hours since the city's previous row."""
    hour_number = utc.period_number("hour_ts", utc.HOUR)
    previous_hour = lag(hour_number).over(Window.partitionBy("city").orderBy("hour_ts"))
    return hourly.withColumn("gap_hours", hour_number - previous_hour - 1)


def _count_distinct_periods(
    period_micros: int, ts_col: Column | str = "record_ts"
) -> Column:
    """Count the distinct periods within a single day that contain a ``ts_col`` value.

    Uses a bitmap with one bit per period for an exact count without count-distinct shuffles.
    """
    period = utc.period_of_day(ts_col, period_micros)
    counts = []
    for offset in range(0, utc.DAY // period_micros, _BITS_PER_WORD):
        bit = call_function("shiftleft", lit(1).cast("bigint"), period - offset)
        word = when(period.between(offset, offset + _BITS_PER_WORD - 1), bit).otherwise(
            0
        )
        counts.append(bit_count(bit_or(word)))
    return reduce(add, counts).cast("bigint")
