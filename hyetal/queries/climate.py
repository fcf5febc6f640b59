"""Reports on rainfall timing, location and intensity."""

from pyspark.sql import DataFrame, SparkSession

from hyetal.functions.utc import DayRange
from hyetal.operators import climate, sketches
from hyetal.operators.packed_days import totals_per_day
from hyetal.operators.readings import get_distinct_cities
from hyetal.operators.responses import get_latest_utc_offsets
from hyetal.queries.dashboard import daily_totals, hourly_first_reading
from hyetal.queries.defaults import DAYS
from hyetal.sources.inputs import read_documents, read_input


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run of consecutive wet hours with its duration, depth and peak."""
    return climate.find_rain_events(hourly_first_reading(spark, folder))


def dry_wet_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Group each city's history into spells of consecutive dry or wet days."""
    return climate.find_spells(totals_per_day(read_input(spark, folder, "rainfall")))


def peak_accumulations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's peak 1, 3, 6 and 24-hour rainfall. Windows may span midnight."""
    return climate.find_peak_windows(hourly_first_reading(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return rainfall frequency and amount per city and hour of day."""
    return climate.diurnal_profile(hourly_first_reading(spark, folder))


def local_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum rainfall per city and local date, using the UTC offset reported by the service."""
    offsets_df = get_latest_utc_offsets(
        read_documents(spark, folder, "weather_responses")
    )
    return climate.sum_per_local_day(hourly_first_reading(spark, folder), offsets_df)


def rolling_daily_totals(
    spark: SparkSession, folder: str, days: DayRange = DAYS
) -> DataFrame:
    """Return rolling seven-day and month-to-date rainfall per city and day."""
    totals_df = daily_totals(spark, folder, climate.rolling_lookback_range(days))
    return climate.rolling_totals(
        totals_df, get_distinct_cities(read_input(spark, folder, "rainfall")), days
    )


def wettest_cities(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """Rank the wettest cities for each day."""
    return climate.wettest_per_day(
        totals_per_day(read_input(spark, folder, "rainfall")), places
    )


def country_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up rainfall by country and month, with country subtotals and a grand total."""
    return climate.country_rollup(totals_per_day(read_input(spark, folder, "rainfall")))


def approx_intensity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of hourly rainfall intensity per country."""
    return sketches.estimate_intensity_quantiles(hourly_first_reading(spark, folder))
