"""Reports on the completeness, freshness and ingestion lag of readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hyetal.functions.utc import DayRange
from hyetal.operators import coverage, neighbours, sketches
from hyetal.operators.daily import sum_per_day
from hyetal.operators.readings import get_distinct_cities
from hyetal.operators.responses import get_latest_positions
from hyetal.operators.rules import RAINFALL_IN_RANGE
from hyetal.queries.dashboard import filter_city_date_range, hourly_first_reading
from hyetal.queries.defaults import CLOCK, DAYS
from hyetal.sources.inputs import read_documents, read_input


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each city's runs of missing hours, which daily totals treat as zero rainfall."""
    return coverage.find_gaps(read_input(spark, folder, "rainfall"))


def interpolate_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Linearly interpolate hourly values across gaps of one or two hours."""
    return coverage.interpolate(hourly_first_reading(spark, folder))


def estimate_days_from_neighbours(
    spark: SparkSession, folder: str, days: DayRange = DAYS
) -> DataFrame:
    """Impute the days that the dashboard zero-fills, using the five nearest cities."""
    positions_df = get_latest_positions(
        read_documents(spark, folder, "weather_responses")
    )
    positions_df = positions_df.join(
        get_distinct_cities(read_input(spark, folder, "rainfall")), "city"
    )
    hourly_df = filter_city_date_range(spark, folder, days).filter(
        ~RAINFALL_IN_RANGE.broken()
    )
    return neighbours.estimate_missing_days(sum_per_day(hourly_df), positions_df, days)


def daily_completeness(
    spark: SparkSession, folder: str, days: DayRange = DAYS
) -> DataFrame:
    """Compute completeness per city and day, to distinguish dry days from zero-filled ones."""
    return coverage.compute_completeness(read_input(spark, folder, "rainfall"), days)


def location_freshness(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Classify each city as fresh, stale, never reported or no longer on the polling list."""
    locations_df = read_input(spark, folder, "locations")
    return coverage.compute_freshness(
        locations_df, read_input(spark, folder, "rainfall"), clock
    )


def missed_rain_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days that had rain but count as dry because no hour's first reading recorded it."""
    return coverage.find_missed_rain_days(read_input(spark, folder, "rainfall"))


def approx_ingestion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily ingestion lag quantiles and count the readings more than a day late."""
    return sketches.estimate_ingestion_lag(read_input(spark, folder, "rainfall"))


def approx_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate duplication among polled readings, per day and overall."""
    return sketches.estimate_distinct_arrivals(read_input(spark, folder, "arrivals"))
