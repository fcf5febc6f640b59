"""Dashboard views for all cities or for a table of dashboard requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hyetal.functions.utc import DayRange
from hyetal.operators import daily, dashboard, readings
from hyetal.operators.hourly import get_earliest_per_hour, with_interval_bounds
from hyetal.operators.packed_days import totals_per_day
from hyetal.plans.publish import rebuild_silver
from hyetal.plans.serve import DashboardPages, publish_overview
from hyetal.queries.defaults import DAYS, TODAY, open_warehouse
from hyetal.session import new_scratch_path
from hyetal.sources.daily_csv import read_daily_csv, write_daily_csv
from hyetal.sources.inputs import read_input


def distinct_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cities that have readings, numbered in code point order for the selector."""
    return readings.city_list(read_input(spark, folder, "rainfall"))


def latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's latest (live) reading, even if stale, future-dated or implausible."""
    return readings.get_latest_per_city(read_input(spark, folder, "rainfall"))


def hourly_first_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Return all hourly values, defined as the earliest reading per city and UTC hour."""
    return get_earliest_per_hour(read_input(spark, folder, "rainfall")).drop(
        "record_ts"
    )


def hour_interval_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return all hourly values with the start and end hours of their measurement intervals."""
    return with_interval_bounds(hourly_first_reading(spark, folder))


def filter_city_date_range(
    spark: SparkSession, folder: str, days: DayRange = DAYS, city: str | None = None
) -> DataFrame:
    """Return hourly values for a date range and optional city. Both filters are pushed down."""
    filtered_df = readings.filter_by_city(
        _read_rainfall_in_range(spark, folder, days), city
    )
    return get_earliest_per_hour(filtered_df).drop("record_ts")


def hourly_for_day(spark: SparkSession, folder: str, day: date = TODAY) -> DataFrame:
    """Return one day's hourly values with their intervals. Missing hours are not filled."""
    hourly_df = with_interval_bounds(
        filter_city_date_range(spark, folder, DayRange(day, day))
    )
    return hourly_df.select("city", "hour_ts", "start_hour", "end_hour", "rainfall_mm")


def daily_totals(spark: SparkSession, folder: str, days: DayRange = DAYS) -> DataFrame:
    """Sum hourly rainfall for each city and day that has data."""
    return totals_per_day(_read_rainfall_in_range(spark, folder, days)).select(
        "city", "day", "total_mm"
    )


def fill_missing_days(
    spark: SparkSession, folder: str, days: DayRange = DAYS
) -> DataFrame:
    """Return each city's daily totals for the date range, filling missing days with 0."""
    return daily.fill_missing_days(
        daily_totals(spark, folder, days), _cities(spark, folder), days
    )


def period_total(spark: SparkSession, folder: str, days: DayRange = DAYS) -> DataFrame:
    """Return each city's total, peak day and chart axis maximum for the date range."""
    return daily.summarise_period(fill_missing_days(spark, folder, days))


def series_peak(spark: SparkSession, folder: str, days: DayRange = DAYS) -> DataFrame:
    """Return each city's wettest hour in the range and an axis maximum for its hourly charts."""
    return daily.series_peak(filter_city_date_range(spark, folder, days), "rainfall_mm")


def dry_wet_days(spark: SparkSession, folder: str, days: DayRange = DAYS) -> DataFrame:
    """Count each city's dry and wet days in the date range, excluding days without data."""
    return daily.count_dry_wet(
        daily_totals(spark, folder, days), _cities(spark, folder)
    )


def dry_wet_long(spark: SparkSession, folder: str, days: DayRange = DAYS) -> DataFrame:
    """Unpivot the dry and wet day counts into two labelled rows per city, for a pie chart."""
    return daily.unpivot_dry_wet(dry_wet_days(spark, folder, days), ["city"])


def export_daily_csv(
    spark: SparkSession, folder: str, days: DayRange = DAYS, target: str | None = None
) -> DataFrame:
    """Write each city's zero-filled daily series to a new CSV directory and read it back."""
    target = target or new_scratch_path(spark, "daily-csv")
    write_daily_csv(fill_missing_days(spark, folder, days), target)
    return read_daily_csv(spark, target)


def city_overview(
    spark: SparkSession, folder: str, days: DayRange = DAYS, root: str | None = None
) -> DataFrame:
    """Overwrite the serving table with each city's headline metrics from all four views."""
    totals_df = totals_per_day(_read_rainfall_in_range(spark, folder, days))
    overview_df = daily.headline_metrics(
        latest_reading(spark, folder), totals_df, days.end
    )
    return publish_overview(open_warehouse(spark, root), overview_df)


def dashboard_live(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading for each request's city, formatted for display."""
    return dashboard.live_view(
        _read_requests(spark, folder), latest_reading(spark, folder)
    )


def dashboard_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly chart data for each request's selected day."""
    requests_df = _read_requests(spark, folder)
    filtered_df = dashboard.prefilter_for_days(
        read_input(spark, folder, "rainfall"), requests_df
    )
    return dashboard.hourly_view(requests_df, get_earliest_per_hour(filtered_df))


def dashboard_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily chart data and period total for each request's date range."""
    return dashboard.daily_view(
        _read_requests(spark, folder), _get_requested_totals(spark, folder)
    )


def dashboard_dry_wet(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dry and wet day counts for each request's date range."""
    return dashboard.dry_wet_view(
        _read_requests(spark, folder), _get_requested_totals(spark, folder)
    )


def serve_dashboard_pages(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Rebuild silver, then serve each request's metrics, axis bounds and CSV download."""
    warehouse = open_warehouse(spark, root)
    rebuild_silver(warehouse, read_input(spark, folder, "rainfall"))
    pages = DashboardPages(
        spark, f"{folder}/rainfall.parquet", warehouse.table("silver").path
    )
    return pages.for_requests(_read_requests(spark, folder))


def _get_requested_totals(spark: SparkSession, folder: str) -> DataFrame:
    readings_df = read_input(spark, folder, "rainfall")
    return totals_per_day(
        dashboard.prefilter_for_ranges(readings_df, _read_requests(spark, folder))
    )


def _read_rainfall_in_range(
    spark: SparkSession, folder: str, days: DayRange
) -> DataFrame:
    return readings.filter_by_date_range(read_input(spark, folder, "rainfall"), days)


def _cities(spark: SparkSession, folder: str) -> DataFrame:
    return readings.get_distinct_cities(read_input(spark, folder, "rainfall"))


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "dashboard_requests")
