"""Queries over readings: filters, distinct cities and each city's latest reading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, max_by, timestamp_micros

from hyetal.functions import utc
from hyetal.functions.utc import DayRange
from hyetal.operators.joins import prefilter_by_keys
from hyetal.operators.ordering import with_row_numbers
from hyetal.session import checkpoint_with_count


def filter_by_date_range(
    df: DataFrame, date_range: DayRange, time_col: str = "record_ts"
) -> DataFrame:
    """Keep rows with ``time_col`` in ``date_range``, pruning any ``record_date`` partitions."""
    if "record_date" in df.columns:
        df = df.filter(col("record_date").between(date_range.start, date_range.end))
    return df.filter(date_range.holds(col(time_col)))


def filter_by_city(df: DataFrame, city: str | None) -> DataFrame:
    """Keep rows that match ``city`` exactly, or all rows if it is ``None``."""
    return df if city is None else df.filter(col("city") == lit(city))


def get_distinct_cities(readings: DataFrame) -> DataFrame:
    """Return the distinct cities, without normalizing case, whitespace or Unicode form."""
    return readings.select("city").distinct()


def city_list(readings: DataFrame) -> DataFrame:
    """List the cities for a selector, numbered by ``sort_no`` in code point order."""
    return with_row_numbers(get_distinct_cities(readings), ["city"], "sort_no")


def get_latest_per_city(readings: DataFrame, *group_cols: str) -> DataFrame:
    """Return the time and value of the latest reading per city and any extra ``group_cols``."""
    return readings.groupBy("city", *group_cols).agg(
        F.max("record_ts").alias("record_ts"),
        max_by("rainfall_mm", "record_ts").alias("rainfall_mm"),
    )


def get_latest_as_of(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """For each request, return its city's latest reading that had been loaded by ``requested_at``.

    This as-of join sorts requests and loads into one timeline per city and hour, so that a skewed
    city is spread over many tasks. Each timeline is seeded with the latest reading of all earlier
    hours, computed from one row per city and day, or per hour on the requested days. Individual
    loads are shuffled only for the requested hours.
    """
    queries = requests.select("request_id", "city", col("requested_at").alias("at"))
    loaded = readings.filter(col("ingestion_ts").isNotNull()).select(
        "city", "record_ts", "rainfall_mm", col("ingestion_ts").alias("at")
    )
    day_start = timestamp_micros(utc.period_number("at", utc.DAY) * utc.DAY)
    periods = {"day": day_start, "hour": utc.hour_start("at")}
    queries, loaded = (df.withColumns(periods) for df in (queries, loaded))
    query_hours, hour_count = checkpoint_with_count(
        queries.select("city", *periods).distinct()
    )
    same_day_loads, same_hour_loads = (
        prefilter_by_keys(loaded, query_hours, ["city", period], hour_count)
        for period in periods
    )

    daily_latest = _get_latest_per_period(loaded, "day", utc.DAY)
    hourly_latest = _get_latest_per_period(same_day_loads, "hour", utc.HOUR)
    hour_starts = query_hours.select("city", "hour", col("hour").alias("at"))
    seed_readings = _forward_fill_latest(
        hour_starts, daily_latest.unionByName(hourly_latest), ["city"]
    )
    candidates = get_latest_per_city(same_hour_loads, "hour", "at").unionByName(
        seed_readings
    )

    return _forward_fill_latest(queries, candidates, ["city", "hour"]).select(
        "request_id",
        "record_ts",
        "rainfall_mm",
        (utc.micros_between("record_ts", "at") / utc.SECOND).alias("age_seconds"),
    )


def _get_latest_per_period(
    loaded: DataFrame, period_col: str, period_micros: int
) -> DataFrame:
    """Return each city's latest reading per load period, with ``at`` set to the period's end."""
    latest = get_latest_per_city(loaded, period_col)
    return latest.withColumn("at", utc.add_micros(period_col, period_micros)).drop(
        period_col
    )


def _forward_fill_latest(
    queries: DataFrame, readings: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Fill each query row with the latest reading in its partition as of its ``at`` timestamp."""
    timeline = queries.withColumn("_is_question", lit(True)).unionByName(
        readings, allowMissingColumns=True
    )
    timeline_window = Window.partitionBy(*partition_cols).orderBy(
        "at", asc_nulls_first("_is_question")
    )
    running_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = timeline.withColumns(
        {
            "record_ts": F.max("record_ts").over(running_window),
            "rainfall_mm": max_by("rainfall_mm", "record_ts").over(running_window),
        }
    )
    return filled.filter("_is_question").drop("_is_question")
