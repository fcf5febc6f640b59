"""Climate statistics from hourly and daily data: events, spells, extremes, rankings and rollups."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    inline,
    lit,
    struct,
    timestamp_micros,
    trunc,
    unix_date,
    when,
)

from hyetal.functions import rain, utc
from hyetal.functions.utc import DayRange
from hyetal.operators.daily import fill_missing_days

WEEK_DAYS = 7
PEAK_DURATIONS = (1, 3, 6, 24)


def find_rain_events(hourly: DataFrame) -> DataFrame:
    """Group each city's consecutive wet hours into events. A dry or missing hour ends an event."""
    # Gaps and islands: hour number minus row number is constant across consecutive hours.
    row_number = F.row_number().over(Window.partitionBy("city").orderBy("hour_ts"))
    wet_hours = hourly.filter(col("rainfall_mm") > 0)
    peak_sort_key = struct((-col("rainfall_mm")).alias("rank"), "hour_ts")
    return (
        wet_hours.withColumn(
            "event", utc.period_number("hour_ts", utc.HOUR) - row_number
        )
        .groupBy("city", "event")
        .agg(
            F.min("hour_ts").alias("first_hour_ts"),
            F.max("hour_ts").alias("last_hour_ts"),
            count("*").alias("duration_hours"),
            rain.total("rainfall_mm").alias("total_mm"),
            F.max("rainfall_mm").alias("peak_mm"),
            F.min(peak_sort_key)["hour_ts"].alias("peak_hour_ts"),
        )
        .drop("event")
    )


def find_spells(daily: DataFrame) -> DataFrame:
    """Find each city's runs of dry or wet days. A missing or unclassified day ends a spell."""
    classified = daily.withColumn("spell_type", rain.day_type(col("total_mm")))
    row_number = F.row_number().over(
        Window.partitionBy("city", "spell_type").orderBy("day")
    )
    return (
        classified.filter(col("spell_type").isNotNull())
        .withColumn("spell", unix_date("day") - row_number)
        .groupBy("city", "spell_type", "spell")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            count("*").alias("length_days"),
            rain.total("total_mm").alias("total_mm"),
        )
        .select("city", "start_day", "end_day", "spell_type", "length_days", "total_mm")
    )


def find_peak_windows(
    hourly: DataFrame, durations: Sequence[int] = PEAK_DURATIONS
) -> DataFrame:
    """Find the maximum rolling sum per city and duration in hours. Ties go to the earliest window.

    A window ends at each hour with data. Missing hours contribute nothing and do not extend it.
    """
    window = Window.partitionBy("city").orderBy("hour_no")

    def get_rolling_stats(hours: int) -> Column:
        frame = window.rangeBetween(1 - hours, Window.currentRow)
        return struct(
            F.sum("rainfall_mm").over(frame).alias("mm"),
            (-col("hour_no")).alias("earliness"),
            count("*").over(frame).alias("values"),
        )

    def get_peak(hours: int) -> Column:
        peak = F.max(f"window_{hours}")
        return struct(
            lit(hours).alias("duration_hours"),
            peak["mm"].cast(rain.TOTAL_MM).alias("peak_mm"),
            timestamp_micros(-peak["earliness"] * utc.HOUR).alias("last_hour_ts"),
            peak["values"].alias("hours_with_data"),
        )

    return (
        hourly.withColumn("hour_no", utc.period_number("hour_ts", utc.HOUR))
        .withColumns(
            {f"window_{hours}": get_rolling_stats(hours) for hours in durations}
        )
        .groupBy("city")
        .agg(array(*map(get_peak, durations)).alias("peaks"))
        .select("city", inline("peaks"))
    )


def diurnal_profile(hourly: DataFrame) -> DataFrame:
    """Compute rainfall frequency, mean and maximum per city and UTC hour of day."""
    samples = count("*")
    return hourly.groupBy(
        "city", utc.period_of_day("hour_ts", utc.HOUR).alias("end_hour")
    ).agg(
        samples.alias("samples"),
        (count_if(col("rainfall_mm") > 0) / samples).alias("wet_share"),
        (F.sum("rainfall_mm").cast("double") / samples).alias("mean_mm"),
        F.max("rainfall_mm").alias("max_mm"),
    )


def sum_per_local_day(hourly: DataFrame, offsets: DataFrame) -> DataFrame:
    """Sum hourly values per city and local date. Cities without an offset default to UTC."""
    joined = hourly.join(offsets, "city", "left").fillna(0, ["offset_seconds"])
    local_time = utc.add_micros(
        "hour_ts", col("offset_seconds").cast("bigint") * utc.SECOND
    )
    return joined.groupBy(
        "city", utc.day_of(local_time).alias("local_day"), "offset_seconds"
    ).agg(
        count("*").alias("hours_with_data"), rain.total("rainfall_mm").alias("total_mm")
    )


def rolling_lookback_range(date_range: DayRange) -> DayRange:
    """Extend ``date_range`` to include the lookback that ``rolling_totals`` requires."""
    week_start = date_range.start - timedelta(days=WEEK_DAYS - 1)
    return DayRange(min(week_start, date_range.start.replace(day=1)), date_range.end)


def rolling_totals(
    daily: DataFrame, cities: DataFrame, date_range: DayRange
) -> DataFrame:
    """Compute seven-day and month-to-date totals for each city and day in ``date_range``."""
    series = fill_missing_days(
        daily.select("city", "day", "total_mm", lit(1).alias("has_data")),
        cities,
        rolling_lookback_range(date_range),
    )
    week = (
        Window.partitionBy("city")
        .orderBy("day")
        .rowsBetween(1 - WEEK_DAYS, Window.currentRow)
    )
    month = Window.partitionBy("city", trunc("day", "month")).orderBy("day")
    return series.select(
        "city",
        "day",
        "total_mm",
        F.sum("total_mm").over(week).cast(rain.TOTAL_MM).alias("week_mm"),
        F.sum("has_data").over(week).alias("week_days_with_data"),
        F.sum("total_mm").over(month).cast(rain.TOTAL_MM).alias("month_to_date_mm"),
    ).filter(col("day") >= date_range.start)


def wettest_per_day(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` wettest cities per day. Spark limits each task before the shuffle."""
    window = Window.partitionBy("day").orderBy(desc("total_mm"), "city")
    return (
        daily.filter(col("total_mm") > 0)
        .select("day", F.row_number().over(window).alias("place"), "city", "total_mm")
        .filter(col("place") <= top_n)
    )


def country_rollup(daily: DataFrame) -> DataFrame:
    """Roll up daily totals by country and month, with country subtotals and a grand total."""
    per_city = daily.groupBy("city", trunc("day", "month").alias("month")).agg(
        count("*").alias("city_days"),
        count_if(col("total_mm") > 0).alias("wet_days"),
        rain.total("total_mm").alias("total_mm"),
    )
    # A rollup of empty input returns no rows. Add an all-null row to guarantee a grand total
    # without affecting any aggregate.
    padded = per_city.unionByName(
        daily.sparkSession.range(1).select(), allowMissingColumns=True
    )
    level = (
        when(grouping("country") == 1, "all")
        .when(grouping("month") == 1, "country")
        .otherwise("month")
    )
    aggregates = {
        "cities": count_distinct("city"),
        "city_days": coalesce(F.sum("city_days"), lit(0)),
        "wet_days": coalesce(F.sum("wet_days"), lit(0)),
        "total_mm": rain.total("total_mm"),
        "mean_daily_mm": F.sum("total_mm").cast("double") / F.sum("city_days"),
    }
    city = col("city")
    return (
        padded.withColumn("country", when(city.isNotNull(), rain.extract_country(city)))
        .rollup("country", "month")
        .agg(
            level.alias("level"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .filter((col("cities") > 0) | (col("level") == "all"))
        .select("level", "country", "month", *aggregates)
    )
