"""Compute the four dashboard views for a batch of requests.

A request has a ``city`` and optional ``start_date``, ``end_date`` and ``chosen_day``. Defaults for
null dates are based on the UTC date of ``requested_at``. Traffic can be heavily skewed towards one
city, so joins to the rainfall data are always salted by request ID.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    date_sub,
    explode_outer,
    flatten,
    greatest,
    last_day,
    least,
    lit,
    make_date,
    map_from_entries,
    month,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    unix_date,
    when,
    year,
)

from hyetal.functions import rain, utc
from hyetal.operators.daily import unpivot_dry_wet, sum_per_day
from hyetal.operators.hourly import with_interval_bounds
from hyetal.operators.joins import salted_join, prefilter_by_keys
from hyetal.session import checkpoint, checkpoint_with_metrics


def live_view(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the latest reading and its display text for each request's city."""
    joined = salted_join(requests, latest, ["city"], "request_id")
    display_text = rain.format_mm(col("rainfall_mm")).alias("shown")
    return joined.select("request_id", "city", "record_ts", "rainfall_mm", display_text)


def hourly_view(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return hourly values, interval bounds and the chart axis maximum for each request's day."""
    request_days = requests.select("request_id", "city", _requested_day().alias("day"))
    hourly_with_day = hourly.withColumn("day", utc.day_of("hour_ts"))
    joined = salted_join(
        request_days, hourly_with_day, ["city", "day"], "request_id", "inner"
    )
    peak = F.max("rainfall_mm").over(Window.partitionBy("request_id"))
    return with_interval_bounds(joined).select(
        "request_id",
        "hour_ts",
        "start_hour",
        "end_hour",
        "rainfall_mm",
        rain.axis_max(peak).alias("axis_max"),
    )


def daily_view(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return zero-filled daily totals, their sum and the axis maximum for each request's range."""
    month_mm, month_peak = _month_sum_and_peak()
    window = Window.partitionBy("request_id")
    months = _join_daily_totals_by_month(requests, daily).select(
        "request_id",
        "first_day",
        "totals",
        F.sum(month_mm).over(window).cast(rain.TOTAL_MM).alias("period_mm"),
        rain.axis_max(F.max(month_peak).over(window)).alias("axis_max"),
    )
    return months.select("*", posexplode("totals").alias("offset", "total_mm")).select(
        "request_id",
        date_add("first_day", "offset").alias("day"),
        rain.or_zero("total_mm").alias("total_mm"),
        "period_mm",
        "axis_max",
    )


def dry_wet_view(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the wet and dry day counts for each request's range as two labelled rows."""
    counts = (
        _join_daily_totals_by_month(requests, daily)
        .groupBy("request_id")
        .agg(_count_days_of_type("wet"), _count_days_of_type("dry"))
    )
    with_totals = counts.withColumn("total_days", col("wet_days") + col("dry_days"))
    return unpivot_dry_wet(with_totals, ["request_id", "total_days"]).select(
        "request_id", "day_type", "day_count", "total_days"
    )


def page_view(requests: DataFrame, latest: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return one row per request with headline metrics, both axis maxima and the CSV export.

    ``period_mm``, ``daily_csv`` and ``daily_axis`` are null for a reversed range. ``live_mm`` is
    null if the city has no reading, and ``hourly_axis`` is null if the selected day has no data.
    """
    daily = checkpoint(sum_per_day(hourly, peak_mm=F.max("rainfall_mm")))
    month_mm, month_peak = _month_sum_and_peak()
    lines = transform(
        "totals", lambda mm, i: rain.format_csv_line(date_add("first_day", i), mm)
    )
    months = sort_array(collect_list(struct("first_day", lines.alias("lines"))))
    aggregates = {
        "period_mm": rain.total(month_mm),
        "daily_csv": concat(
            lit(rain.CSV_HEADER), array_join(flatten(months["lines"]), "")
        ),
        "daily_axis": rain.axis_max(F.max(month_peak)),
    }
    has_days = count("first_day") > 0
    period_metrics = (
        _join_daily_totals_by_month(requests, daily)
        .withColumn("first_day", when(size("totals") > 0, col("first_day")))
        .groupBy("request_id")
        .agg(
            *[when(has_days, expr).alias(name) for name, expr in aggregates.items()],
            _count_days_of_type("wet"),
            _count_days_of_type("dry"),
        )
    )
    request_days = requests.select("request_id", "city", _requested_day().alias("day"))
    peaks = salted_join(
        request_days, daily.drop("total_mm"), ["city", "day"], "request_id"
    )
    peak = col("peak_mm")
    axes = peaks.select(
        "request_id", when(peak.isNotNull(), rain.axis_max(peak)).alias("axis")
    )
    live = live_view(requests, latest).select(
        "request_id", col("rainfall_mm").alias("live_mm")
    )
    pages = live.join(period_metrics, "request_id").join(axes, "request_id")
    return pages.select(
        "request_id",
        "live_mm",
        *aggregates,
        col("axis").alias("hourly_axis"),
        "wet_days",
        "dry_days",
    )


def explode_request_months(requests: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` to each request and explode it into one row per ``month``.

    A reversed range produces a single row with a null month.
    """
    start, end = _requested_range()
    months = when(start <= end, sequence(month_number(start), month_number(end)))
    with_range = requests.withColumns({"start": start, "end": end})
    return with_range.withColumn("month", explode_outer(months))


def month_number(day: Column) -> Column:
    """Return the number of whole months from the start of year 0 to ``day``."""
    return year(day) * 12 + month(day) - 1


def prefilter_for_days(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Prefilter readings or hourly values at scan time for ``hourly_view``."""
    request_days = requests.select("city", _requested_day().alias("day")).distinct()
    with_day = readings.withColumn("day", utc.day_of("record_ts"))
    return _prefilter(with_day, request_days, ["city", "day"], "day", "day").drop("day")


def prefilter_for_ranges(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Prefilter rows at scan time for ``daily_view`` and ``dry_wet_view``."""
    start, end = _requested_range()
    city_ranges = requests.groupBy("city").agg(
        F.min(start).alias("start"), F.max(end).alias("end")
    )
    return _prefilter(readings, city_ranges, ["city"], "start", "end")


def _prefilter(
    df: DataFrame, requested: DataFrame, keys: list[str], start: str, end: str
) -> DataFrame:
    """Filter rows to the overall requested date range, then prefilter by the requested keys."""
    requested, metrics = checkpoint_with_metrics(
        requested,
        count=count("*"),
        first=F.min(unix_date(start)),
        last=F.max(unix_date(end)),
    )
    if not metrics["count"]:
        return df.limit(0)
    day_bounds = metrics["first"], metrics["last"] + 1
    start_ts, end_ts = (timestamp_micros(lit(day * utc.DAY)) for day in day_bounds)
    in_range = df.filter((col("record_ts") >= start_ts) & (col("record_ts") < end_ts))
    return prefilter_by_keys(in_range, requested, keys, metrics["count"])


def _join_daily_totals_by_month(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Split each request's range into monthly segments and join their daily totals.

    ``totals`` has one element per day of the segment, starting at ``first_day``, with nulls for
    missing days. Packing up to 31 days per row keeps the shuffles much smaller than the output.
    A reversed range produces one segment with empty ``totals``.
    """
    segments = explode_request_months(requests).select(
        "request_id", "city", "start", "end", "month"
    )
    monthly = daily.groupBy("city", month_number(col("day")).alias("month")).agg(
        map_from_entries(collect_list(struct("day", "total_mm"))).alias("by_day")
    )

    month_start = add_months(make_date(lit(0), lit(1), lit(1)), "month")
    first_day = greatest("start", month_start)
    days = utc.date_sequence(first_day, least("end", last_day(month_start)))
    totals = transform(days, lambda day: try_element_at("by_day", day))
    return salted_join(segments, monthly, ["city", "month"], "request_id").select(
        "request_id",
        first_day.alias("first_day"),
        coalesce(totals, array()).alias("totals"),
    )


def _month_sum_and_peak() -> tuple[Column, Column]:
    """Return the sum and maximum of a monthly segment's zero-filled ``totals``."""
    filled = transform("totals", rain.or_zero)
    total = aggregate(
        filled, rain.or_zero(lit(0)), lambda acc, x: (acc + x).cast(rain.TOTAL_MM)
    )
    return total, array_max(filled)


def _count_days_of_type(day_type: str) -> Column:
    days = F.filter("totals", lambda mm: rain.day_type(mm) == day_type)
    return F.sum(size(days)).alias(f"{day_type}_days")


def _requested_day() -> Column:
    return coalesce("chosen_day", utc.day_of("requested_at"))


def _requested_range() -> tuple[Column, Column]:
    today = utc.day_of("requested_at")
    start = coalesce("start_date", date_sub(today, utc.DEFAULT_DAYS_BACK))
    return start, coalesce("end_date", today)
