"""Parse raw weather API responses into readings, and report on the responses themselves."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    posexplode_outer,
    struct,
    timestamp_seconds,
    translate,
    when,
)

from hyetal.functions import json_values, rain, utc
from hyetal.operators.documents import (
    with_all_fields,
    with_document,
    with_pushdown_barrier,
)
from hyetal.operators.joins import last_per_key

HTTP_OK = 200
# Columns that sort responses in request order.
REQUEST_ORDER = ("run_ts", "attempt", "response_id")
# No time zone is more than 14 hours from UTC.
MAX_OFFSET_SECONDS = 14 * 3600

BODY_SCHEMA = "dt VARIANT, rain VARIANT"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with its epoch ``dt`` and unrounded ``raw_mm``, or with a ``reject_reason``.

    The reason is the first check that fails: ``http``, ``json``, ``dt`` or ``rain``. The API omits
    the rain field in dry weather, so absent or null rain is 0, but mistyped rain is rejected.
    """
    dt = json_values.as_integer(col("document.dt"), 0, utc.LAST_EPOCH_SECOND)
    rain_field = col("document.rain")
    rain_1h = json_values.get_field(rain_field, "1h")
    raw_mm = (
        when(~json_values.is_present(rain_field), 0.0)
        .when(json_values.is_present(rain_1h), json_values.as_number(rain_1h))
        .when(json_values.json_type(rain_field) == "object", 0.0)
    )
    parsed = with_pushdown_barrier(
        with_document(responses, "body", BODY_SCHEMA), dt=dt, raw_mm=raw_mm
    )
    reject_reason = (
        when(~is_http_success(), "http")
        .when(col("document").isNull(), "json")
        .when(col("dt").isNull(), "dt")
        .when(col("raw_mm").isNull(), "rain")
    )
    valid_values = {
        name: when(reject_reason.isNull(), col(name)) for name in ("dt", "raw_mm")
    }
    return parsed.withColumns({**valid_values, "reject_reason": reject_reason}).drop(
        "body", "document"
    )


def is_http_success() -> Column:
    """Return whether the HTTP status is 200. A timeout has a null status and yields false."""
    return col("http_status").eqNullSafe(HTTP_OK)


def to_readings(parsed: DataFrame) -> DataFrame:
    """Add the reading columns. ``city`` becomes ``Name,CC``; ``name`` keeps the original name."""
    return parsed.withColumns(
        {
            "name": col("city"),
            "city": rain.city_key("city", "country"),
            "record_ts": timestamp_seconds("dt"),
            "rainfall_mm": rain.round_to_hundredths(col("raw_mm")),
        }
    )


def to_legacy_readings(parsed: DataFrame) -> DataFrame:
    """Convert valid responses to the legacy schema: name only, epoch, ISO time, unrounded rain."""
    datetime_iso = concat(
        translate(utc.format_epoch_seconds(col("dt")), " ", "T"), lit("Z")
    )
    return parsed.filter(col("reject_reason").isNull()).select(
        "response_id",
        "city",
        col("dt").alias("timestamp"),
        datetime_iso.alias("datetime_iso"),
        col("raw_mm").alias("rainfall_mm"),
    )


def to_landing_records(readings: DataFrame) -> DataFrame:
    """Convert valid readings to landing records, each named ``<lower-case name>_<epoch>.json``."""
    epoch = col("dt").cast("string")
    return readings.filter(col("reject_reason").isNull()).select(
        concat(lower("name"), lit("_"), epoch, lit(".json")).alias("file_name"),
        "city",
        concat(utc.format_epoch_seconds(col("dt")), lit("+00:00")).alias("record_ts"),
        "rainfall_mm",
        *REQUEST_ORDER,
    )


def summarize_attempts(parsed: DataFrame) -> DataFrame:
    """Count total and rejected responses per run and attempt. Any rejection fails the attempt."""
    rejected_count = count("reject_reason")
    return parsed.groupBy("run_ts", "attempt").agg(
        count("*").alias("responses"),
        rejected_count.alias("unusable"),
        (rejected_count > 0).alias("failed"),
    )


def build_failure_report(parsed: DataFrame) -> DataFrame:
    """Count each run's failed requests by type, and classify it as clean, recovered or lost."""
    is_failed = col("reject_reason").isNotNull()
    counters = {
        "responses": count("*"),
        "timeouts": count_if(col("http_status").isNull()),
        "http_errors": count_if(col("http_status") != HTTP_OK),
        "bad_bodies": count_if(is_http_success() & is_failed),
    }
    # An attempt's valid responses aggregate into one row, so only failures add to the shuffle.
    failed_location = when(is_failed, struct("city", "country")).alias("failed_place")
    location_counts = parsed.groupBy("run_ts", "attempt", failed_location).agg(
        *[counter.alias(name) for name, counter in counters.items()]
    )
    last_failed_attempt = F.max(when(col("failed_place").isNotNull(), col("attempt")))
    outcome = (
        when(last_failed_attempt.isNull(), "clean")
        .when(last_failed_attempt < F.max("attempt"), "recovered")
        .otherwise("lost")
    )
    return location_counts.groupBy("run_ts").agg(
        count_distinct("attempt").alias("attempts"),
        *[F.sum(name).alias(name) for name in counters],
        count_distinct("failed_place").alias("failed_places"),
        outcome.alias("outcome"),
    )


def summarize_field_drift(responses: DataFrame) -> DataFrame:
    """Count response bodies per day, top-level field and JSON type.

    This exposes a rain field that disappears or changes type, which would otherwise look like
    dry weather to the loader.
    """
    bodies = with_all_fields(responses.filter(is_http_success()), "body")
    fields = bodies.filter(col("fields").isNotNull()).select(
        utc.day_of("run_ts").alias("day"),
        posexplode_outer("fields").alias("position", "field_name", "value"),
    )
    # Each body has exactly one first row, even if it is empty, so one pass also counts the bodies.
    is_first = coalesce("position", lit(0)) == 0
    json_type = json_values.json_type(col("value")).alias("json_type")
    counts = fields.groupBy("day", "field_name", json_type).agg(
        count("*").alias("responses"), count_if(is_first).alias("bodies")
    )
    share = col("responses") / F.sum("bodies").over(Window.partitionBy("day"))
    return (
        counts.withColumn("share", share)
        .filter(col("field_name").isNotNull())
        .drop("bodies")
    )


def get_latest_positions(responses: DataFrame) -> DataFrame:
    """Return the latest valid ``lat`` and ``lon`` that the API reported for each city."""
    lat, lon = (
        json_values.as_number(json_values.get_field(col("document.coord"), name)).alias(
            name
        )
        for name in ("lat", "lon")
    )
    positions = with_document(
        responses.filter(is_http_success()), "body", "coord VARIANT"
    ).select(rain.city_key("city", "country").alias("city"), lat, lon, *REQUEST_ORDER)
    valid_positions = positions.filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180))
    return last_per_key(valid_positions, ["city"], REQUEST_ORDER).select(
        "city", "lat", "lon"
    )


def get_latest_utc_offsets(responses: DataFrame) -> DataFrame:
    """Return the latest valid UTC offset that the API reported for each city."""
    offset = json_values.as_integer(
        col("document.timezone"), -MAX_OFFSET_SECONDS, MAX_OFFSET_SECONDS
    )
    offsets = with_document(
        responses.filter(is_http_success()), "body", "timezone VARIANT"
    ).select(
        rain.city_key("city", "country").alias("city"),
        offset.alias("offset"),
        *REQUEST_ORDER,
    )
    latest = last_per_key(
        offsets.filter(col("offset").isNotNull()), ["city"], REQUEST_ORDER
    )
    return latest.select("city", col("offset").cast("int").alias("offset_seconds"))
