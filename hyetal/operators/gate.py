"""Data quality gate that validates the last 24 hours of bronze data after each load.

The window is based on record time and has no upper bound. An invalid reading therefore blocks all
cities until it is a day old, and a reading that arrives more than a day late is never validated.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    when,
)

from hyetal.functions import utc
from hyetal.operators.hourly import HOUR_KEY, get_earliest_per_hour, with_hour
from hyetal.operators.intake import BATCH_KEY, READING_KEY, READING_COLUMNS
from hyetal.operators.joins import lookup_join, prefilter_by_keys
from hyetal.operators.ordering import with_running_sums
from hyetal.operators.rules import violates_any
from hyetal.session import checkpoint_with_count

CHECK_WINDOW = timedelta(days=1)
_WINDOW_MICROS = CHECK_WINDOW // timedelta(microseconds=1)
_MAX_ATTEMPT_SENTINEL = 2**31


def window_start(as_of: datetime) -> datetime:
    """Return the earliest record time validated by a check at ``as_of``."""
    return as_of.astimezone(UTC) - CHECK_WINDOW


def filter_validation_window(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the readings in the validation window at ``as_of``, including future-dated ones."""
    start = window_start(as_of)
    if "record_date" in readings.columns:
        readings = readings.filter(col("record_date") >= start.date())
    return readings.filter(col("record_ts") >= lit(start))


def add_window_counts_per_load(
    loads: DataFrame, readings: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """For each load, add counts of the readings in its validation window matching each condition.

    ``loads`` has one row per ``run_ts`` and ``attempt``. In ``readings`` those columns identify
    the load that ingested the row, or are null if the row predates all loads.

    To avoid a separate check per load, each reading emits a +1 event when ingested and a -1 event
    when it expires from the window. A running sum over the events gives the counts at each load.
    """
    loads, load_count = checkpoint_with_count(loads)
    expiry = utc.add_micros("record_ts", _WINDOW_MICROS)
    eligible = readings.filter(col("run_ts").isNull() | (col("run_ts") <= expiry))
    flags = [
        condition.cast("int").alias(name) for name, condition in conditions.items()
    ]
    intervals = _coarsen_expiry(
        eligible.select(*READING_KEY, *BATCH_KEY, expiry.alias("expiry"), *flags),
        loads,
        load_count,
    )

    def make_event(ts_col: str, attempt: Column, sign: int) -> Column:
        return struct(
            col(ts_col).alias("run_ts"),
            attempt.cast("bigint").alias("attempt"),
            lit(sign).alias("sign"),
        )

    events = array(
        make_event("run_ts", col("attempt"), 1),
        make_event("expiry", lit(_MAX_ATTEMPT_SENTINEL), -1),
    )
    deltas = (
        intervals.select(inline(events), *conditions)
        .groupBy(*BATCH_KEY)
        .agg(*[F.sum(col("sign") * col(name)).alias(name) for name in conditions])
    )
    timeline = loads.withColumn("_is_load", lit(True)).unionByName(
        deltas, allowMissingColumns=True
    )
    with_counts = with_running_sums(
        timeline, BATCH_KEY, {name: col(name) for name in conditions}
    )
    checks = with_counts.filter("_is_load").drop("_is_load")
    return checks.withColumn("attempt", col("attempt").cast("int"))


def _coarsen_expiry(
    intervals: DataFrame, loads: DataFrame, load_count: int
) -> DataFrame:
    """Round each expiry to a minute boundary unless that would cross a load timestamp.

    Per-load counts are unchanged, and the timeline shrinks from one row per distinct record
    time to about one per minute.
    """
    load_bounds = loads.groupBy(
        utc.period_number("run_ts", utc.MINUTE).alias("minute")
    ).agg(F.min("run_ts").alias("first_load"), F.max("run_ts").alias("last_load"))
    with_minute = intervals.withColumn(
        "minute", utc.period_number("expiry", utc.MINUTE)
    )
    expiry, minute = col("expiry"), col("minute")
    rounded_expiry = (
        when(
            expiry >= col("last_load"), timestamp_micros((minute + 1) * utc.MINUTE - 1)
        )
        .when(expiry >= col("first_load"), expiry)
        .otherwise(timestamp_micros(minute * utc.MINUTE - 1))
    )
    joined = lookup_join(
        with_minute, load_bounds, ["minute"], struct(*READING_KEY), load_count
    )
    return joined.withColumn("expiry", rounded_expiry).select(*intervals.columns)


def replay_quality_checks(bronze: DataFrame) -> DataFrame:
    """Replay the quality check for each past load, ignoring rows with no ingestion timestamp."""
    readings = bronze.filter(col("ingestion_ts").isNotNull()).withColumns(
        {"run_ts": col("ingestion_ts"), "attempt": lit(1)}
    )
    loads = readings.groupBy(*BATCH_KEY).agg(count("*").alias("loaded"))
    conditions = {"element_count": lit(True), "unexpected_count": violates_any()}
    return add_window_counts_per_load(loads, readings, conditions).select(
        col("run_ts").alias("load_ts"),
        "loaded",
        *conditions,
        (col("unexpected_count") == 0).alias("success"),
    )


def find_blocked_periods(history: DataFrame) -> DataFrame:
    """Find runs of consecutive failed checks in ``history`` and the load that ended each run."""
    passed = col("success").cast("int")
    with_counts = with_running_sums(history, ["load_ts"], {"passes": passed})
    failed = ~col("success")
    # Group by the count of earlier passes, which consecutive failures share with the next pass.
    periods = with_counts.groupBy((col("passes") - passed).alias("period")).agg(
        F.min(when(failed, col("load_ts"))).alias("first_failed_ts"),
        F.max(when(failed, col("load_ts"))).alias("last_failed_ts"),
        count_if(failed).alias("failed_loads"),
        F.sum(when(failed, col("loaded"))).alias("rows_held"),
        F.max(when(~failed, col("load_ts"))).alias("reopened_ts"),
    )
    return periods.filter(col("failed_loads") > 0).drop("period")


def audit_bad_readings(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Return each invalid reading with its gate status and whether it supplies the hourly value."""
    readings = with_hour(bronze.select(*READING_COLUMNS, "ingestion_ts"))
    invalid, invalid_count = checkpoint_with_count(readings.filter(violates_any()))
    earliest = get_earliest_per_hour(
        prefilter_by_keys(readings, invalid, HOUR_KEY, invalid_count)
    )
    status = (
        when(col("record_ts") >= lit(window_start(as_of)), "blocking")
        .when(col("ingestion_ts").isNull(), "unknown")
        .when(
            utc.micros_between("record_ts", "ingestion_ts") > _WINDOW_MICROS,
            "never_checked",
        )
        .otherwise("aged_out")
    )
    earliest_times = earliest.select(*HOUR_KEY, col("record_ts").alias("first_ts"))
    return lookup_join(
        invalid, earliest_times, HOUR_KEY, "record_ts", invalid_count
    ).select(
        "city",
        "record_ts",
        "rainfall_mm",
        status.alias("status"),
        (col("record_ts") == col("first_ts")).alias("sets_hour"),
    )
