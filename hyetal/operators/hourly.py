"""Hourly values: the single reading that represents each city and clock hour.

A city has at most one hourly value per calendar hour, regardless of how many readings it sends.
This bound makes windows over one city's hours or days safe throughout the library.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from hyetal.functions import utc
from hyetal.operators.joins import repartition_by_key, hint_sort_merge

HOUR_KEY = ["city", "hour_ts"]


def with_hour(readings: DataFrame) -> DataFrame:
    """Add ``hour_ts``, the start of the UTC hour that each reading falls in."""
    return readings.withColumn("hour_ts", utc.hour_start("record_ts"))


def get_earliest_per_hour(
    readings: DataFrame, /, *group_cols: str, **aggregates: Column
) -> DataFrame:
    """Return each city's earliest reading per UTC hour, with any extra aggregates over the hour.

    The result keeps the reading columns, so this can run incrementally: applying it to earlier
    results plus new readings is equivalent to applying it to all readings.
    """
    grouped = with_hour(readings).groupBy(*HOUR_KEY, *group_cols)
    return grouped.agg(
        F.min("record_ts").alias("record_ts"),
        min_by("rainfall_mm", "record_ts").alias("rainfall_mm"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )


def get_hourly_changes(hourly: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the hourly values that ``readings`` insert or update, with ``old_mm`` for updates.

    Readings already reflected in ``hourly`` produce no changes.
    """
    existing = hint_sort_merge(hourly).select(
        *HOUR_KEY, col("record_ts").alias("old_ts"), col("rainfall_mm").alias("old_mm")
    )
    is_new_or_earlier = col("old_ts").isNull() | (col("record_ts") < col("old_ts"))
    return (
        get_earliest_per_hour(readings)
        .join(existing, HOUR_KEY, "left")
        .filter(is_new_or_earlier)
        .drop("old_ts")
    )


def with_interval_bounds(hourly: DataFrame) -> DataFrame:
    """Add start and end hours. A value covers the preceding hour, so midnight is 23 to 0."""
    end_hour = utc.period_of_day("hour_ts", utc.HOUR)
    return hourly.withColumns(
        {"start_hour": pmod(end_hour - 1, lit(24)), "end_hour": end_hour}
    )


def find_late_revisions(bronze: DataFrame) -> DataFrame:
    """Find the loads in which a late-arriving reading replaced an existing hourly value."""
    return (
        _replay_loads(bronze)
        .filter(col("record_ts") < col("before.record_ts"))
        .select(
            "city",
            "hour_ts",
            "ingestion_ts",
            col("before.record_ts").alias("old_record_ts"),
            col("before.rainfall_mm").alias("old_mm"),
            col("record_ts").alias("new_record_ts"),
            col("rainfall_mm").alias("new_mm"),
        )
    )


def compute_value_deltas(bronze: DataFrame) -> DataFrame:
    """Compute ``gain``, the change in mm, for each hourly value that a load inserted or updated."""
    history = _replay_loads(bronze).withColumnRenamed("before", "held")
    return history.filter(_supersedes_current()).select(
        *HOUR_KEY, "ingestion_ts", _rainfall_delta().alias("gain")
    )


def build_hourly_history(
    hourly: DataFrame, bronze: DataFrame, load_cols: Sequence[str]
) -> DataFrame:
    """Return each load's earliest reading per hour, as if merging loads into ``hourly`` in order.

    ``old_mm`` is the hour's value in ``hourly``, and ``held`` is its reading just before this load.
    ``inserted`` and ``last_id`` are the count and maximum id of all the load's rows in the hour.
    """
    versions = get_earliest_per_hour(
        bronze, *load_cols, inserted=count("*"), last_id=F.max("id")
    )
    published = hourly.select(
        *HOUR_KEY, struct("record_ts", "rainfall_mm").alias("published")
    )
    history = _with_previous_reading(
        versions.join(hint_sort_merge(published), HOUR_KEY, "left"), load_cols
    )
    return history.select(
        *versions.columns,
        col("published.rainfall_mm").alias("old_mm"),
        least("published", "before").alias("held"),
    )


def summarize_load_deltas(history: DataFrame, load_cols: Sequence[str]) -> DataFrame:
    """Summarize each load's inserted rows and its change to the count and sum of hourly values.

    ``history`` is the output of ``build_hourly_history``.
    """
    return history.groupBy(*load_cols).agg(
        F.sum("inserted").alias("inserted"),
        F.max("last_id").alias("last_id"),
        count_if(col("held").isNull()).alias("new_hours"),
        F.sum(when(_supersedes_current(), _rainfall_delta())).alias("mm_change"),
    )


def get_changes_up_to(history: DataFrame, last_id: int) -> DataFrame:
    """Return the equivalent of ``get_hourly_changes`` for the loads up to ``last_id``.

    ``history`` is the output of ``build_hourly_history``.
    """
    changes = history.filter(_supersedes_current() & (col("last_id") <= last_id))
    return get_earliest_per_hour(changes, old_mm=F.max("old_mm"))


def classify_hourly_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Label each ``current`` value ``new``, ``revised`` or ``same`` relative to ``previous``."""
    old_values = previous.select(*HOUR_KEY, col("rainfall_mm").alias("old_mm"))
    status = (
        when(col("old_mm").isNull(), "new")
        .when(col("old_mm") != col("rainfall_mm"), "revised")
        .otherwise("same")
    )
    joined = current.join(hint_sort_merge(old_values), HOUR_KEY, "left")
    return joined.select(*HOUR_KEY, "rainfall_mm", status.alias("status"))


def _rainfall_delta() -> Column:
    return col("rainfall_mm") - coalesce("held.rainfall_mm", lit(0))


def _supersedes_current() -> Column:
    return col("held").isNull() | (col("record_ts") < col("held.record_ts"))


def _replay_loads(bronze: DataFrame) -> DataFrame:
    """Replay readings that have an ingestion time, adding the hour's prior value as ``before``.

    A load's earliest reading sorts first, so its other readings cannot be mistaken for revisions.
    """
    order_cols = ["ingestion_ts", "record_ts", "rainfall_mm"]
    loaded = bronze.filter(col("ingestion_ts").isNotNull()).select("city", *order_cols)
    return _with_previous_reading(
        repartition_by_key(with_hour(loaded), HOUR_KEY, bronze.count()), order_cols
    )


def _with_previous_reading(versions: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``before``, the earliest reading for the same hour among the preceding loads."""
    hour_window = Window.partitionBy(*HOUR_KEY).orderBy(*order_cols)
    preceding_window = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    return versions.withColumn(
        "before", F.min(struct("record_ts", "rainfall_mm")).over(preceding_window)
    )
