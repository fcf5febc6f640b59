"""Live tables maintained by streaming aggregations over arrivals.

Spark's state store holds the open groups, and each micro-batch upserts its changed rows. The
hourly table requires arrivals to be in run order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from hyetal.operators import intake
from hyetal.sources.merging import upsert
from hyetal.sources.warehouse import Warehouse
from hyetal.streaming.runner import EVERY_TEN_MINUTES, Trigger, start


def start_latest_reading(
    arrivals: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_MINUTES
) -> StreamingQuery:
    """Maintain each city's latest reading in ``live_latest``, ignoring revisions to its value."""
    latest_first = struct(
        (-unix_micros("record_ts")).alias("age"),
        *intake.ARRIVAL_ORDER,
        "record_ts",
        "rainfall_mm",
    )
    latest_readings = (
        intake.filter_complete_readings(arrivals)
        .groupBy("city")
        .agg(F.min(latest_first).alias("newest"))
        .select("city", "newest.record_ts", "newest.rainfall_mm", "newest.run_ts")
    )
    return _start_table_sink(
        latest_readings, warehouse, "live_latest", ["city"], trigger
    )


def start_hourly_first(
    arrivals: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_MINUTES
) -> StreamingQuery:
    """Maintain each city's earliest on-time reading per hour in ``live_hourly``.

    No quality gate is applied. Lateness is measured against each row's own run, so the result does
    not depend on micro-batch size. The watermark drops no additional rows and only evicts state
    for hours that can no longer change.
    """
    earliest_first = struct("record_ts", *intake.ARRIVAL_ORDER, "rainfall_mm")
    hourly_readings = (
        intake.filter_timely_readings(arrivals)
        .withWatermark("record_ts", f"{intake.LATENESS_LIMIT_HOURS} hours")
        .groupBy("city", window("record_ts", "1 hour"))
        .agg(F.min(earliest_first).alias("first"))
        .select(
            "city",
            col("window.start").alias("hour_ts"),
            "first.record_ts",
            "first.rainfall_mm",
        )
    )
    return _start_table_sink(
        hourly_readings, warehouse, "live_hourly", ["city", "hour_ts"], trigger
    )


def _start_table_sink(
    changes: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    key_columns: Sequence[str],
    trigger: Trigger,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame) -> None:
        upsert(warehouse.table(table_name), batch_df, key_columns)

    return start(changes, warehouse, table_name, upsert_batch, trigger)
