"""Reconstruct the point-in-time period totals shown to dashboard users.

A daily total changes by a series of deltas as readings arrive. Each request is joined to the deltas
for its date range, packed one row per month, and sums those up to the request time. Most days are
already final by then, so their precomputed total is used instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    struct,
    transform,
    when,
)

from hyetal.functions import rain, utc
from hyetal.operators.dashboard import month_number, explode_request_months
from hyetal.operators.gate import replay_quality_checks
from hyetal.operators.hourly import get_earliest_per_hour, compute_value_deltas
from hyetal.operators.joins import lookup_join, salted_join
from hyetal.operators.ordering import with_running_sums


def point_in_time_totals(requests: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the last load that passed the quality gate and three period totals for each request.

    ``shown_mm`` covers readings ingested up to that load (``published_ts``), ``ungated_mm`` those
    ingested up to the request time, and ``hindsight_mm`` those measured up to the request time,
    including late arrivals. Readings without an ingestion timestamp are excluded.
    """
    ingested = bronze.filter(col("ingestion_ts").isNotNull())
    measured = get_earliest_per_hour(ingested).withColumnRenamed("rainfall_mm", "gain")
    by_load = _collect_deltas(compute_value_deltas(ingested), "ingestion_ts", "by_load")
    by_measurement = _collect_deltas(measured, "record_ts", "by_measurement")
    monthly_deltas = by_load.join(by_measurement, ["city", "month"], "left")

    request_months = explode_request_months(_with_published_ts(requests, ingested))
    return (
        salted_join(request_months, monthly_deltas, ["city", "month"], "request_id")
        .groupBy("request_id", "published_ts")
        .agg(
            _total_as_of("by_load", "published_ts").alias("shown_mm"),
            _total_as_of("by_load", "requested_at").alias("ungated_mm"),
            _total_as_of("by_measurement", "requested_at").alias("hindsight_mm"),
        )
    )


def _with_published_ts(requests: DataFrame, bronze: DataFrame) -> DataFrame:
    """As-of join each request to the latest passing load, keyed on a running count of passes."""
    passed_loads = replay_quality_checks(bronze).filter("success").select("load_ts")
    timeline = requests.unionByName(
        passed_loads.withColumn("requested_at", col("load_ts")),
        allowMissingColumns=True,
    )
    is_load = col("load_ts").isNotNull()
    with_counts = with_running_sums(
        timeline, ["requested_at"], {"passes": is_load.cast("int")}
    )
    published = with_counts.filter(is_load).select(
        "passes", col("load_ts").alias("published_ts")
    )
    return lookup_join(
        with_counts.filter(~is_load), published, ["passes"], "request_id"
    )


def _collect_deltas(deltas: DataFrame, ts_col: str, output_col: str) -> DataFrame:
    """Collect each day's deltas, total and last change time into one row per city and month."""
    day = utc.day_of("hour_ts").alias("day")
    timestamp = col(ts_col).alias("at")
    daily = (
        deltas.filter(col("gain") != 0)
        .groupBy("city", day)
        .agg(
            collect_list(struct(timestamp, "gain")).alias("steps"),
            F.sum("gain").alias("final_mm"),
            F.max(ts_col).alias("final_at"),
        )
    )
    day_structs = collect_list(struct("day", "steps", "final_mm", "final_at")).alias(
        output_col
    )
    return daily.groupBy("city", month_number(col("day")).alias("month")).agg(
        day_structs
    )


def _total_as_of(days_col: str, as_of_col: str) -> Column:
    """Return an aggregate that sums the deltas in a request's date range up to ``as_of_col``."""

    def get_day_total(day: Column) -> Column:
        deltas = F.filter(day["steps"], lambda delta: delta["at"] <= col(as_of_col))
        is_final = day["final_at"] <= col(as_of_col)
        return when(is_final, day["final_mm"]).otherwise(_sum_array(deltas["gain"]))

    in_range = F.filter(
        days_col, lambda day: day["day"].between(col("start"), col("end"))
    )
    return rain.total(_sum_array(transform(in_range, get_day_total)))


def _sum_array(values: Column) -> Column:
    return aggregate(
        values, rain.or_zero(lit(0)), lambda acc, x: (acc + x).cast(rain.TOTAL_MM)
    )
