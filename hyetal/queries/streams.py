"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same ``root`` resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from hyetal.operators.intake import READING_COLUMNS
from hyetal.queries.defaults import open_warehouse, open_seeded_warehouse
from hyetal.sources.inputs import read_input, stream_input
from hyetal.streaming import daily, episodes, live, loaders, quality
from hyetal.streaming.runner import AVAILABLE_NOW


def stream_ingest(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stream arrivals through the quality-gated pipeline and return the silver table."""
    warehouse = open_seeded_warehouse(spark, folder, root)
    arrivals = stream_input(spark, folder, "arrivals")
    loaders.start_ingest(arrivals, warehouse, AVAILABLE_NOW).awaitTermination()
    return warehouse.read("silver").select("city", "hour_ts", "rainfall_mm")


def stream_landing_load(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stream landing files into a new bronze table and return it."""
    warehouse = open_warehouse(spark, root)
    landing_files = stream_input(spark, folder, "landing_files")
    locations = read_input(spark, folder, "locations")
    loaders.start_landing_load(
        landing_files, locations, warehouse, AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.read("bronze").select(*READING_COLUMNS, "ingestion_ts")


def stream_hourly_first(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Return the earliest reading per city and hour from on-time arrivals, using bounded state."""
    warehouse = open_warehouse(spark, root)
    arrivals = stream_input(spark, folder, "arrivals")
    live.start_hourly_first(arrivals, warehouse, AVAILABLE_NOW).awaitTermination()
    return warehouse.read("live_hourly").drop("record_date")


def stream_latest_reading(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stream arrivals and return the latest reading for each city."""
    warehouse = open_warehouse(spark, root)
    arrivals = stream_input(spark, folder, "arrivals")
    live.start_latest_reading(arrivals, warehouse, AVAILABLE_NOW).awaitTermination()
    return warehouse.read("live_latest")


def stream_quality_counts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Count violations of each standard quality rule by arrival hour."""
    warehouse = open_warehouse(spark, root)
    arrivals = stream_input(spark, folder, "arrivals")
    quality.start_quality_counts(arrivals, warehouse, AVAILABLE_NOW).awaitTermination()
    return warehouse.read("live_quality").drop("run_date")


def stream_daily_totals(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stream stored readings and return daily totals labeled dry or wet."""
    warehouse = open_warehouse(spark, root)
    readings = stream_input(spark, folder, "rainfall")
    daily.start_daily_totals(readings, warehouse, AVAILABLE_NOW).awaitTermination()
    return warehouse.read("live_daily").drop("packed_hours", "revision", "record_date")


def stream_rain_episodes(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stream arrivals and return each city's rain episodes, including ongoing ones."""
    warehouse = open_warehouse(spark, root)
    arrivals = stream_input(spark, folder, "arrivals")
    episodes.start_rain_episodes(arrivals, warehouse, AVAILABLE_NOW).awaitTermination()
    return warehouse.read("episodes").drop("delivery", "last_date")
