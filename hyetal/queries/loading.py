"""Load readings into bronze and read them back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hyetal.functions.utc import DayRange
from hyetal.operators import intake
from hyetal.operators.intake import ARRIVAL_ORDER, READING_COLUMNS
from hyetal.plans.load import load_batches
from hyetal.plans.replay import load_landing_files
from hyetal.queries.defaults import CLOCK, DAYS, open_seeded_warehouse
from hyetal.sources.inputs import read_documents, read_input
from hyetal.sources.scan import scan_readings


def scan_table(
    spark: SparkSession, folder: str, days: DayRange = DAYS, city: str | None = None
) -> DataFrame:
    """Return the stored readings, unchanged, for a date range and optional city."""
    return scan_readings(spark, f"{folder}/rainfall.parquet", days, city)


def enforce_reading_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Report each arrival's constraint violation, if any, and whether its batch can be loaded."""
    checked_df = intake.check_constraints(read_input(spark, folder, "arrivals"))
    return intake.get_row_statuses(checked_df).drop("attempt")


def dedup_new_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate arrivals, keeping the first row for each key that is not already stored."""
    arrivals_df = intake.filter_complete_readings(read_input(spark, folder, "arrivals"))
    new_df = intake.get_new_readings(arrivals_df, read_input(spark, folder, "rainfall"))
    return new_df.select(*READING_COLUMNS, "arrival_seq", "run_ts")


def assign_ingest_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Assign new readings an ingestion time and ids following bronze's max, in arrival order."""
    (max_id,) = read_input(spark, folder, "rainfall").agg(F.max("id")).first()
    numbered_df = intake.with_sequential_ids(
        dedup_new_readings(spark, folder), ARRIVAL_ORDER, max_id or 0
    )
    return numbered_df.select(
        "id", *READING_COLUMNS, col("run_ts").alias("ingestion_ts")
    )


def sink_insert_ignore(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load arrivals into bronze and report the attempted and inserted row counts per batch."""
    warehouse = open_seeded_warehouse(spark, folder, root)
    return load_batches(warehouse, read_input(spark, folder, "arrivals")).drop(
        "attempt"
    )


def load_bronze(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load arrivals into bronze batch by batch and return the full table."""
    warehouse = open_seeded_warehouse(spark, folder, root)
    load_batches(warehouse, read_input(spark, folder, "arrivals"))
    return warehouse.read("bronze").select("id", *READING_COLUMNS, "ingestion_ts")


def replay_landing_zone(
    spark: SparkSession, folder: str, clock: datetime = CLOCK, root: str | None = None
) -> DataFrame:
    """Backfill bronze from landing files and return each recovered reading with its file name."""
    warehouse = open_seeded_warehouse(spark, folder, root)
    files_df = read_documents(spark, folder, "landing_files")
    inserted_df = load_landing_files(
        warehouse, files_df, read_input(spark, folder, "locations"), clock
    )
    return inserted_df.select(*READING_COLUMNS, "file_name")
