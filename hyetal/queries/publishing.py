"""Build silver and keep it up to date through the quality-gated pipeline."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hyetal.operators.hourly import classify_hourly_changes
from hyetal.plans.compact import compact_table
from hyetal.plans.extract import ingest_responses
from hyetal.plans.ingest import ingest
from hyetal.plans.load import append_numbered, import_history, load_batches
from hyetal.plans.publish import rebuild_silver, refresh_silver
from hyetal.plans.quarantine import quarantine_bad_readings
from hyetal.plans.recover import recover_rejected
from hyetal.plans.share import read_shared_control_totals, register_shared_views
from hyetal.queries.defaults import open_warehouse, open_seeded_warehouse
from hyetal.session import checkpoint
from hyetal.sources.inputs import read_documents, read_input
from hyetal.sources.warehouse import Warehouse

REFRESH_TIMES = (datetime(2025, 7, 29, tzinfo=UTC), datetime(2025, 7, 31, tzinfo=UTC))


def rebuild_hourly(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Create or replace the silver table from all readings and return it."""
    warehouse = open_warehouse(spark, root)
    rebuild_silver(warehouse, read_input(spark, folder, "rainfall"))
    return _read_silver(warehouse)


def refresh_hourly(
    spark: SparkSession, folder: str, times: Sequence[datetime] = REFRESH_TIMES
) -> DataFrame:
    """Build silver as of ``times[0]``, then refresh it incrementally up to the present.

    Later loads are appended in one batch per timestamp. Each resulting hour is labelled ``new``,
    ``revised`` (by a late reading) or ``same``, relative to the initial build.
    """
    warehouse = open_warehouse(spark, None)
    history_df = read_input(spark, folder, "rainfall")
    ingestion_ts = col("ingestion_ts")
    import_history(
        warehouse, history_df.filter(ingestion_ts.isNull() | (ingestion_ts < times[0]))
    )
    rebuild_silver(warehouse)
    initial_silver_df = warehouse.read("silver")

    for start, end in zip_longest(times, times[1:]):
        batch_df = history_df.filter(ingestion_ts >= start)
        append_numbered(
            warehouse, batch_df.filter(ingestion_ts < end) if end else batch_df
        )
        refresh_silver(warehouse)
    return classify_hourly_changes(warehouse.read("silver"), initial_silver_df)


def gated_publish(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load, validate and publish each batch of arrivals, then return the run log."""
    warehouse = open_seeded_warehouse(spark, folder, root)
    ingest(warehouse, read_input(spark, folder, "arrivals"))
    return warehouse.read("run_log").drop("attempt", "cleared_id", "run_date")


def scheduled_ingest(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Run the full ten-minute ingestion job for each recorded attempt, then return silver."""
    warehouse = open_seeded_warehouse(spark, folder, root)
    ingest_responses(warehouse, read_documents(spark, folder, "weather_responses"))
    return _read_silver(warehouse)


def quarantine_and_republish(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine all invalid bronze readings and return the silver hours that were corrected."""
    warehouse = open_seeded_warehouse(spark, folder, root)
    if not warehouse.table("silver").exists:
        rebuild_silver(warehouse)
    return quarantine_bad_readings(warehouse)


def recover_refused_runs(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load arrivals, recover valid rows from rejected runs and report on those runs' rows."""
    warehouse = open_seeded_warehouse(spark, folder, root)
    _load_arrivals_if_any(warehouse, folder)
    return recover_rejected(warehouse).drop("attempt")


def publish_shared_tables(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run bronze and silver through their lifecycle and report control totals after each stage.

    Tables are read as external clients read them: by name if ``database`` is given, else by path.
    """
    warehouse = open_warehouse(spark, root)

    def create() -> None:
        import_history(warehouse, read_input(spark, folder, "rainfall"))
        if not warehouse.table("silver").exists:
            rebuild_silver(warehouse)
        register_shared_views(warehouse, database)

    def load() -> None:
        _load_arrivals_if_any(warehouse, folder)

    def refresh() -> None:
        refresh_silver(warehouse)
        if database is None:
            warehouse.revised("silver").fold()

    def quarantine() -> None:
        quarantine_bad_readings(warehouse)

    def compact() -> None:
        compact_table(warehouse, "bronze")
        compact_table(warehouse, "silver")

    reports = []
    for stage in (create, load, refresh, quarantine, compact):
        stage()
        totals_df = read_shared_control_totals(spark, warehouse.root, database)
        reports.append(
            checkpoint(totals_df.select(lit(stage.__name__).alias("stage"), "*"))
        )
    return reduce(DataFrame.union, reports)


def _load_arrivals_if_any(warehouse: Warehouse, folder: str) -> None:
    arrivals_df = read_input(warehouse.spark, folder, "arrivals")
    if not arrivals_df.isEmpty():
        load_batches(warehouse, arrivals_df)


def _read_silver(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("silver").select("city", "hour_ts", "rainfall_mm")
