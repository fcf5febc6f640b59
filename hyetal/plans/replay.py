"""Replay landing files into bronze to recover readings that were saved but never loaded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from hyetal.operators import landing
from hyetal.plans.load import append_new_readings
from hyetal.session import checkpoint_with_metrics
from hyetal.sources.merging import append_missing
from hyetal.sources.warehouse import Warehouse

FILE_ORDER = ("modified_at", "file_name")


def load_landing_files(
    warehouse: Warehouse,
    files: DataFrame,
    locations: DataFrame,
    ingestion_ts: datetime | None = None,
) -> DataFrame:
    """Append each new key from its earliest file, and return those rows with their ``file_name``.

    Invalid files are recorded in ``skipped_files`` with the reason and do not affect other files.
    Rows are stamped with ``ingestion_ts``, which defaults to their file's modification time.
    """
    resolved = landing.resolve_city_names(landing.parse_files(files), locations)
    readings, metrics = checkpoint_with_metrics(
        landing.prepare_for_bronze(resolved), bad=count("skip_reason")
    )
    is_invalid = col("skip_reason").isNotNull()
    if metrics["bad"]:
        skipped_table = warehouse.table("skipped_files")
        append_missing(
            skipped_table, readings.filter(is_invalid), ["file_name", "skip_reason"]
        )

    loaded_at = lit(ingestion_ts) if ingestion_ts else col("modified_at")
    valid = readings.filter(~is_invalid).drop("skip_reason")
    return append_new_readings(warehouse, valid, FILE_ORDER, loaded_at)
