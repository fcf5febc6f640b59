"""Default parameters and warehouse setup for the built-in jobs."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from hyetal.functions.utc import DayRange
from hyetal.plans.load import import_history
from hyetal.session import new_scratch_path
from hyetal.sources.inputs import read_input
from hyetal.sources.warehouse import Warehouse

# Export time of the ``rainfall`` input, which reports use as the current time and date.
CLOCK = datetime(2025, 7, 31, 18, tzinfo=UTC)
TODAY = CLOCK.date()
DAYS = DayRange.ending(TODAY)


def open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    """Open the warehouse at ``root``, or a new one in the shared scratch directory."""
    return Warehouse(spark, root or new_scratch_path(spark, "warehouse"))


def open_seeded_warehouse(
    spark: SparkSession, folder: str, root: str | None
) -> Warehouse:
    """Open a warehouse, seeding bronze from the ``rainfall`` input if it does not exist yet."""
    warehouse = open_warehouse(spark, root)
    import_history(warehouse, read_input(spark, folder, "rainfall"))
    return warehouse
