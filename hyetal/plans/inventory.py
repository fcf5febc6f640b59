"""Row counts and control totals for verifying that a restart or rewrite lost no data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from hyetal.functions import rain
from hyetal.operators.daily import sum_per_day
from hyetal.sources.tables import Table
from hyetal.sources.warehouse import Warehouse


def build_daily_inventory(warehouse: Warehouse) -> DataFrame:
    """Return bronze and silver row counts and the published rainfall total per city and day."""
    by_city_day = warehouse.read("bronze").groupBy(
        "city", col("record_date").alias("day")
    )
    bronze_counts = by_city_day.agg(count("*").alias("bronze_rows"))
    silver_totals = sum_per_day(warehouse.read("silver"), silver_rows=count("*"))
    joined = bronze_counts.join(silver_totals, ["city", "day"], "full").fillna(0)
    return joined.select("city", "day", "bronze_rows", "silver_rows", "total_mm")


def compute_control_totals(bronze: Table) -> DataFrame:
    """Compute per-date control totals to detect lost or duplicated rows.

    ``control_sum`` is only a checksum, not a meaningful rainfall total.
    """
    return (
        bronze.read()
        .groupBy("record_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("city").alias("cities"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            rain.total("rainfall_mm").alias("control_sum"),
        )
    )
