"""Quarantine bronze readings that violate the quality rules, so publishing can resume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count

from hyetal.operators.hourly import HOUR_KEY, get_earliest_per_hour, with_hour
from hyetal.operators.joins import prefilter_by_keys
from hyetal.operators.rules import violates_any
from hyetal.plans.publish import refresh_silver, repair_hours
from hyetal.session import checkpoint, checkpoint_with_metrics
from hyetal.sources.merging import append_missing
from hyetal.sources.warehouse import BY_RECORD_DATE, Warehouse


def quarantine_bad_readings(warehouse: Warehouse) -> DataFrame:
    """Move invalid readings to ``quarantine`` and repair silver to match a rebuild without them.

    Returns the ``removed`` count and the old and new published values for each affected hour.
    Rows are deleted from bronze only after they are copied and silver is repaired, so the next
    run can still find them after an interruption.
    """
    bronze = warehouse.table("bronze")
    silver = warehouse.revised("silver")
    invalid, metrics = checkpoint_with_metrics(
        with_hour(bronze.read().filter(violates_any())),
        count=count("*"),
        dates=collect_set(BY_RECORD_DATE.value()),
    )
    invalid_count = metrics["count"]
    dates = metrics["dates"]
    valid = bronze.read(dates).filter(~violates_any())

    affected_hours = invalid.groupBy(*HOUR_KEY).agg(count("*").alias("removed"))
    published = silver.read(dates).select(*HOUR_KEY, col("rainfall_mm").alias("old_mm"))
    old = prefilter_by_keys(published, affected_hours, HOUR_KEY, invalid_count)
    new = get_earliest_per_hour(
        prefilter_by_keys(with_hour(valid), affected_hours, HOUR_KEY, invalid_count)
    )
    repairs = checkpoint(
        affected_hours.join(old, HOUR_KEY, "left").join(new, HOUR_KEY, "left")
    )

    if invalid_count:
        append_missing(warehouse.table("quarantine"), invalid, ["id"])
        repair_hours(warehouse, repairs, invalid_count, dates)
        bronze.replace(valid, dates)
    refresh_silver(warehouse)
    return repairs.select(
        *HOUR_KEY, "removed", "old_mm", col("rainfall_mm").alias("new_mm")
    )
