"""Maintain silver, the hourly table from which all totals are computed.

Silver's row count and sum are cached in the progress bookmark so the run log needs no table scan.
The cache is invalidated while silver is being updated, and recomputed once after an interruption.
"""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from hyetal.functions import rain
from hyetal.operators.hourly import (
    HOUR_KEY,
    get_earliest_per_hour,
    get_hourly_changes,
    with_hour,
)
from hyetal.operators.joins import anti_join
from hyetal.plans.load import load_batches
from hyetal.plans.progress import Progress
from hyetal.session import checkpoint_with_metrics
from hyetal.sources.merging import Batch
from hyetal.sources.warehouse import Warehouse

_MIN_ID = -(2**63)


def rebuild_silver(warehouse: Warehouse, readings: DataFrame | None = None) -> None:
    """Create or replace silver from all of bronze, or from external ``readings``.

    The existing table stays in place until the new one is fully written. After a build from
    external readings, the next refresh merges in all of bronze.
    """
    silver = warehouse.revised("silver")
    progress = Progress(warehouse)
    bronze = warehouse.table("bronze")
    from_bronze = readings is None
    progress.save(totals=None, pending_from=_MIN_ID, pending_dates=bronze.partitions())
    hourly = get_earliest_per_hour(bronze.read() if from_bronze else readings)
    metrics = silver.base.replace(
        hourly, hours=count("*"), mm=rain.total("rainfall_mm")
    )
    silver.revisions.clear(silver.revisions.partitions())
    if from_bronze:
        progress.note_published(
            progress.last_id, totals=[metrics["hours"], str(metrics["mm"])]
        )


def refresh_silver(warehouse: Warehouse, through_id: int | None = None) -> None:
    """Incrementally merge unpublished bronze rows into silver.

    The result matches a full rebuild regardless of late-arriving readings or missed refreshes,
    but only new rows are read and only changed hours are written. Rows with IDs above
    ``through_id`` are deferred to a later refresh.
    """
    progress = Progress(warehouse)
    through_id = progress.last_id if through_id is None else through_id
    if not warehouse.table("silver").exists:
        rebuild_silver(warehouse)
    elif progress.pending_dates and through_id >= progress.pending_from:
        silver = warehouse.revised("silver")
        readings = _get_pending_readings(warehouse).filter(col("id") <= through_id)
        batch = Batch.of(get_earliest_per_hour(readings), silver.base.layout)
        publish_changes(
            warehouse,
            get_hourly_changes(silver.candidates(batch), batch.rows),
            through_id,
        )


def load_and_refresh(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Load and publish arrivals, bypassing the quality gate (e.g. for a trusted backfill).

    Returns the load report. Rerunning after an interruption completes the load and the refresh.
    """
    report = load_batches(warehouse, arrivals)
    refresh_silver(warehouse)
    return report


def get_unpublished_readings(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return potentially unpublished bronze rows and a superset of their matching silver rows."""
    silver = warehouse.revised("silver")
    batch = Batch.of(with_hour(_get_pending_readings(warehouse)), silver.base.layout)
    return batch.rows, silver.candidates(batch)


def publish_changes(warehouse: Warehouse, changes: DataFrame, through_id: int) -> None:
    """Write only the hourly inserts and updates produced by bronze rows up to ``through_id``.

    A null ``old_mm`` marks a change as an insert.
    """
    is_new = col("old_mm").isNull()
    changes, metrics = checkpoint_with_metrics(
        changes,
        new=count_if(is_new),
        revised=count("old_mm"),
        gain=rain.total("rainfall_mm") - rain.total("old_mm"),
    )
    silver = warehouse.revised("silver")
    progress = Progress(warehouse)
    totals = progress.values.get("totals")
    progress.save(totals=None)
    if metrics["new"]:
        silver.base.append(changes.filter(is_new))
    if metrics["revised"]:
        silver.revisions.append(changes.filter(~is_new))
    if totals:
        totals = [totals[0] + metrics["new"], str(Decimal(totals[1]) + metrics["gain"])]
    progress.note_published(through_id, totals=totals)


def repair_hours(
    warehouse: Warehouse, repairs: DataFrame, max_rows: int, dates: Collection[str]
) -> None:
    """Upsert hourly ``repairs`` on ``dates``, deleting hours with a null ``rainfall_mm``.

    ``max_rows`` is an upper bound on the number of rows in ``repairs``.
    """
    silver = warehouse.revised("silver")
    Progress(warehouse).save(totals=None)
    silver.fold(dates)
    unchanged = anti_join(silver.base.read(dates), repairs, HOUR_KEY, max_rows)
    upserts = repairs.filter(col("rainfall_mm").isNotNull())
    silver.base.replace(unchanged.unionByName(upserts, allowMissingColumns=True), dates)


def get_silver_totals(warehouse: Warehouse) -> tuple[int, Decimal]:
    """Return silver's row count and total rainfall."""
    progress = Progress(warehouse)
    if not progress.values.get("totals"):
        row_count, total_mm = (
            warehouse.read("silver").agg(count("*"), rain.total("rainfall_mm")).first()
        )
        progress.save(totals=[row_count, str(total_mm)])
    row_count, total_mm = progress.values["totals"]
    return row_count, Decimal(total_mm)


def _get_pending_readings(warehouse: Warehouse) -> DataFrame:
    progress = Progress(warehouse)
    pending = warehouse.table("bronze").read(progress.pending_dates)
    return pending.filter(col("id") >= progress.pending_from)
