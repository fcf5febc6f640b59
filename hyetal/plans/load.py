"""Load readings into bronze in all-or-nothing batches, deduplicated by key."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, unix_micros, when

from hyetal.functions import utc
from hyetal.operators import intake
from hyetal.operators.intake import BATCH_KEY, READING_KEY
from hyetal.operators.joins import broadcast_if_small, first_per_key
from hyetal.plans.progress import Progress
from hyetal.session import checkpoint, checkpoint_with_metrics
from hyetal.sources.merging import Batch, append_missing
from hyetal.sources.tables import Table
from hyetal.sources.warehouse import BY_RECORD_DATE, BY_RUN_DATE, Warehouse

logger = logging.getLogger(__name__)

LOAD_ORDER = (*BATCH_KEY, "arrival_seq")


class EmptyInputError(ValueError):
    """Raised when a load receives no rows, which indicates that the upstream extraction failed."""


@dataclass(frozen=True)
class Backlog:
    """Batches waiting to be loaded (one row per batch), with summary metrics."""

    batches: DataFrame
    count: int
    refused: int
    run_dates: list[str]
    first_run: datetime | None

    @classmethod
    def of(cls, statuses: DataFrame) -> "Backlog":
        """Build a backlog by checkpointing the result of ``intake.get_batch_statuses``."""
        batches, metrics = checkpoint_with_metrics(
            statuses,
            count=F.count("*"),
            refused=count_if(~col("accepted")),
            run_dates=collect_set(BY_RUN_DATE.value()),
            first_micros=F.min(unix_micros("run_ts")),
        )
        micros = metrics.pop("first_micros")
        first_run = None if micros is None else utc.from_micros(micros)
        return cls(batches, first_run=first_run, **metrics)


def import_history(warehouse: Warehouse, readings: DataFrame) -> None:
    """Initialize bronze from historical readings, preserving their IDs and ingestion timestamps.

    The rows are assumed to satisfy bronze's constraints. Does nothing if bronze already exists.
    """
    bronze = warehouse.table("bronze")
    if bronze.exists:
        logger.info("Not importing, since %s exists already.", bronze.path)
        return
    progress = Progress(warehouse)
    progress.save(last_id=None)
    id_range = bronze.replace(
        _with_attempt(readings), first=F.min("id"), last=F.max("id")
    )
    progress.note_rows(
        id_range["first"] or 0, id_range["last"] or 0, bronze.partitions()
    )


def load_batches(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Load a backlog of arrivals as if its batches ran sequentially, creating bronze if needed.

    Returns a per-batch report with an ``accepted`` flag and ``attempted`` and ``inserted`` row
    counts. The report is appended to ``load_log``, and rejected batches to ``refused``.
    """
    checked = intake.check_constraints(arrivals)
    backlog = Backlog.of(intake.get_batch_statuses(checked))
    if not backlog.count:
        raise EmptyInputError("There are no readings to load.")
    report = checkpoint(
        build_load_report(backlog, store_backlog(warehouse, checked, backlog))
    )
    warehouse.table("load_log").append(report)
    return report


def build_load_report(backlog: Backlog, inserted: DataFrame) -> DataFrame:
    """Return the backlog's batches with the number of rows each one ``inserted``."""
    insert_counts = inserted.groupBy(*BATCH_KEY).agg(F.count("*").alias("inserted"))
    return backlog.batches.join(insert_counts, list(BATCH_KEY), "left").fillna(
        0, ["inserted"]
    )


def store_backlog(
    warehouse: Warehouse, checked: DataFrame, backlog: Backlog
) -> DataFrame:
    """Append rejected batches to ``refused`` and accepted batches to bronze.

    Returns the rows inserted into bronze. ``checked`` is scanned once.
    """
    statuses = broadcast_if_small(
        backlog.batches.select(*BATCH_KEY, "accepted"), backlog.count
    )
    flagged = checked.join(statuses, list(BATCH_KEY))
    is_accepted = col("accepted")
    columns = [*LOAD_ORDER, *intake.READING_COLUMNS]
    if not backlog.refused:
        return append_new_readings(
            warehouse, flagged.select(*columns), LOAD_ORDER, col("run_ts")
        )

    logger.warning("Refusing %d of %d batches.", backlog.refused, backlog.count)
    deduplicated, metrics = checkpoint_with_metrics(
        _deduplicate_accepted(flagged),
        count=count_if(is_accepted),
        partitions=BY_RECORD_DATE.values(is_accepted),
    )
    rainfall_decimal = col("rainfall_mm").try_cast("decimal(8,2)")
    rejected = deduplicated.filter(~is_accepted).withColumn(
        "rainfall_mm", rainfall_decimal
    )
    append_missing(warehouse.table("refused"), rejected, columns)

    accepted_batch = Batch(deduplicated.filter(is_accepted).select(*columns), **metrics)
    new_readings = _exclude_stored(warehouse.table("bronze"), accepted_batch)
    return _append_new(warehouse, new_readings, LOAD_ORDER, col("run_ts"))


def append_new_readings(
    warehouse: Warehouse,
    readings: DataFrame,
    order_by: Sequence[str],
    loaded_at: Column,
) -> DataFrame:
    """Append the first reading per new key (by ``order_by``) to bronze, and return those rows."""
    new_readings = find_new_readings(warehouse.table("bronze"), readings, order_by)
    return _append_new(warehouse, new_readings, order_by, loaded_at)


def find_new_readings(
    table: Table, readings: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first reading (by ``order_by``) for each key not already in ``table``."""
    return _exclude_stored(
        table, Batch.of(first_per_key(readings, READING_KEY, order_by), table.layout)
    )


def append_numbered(warehouse: Warehouse, df: DataFrame) -> None:
    """Append rows to bronze. They must already have IDs, and their keys must be new."""
    bronze = warehouse.table("bronze")
    progress = Progress(warehouse)
    min_id, max_id, dates = df.agg(
        F.min("id"), F.max("id"), BY_RECORD_DATE.values()
    ).first()
    if dates:
        progress.note_rows(min_id, max_id, dates)
    if dates or not bronze.exists:
        bronze.append(_with_attempt(df))


def _deduplicate_accepted(df: DataFrame) -> DataFrame:
    """Keep the first accepted row per key and all rejected rows."""
    is_rejected = ~col("accepted")
    # Rejected rows may all have null keys, so salt them with arrival_seq to avoid skew.
    key_window = Window.partitionBy(
        *READING_KEY, "accepted", when(is_rejected, col("arrival_seq"))
    )
    row_number = F.row_number().over(key_window.orderBy(*LOAD_ORDER, "rainfall_mm"))
    ranked = df.withColumn("_place", row_number)
    return ranked.filter(is_rejected | (col("_place") == 1)).drop("_place")


def _exclude_stored(table: Table, batch: Batch) -> DataFrame:
    return intake.exclude_stored_keys(batch.rows, batch.candidates(table, READING_KEY))


def _append_new(
    warehouse: Warehouse,
    new_readings: DataFrame,
    order_by: Sequence[str],
    loaded_at: Column,
) -> DataFrame:
    inserted = intake.with_sequential_ids(
        new_readings, order_by, Progress(warehouse).last_id
    )
    inserted = inserted.withColumn("ingestion_ts", loaded_at)
    append_numbered(warehouse, inserted)
    return inserted


def _with_attempt(df: DataFrame) -> DataFrame:
    return df if "attempt" in df.columns else df.withColumn("attempt", lit(None))
