"""Recover valid readings from batches that the loader rejected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from hyetal.operators.hourly import with_hour
from hyetal.operators.intake import BATCH_KEY, READING_KEY, READING_COLUMNS
from hyetal.operators.joins import first_per_key, lookup_join
from hyetal.plans.load import LOAD_ORDER, append_new_readings
from hyetal.plans.publish import refresh_silver
from hyetal.session import checkpoint
from hyetal.sources.merging import Batch, append_missing
from hyetal.sources.warehouse import Warehouse


def recover_rejected(warehouse: Warehouse) -> DataFrame:
    """Load and publish valid readings with new keys from ``refused``, bypassing the quality gate.

    Returns an ``outcome`` per row: ``invalid`` (copied to ``invalid_arrivals`` with the reason),
    ``stored`` (another batch loaded the key), ``recovered``, or ``repeat`` (a duplicate of an
    earlier recovered row). ``sets_hour`` flags the recovered rows used in silver.
    Idempotent: rerunning changes neither the tables nor the report.
    """
    rejected = checkpoint(warehouse.table("refused").read().distinct())
    is_invalid = col("reject_reason").isNotNull()
    columns = [*LOAD_ORDER, *READING_COLUMNS]
    append_missing(
        warehouse.table("invalid_arrivals"), rejected.filter(is_invalid), columns
    )
    valid = rejected.filter(~is_invalid).select(*columns)
    append_new_readings(warehouse, valid, LOAD_ORDER, col("run_ts"))
    refresh_silver(warehouse)

    outcome = (
        when(is_invalid, "invalid")
        .when(col("winner").isNull(), "stored")
        .when(col("winner") == struct(*LOAD_ORDER), "recovered")
        .otherwise("repeat")
    )
    joined = lookup_join(
        rejected, _get_recovered_keys(warehouse, valid), READING_KEY, "arrival_seq"
    )
    sets_hour = ((outcome == "recovered") & col("in_silver")).alias("sets_hour")
    return joined.select(
        "arrival_seq", *BATCH_KEY, *READING_COLUMNS, outcome.alias("outcome"), sets_hour
    )


def _get_recovered_keys(warehouse: Warehouse, valid: DataFrame) -> DataFrame:
    """Return the keys that were loaded into bronze from rejected rows.

    ``winner`` identifies the loaded row, and ``in_silver`` indicates whether silver uses it.
    """
    bronze = warehouse.table("bronze")
    silver = warehouse.revised("silver")
    batch = Batch.of(
        with_hour(first_per_key(valid, READING_KEY, LOAD_ORDER)), bronze.layout
    )
    loaded = batch.candidates(bronze, READING_KEY).withColumnRenamed(
        "ingestion_ts", "run_ts"
    )
    published = silver.candidates(batch).select(
        *READING_KEY, lit(True).alias("in_silver")
    )
    return (
        batch.rows.join(loaded, [*READING_KEY, *BATCH_KEY], "left_semi")
        .join(published, list(READING_KEY), "left")
        .select(*READING_KEY, struct(*LOAD_ORDER).alias("winner"), "in_silver")
        .fillna({"in_silver": False})
    )
