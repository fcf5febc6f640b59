"""Incrementally update daily totals from a stream of bronze rows.

An arbitrarily late reading can replace an hour's value, so a state store could never evict a day.
Instead, each daily row stores the readings (up to 24) that make up its total. Each micro-batch
merges its readings into the matching days and writes only the rows that changed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from hyetal.functions import rain
from hyetal.operators.intake import READING_COLUMNS
from hyetal.operators.packed_days import merge_daily_totals, totals_per_day
from hyetal.session import checkpoint_with_metrics
from hyetal.sources.files import HadoopFileSystem
from hyetal.sources.inputs import SCHEMAS, create_file_stream_reader
from hyetal.sources.merging import Batch
from hyetal.sources.warehouse import BY_RECORD_DATE, Warehouse
from hyetal.streaming.runner import EVERY_TEN_MINUTES, Trigger, start


def start_daily_totals(
    readings: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_MINUTES
) -> StreamingQuery:
    """Maintain the rainfall total and dry/wet label per city and day in ``live_daily``."""
    return start(
        readings, warehouse, "live_daily", partial(update_days, warehouse), trigger
    )


def start_daily_totals_from_bronze(
    warehouse: Warehouse, trigger: Trigger = EVERY_TEN_MINUTES
) -> StreamingQuery:
    """Keep the totals in ``live_daily`` in sync with the warehouse's bronze table.

    Loads become visible once committed, and reprocessing compacted rows is a no-op. The quarantine
    table is also streamed, and dates with newly quarantined readings are recomputed.
    """

    def read_table_stream(table_name: str) -> DataFrame:
        path = warehouse.source(table_name).path
        HadoopFileSystem(warehouse.spark, path).make_folder(path)
        # A file replaced before it is read is safe to skip, as a newer file contains its rows.
        reader = create_file_stream_reader(warehouse.spark).option(
            "ignoreMissingFiles", True
        )
        df = reader.schema(SCHEMAS["rainfall"]).parquet(path, recursiveFileLookup=True)
        return df.select(
            *READING_COLUMNS, lit(table_name == "quarantine").alias("removed")
        )

    def process_batch(batch_df: DataFrame) -> None:
        quarantined_dates = collect_set(when(col("removed"), BY_RECORD_DATE.value()))
        batch_df, metrics = checkpoint_with_metrics(batch_df, dates=quarantined_dates)
        update_days(
            warehouse, batch_df.filter(~BY_RECORD_DATE.value().isin(metrics["dates"]))
        )
        if metrics["dates"]:
            _recompute_daily_totals(warehouse, metrics["dates"])

    changes = read_table_stream("bronze").union(read_table_stream("quarantine"))
    return start(changes, warehouse, "live_daily_of_bronze", process_batch, trigger)


def update_days(warehouse: Warehouse, readings: DataFrame) -> None:
    """Upsert the daily rows changed by ``readings``. Reprocessing a reading is a no-op."""
    table = warehouse.revised("live_daily")
    batch = Batch.of(
        totals_per_day(readings).select(*table.key, "packed_hours"), table.base.layout
    )
    versions = batch.rows.unionByName(table.candidates(batch), allowMissingColumns=True)
    merged = merge_daily_totals(
        versions,
        revision=coalesce(F.max("revision") + 1, lit(0)),
        before=F.max(when(col("revision").isNotNull(), _content_hash())),
    )
    is_new = col("revision") == 0
    changed, metrics = checkpoint_with_metrics(
        _with_day_type(merged.filter(is_new | (col("before") != _content_hash()))),
        new=count_if(is_new),
        revised=count_if(~is_new),
    )
    if metrics["new"]:
        table.base.append(changed.filter(is_new))
    if metrics["revised"]:
        table.revisions.append(changed.filter(~is_new))


def _recompute_daily_totals(warehouse: Warehouse, dates: list[str]) -> None:
    """Recompute the totals for ``dates`` from bronze, excluding quarantined readings.

    A reading is copied to quarantine before it is deleted from bronze, so it may be in both.
    """
    readings = warehouse.source("bronze").read(dates)
    readings = readings.join(warehouse.read("quarantine"), "id", "left_anti")
    table = warehouse.revised("live_daily")
    table.base.replace(
        _with_day_type(totals_per_day(readings)).withColumn("revision", lit(0)), dates
    )
    table.revisions.clear(dates)


def _content_hash() -> Column:
    return xxhash64(col("packed_hours").cast("string"))


def _with_day_type(daily_totals: DataFrame) -> DataFrame:
    return daily_totals.withColumn("day_type", rain.day_type(col("total_mm")))
