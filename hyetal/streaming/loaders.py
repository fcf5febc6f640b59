"""Streaming loads into bronze. They deduplicate against bronze, so there is no lateness limit."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hyetal.plans.ingest import ingest, publish_pending
from hyetal.plans.replay import load_landing_files
from hyetal.sources.inputs import ensure_parallelism
from hyetal.sources.landing_folder import list_empty_files, stream_landing_folder
from hyetal.sources.warehouse import Warehouse
from hyetal.streaming.runner import EVERY_TEN_MINUTES, Trigger, start


def start_ingest(
    arrivals: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_MINUTES
) -> StreamingQuery:
    """Ingest a stream of complete runs through the quality-gated pipeline.

    Each run is validated independently, even when several share a micro-batch. Rejected and blocked
    runs are recorded without stopping the stream. An empty micro-batch is a no-op.
    """
    publish_pending(warehouse)
    return start(
        arrivals,
        warehouse,
        "ingest",
        lambda batch_df: ingest(warehouse, batch_df),
        trigger,
    )


def start_landing_load(
    files: DataFrame,
    locations: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Load the reading from each new landing file exactly once, rejecting invalid files."""

    def load_batch(batch_df: DataFrame) -> None:
        load_landing_files(
            warehouse, ensure_parallelism(batch_df, "file_name"), locations
        )

    return start(files, warehouse, "landing_load", load_batch, trigger)


def watch_landing_folder(
    landing_dir: str,
    locations: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_TEN_MINUTES,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Load a directory of JSON files like ``start_landing_load``, also rejecting empty files."""

    def load_batch(batch_df: DataFrame) -> None:
        files = batch_df.unionByName(
            list_empty_files(batch_df.sparkSession, landing_dir)
        )
        load_landing_files(warehouse, files, locations)

    files = stream_landing_folder(warehouse.spark, landing_dir, max_bytes)
    return start(files, warehouse, "landing_load", load_batch, trigger)
