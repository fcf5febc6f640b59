"""Start a streaming query that writes its micro-batches to a warehouse."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hyetal.sources.warehouse import Warehouse

Trigger = Mapping[str, Any]

EVERY_TEN_MINUTES: Trigger = {"processingTime": "10 minutes"}
AVAILABLE_NOW: Trigger = {"availableNow": True}


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to ``write_batch``.

    Offsets and state are checkpointed in the warehouse under ``checkpoint_name``, so a restarted
    job resumes. An interrupted micro-batch is retried, so ``write_batch`` must be idempotent.
    """

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        write_batch(batch_df)

    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )
