"""Incrementally sessionize a stream of arrivals into rain episodes.

Spark's session windows emit a session only after it closes (a day later here) and would skew a
high-volume city into one task. Instead, open episodes are stored in the output table, and each
micro-batch merges its new readings into them.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hyetal.operators import intake
from hyetal.operators.episodes import build_partial_episodes, merge_episodes
from hyetal.plans.load import find_new_readings
from hyetal.sources.merging import Batch
from hyetal.sources.warehouse import Warehouse
from hyetal.streaming.runner import EVERY_TEN_MINUTES, Trigger, start


def start_rain_episodes(
    arrivals: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_MINUTES
) -> StreamingQuery:
    """Maintain each city's rain episodes, including open ones, in ``episodes``."""
    timely_readings = intake.filter_timely_readings(arrivals)
    return start(
        timely_readings,
        warehouse,
        "episodes",
        partial(update_episodes, warehouse),
        trigger,
    )


def update_episodes(warehouse: Warehouse, arrivals: DataFrame) -> None:
    """Merge the first value for each key into the episodes exactly once.

    New keys are first written to ``episode_readings`` with the next ``delivery`` number. Episodes
    store the last delivery they include as a high-water mark. A retry after a failure between the
    two writes therefore picks up the pending readings, while a retry after both finds none.
    """
    readings_table = warehouse.table("episode_readings")
    episodes_table = warehouse.table("episodes")
    batch = Batch.of(arrivals, readings_table.layout)
    if not batch.count:
        return
    (last_delivery,) = (
        episodes_table.read(episodes_table.partitions()[-1:])
        .agg(F.max("delivery"))
        .first()
    )
    delivery = lit((last_delivery or 0) + 1)
    new_readings = find_new_readings(readings_table, batch.rows, intake.ARRIVAL_ORDER)
    readings_table.append(new_readings.withColumn("delivery", delivery))

    # Look back one day from the earliest new reading; episodes that ended earlier cannot change.
    lookback_date = (
        date.fromisoformat(min(batch.partitions)) - timedelta(days=1)
    ).isoformat()
    open_dates = [day for day in episodes_table.partitions() if day >= lookback_date]
    pending_readings = readings_table.read(batch.partitions).filter(
        col("delivery") == delivery
    )
    existing_episodes = episodes_table.read(open_dates).drop("last_date", "delivery")
    merged = merge_episodes(
        existing_episodes.unionByName(build_partial_episodes(pending_readings))
    )
    episodes_table.replace(merged.withColumn("delivery", delivery), open_dates)
