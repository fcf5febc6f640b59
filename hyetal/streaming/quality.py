"""Running violation counts for each standard data quality rule, by arrival hour.

Duplicate rows must count once. Streaming deduplication would keep state for every row and send all
duplicates of a row to the same task. Instead, each row sets the bit for its ``arrival_seq`` in its
block's bitmaps: duplicates are combined before the shuffle, and 64 rows share one bitmap. Bitmaps
are stored and merged with ``bit_or``, so no watermark is needed and late rows are never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, lit, shiftright, when
from pyspark.sql.streaming import StreamingQuery

from hyetal.functions import utc
from hyetal.operators import intake, rules
from hyetal.operators.intake import BATCH_KEY
from hyetal.sources.merging import Batch, upsert
from hyetal.sources.warehouse import Warehouse
from hyetal.streaming.runner import EVERY_TEN_MINUTES, Trigger, start

RULE_COUNTERS = {
    "null_city": rules.CITY_NOT_NULL,
    "null_time": rules.TIME_NOT_NULL,
    "null_rain": rules.RAINFALL_NOT_NULL,
    "too_early": rules.TIME_IN_RANGE,
    "out_of_range": rules.RAINFALL_IN_RANGE,
}


def start_quality_counts(
    arrivals: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_MINUTES
) -> StreamingQuery:
    """Maintain hourly counts and pass/fail status in ``live_quality``, regardless of run order."""
    return start(
        arrivals, warehouse, "live_quality", partial(update_counts, warehouse), trigger
    )


def update_counts(warehouse: Warehouse, arrivals: DataFrame) -> None:
    """Append the bitmaps for ``arrivals`` and recompute the counts for the affected hours."""
    bit_mask = expr("shiftleft(1L, int(arrival_seq & 63))")
    conditions = {"element_count": lit(True)}
    conditions |= {name: rule.broken() for name, rule in RULE_COUNTERS.items()}
    row_masks = intake.check_constraints(arrivals).select(
        utc.hour_start("run_ts").alias("run_hour"),
        *BATCH_KEY,
        shiftright("arrival_seq", 6).alias("block"),
        *[
            when(condition, bit_mask).otherwise(0).alias(name)
            for name, condition in conditions.items()
        ],
    )

    def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
        per_block = bitmaps.groupBy("run_hour", *BATCH_KEY, "block")
        return per_block.agg(*[bit_or(name).alias(name) for name in conditions])

    blocks_table = warehouse.table("live_quality_blocks")
    batch = Batch.of(merge_bitmaps(row_masks), blocks_table.layout)
    if batch.count:
        blocks_table.append(batch.rows)
        count_exprs = [F.sum(bit_count(name)).alias(name) for name in conditions]
        hourly_counts = (
            merge_bitmaps(blocks_table.read(batch.partitions))
            .groupBy("run_hour")
            .agg(*count_exprs)
        )
        success = sum(map(col, RULE_COUNTERS)) == 0
        upsert(
            warehouse.table("live_quality"),
            hourly_counts.withColumn("success", success),
            ["run_hour"],
        )
