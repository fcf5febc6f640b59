"""Globally ordered row numbers and running sums, without a single-partition window.

The rows are range-partitioned and checkpointed, which keeps the partitions stable even if
executors are lost. Each partition is then processed independently and offset by the total of the
preceding partitions. Only one aggregate row per partition is collected to the driver.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from hyetal.session import checkpoint_with_metrics

# monotonically_increasing_id() holds a row's position within its partition in its low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, in ascending order of ``order_cols``."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    partitioned, offsets = _compute_partition_offsets(
        ordered.withColumn(output_col, position), {output_col: lit(1)}
    )
    return partitioned.withColumn(
        output_col, col(output_col) + offsets[output_col] + first
    ).drop("_slice")


def with_running_sums(
    df: DataFrame, order_cols: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a running sum, including the current row, for each named expression in ``exprs``.

    Rows that tie on ``order_cols`` get the same sums, nulls sort first and null values count as 0.
    """
    exprs = {name: coalesce(expr, lit(0)) for name, expr in exprs.items()}
    partitioned, offsets = _compute_partition_offsets(
        df.repartitionByRange(*order_cols), exprs
    )
    running_window = Window.partitionBy("_slice").orderBy(*order_cols)
    sums = {
        name: F.sum(expr).over(running_window) + offsets[name]
        for name, expr in exprs.items()
    }
    return partitioned.withColumns(sums).drop("_slice")


def _compute_partition_offsets(
    df: DataFrame, exprs: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Column]]:
    """Checkpoint with partition ids in ``_slice``, and sum each expression over prior partitions."""
    partitioned, metrics = checkpoint_with_metrics(
        df.withColumn("_slice", spark_partition_id()), last=F.max("_slice")
    )
    if not metrics["last"]:
        return partitioned, dict.fromkeys(exprs, lit(0))

    sums = [F.sum(expr).alias(name) for name, expr in exprs.items()]
    totals = {
        row["_slice"]: row for row in partitioned.groupBy("_slice").agg(*sums).collect()
    }
    offsets = {}
    for name in exprs:
        partition_sums = (
            totals[n][name] if n in totals else 0 for n in range(metrics["last"])
        )
        offsets_sql = ", ".join(map(str, accumulate(partition_sums, initial=0)))
        offsets[name] = F.expr(f"array({offsets_sql})[_slice]")
    return partitioned, offsets
