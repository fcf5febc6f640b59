"""Key-based table lookups and idempotent writes."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from hyetal.operators import joins
from hyetal.session import checkpoint_with_metrics
from hyetal.sources.tables import Layout, Table


@dataclass(frozen=True)
class Batch:
    """Checkpointed rows to write to a table, with their row count and target partitions."""

    rows: DataFrame
    count: int
    partitions: list[str]

    @classmethod
    def of(cls, rows: DataFrame, layout: Layout) -> "Batch":
        """Checkpoint ``rows``, collecting the row count and partition values in the same pass."""
        partitioning = layout.partitioning
        partitions = partitioning.values() if partitioning else collect_set(lit(""))
        rows, metrics = checkpoint_with_metrics(
            rows, count=F.count("*"), partitions=partitions
        )
        return cls(rows, **metrics)

    def candidates(self, table: Table, key: Sequence[str]) -> DataFrame:
        """Return the stored rows that may match this batch on the join key.

        Only the batch's partitions are read, with a Bloom filter of its keys applied during the
        scan. Batches are skewed: most rows fall on one or two days, with a long tail of late rows
        across older days. If the keys exceed the filter's capacity, the days with the most batch
        rows are read unfiltered, so the remaining days still avoid a full shuffle.
        """
        bloom_capacity = joins.BLOOM_WORDS * joins.BLOOM_KEYS_PER_WORD
        if self.count <= bloom_capacity:
            return joins.prefilter_by_keys(
                table.read(self.partitions), self.rows, key, self.count
            )

        partition_col = table.layout.partitioning.value()
        counts = dict(self.rows.groupBy(partition_col).count().collect())
        partitions_by_size = sorted(counts, key=counts.get)
        cutoff = sum(
            total <= bloom_capacity
            for total in accumulate(map(counts.get, partitions_by_size))
        )
        small_partitions = partitions_by_size[:cutoff]
        large_partitions = partitions_by_size[cutoff:]
        tail_df = self.rows.filter(~partition_col.isin(large_partitions))
        filtered_df = joins.prefilter_by_keys(
            table.read(small_partitions),
            tail_df,
            key,
            sum(map(counts.get, small_partitions)),
        )
        return table.read(large_partitions).unionByName(filtered_df)


def append_missing(table: Table, rows: DataFrame, key: Sequence[str]) -> None:
    """Append rows whose key is not already in the table, using null-safe key comparison."""
    if table.exists:
        batch = Batch.of(rows, table.layout)
        existing_keys = (
            table.read(batch.partitions).select(*key).distinct().alias("stored")
        )
        join_condition = [
            col(f"new.{name}").eqNullSafe(col(f"stored.{name}")) for name in key
        ]
        rows = batch.rows.alias("new").join(existing_keys, join_condition, "left_anti")
    table.append(rows)


def upsert(table: Table, rows: DataFrame, key: Sequence[str]) -> None:
    """Upsert ``rows`` by key, matching and rewriting only the partitions they belong to."""
    if not table.exists:
        table.append(rows)
        return
    batch = Batch.of(rows, table.layout)
    if batch.count:
        incoming_keys = joins.broadcast_if_small(
            batch.rows.select(*key).distinct(), batch.count
        )
        unchanged_df = table.read(batch.partitions).join(
            incoming_keys, list(key), "left_anti"
        )
        table.replace(
            unchanged_df.unionByName(batch.rows, allowMissingColumns=True),
            batch.partitions,
        )
