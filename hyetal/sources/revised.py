"""Merge-on-read tables for sparse updates across historical partitions.

Rewriting a date partition for each update would soon rewrite the whole table on every run.
Instead, new keys are appended to the base table and updates to a separate revisions table, whose
rows take precedence on read. Compaction merges the revisions into the base table.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hyetal.operators.joins import first_per_key, anti_join
from hyetal.sources.merging import Batch
from hyetal.sources.tables import Table


@dataclass(frozen=True)
class MergeOnReadTable:
    """A ``base`` table, unique on ``key``, overridden by each key's lowest-``age`` revision."""

    base: Table
    revisions: Table
    key: tuple[str, ...]
    age: str

    def partitions(self) -> list[str]:
        """Return the partitions that contain rows."""
        return self.base.partitions()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) with revisions applied."""
        base_df = self.base.read(partitions)
        if not self.revisions.folders(partitions):
            return base_df
        revisions_df = self.revisions.read(partitions)
        return self._overlaid(base_df, revisions_df, revisions_df.count())

    def candidates(self, batch: Batch) -> DataFrame:
        """Return a superset of the current rows that share a key with ``batch``."""
        base_df = batch.candidates(self.base, self.key)
        if not self.revisions.folders(batch.partitions):
            return base_df
        versions_df = base_df.withColumn("_is_base", lit(True)).unionByName(
            batch.candidates(self.revisions, self.key).withColumn(
                "_is_base", lit(False)
            )
        )
        return self._newest(versions_df, "_is_base").drop("_is_base")

    def fold(self, partitions: Collection[str] | None = None) -> list[str]:
        """Compact revisions into the given partitions (all by default) and return those changed."""
        revised_partitions = [
            p
            for p in self.revisions.partitions()
            if partitions is None or p in partitions
        ]
        if revised_partitions:
            self.base.replace(self.read(revised_partitions), revised_partitions)
            self.revisions.clear(revised_partitions)
        return revised_partitions

    def _overlaid(
        self, base_df: DataFrame, revisions_df: DataFrame, revision_count: int
    ) -> DataFrame:
        unchanged_df = anti_join(base_df, revisions_df, self.key, revision_count)
        return unchanged_df.unionByName(self._newest(revisions_df))

    def _newest(self, versions_df: DataFrame, *priority_cols: str) -> DataFrame:
        with_age_df = versions_df.withColumn("_age", expr(self.age))
        return first_per_key(with_age_df, self.key, [*priority_cols, "_age"]).drop(
            "_age"
        )
