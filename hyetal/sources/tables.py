"""Tables stored as Hive-style partitioned directories, readable without this library::

    bronze/record_date=2025-07-31/part-....parquet

Inserts use Spark's append mode. Overwrite mode deletes a partition before moving the new one in,
so a crash could lose data. Replacements are therefore fully written to a staging directory and
then swapped with the old partitions, which are archived in ``_replaced``. Concurrent writes to a
table are not supported.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, when
from pyspark.sql.types import StructType

from hyetal.session import integer_timestamps, observe_metrics
from hyetal.sources.files import HadoopFileSystem

# Placeholder for a null partition value in directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A partition column, computed as ``derive(source)`` on every write."""

    name: str
    data_type: str
    source: str
    derive: Callable[[str], Column]

    def column(self) -> Column:
        """Return the expression that computes each row's partition value."""
        return self.derive(self.source)

    def value(self) -> Column:
        """Return each row's partition value as the string used in its directory name."""
        return self.column().cast("string")

    def values(self, condition: Column | None = None) -> Column:
        """Aggregate the distinct partition values, casting to string only after deduplication."""
        column = self.column() if condition is None else when(condition, self.column())
        return collect_set(column).cast("array<string>")


@dataclass(frozen=True)
class Layout:
    """A table's DDL schema, partitioning, sort order and file format."""

    schema: str
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


class Table:
    """A table stored at ``path``. An unpartitioned table has the single partition ``""``."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._files = HadoopFileSystem(spark, self.path)
        root, _, name = self.path.rpartition("/")
        self._staging = f"{root}/_staging/{name}"
        self._replaced = f"{root}/_replaced/{name}"

    @property
    def exists(self) -> bool:
        """Whether a write has ever completed. A missing table reads as empty."""
        return self._files.exists(f"{self.path}/_SUCCESS") or bool(self.partitions())

    def partitions(self) -> list[str]:
        """Return the existing partition values, sorted lexicographically."""
        return self._partitions_in(self.path)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the existing directories for the given partitions (all by default)."""
        existing = self.partitions()
        selected = (
            existing
            if partitions is None
            else sorted(set(existing).intersection(partitions))
        )
        return [self._folder(self.path, partition) for partition in selected]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        if paths := self.folders(partitions):
            reader = self.spark.read.schema(self._schema()).format(
                self.layout.file_format
            )
            return reader.load(paths, basePath=self.path, **self.layout.options)
        return self.no_rows()

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_cols = [lit(None).cast(f.dataType).alias(f.name) for f in self._schema()]
        return self.spark.range(1).select(*null_cols).limit(0)

    def append(self, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Append ``df`` and return the aggregate ``metrics`` computed over its rows.

        A crash may leave a partial write, so callers should append only missing keys.
        """
        return self._write(df, self.path, metrics)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        file_bucket: Column | None = None,
        **metrics: Column,
    ) -> dict[str, Any]:
        """Overwrite ``partitions`` (all by default) and any other partitions present in ``df``.

        Within a partition, rows with the same ``file_bucket`` go to one file. Returns the aggregate
        ``metrics`` computed over ``df``. DataFrames that read the old partitions become invalid.
        """
        self.finish_replacing()
        staging_dir = f"{self._staging}/{uuid.uuid4().hex}"
        metric_values = self._write(df, staging_dir, metrics, file_bucket)
        self._swap_in(
            staging_dir, self.partitions() if partitions is None else partitions
        )
        return metric_values

    def clear(self, partitions: Collection[str]) -> None:
        """Drop the given partitions by moving them to the archive."""
        archive_dir = self._new_archive()
        for partition in set(self.partitions()).intersection(partitions):
            self._files.move(
                self._folder(self.path, partition), self._folder(archive_dir, partition)
            )

    def finish_replacing(self) -> None:
        """Commit any fully staged replacement, resuming it if it was interrupted."""
        ready_dir = f"{self._staging}/ready"
        archive_dir = self._new_archive()
        if not self._files.exists(ready_dir):
            return
        if not (self.layout.partitioning and self.exists):
            if self._files.exists(self.path):
                self._files.move(self.path, archive_dir)
            self._files.move(ready_dir, self.path)
            return
        for partition in self._partitions_in(ready_dir):
            source_dir = self._folder(ready_dir, partition)
            target_dir = self._folder(self.path, partition)
            if self._files.exists(target_dir):
                self._files.move(target_dir, self._folder(archive_dir, partition))
            if self._files.last_name(source_dir, "part-*"):
                self._files.move(source_dir, target_dir)
        self._files.move(ready_dir, f"{archive_dir}/_done")

    def declare_schema(self) -> None:
        """Write a zero-row file so other clients can infer the schema of an empty table."""
        partition_dir = self._folder(self.path, _HIVE_DEFAULT_PARTITION)
        with integer_timestamps(self.spark):
            self.no_rows().drop(self.layout.partitioning.name).write.mode(
                "ignore"
            ).parquet(partition_dir)

    def _write(
        self,
        df: DataFrame,
        output_dir: str,
        metrics: dict[str, Column],
        file_bucket: Column | None = None,
    ) -> dict[str, Any]:
        partition_cols = []
        if partitioning := self.layout.partitioning:
            partition_cols = [partitioning.name]
            df = df.withColumn(partitioning.name, partitioning.column())
        # Rebalancing coalesces small partitions and splits large ones across tasks.
        df = (
            df.hint("rebalance", *partition_cols)
            if file_bucket is None
            else df.repartition(*partition_cols, file_bucket)
        )
        # Observe metrics in the write stage, where a retried task is counted only once.
        df, observation = observe_metrics(df, metrics) if metrics else (df, None)

        df = df.select(*[df[f.name].cast(f.dataType) for f in self._schema()])
        if self.layout.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.layout.sort_by)
        writer = df.write.format(self.layout.file_format).options(**self.layout.options)
        # With the default attempt ID, this write would also commit files left by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int >> 98
        )
        with integer_timestamps(df.sparkSession):
            writer.partitionBy(*partition_cols).mode("append").save(output_dir)
        return observation.get if observation else {}

    def _swap_in(self, staging_dir: str, replaced_partitions: Collection[str]) -> None:
        """Mark a staged write ready and commit it. An empty directory marks a partition to drop."""
        for partition in replaced_partitions:
            self._files.make_folder(self._folder(staging_dir, partition))
        self._files.move(staging_dir, f"{self._staging}/ready")
        self.finish_replacing()

    def _schema(self) -> StructType:
        partitioning = self.layout.partitioning
        partition_ddl = (
            f", {partitioning.name} {partitioning.data_type}" if partitioning else ""
        )
        return StructType.fromDDL(self.layout.schema + partition_ddl)

    def _partitions_in(self, root: str) -> list[str]:
        if not (partitioning := self.layout.partitioning):
            return [""] if self._files.last_name(root, "part-*") else []
        values = [
            name.partition("=")[2]
            for name in self._files.names(root, f"{partitioning.name}=*")
        ]
        return [value for value in values if value != _HIVE_DEFAULT_PARTITION]

    def _folder(self, root: str, partition: str) -> str:
        return (
            f"{root}/{self.layout.partitioning.name}={partition}" if partition else root
        )

    def _new_archive(self) -> str:
        return f"{self._replaced}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
