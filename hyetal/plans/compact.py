"""Compact the small files created by frequent appends to a table."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, pmod, xxhash64

from hyetal.plans.inventory import compute_control_totals
from hyetal.session import checkpoint
from hyetal.sources.tables import Table
from hyetal.sources.warehouse import MERGE_ON_READ_TABLES, Warehouse

TARGET_FILE_BYTES = 256 * 2**20


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the data file count and total bytes per partition without opening any files."""
    if table.folders():
        files = table.spark.read.format("binaryFile").load(
            table.folders(), basePath=table.path
        )
    else:
        files = table.read().withColumn("length", lit(0))
    return files.groupBy(_partition_value(table).alias("partition")).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Rewrite partitions that have more files than their size requires, and return their names.

    Rows are unchanged, and an interruption causes no data loss or duplicates.
    """
    file_stats = get_partition_file_stats(table).collect()
    target_counts = {
        row.partition: ceil(row.bytes / target_bytes) for row in file_stats
    }
    fragmented = sorted(
        row.partition for row in file_stats if row.files > target_counts[row.partition]
    )
    if fragmented:
        num_files = map_from_arrays(
            lit(fragmented), lit([target_counts[name] for name in fragmented])
        )
        df = table.read(fragmented)
        # Hash all columns to balance file sizes even when a day's readings are skewed to one city.
        table.replace(
            df,
            fragmented,
            pmod(xxhash64(*df.columns), num_files[_partition_value(table)]),
        )
    return fragmented


def compact_table(warehouse: Warehouse, name: str) -> list[str]:
    """Merge any pending revisions into the base table, then ``compact`` it."""
    merged_partitions = (
        warehouse.revised(name).fold() if name in MERGE_ON_READ_TABLES else []
    )
    return sorted({*merged_partitions, *compact(warehouse.table(name))})


def compact_with_control_totals(bronze: Table) -> DataFrame:
    """Compact bronze and return per-date control totals with file counts before and after."""

    def count_files_per_date(alias: str) -> DataFrame:
        day = col("partition").try_cast("date").alias("record_date")
        return get_partition_file_stats(bronze).select(day, col("files").alias(alias))

    counts_before = checkpoint(count_files_per_date("files_before"))
    compact(bronze)
    file_counts = counts_before.join(count_files_per_date("files_after"), "record_date")
    return compute_control_totals(bronze).join(file_counts, "record_date")


def _partition_value(table: Table) -> Column:
    partitioning = table.layout.partitioning
    return col(partitioning.name).cast("string") if partitioning else lit("")
