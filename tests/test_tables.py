"""Tests that directory-based tables recover from failures and that compaction preserves rows."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import count, lit, timestamp_seconds

from hyetal.operators import joins
from hyetal.operators.intake import READING_KEY
from hyetal.plans.compact import (
    compact,
    compact_with_control_totals,
    get_partition_file_stats,
)
from hyetal.plans.load import append_numbered
from hyetal.plans.progress import Bookmark, Progress
from hyetal.plans.publish import refresh_silver
from hyetal.sources.merging import Batch, append_missing, upsert
from hyetal.sources.tables import Layout, Table
from hyetal.sources.warehouse import BY_RECORD_DATE, Warehouse, read_date_range
from tests.rows import (
    READINGS_SCHEMA,
    at,
    data_files,
    make_df,
    mm,
    make_readings,
    collect_sorted_rows,
)
from tests.stops import stopped_at, stopped_at_move

MONDAY, TUESDAY = "2025-07-07", "2025-07-08"


@pytest.fixture
def open_table(spark, tmp_path):
    """Seed a table with one Monday and one Tuesday reading, and provide a function to reopen it."""

    def reopen() -> Table:
        return Table(
            spark, str(tmp_path / "table"), Layout(READINGS_SCHEMA, BY_RECORD_DATE)
        )

    reopen().append(make_readings(spark, ("A", MONDAY, 1), ("B", TUESDAY, 2)))
    return reopen


def read_rainfall_amounts(table: Table) -> list[tuple]:
    return collect_sorted_rows(table.read(), "city", "rainfall_mm")


def test_replace_interrupted_during_write_leaves_table_unchanged(spark, open_table):
    with stopped_at("table"):
        open_table().replace(make_readings(spark, ("C", MONDAY, 3)))
    open_table().finish_replacing()
    assert read_rainfall_amounts(open_table()) == [("A", 1), ("B", 2)]


@pytest.mark.parametrize("move_no", [2, 3, 4, 5])
def test_replace_interrupted_during_move_completes_on_recovery(
    spark, open_table, move_no
):
    with stopped_at_move(move_no):
        open_table().replace(make_readings(spark, ("C", MONDAY, 3)))
    open_table().finish_replacing()
    assert read_rainfall_amounts(open_table()) == [("C", 3)]


def test_replace_overwrites_only_specified_partitions_for_all_readers(
    spark, open_table
):
    metrics = open_table().replace(
        make_readings(spark, ("C", MONDAY, 3)), [MONDAY], count=count("*")
    )
    assert metrics == {"count": 1}
    parquet_df = spark.read.parquet(open_table().path)
    assert (
        read_rainfall_amounts(open_table())
        == collect_sorted_rows(parquet_df, "city", "rainfall_mm")
        == [("B", 2), ("C", 3)]
    )


def test_replace_with_empty_input_drops_partition_and_archives_files(
    spark, open_table, tmp_path
):
    open_table().replace(make_readings(spark), [MONDAY])
    assert open_table().partitions() == [TUESDAY]
    (archived_file,) = data_files(f"{tmp_path}/_replaced")
    assert collect_sorted_rows(spark.read.parquet(str(archived_file)), "city") == [
        ("A",)
    ]


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, open_table):
    (monday_dir,) = open_table().folders([MONDAY])
    orphaned_dir = Path(
        open_table().path, "_temporary/0/task_1_0000_m_000000", Path(monday_dir).name
    )
    shutil.copytree(monday_dir, orphaned_dir)
    for file in data_files(str(orphaned_dir)):
        file.rename(file.with_name("part-left-over.parquet"))
    open_table().append(make_readings(spark, ("C", MONDAY, 3)))
    assert read_rainfall_amounts(open_table()) == [("A", 1), ("B", 2), ("C", 3)]


def test_bookmark_rejects_second_concurrent_writer(warehouse):
    first_writer = Bookmark(warehouse, "job")
    second_writer = Bookmark(warehouse, "job")
    first_writer.save(step=1)
    with pytest.raises(FileExistsError):
        second_writer.save(step=2)
    assert Bookmark(warehouse, "job").values == {"step": 1}


@pytest.mark.parametrize(("write", "kept"), [(append_missing, 1), (upsert, 9)])
def test_keyed_writes_are_idempotent(spark, open_table, write, kept):
    for _ in range(2):
        write(
            open_table(),
            make_readings(spark, ("A", MONDAY, 9), ("C", MONDAY, 3)),
            ["city"],
        )
    assert read_rainfall_amounts(open_table()) == [("A", kept), ("B", 2), ("C", 3)]


def test_only_high_volume_batch_dates_bypass_bloom_filter(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", 1)
    open_table().append(make_readings(spark, ("C", MONDAY, 3), ("D", TUESDAY, 4)))
    batch_df = make_readings(
        spark, ("A", MONDAY, 0), *[(city, TUESDAY, 0) for city in "WXYZ"]
    )
    candidates_df = Batch.of(batch_df, open_table().layout).candidates(
        open_table(), READING_KEY
    )
    assert collect_sorted_rows(candidates_df, "city") == [("A",), ("B",), ("D",)]


def test_partition_pruning_retains_dates_after_year_9999(spark, open_table):
    millis_as_seconds_ts = timestamp_seconds(lit(1_754_136_000_000))
    open_table().append(
        make_readings(spark, ("C", MONDAY, 3)).withColumn(
            "record_ts", millis_as_seconds_ts
        )
    )
    assert collect_sorted_rows(
        read_date_range(open_table(), date(2025, 7, 8)), "city"
    ) == [("B",), ("C",)]


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a warehouse with four bronze appends to Monday; the first also writes to Tuesday."""
    for batch_id in range(4):
        rows = [
            (100 * batch_id + n, f"C{n}", at(f"07-07 0{batch_id}:00"), mm(1), None)
            for n in range(50)
        ]
        rows += [] if batch_id else [(999, "C0", at(TUESDAY), mm(2), at(TUESDAY))]
        append_numbered(warehouse, make_df(spark, "rainfall", rows))
    return warehouse


def test_compaction_recovers_from_interruption_and_preserves_rows(fragmented):
    rows_before = collect_sorted_rows(fragmented.read("bronze"))
    with stopped_at("bronze"):
        compact(fragmented.table("bronze"))
    assert collect_sorted_rows(fragmented.read("bronze")) == rows_before

    assert collect_sorted_rows(
        compact_with_control_totals(fragmented.table("bronze"))
    ) == [
        (date(2025, 7, 7), 200, 50, 0, 349, 200, 4, 1),
        (date(2025, 7, 8), 1, 1, 999, 999, 2, 1, 1),
    ]
    assert (
        collect_sorted_rows(fragmented.spark.read.parquet(f"{fragmented.root}/bronze"))
        == rows_before
    )
    assert len(data_files(f"{fragmented.root}/bronze")) == 2
    assert compact(fragmented.table("bronze")) == []


def test_large_partition_is_compacted_into_multiple_files(fragmented, as_if_large):
    bronze = fragmented.table("bronze")
    (monday_bytes,) = collect_sorted_rows(get_partition_file_stats(bronze), "bytes")[-1]
    assert compact(bronze, target_bytes=monday_bytes // 3 + 1) == [MONDAY]
    assert dict(
        collect_sorted_rows(get_partition_file_stats(bronze), "partition", "files")
    )[MONDAY] in (2, 3)


def test_compacted_rows_are_published_exactly_once(spark, fragmented):
    compact(fragmented.table("bronze"))
    append_numbered(
        fragmented, make_df(spark, "rainfall", [(1000, "D", at(MONDAY), mm(1), None)])
    )
    refresh_silver(fragmented)
    assert fragmented.read("silver").count() == 202

    assert compact(fragmented.table("bronze")) == [MONDAY]
    files_before = data_files(fragmented.root)
    refresh_silver(fragmented)
    assert data_files(fragmented.root) == files_before


def test_compacting_missing_table_is_noop(warehouse):
    assert compact_with_control_totals(warehouse.table("bronze")).collect() == []


def test_warehouse_recovers_progress_from_bronze_directory_alone(
    spark, fragmented, tmp_path
):
    shutil.copytree(f"{fragmented.root}/bronze", tmp_path / "copy/bronze")
    warehouse_copy = Warehouse(spark, str(tmp_path / "copy"))
    assert (
        Progress(warehouse_copy).last_id,
        Progress(warehouse_copy).pending_dates,
    ) == (999, [MONDAY, TUESDAY])
