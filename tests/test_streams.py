"""Tests for streaming queries across multiple triggers, failures and restarts."""

import json
import os
import time
from pathlib import Path

import pytest

from hyetal.operators.packed_days import totals_per_day
from hyetal.plans.compact import compact_table
from hyetal.plans.load import load_batches
from hyetal.plans.quarantine import quarantine_bad_readings
from hyetal.queries import streams
from hyetal.queries.statements import load_sql
from hyetal.sources.inputs import SCHEMAS, stream_parquet
from hyetal.streaming import daily, episodes, live, loaders, quality
from hyetal.streaming.runner import AVAILABLE_NOW
from tests.duck import assert_matches_sql
from tests.odd_inputs import generate_edge_case_tables
from tests.one_by_one import run_reference_pipeline, read_warehouse_state
from tests.rows import at, data_files, make_df, mm, collect_sorted_rows, write_file
from tests.stops import stopped_at

TABLES = generate_edge_case_tables(seed=7)
# Index of the ordering column in each streaming input.
ORDER_COLUMN = {"arrivals": 1, "landing_files": 1, "rainfall": 0}


def split_into_three_batches(table: str) -> list[list[tuple]]:
    rows = TABLES[table]
    order_index = ORDER_COLUMN[table]
    values = sorted({row[order_index] for row in rows})
    batch_by_value = {value: 3 * n // len(values) for n, value in enumerate(values)}
    return [
        [row for row in rows if batch_by_value[row[order_index]] == batch_id]
        for batch_id in range(3)
    ]


def run_stream_in_batches(
    spark, query, table: str, result_table: str, input_dir: Path, root: str
):
    """Stream the input in three batches, injecting one failure during the second trigger.

    The last file's modification time is backdated by 30 days.
    """
    for other_table in SCHEMAS.keys() - {table}:
        write_file(
            input_dir / f"{other_table}.parquet", other_table, TABLES[other_table]
        )
    first_batch, second_batch, third_batch = split_into_three_batches(table)
    max_order_value = max(row[ORDER_COLUMN[table]] for row in first_batch)
    duplicate_rows = [
        row for row in first_batch if row[ORDER_COLUMN[table]] == max_order_value
    ]

    write_file(input_dir / f"{table}.parquet/1.parquet", table, first_batch)
    query(spark, str(input_dir), root)
    write_file(
        input_dir / f"{table}.parquet/2.parquet", table, duplicate_rows + second_batch
    )
    with stopped_at(result_table):
        query(spark, str(input_dir), root)
    old_mtime = time.time() - 30 * 86_400
    os.utime(
        write_file(input_dir / f"{table}.parquet/3.parquet", table, third_batch),
        (old_mtime, old_mtime),
    )
    return query(spark, str(input_dir), root)


@pytest.mark.parametrize(
    ("query", "table", "result_table"),
    [
        (streams.stream_landing_load, "landing_files", "bronze"),
        (streams.stream_hourly_first, "arrivals", "live_hourly"),
        (streams.stream_latest_reading, "arrivals", "live_latest"),
        (streams.stream_quality_counts, "arrivals", "live_quality"),
        (streams.stream_daily_totals, "rainfall", "live_daily"),
        (streams.stream_rain_episodes, "arrivals", "episodes"),
    ],
)
def test_triggers_and_restarts_do_not_change_the_result(
    spark, odd_inputs, warehouse, tmp_path, query, table, result_table
):
    result_df = run_stream_in_batches(
        spark, query, table, result_table, tmp_path, warehouse.root
    )
    assert_matches_sql(result_df, odd_inputs, load_sql(query.__name__))


def test_streaming_ingest_matches_sequential_reference(spark, warehouse, tmp_path):
    run_stream_in_batches(
        spark, streams.stream_ingest, "arrivals", "silver", tmp_path, warehouse.root
    )
    assert read_warehouse_state(warehouse) == run_reference_pipeline(
        TABLES["rainfall"], TABLES["arrivals"]
    )

    files_before = data_files(warehouse.root)
    write_file(tmp_path / "arrivals.parquet/empty.parquet", "arrivals", [])
    streams.stream_ingest(spark, str(tmp_path), warehouse.root)
    assert data_files(warehouse.root) == files_before


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Provide a function that streams one run of city A's ``(time, mm)`` rows and returns the finished query."""

    def process_run(start_query, run_ts: str, *rows: tuple[str, float]):
        arrivals = [
            (n, at(run_ts), "A", at(ts), mm(v)) for n, (ts, v) in enumerate(rows)
        ]
        write_file(
            tmp_path / f"inbox/{at(run_ts):%d%H%M}.parquet", "arrivals", arrivals
        )
        stream_df = stream_parquet(spark, str(tmp_path / "inbox"), "arrivals")
        query = start_query(stream_df, warehouse, AVAILABLE_NOW)
        query.awaitTermination()
        return query

    return process_run


def test_finalized_hours_are_evicted_from_state(warehouse, deliver):
    start_query = live.start_hourly_first
    deliver(start_query, "08-01 10:30", ("08-01 09:30", 1), ("08-01 10:30", 2))
    deliver(start_query, "08-02 10:10", ("08-02 10:10", 3))
    query = deliver(start_query, "08-02 10:20", ("08-01 10:20", 4), ("08-01 10:19", 5))

    assert collect_sorted_rows(
        warehouse.read("live_hourly"), "hour_ts", "rainfall_mm"
    ) == [
        (at("08-01 09:00"), 1),
        (at("08-01 10:00"), 4),
        (at("08-02 10:00"), 3),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_quality_counts_deduplicate_rows_for_any_sequence_number(
    spark, warehouse, tmp_path
):
    seq_numbers = [*range(-70, 200), -(2**63), 2**63 - 1, 2**40]
    rows = [
        (n, at("08-01 10:10"), None if n < 0 else "A", at("08-01"), mm(0))
        for n in seq_numbers
    ]
    for batch_id, batch_rows in enumerate([rows[::2] * 3, rows]):
        write_file(tmp_path / f"inbox/{batch_id}.parquet", "arrivals", batch_rows)
        stream_df = stream_parquet(spark, str(tmp_path / "inbox"), "arrivals")
        quality.start_quality_counts(
            stream_df, warehouse, AVAILABLE_NOW
        ).awaitTermination()
    (counts,) = collect_sorted_rows(warehouse.read("live_quality").drop("run_date"))
    assert counts == (at("08-01 10:00"), len(seq_numbers), 71, 0, 0, 0, 0, False)


def test_late_reading_merges_two_episodes_across_midnight(warehouse, deliver):
    start_query = episodes.start_rain_episodes
    deliver(
        start_query,
        "08-02 02:00",
        ("08-01 23:30", 1),
        ("08-02 01:30", 2),
        ("08-02 00:29", 0),
    )
    assert warehouse.read("episodes").count() == 2

    deliver(start_query, "08-02 02:10", ("08-02 00:30", 3), ("08-02 00:29", 9))
    assert collect_sorted_rows(
        warehouse.read("episodes").drop("delivery", "last_date")
    ) == [("A", at("08-01 23:30"), at("08-02 01:30"), 3, 3)]


def test_landing_folder_stream_detects_old_and_empty_files(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    locations_df = make_df(spark, "locations", [("A", "XA")])

    def process_available_files() -> None:
        query = loaders.watch_landing_folder(
            str(landing_dir), locations_df, warehouse, AVAILABLE_NOW
        )
        query.awaitTermination()

    for epoch_seconds, modified_at in ((1, at("07-31 00:00")), (2, at("06-01 00:00"))):
        file = landing_dir / f"a_{epoch_seconds}.json"
        file.write_text(
            json.dumps(
                {"city": "A", "timestamp": epoch_seconds, "rainfall_mm": 1}, indent=2
            )
        )
        os.utime(file, (modified_at.timestamp(), modified_at.timestamp()))
        process_available_files()
    (landing_dir / "empty.json").touch()
    process_available_files()

    assert collect_sorted_rows(warehouse.read("skipped_files"), "file_name") == [
        ("empty.json",)
    ]
    assert collect_sorted_rows(
        warehouse.read("bronze"), "id", "city", "ingestion_ts"
    ) == [
        (1, "A,XA", at("07-31 00:00")),
        (2, "A,XA", at("06-01 00:00")),
    ]


def test_ingests_additional_file_and_corrected_retry_for_logged_run(
    spark, warehouse, tmp_path
):
    noon, later = at("08-01 12:00"), at("08-01 12:10")
    batches = [
        [(1, noon, "A", noon, mm(1), None), (1, later, "C", later, None, None)],
        [(2, noon, "B", noon, mm(2), None), (2, later, "D", later, mm(4), None)]
        + [(1, later, "C", later, mm(3), 2)],
    ]
    for batch_id, rows in enumerate(batches):
        write_file(
            tmp_path / f"inbox/{batch_id}.parquet",
            f"{SCHEMAS['arrivals']}, attempt INT",
            rows,
        )
        stream_df = stream_parquet(spark, str(tmp_path / "inbox"), "arrivals")
        loaders.start_ingest(stream_df, warehouse, AVAILABLE_NOW).awaitTermination()

    assert collect_sorted_rows(warehouse.read("silver"), "city", "rainfall_mm") == [
        ("A", 1),
        ("B", 2),
        ("C", 3),
    ]
    assert collect_sorted_rows(warehouse.read("refused"), "city", "rainfall_mm") == [
        ("C", None),
        ("D", 4),
    ]
    assert collect_sorted_rows(warehouse.read("load_log"), "run_ts", "inserted") == [
        (noon, 1)
    ]
    assert collect_sorted_rows(
        warehouse.read("run_log"), "run_ts", "attempt", "outcome"
    ) == [
        (noon, 1, "published"),
        (later, 1, "refused"),
        (later, 2, "published"),
    ]


def test_invalid_run_arriving_three_hours_late_fails_hourly_quality_check(
    warehouse, deliver
):
    for run_time, amount in (("10:10", 1), ("13:20", 1), ("10:20", 501)):
        deliver(
            quality.start_quality_counts, f"08-01 {run_time}", ("08-01 10:00", amount)
        )
    counts = collect_sorted_rows(
        warehouse.read("live_quality"), "run_hour", "element_count", "success"
    )
    assert counts == [(at("08-01 10:00"), 2, False), (at("08-01 13:00"), 1, True)]


def test_max_bytes_splits_backlog_across_triggers(spark, warehouse, tmp_path):
    for n in range(2):
        row = (n, at("08-01 10:00"), f"C{n}", at("08-01 10:00"), mm(1))
        write_file(tmp_path / f"inbox/{n}.parquet", "arrivals", [row])
    stream_df = stream_parquet(spark, str(tmp_path / "inbox"), "arrivals", max_bytes=1)
    query = live.start_latest_reading(stream_df, warehouse, AVAILABLE_NOW)
    query.awaitTermination()
    assert (
        query.lastProgress.batchId == 1 and warehouse.read("live_latest").count() == 2
    )


def test_daily_totals_stay_consistent_with_bronze(spark, warehouse):
    def load_readings(*rows: tuple[str, float]) -> None:
        arrivals = [
            (n, at("08-02"), "A", at(ts), mm(v)) for n, (ts, v) in enumerate(rows)
        ]
        load_batches(warehouse, make_df(spark, "arrivals", arrivals))

    def refresh_and_verify_totals() -> list:
        daily.start_daily_totals_from_bronze(
            warehouse, AVAILABLE_NOW
        ).awaitTermination()
        totals = collect_sorted_rows(warehouse.read("live_daily"), "day", "total_mm")
        assert totals == collect_sorted_rows(
            totals_per_day(warehouse.read("bronze")), "day", "total_mm"
        )
        return [total for _, total in totals]

    load_readings(("08-01 10:30", 1), ("08-01 11:00", 700))
    quarantine_bad_readings(warehouse)
    with stopped_at("bronze"):
        load_readings(("08-01 12:00", 6))
    assert refresh_and_verify_totals() == [1]

    load_readings(("08-01 10:00", 600), ("1970-01-01", 5))
    assert refresh_and_verify_totals() == [5, 600]
    compact_table(warehouse, "bronze")
    assert (
        refresh_and_verify_totals() == [5, 600]
        and warehouse.read("live_daily_revisions").count() == 1
    )
    quarantine_bad_readings(warehouse)
    assert refresh_and_verify_totals() == [1]
