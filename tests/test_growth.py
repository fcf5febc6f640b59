"""Scalability tests for shuffle volume and rows per task as tables grow."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from hyetal.operators import hourly, intake, joins
from hyetal.plans.load import import_history, load_batches
from hyetal.plans.publish import load_and_refresh, rebuild_silver
from hyetal.plans.quarantine import quarantine_bad_readings
from hyetal.plans.share import register_shared_views
from hyetal.queries import modelling, quality
from hyetal.queries.statements import load_sql
from tests.duck import assert_matches_sql
from tests.executed import PlanNode, executed
from tests.rows import (
    at,
    data_files,
    make_df,
    mm,
    settings,
    collect_sorted_rows,
    write_inputs,
)

START = at("07-01 00:00")


def generate_readings(cities: int, days: int) -> list[tuple]:
    """Generate readings at ten-minute intervals, each ingested one minute after its event time."""
    times = [START + timedelta(minutes=5 + 10 * slot) for slot in range(144 * days)]
    keys = enumerate((f"C{city}", time) for city in range(cities) for time in times)
    return [
        (n, city, time, mm(n % 7), time + timedelta(minutes=1))
        for n, (city, time) in keys
    ]


def get_shuffle_row_counts(
    nodes: list[PlanNode], shuffle_type: str = "hashpartitioning"
) -> list[int]:
    """Return the number of rows written by each shuffle of the given type."""
    shuffles = [
        node for node in nodes if node.name == "Exchange" and shuffle_type in node.text
    ]
    return [node.metrics.get("shuffle records written", 0) for node in shuffles]


def get_shuffle_task_counts(nodes: list[PlanNode], *key_cols: str) -> set[int]:
    """Return the partition counts of shuffles hash-partitioned by exactly these columns."""
    pattern = (
        r"hashpartitioning\("
        + "".join(rf"{name}#\w+, " for name in key_cols)
        + r"(\d+)\)"
    )
    shuffles = [node for node in nodes if node.name == "Exchange"]
    return {
        int(num_tasks)
        for node in shuffles
        for num_tasks in re.findall(pattern, node.text)
    }


def test_live_values_shuffle_only_requested_days_and_hours(
    spark, as_if_large, tmp_path
):
    readings = generate_readings(cities=5, days=20)
    readings.append((-1, "C1", at("08-01 00:00"), mm(9), at("07-04 23:59:59.999999")))
    readings.append((-2, "C0", at("07-01 00:01"), mm(9), at("07-09 12:20")))
    times = [
        "06-30 12:00",
        "07-04 23:59",
        "07-05 00:00",
        "07-09 12:03",
        "07-09 12:26",
        "07-30",
    ]
    request_keys = enumerate(
        (at(time), city) for time in times for city in ("C0", "C1", "unknown")
    )
    requests = [(n, *request, None, None, None) for n, request in request_keys]
    input_dir = write_inputs(tmp_path, rainfall=readings, dashboard_requests=requests)
    with executed(spark) as nodes:
        result_df = quality.live_value_as_of(spark, input_dir)
        assert_matches_sql(result_df, input_dir, load_sql("live_value_as_of"))
    assert 0 < sum(get_shuffle_row_counts(nodes)) < len(readings) / 10


def test_tables_store_int64_timestamps_and_preserve_session_config(spark, warehouse):
    config_key = "spark.sql.parquet.outputTimestampType"
    with settings(spark, {config_key: "INT96"}):
        import_history(
            warehouse, make_df(spark, "rainfall", generate_readings(cities=1, days=1))
        )
        register_shared_views(warehouse)
        assert spark.conf.get(config_key) == "INT96"
    columns = [
        c for file in data_files(warehouse.root) for c in pq.read_metadata(file).schema
    ]
    assert {
        column.physical_type for column in columns if column.name.endswith("_ts")
    } == {"INT64"}


def test_revision_merge_and_quarantine_join_only_affected_hours(
    spark, as_if_large, warehouse
):
    import_history(
        warehouse, make_df(spark, "rainfall", generate_readings(cities=20, days=3))
    )
    rebuild_silver(warehouse)
    late_rows = [
        (n, at("08-01"), f"C{n}", START, mm(amount))
        for n, amount in enumerate([600, 9])
    ]
    load_and_refresh(warehouse, make_df(spark, "arrivals", late_rows))
    with executed(spark) as nodes:
        warehouse.revised("silver").fold()
        quarantine_bad_readings(warehouse)

    assert 0 < max(get_shuffle_row_counts(nodes, "ENSURE_REQUIREMENTS")) < 50
    rebuilt_df = hourly.get_earliest_per_hour(warehouse.read("bronze"))
    assert collect_sorted_rows(
        warehouse.read("silver"), *rebuilt_df.columns
    ) == collect_sorted_rows(rebuilt_df)


def test_anti_join_keeps_unmatched_keys_with_saturated_bloom_filter(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", 2)
    df = make_df(spark, "k INT", [(k,) for k in [None, 999, *range(1000)]])
    excluded_df = make_df(spark, "k INT", [(k,) for k in [None, *range(50)]])
    unmatched_df = joins.anti_join(df, excluded_df, ["k"], 51)
    assert collect_sorted_rows(unmatched_df) == [
        (k,) for k in [None, *range(50, 1000), 999]
    ]


def test_batch_counts_are_exact_without_shuffling_rows(spark):
    arrival_seqs = [*range(-3000, 3000), *range(100), -(2**63), 2**63 - 1]
    rows = [(n, at("08-01"), "A", START, mm(1)) for n in arrival_seqs]
    arrivals_df = make_df(
        spark, "arrivals", [*rows, (None, at("08-02"), None, START, mm(1))]
    )
    with executed(spark) as nodes:
        statuses = collect_sorted_rows(
            intake.get_batch_statuses(intake.check_constraints(arrivals_df))
        )
    assert statuses == [(at("08-01"), 1, 6002, True), (at("08-02"), 1, 0, False)]
    assert 0 < max(get_shuffle_row_counts(nodes)) < 200


def test_load_deduplicates_before_checkpoint_but_keeps_all_rejected_rows(
    spark, warehouse, monkeypatch
):
    rejected_rows = [
        (0, at("08-01"), "A", START, mm(9)),
        (1, at("08-01"), None, None, None),
    ] * 2
    duplicate_rows = [(n, at("08-02"), "A", START, mm(n)) for n in range(2, 200)]
    arrivals_df = make_df(spark, "arrivals", rejected_rows + duplicate_rows)
    row_counts = []
    original_checkpoint = type(arrivals_df).checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(type(arrivals_df), "checkpoint", checkpoint_and_count)
    load_batches(warehouse, arrivals_df)
    assert max(row_counts) == len(rejected_rows) + 1
    assert collect_sorted_rows(warehouse.read("bronze"), "city", "rainfall_mm") == [
        ("A", 2)
    ]
    assert collect_sorted_rows(
        warehouse.read("refused"), *arrivals_df.columns
    ) == sorted(rejected_rows)


@pytest.mark.parametrize("days", [1, 2])
def test_replay_task_count_scales_with_history_length(
    spark, tmp_path, monkeypatch, days
):
    monkeypatch.setattr(joins, "TASK_ROWS", 100, raising=False)
    readings = generate_readings(spark.sparkContext.defaultParallelism, days)
    late_arrivals = {3: "08-01", 2: "08-01", 4: "08-02", 1: "08-03"}
    readings += [
        (-n, "C0", START + timedelta(minutes=n), mm(n), at(day))
        for n, day in late_arrivals.items()
    ]
    input_dir = write_inputs(tmp_path, rainfall=readings)
    with executed(spark) as nodes:
        result_df = quality.late_hour_revisions(spark, input_dir)
        assert (
            assert_matches_sql(result_df, input_dir, load_sql("late_hour_revisions"))
            == 2
        )
    assert get_shuffle_task_counts(nodes, "city", "hour_ts") == {
        len(readings) // 100 + 1
    }
    assert not any("partial_min" in node.text for node in nodes)


def test_scoring_task_count_scales_without_changing_result(
    spark, tmp_path, monkeypatch
):
    readings = generate_readings(spark.sparkContext.defaultParallelism, days=1)
    input_dir = write_inputs(tmp_path, rainfall=readings)
    expected = collect_sorted_rows(modelling.score_suspect_readings(spark, input_dir))
    monkeypatch.setattr(joins, "TASK_ROWS", 100, raising=False)
    with executed(spark) as nodes:
        assert (
            collect_sorted_rows(modelling.score_suspect_readings(spark, input_dir))
            == expected
        )
    assert len(expected) == len(readings)
    assert get_shuffle_task_counts(nodes, "city") == {len(readings) // 100 + 1}
    assert not any(
        "partial_" in node.fed_by for node in nodes if node.name == "Exchange"
    )
