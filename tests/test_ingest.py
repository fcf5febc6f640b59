"""Test loading and gated publishing against a sequential reference, with a crash at each write."""

from collections import defaultdict
from itertools import pairwise

import pytest

from hyetal.plans.ingest import ingest
from hyetal.plans.inventory import build_daily_inventory
from hyetal.plans.load import import_history, load_batches
from hyetal.plans.publish import load_and_refresh, rebuild_silver, get_silver_totals
from hyetal.plans.quarantine import quarantine_bad_readings
from hyetal.plans.recover import recover_rejected
from tests.odd_inputs import generate_edge_case_tables
from tests.one_by_one import (
    to_sorted_rows,
    get_earliest_per_hour,
    is_invalid_reading,
    run_reference_pipeline,
    read_warehouse_state,
)
from tests.rows import at, data_files, make_df, mm, sort_rows, collect_sorted_rows
from tests.stops import stopped_at

TABLES = generate_edge_case_tables(seed=11)
RAINFALL = TABLES["rainfall"]
ARRIVALS = TABLES["arrivals"]
EXPECTED = run_reference_pipeline(RAINFALL, ARRIVALS)
OUTCOMES = {run_ts: outcome for run_ts, outcome, *_ in EXPECTED["run_log"]}


@pytest.fixture
def stocked(spark, warehouse):
    import_history(warehouse, make_df(spark, "rainfall", RAINFALL))
    return warehouse


def make_arrivals_batch(spark, run_ts: str, *rows: tuple[str, str, float]):
    arrivals = [
        (n, at(run_ts), city, at(time), mm(v)) for n, (city, time, v) in enumerate(rows)
    ]
    return make_df(spark, "arrivals", arrivals)


def test_scenario_covers_all_outcomes_and_ends_blocked():
    assert set(OUTCOMES.values()) == {"refused", "blocked", "published"}
    assert list(OUTCOMES.values())[-1] == "blocked"


def test_ingest_recovers_from_failure_at_each_write(spark, stocked):
    arrivals_df = make_df(spark, "arrivals", ARRIVALS)
    write_order = [
        "silver",
        "refused",
        "bronze",
        "validation_results",
        "run_log",
        "silver",
    ]
    for table in [*write_order, "silver_revisions"]:
        with stopped_at(table):
            ingest(stocked, arrivals_df)
    ingest(stocked, arrivals_df)

    assert read_warehouse_state(stocked) == EXPECTED
    rejected_rows = collect_sorted_rows(stocked.read("refused"), *arrivals_df.columns)
    assert rejected_rows == sort_rows(
        row for row in ARRIVALS if OUTCOMES[row[1]] == "refused"
    )
    assert collect_sorted_rows(
        stocked.read("validation_results"), "run_ts", "rule_id", "suite_success"
    ) == [
        (run_ts, rule_id, outcome == "published")
        for run_ts, outcome in OUTCOMES.items()
        for rule_id in range(1, 6)
        if outcome != "refused"
    ]

    assert get_silver_totals(stocked) == EXPECTED["run_log"][-1][-2:]
    files_before = data_files(stocked.root)
    ingest(stocked, arrivals_df)
    assert data_files(stocked.root) == files_before


def test_invalid_reading_blocks_all_cities_and_is_published_after_one_day(
    spark, warehouse
):
    invalid_row = ("A", "08-01 10:05", 600)
    valid_row = ("B", "08-01 10:05", 1)
    ingest(warehouse, make_arrivals_batch(spark, "08-01 10:10", invalid_row, valid_row))
    assert warehouse.read("bronze").count() == 2
    assert warehouse.table("silver").exists and warehouse.read("silver").isEmpty()

    ingest(
        warehouse, make_arrivals_batch(spark, "08-02 11:10", ("B", "08-01 10:05", 5))
    )
    assert collect_sorted_rows(warehouse.read("silver"), "city", "rainfall_mm") == [
        ("A", 600),
        ("B", 1),
    ]
    assert read_warehouse_state(warehouse)["run_log"] == [
        (at("08-01 10:10"), "blocked", 2, 2, 2, 1, 0, 0),
        (at("08-02 11:10"), "published", 1, 0, 0, 0, 2, 601),
    ]


def test_next_run_publishes_rows_loaded_by_interrupted_run(spark, warehouse):
    reading = ("A", "08-01 10:05", 1)
    with stopped_at("validation_results"):
        ingest(warehouse, make_arrivals_batch(spark, "08-01 10:10", reading))
    ingest(warehouse, make_arrivals_batch(spark, "08-01 10:20", reading))
    assert collect_sorted_rows(warehouse.read("silver"), "city", "rainfall_mm") == [
        ("A", 1)
    ]
    (log_entry,) = read_warehouse_state(warehouse)["run_log"]
    assert log_entry == (at("08-01 10:20"), "published", 1, 0, 1, 0, 1, 1)


def test_quality_gate_blocks_older_run_on_newer_invalid_rows(spark, warehouse):
    rebuild_silver(warehouse)
    load_batches(
        warehouse, make_arrivals_batch(spark, "08-05 10:10", ("A", "08-05 10:05", 600))
    )
    ingest(
        warehouse, make_arrivals_batch(spark, "08-01 10:10", ("B", "08-01 10:05", 1))
    )
    assert collect_sorted_rows(warehouse.read("run_log"), "outcome") == [("blocked",)]
    assert warehouse.read("silver").isEmpty()


def test_backfill_completes_partial_load_and_missed_refresh(spark, stocked):
    rebuild_silver(stocked)
    accepted_rows = [row for row in ARRIVALS if OUTCOMES[row[1]] != "refused"]
    load_batches(
        stocked,
        make_df(
            spark, "arrivals", [row for row in accepted_rows if row[2] == "Wetby,XA"]
        ),
    )
    with stopped_at("silver"):
        load_and_refresh(stocked, make_df(spark, "arrivals", ARRIVALS))
    report_df = load_and_refresh(stocked, make_df(spark, "arrivals", ARRIVALS))

    assert set(collect_sorted_rows(report_df, "inserted")) == {(0,)}
    inserted_count = sum(
        count for (count,) in collect_sorted_rows(stocked.read("load_log"), "inserted")
    )
    assert inserted_count == len(EXPECTED["bronze"]) - len(RAINFALL)
    expected_silver = to_sorted_rows(
        get_earliest_per_hour({(city, t): v for city, t, v in EXPECTED["bronze"]})
    )
    assert read_warehouse_state(stocked) == {
        "bronze": EXPECTED["bronze"],
        "silver": expected_silver,
        "run_log": [],
    }
    assert len(set(collect_sorted_rows(stocked.read("bronze"), "id"))) == len(
        EXPECTED["bronze"]
    )
    totals_df = (
        build_daily_inventory(stocked)
        .groupBy()
        .sum("bronze_rows", "silver_rows", "total_mm")
    )
    assert collect_sorted_rows(totals_df) == [
        (len(EXPECTED["bronze"]), *get_silver_totals(stocked))
    ]


def test_ids_increase_across_batches(spark, warehouse, as_if_large):
    cutoff_ts = sorted(OUTCOMES)[20]
    load_batches(
        warehouse, make_df(spark, "arrivals", [r for r in ARRIVALS if r[1] < cutoff_ts])
    )
    load_batches(warehouse, make_df(spark, "arrivals", ARRIVALS))
    ids_by_batch = defaultdict(list)
    for ingestion_ts, id_ in collect_sorted_rows(
        warehouse.read("bronze"), "ingestion_ts", "id"
    ):
        ids_by_batch[ingestion_ts].append(id_)
    assert len(ids_by_batch) > 20
    assert all(
        max(earlier) < min(later) for earlier, later in pairwise(ids_by_batch.values())
    )


def test_quarantine_loses_no_readings_after_failure_at_each_write(stocked):
    rebuild_silver(stocked)
    for table in ("quarantine", "silver", "bronze"):
        with stopped_at(table):
            quarantine_bad_readings(stocked)
        assert stocked.read("bronze").count() == len(RAINFALL)
    quarantine_bad_readings(stocked)

    invalid_rows = sort_rows(row for row in RAINFALL if is_invalid_reading(*row[2:4]))
    valid_rows = sort_rows(row for row in RAINFALL if not is_invalid_reading(*row[2:4]))
    expected_silver = get_earliest_per_hour(
        {(city, time): amount for _, city, time, amount, _ in valid_rows}
    )
    assert collect_sorted_rows(stocked.read("quarantine")) == invalid_rows
    assert (
        collect_sorted_rows(stocked.read("bronze").drop("attempt", "record_date"))
        == valid_rows
    )
    assert read_warehouse_state(stocked)["silver"] == to_sorted_rows(expected_silver)
    assert get_silver_totals(stocked) == (
        len(expected_silver),
        sum(expected_silver.values()),
    )
    assert quarantine_bad_readings(stocked).isEmpty()


def test_recovery_is_idempotent_when_interrupted_or_rerun(spark, warehouse):
    load_and_refresh(
        warehouse, make_arrivals_batch(spark, "08-01 10:30", ("A", "08-01 10:20", 1))
    )
    rows = [("A", "08-01 10:20", 2), ("A", "08-01 10:10", 3), ("A", "08-01 10:10", 4)]
    rows += [("A", "08-01 10:40", 600), ("A", "08-01 10:00", 10_000)]
    load_batches(warehouse, make_arrivals_batch(spark, "08-01 10:40", *rows))
    for table in ("invalid_arrivals", "bronze", "silver_revisions"):
        with stopped_at(table):
            recover_rejected(warehouse)

    outcomes = ["stored", "recovered", "repeat", "recovered", "invalid"]
    for _ in range(2):
        report = collect_sorted_rows(
            recover_rejected(warehouse), "arrival_seq", "outcome", "sets_hour"
        )
        assert report == [(n, outcome, n == 1) for n, outcome in enumerate(outcomes)]
    assert collect_sorted_rows(warehouse.read("bronze"), "rainfall_mm") == [
        (1,),
        (3,),
        (600,),
    ]
    assert collect_sorted_rows(warehouse.read("silver"), "rainfall_mm") == [(3,)]
    assert collect_sorted_rows(warehouse.read("invalid_arrivals"), "reject_reason") == [
        ("overflow",)
    ]
