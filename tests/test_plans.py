"""Tests for physical plan properties that determine whether a query scales."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from hyetal.operators.hourly import get_earliest_per_hour
from hyetal.plans.ingest import ingest
from hyetal.plans.load import import_history
from hyetal.plans.publish import rebuild_silver
from hyetal.plans.serve import Dashboard
from hyetal.queries import (
    climate,
    coverage,
    dashboard,
    extraction,
    loading,
    modelling,
    publishing,
    quality,
)
from hyetal.queries.catalog import discover_queries
from hyetal.queries.defaults import TODAY, open_seeded_warehouse
from tests.executed import executed, get_file_scans
from tests.rows import at, data_files, make_df, mm, collect_sorted_rows, write_inputs

REPORT_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ in (climate.__name__, coverage.__name__, dashboard.__name__)
]
LOOKUP_QUERIES = [
    loading.load_bronze,
    loading.sink_insert_ignore,
    loading.dedup_new_readings,
    loading.assign_ingest_metadata,
    quality.conflicting_readings,
]


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "query",
    [
        *REPORT_QUERIES,
        *LOOKUP_QUERIES,
        quality.live_value_as_of,
        quality.validation_history,
        quality.audit_published_totals,
        publishing.gated_publish,
    ],
)
def test_plan_avoids_python_udfs_single_partitions_and_cross_joins(
    spark, small_inputs, as_if_large, query
):
    with executed(spark) as nodes:
        query(spark, small_inputs).write.format("noop").mode("append").save()
    for node in nodes:
        assert not re.search(
            "EvalPython|InPandas|CartesianProduct|NestedLoop", node.name
        )
        if node.name == "BroadcastExchange":
            assert "_bits" in node.fed_by, "only a Bloom filter has a bound on its size"
        if "Exchange SinglePartition" in node.text:
            assert "partial_" in node.fed_by, "only the totals of tasks may meet in one"


@pytest.mark.parametrize("query", LOOKUP_QUERIES)
def test_lookup_shuffles_batch_but_not_history(spark, as_if_large, tmp_path, query):
    hours = [at("07-01 00:00") + timedelta(hours=hour) for hour in range(720)]
    history_rows = [
        (0, f"C{city}", hour, mm(1), None) for city in range(30) for hour in hours
    ]
    late_rows = [
        (n, at("08-01"), f"C{n}", hour, mm(2)) for n, hour in enumerate(hours[::12])
    ]
    rejected_row = (0, at("08-02"), None, None, None)
    input_dir = write_inputs(
        tmp_path, rainfall=history_rows, arrivals=[*late_rows, rejected_row]
    )
    with executed(spark) as nodes:
        query(spark, input_dir).write.format("noop").mode("append").save()

    # Exclude rebalance shuffles, which come from the initial history import.
    shuffles = [
        node
        for node in nodes
        if node.name == "Exchange" and "REBALANCE" not in node.text
    ]
    assert (
        0
        < max(node.metrics.get("shuffle records written", 0) for node in shuffles)
        < 600
    )
    assert 1 <= sum("decimal(8,2)" in node.text for node in get_file_scans(nodes)) <= 2


def test_ingest_writes_only_changed_hours_and_scans_silver_once(spark, warehouse):
    hours = [at("07-01 00:30") + timedelta(hours=hour) for hour in range(720)]
    history_rows = [
        (0, f"C{city}", hour, mm(1), None) for city in range(10) for hour in hours
    ]
    import_history(warehouse, make_df(spark, "rainfall", history_rows))
    rebuild_silver(warehouse)
    files_before = data_files(warehouse.root)

    earlier_timestamps = [hour - timedelta(minutes=10) for hour in hours[::24]]
    late_rows = [
        (n, at("08-01"), "C0", ts, mm(2)) for n, ts in enumerate(earlier_timestamps)
    ]
    with executed(spark) as nodes:
        ingest(warehouse, make_df(spark, "arrivals", late_rows))

    new_files = [
        file
        for file in data_files(warehouse.root) - files_before
        if "/silver" in str(file)
    ]
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 30
    assert sum("hour_ts" in node.text for node in get_file_scans(nodes)) == 1
    expected_df = get_earliest_per_hour(warehouse.read("bronze"))
    assert collect_sorted_rows(
        warehouse.read("silver"), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_fault_scoring_scans_readings_once(spark, small_inputs):
    with executed(spark) as nodes:
        modelling.score_suspect_readings(spark, small_inputs).collect()
    assert len(get_file_scans(nodes)) == 1


def test_city_date_filter_uses_predicate_pushdown_and_column_pruning(
    spark, small_inputs, plan_of
):
    plan = plan_of(
        dashboard.filter_city_date_range(spark, small_inputs, city="Wetby,XA")
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    for predicate in (
        "EqualTo(city",
        "GreaterThanOrEqual(record_ts",
        "LessThanOrEqual(record_ts",
    ):
        assert predicate in pushed_filters
    assert "ingestion_ts" not in plan


def test_hourly_values_use_partial_hash_aggregation_and_one_shuffle(
    spark, small_inputs, plan_of
):
    plan = plan_of(dashboard.hourly_first_reading(spark, small_inputs))
    assert "partial_min_by" in plan and "Sort" not in plan
    assert plan.count("hashpartitioning") == 1


def test_daily_totals_use_one_shuffle(spark, small_inputs, plan_of):
    plan = plan_of(dashboard.daily_totals(spark, small_inputs))
    assert "partial_min" in plan and "Sort" not in plan
    assert plan.count("hashpartitioning") == 1


def test_daily_ranking_applies_limit_before_shuffle(spark, small_inputs, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        climate.wettest_cities(spark, small_inputs)
    )


@pytest.mark.parametrize(
    "query",
    [
        extraction.project_legacy_reading,
        extraction.response_field_drift,
        extraction.scan_raw_landing,
    ],
)
def test_each_document_is_parsed_once(spark, small_inputs, plan_of, query):
    assert plan_of(query(spark, small_inputs)).count("from_json") == 1


def test_city_views_prune_date_partitions(spark, small_inputs, tmp_path):
    warehouse = open_seeded_warehouse(spark, small_inputs, str(tmp_path))
    rebuild_silver(warehouse)
    latest_row = (
        dashboard.latest_reading(spark, small_inputs).orderBy("record_ts").tail(1)[0]
    )
    city_dashboard = Dashboard(warehouse, latest_row.city)

    listed_partitions = {
        file.split("/")[-2] for file in city_dashboard.hourly(TODAY).inputFiles()
    }
    assert listed_partitions == {f"record_date={TODAY}"}
    assert len(city_dashboard.live().inputFiles()) <= 4
    assert city_dashboard.live().drop("shown").collect() == [latest_row]
