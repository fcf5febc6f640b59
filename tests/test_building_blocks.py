"""Tests for distributed ordering, joins and daily aggregation, and for shared folder resolution."""

from datetime import timedelta
from functools import reduce
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from hyetal.operators import joins
from hyetal.operators.daily import sum_per_day
from hyetal.operators.hourly import get_earliest_per_hour
from hyetal.operators.ordering import with_row_numbers, with_running_sums
from hyetal.operators.packed_days import merge_daily_totals, totals_per_day
from hyetal.session import get_shared_folder
from tests.one_by_one import to_sorted_rows
from tests.rows import READINGS_SCHEMA, at, make_df, mm, sort_rows, collect_sorted_rows


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    values = Random(1).sample(range(10**6), 5000)
    numbered_df = with_row_numbers(
        make_df(spark, "v INT", [(v,) for v in values]), ["v"], "n", first=10
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert collect_sorted_rows(numbered_df) == [
        (v, n) for n, v in enumerate(sorted(values), start=10)
    ]


def test_running_sums_include_ties_and_skip_null_values(spark, as_if_large):
    rng = Random(2)
    rows = [
        (rng.choice([None, *range(60)]), rng.choice([None, -3, 5])) for _ in range(500)
    ]
    summed_df = with_running_sums(
        make_df(spark, "k INT, v INT", rows), ["k"], {"sum": col("v")}
    )

    def compute_running_sum(key):
        return sum(
            v or 0 for k, v in rows if k is None or (key is not None and k <= key)
        )

    assert collect_sorted_rows(summed_df) == sort_rows(
        (k, v, compute_running_sum(k)) for k, v in rows
    )


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark, as_if_large):
    rows = [(n, "hot") for n in range(3000)] + [(3000, "unknown"), (3001, None)]
    lookup_df = make_df(spark, "key STRING, answer INT", [("hot", 1), ("unasked", 2)])
    joined_df = joins.salted_join(
        make_df(spark, "n INT, key STRING", rows), lookup_df, ["key"], "n"
    )
    assert collect_sorted_rows(joined_df, "n", "answer") == [
        (n, 1 if key == "hot" else None) for n, key in rows
    ]
    partition_sizes = collect_sorted_rows(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert partition_sizes[-1][0] < 0.5 * len(rows)


def test_packed_daily_totals_handle_extreme_values_and_merge_overlapping_batches(spark):
    rng, rows = Random(3), {}
    for _ in range(400):
        hour_ts = at("1969-12-30 00:00") + timedelta(hours=rng.randrange(96))
        record_ts = hour_ts + timedelta(
            microseconds=rng.choice([0, 1, 3_599_999_998, 3_599_999_999])
        )
        rows[rng.choice("AB"), record_ts] = mm(
            rng.choice([-9999.99, -0.01, 0, 0.07, 9999.99])
        )
    batch_dfs = [
        make_df(spark, READINGS_SCHEMA, to_sorted_rows(rows)[start::2])
        for start in (0, 1, 1)
    ]
    readings_df = batch_dfs[0].union(batch_dfs[1])

    aggregations = {"hours_with_data": count("*"), "peak_mm": F.max("rainfall_mm")}
    expected_df = sum_per_day(get_earliest_per_hour(readings_df), **aggregations)
    merged_df = merge_daily_totals(
        reduce(DataFrame.union, map(totals_per_day, batch_dfs))
    )
    assert collect_sorted_rows(
        totals_per_day(readings_df), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(merged_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session(master, {}))
