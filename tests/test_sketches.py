"""Tests that compare approximate aggregates with exact values."""

from bisect import bisect_left, bisect_right

import pytest

from hyetal.queries import climate, coverage
from hyetal.queries.statements import load_sql
from tests.duck import connect
from tests.rows import collect_sorted_rows


@pytest.fixture(params=["odd_inputs", "large_inputs"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(sorted_values: list, quantiles: dict) -> None:
    """Assert that each quantile is in ``sorted_values``, with rank error at most 0.1% plus one."""
    for probability, quantile in quantiles.items():
        min_rank = bisect_left(sorted_values, quantile) + 1
        max_rank = bisect_right(sorted_values, quantile)
        tolerance = 0.001 * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def test_intensity_quantiles(spark, folder):
    sql = f"""
        SELECT regexp_extract(city, ',([^,]*)$', 1), list(rainfall_mm ORDER BY rainfall_mm)
        FROM ({load_sql("plausible_hours")}) WHERE rainfall_mm > 0 GROUP BY 1
    """
    exact = dict(connect(folder).sql(sql).fetchall())
    result = collect_sorted_rows(climate.approx_intensity_quantiles(spark, folder))
    assert [row[0] for row in result] == sorted(exact)
    for country, wet_hours, p50, p90, p99, max_mm in result:
        assert (wet_hours, max_mm) == (len(exact[country]), exact[country][-1])
        assert_quantiles(exact[country], {0.5: p50, 0.9: p90, 0.99: p99})


def test_ingestion_lag(spark, folder):
    sql = """
        SELECT ingestion_ts::DATE,
               list_sort(list(floor((epoch_us(ingestion_ts) - epoch_us(record_ts)) / 1e6)))
        FROM rainfall WHERE ingestion_ts IS NOT NULL GROUP BY 1
    """
    exact = dict(connect(folder).sql(sql).fetchall())
    result = collect_sorted_rows(coverage.approx_ingestion_lag(spark, folder))
    assert [row[0] for row in result] == sorted(exact)
    for day, reading_count, late_count, p50, p95, p99 in result:
        assert (reading_count, late_count) == (
            len(exact[day]),
            sum(lag > 86400 for lag in exact[day]),
        )
        assert_quantiles(exact[day], {0.5: p50, 0.95: p95, 0.99: p99})


def test_distinct_readings(spark, folder):
    sql = """
        SELECT coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT (city, record_ts)),
               count(DISTINCT city)
        FROM (SELECT *, run_ts::DATE AS day FROM arrivals)
        WHERE city IS NOT NULL AND record_ts IS NOT NULL
        GROUP BY ROLLUP (day) ORDER BY 1
    """
    result = collect_sorted_rows(coverage.approx_distinct_readings(spark, folder))
    for estimated, exact in zip(
        result, connect(folder).sql(sql).fetchall(), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
