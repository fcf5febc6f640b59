"""Tests comparing column expressions with their pure Python equivalents."""

from datetime import UTC, datetime
from math import inf

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hyetal.functions import rain, utc
from tests.rows import at, make_df, mm, collect_sorted_rows


def rounded(spark, values):
    df = make_df(spark, "x DOUBLE", [(value,) for value in values])
    return collect_sorted_rows(df.select("x", rain.round_to_hundredths(col("x"))))


def test_rounding_matches_python_for_every_thousandth(spark):
    values = [n / 1000 for n in range(-2_000, 100_000)] + [
        9999.995,
        1e15 + 0.125,
        1e300,
        inf,
    ]
    assert rounded(spark, values) == [(value, round(value, 2)) for value in values]


@settings(max_examples=10, deadline=None, database=None)
@given(values=st.lists(st.floats(allow_nan=False), min_size=100, max_size=100))
def test_rounding_matches_python_for_any_double(spark, values):
    assert rounded(spark, values) == [
        (value, round(value, 2)) for value in sorted(values)
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    instants=st.lists(st.datetimes(timezones=st.just(UTC)), min_size=50, max_size=50)
)
def test_hours_and_days_are_utc_in_any_year(spark, instants):
    df = make_df(spark, "t TIMESTAMP", [(instant,) for instant in instants])
    hour_of_day = utc.period_of_day("t", utc.HOUR)
    result_df = df.select("t", utc.hour_start("t"), utc.day_of("t"), hour_of_day)
    assert collect_sorted_rows(result_df) == [
        (t, t.replace(minute=0, second=0, microsecond=0), t.date(), t.hour)
        for t in sorted(instants)
    ]


def test_format_epoch_seconds_handles_session_time_zone_dst_gap(spark):
    seconds = [0, int(at("03-09 02:30").timestamp()), utc.LAST_EPOCH_SECOND]
    result_df = make_df(spark, "s BIGINT", [(s,) for s in seconds]).select(
        utc.format_epoch_seconds(col("s"))
    )
    assert collect_sorted_rows(result_df) == [
        (f"{datetime.fromtimestamp(s, UTC):%F %T}",) for s in seconds
    ]


def test_dashboard_amount_formatting_and_axis_max(spark):
    amounts_df = make_df(
        spark, "x DECIMAL(6,2)", [(None,), (mm(-0.01),), (mm(0),), (mm(9999.99),)]
    )
    assert collect_sorted_rows(
        amounts_df.select("x", rain.format_mm(col("x")), rain.axis_max(col("x")))
    ) == [
        (None, "\N{EN DASH}", 1.1),
        (mm(-0.01), "-0.01", -0.011),
        (mm(0), "0.00", 1.1),
        (mm(9999.99), "9999.99", 10999.989),
    ]
