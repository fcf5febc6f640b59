"""JSON parsing edge cases for responses and landing files. Malformed payloads are synthetic."""

import pytest

from hyetal.operators import landing, responses
from tests.rows import at, make_df, collect_sorted_rows

RUN_TS = at("08-02 12:00")

EXPECTED_BY_BODY = {
    '{"dt": 5}': (5, 0.0, None),
    '{"dt": 0, "rain": null}': (0, 0.0, None),
    '{"dt": 5, "rain": {"3h": 2, "1h": null}, "snow": {"1h": 9}}': (5, 0.0, None),
    '\n {"rain": {"1h": 2.675}, "dt": 253402300799}\t': (253402300799, 2.67, None),
    '{"dt": 5, "rain": {"1h": -12E-1}}': (5, -1.2, None),
    '{"dt": 5, "rain": {"1h": 123456789012345678901234567890}}': (
        5,
        1.2345678901234568e29,
        None,
    ),
    '{"\\u0064t": 5, "rain": {"1h": 0.005}}': (5, 0.01, None),
    '{"dt": "x", "rain": 3, "dt": 6, "rain": {"1h": "x", "1h": 4}}': (6, 4.0, None),
    '{"dt": 5, "rain": 3, "rain": null}': (5, 0.0, None),
    '{"dt": 5, "dt": null}': "dt",
    '{"DT": 5, "sys": {"dt": 5}}': "dt",
    '{"dt": "5"}': "dt",
    '{"dt": 5.0}': "dt",
    '{"dt": 5e0}': "dt",
    '{"dt": true}': "dt",
    '{"dt": -1, "rain": 3}': "dt",
    '{"dt": 253402300800}': "dt",
    '{"dt": 99999999999999999999999}': "dt",
    '{"dt": 5, "rain": ""}': "rain",
    '{"dt": 5, "rain": []}': "rain",
    '{"dt": 5, "rain": "{\\"1h\\": 1}"}': "rain",
    '{"dt": 5, "rain": {"1h": "0.5"}}': "rain",
    '{"dt": 5, "rain": {"1h": "NaN"}}': "rain",
    '{"dt": 5, "rain": {"1h": false}}': "rain",
    '{"dt": 5, "rain": {"1h": [1]}}': "rain",
    '{"dt": 5, "rain": {"1h": NaN}}': "json",
    "{'dt': 5}": "json",
    '{"dt": 5,}': "json",
    '{"dt": 5} trailing': "json",
    '{"dt": 5},{"__end_of_document__": 1}] trailing': "json",
    '{"dt": 5}{"dt": 6}': "json",
    '{"dt": 5},{"dt": 6}': "json",
    '{"dt": 5},{"dt": 6}]': "json",
    '{"dt": 5}]': "json",
    '{"dt": 5, "name": "cut': "json",
    '{"dt": 5, "weather": [{}': "json",
    '[{"dt": 5}]': "json",
    "null": "json",
    "5": "json",
    "": "json",
}


def make_responses_df(spark, bodies):
    rows = [(n, RUN_TS, 1, "Wetby", "XA", 200, body) for n, body in enumerate(bodies)]
    return make_df(spark, "weather_responses", rows)


def files(spark, contents):
    rows = [(f"{n:03}", RUN_TS, text) for n, text in enumerate(contents)]
    return make_df(spark, "landing_files", rows)


@pytest.fixture(scope="module")
def parsed_bodies(spark):
    parsed_df = responses.to_readings(
        responses.parse_responses(make_responses_df(spark, EXPECTED_BY_BODY))
    )
    rows = collect_sorted_rows(
        parsed_df, "response_id", "dt", "rainfall_mm", "reject_reason"
    )
    return {body: row[1:] for body, row in zip(EXPECTED_BY_BODY, rows, strict=True)}


@pytest.mark.parametrize(("body", "expected"), EXPECTED_BY_BODY.items())
def test_body_parses_to_reading_or_first_reject_reason(parsed_bodies, body, expected):
    is_rejected = isinstance(expected, str)
    assert parsed_bodies[body] == ((None, None, expected) if is_rejected else expected)


def test_schema_drift_corrupt_count_matches_parser(spark):
    drift_df = landing.summarize_schema_drift(files(spark, EXPECTED_BY_BODY)).filter(
        "field_names = '(corrupt)'"
    )
    assert collect_sorted_rows(drift_df, "files") == [
        (list(EXPECTED_BY_BODY.values()).count("json"),)
    ]


def test_duplicate_field_is_counted_once_with_last_type(spark):
    drift_df = responses.summarize_field_drift(
        make_responses_df(spark, ['{"a": 1, "A": [], "a": null}', "{}", "[]"])
    )
    assert collect_sorted_rows(
        drift_df, "field_name", "json_type", "responses", "share"
    ) == [
        ("A", "array", 1, 0.5),
        ("a", "null", 1, 0.5),
    ]


def test_field_names_are_sorted_by_code_point(spark):
    content = '{"\\ud83c\\udf27": 1, "Ｍ": 1, "b": 1, "B": 1, "b": 2}'
    drift_df = landing.summarize_schema_drift(files(spark, [content]))
    assert collect_sorted_rows(drift_df, "field_names") == [("B,b,Ｍ,\U0001f327",)]


def test_invalid_landing_field_nulls_only_its_own_column(spark):
    expected = {
        '{"city": "A", "record_ts": "2025-08-02 14:00:00+02:00"}': (
            "current",
            "A",
            RUN_TS,
            None,
        ),
        '{"record_ts": "2025-08-02 12:00:00", "rainfall_mm": 1}': (
            "current",
            None,
            None,
            1.0,
        ),
        '{"record_ts": "2025-08-02", "timestamp": 1754136000}': (
            "current",
            None,
            None,
            None,
        ),
        '{"record_ts": 1754136000, "city": ["A"]}': ("current", None, None, None),
        '{"timestamp": 1754136000, "rainfall_mm": 0.125}': (
            "legacy",
            None,
            RUN_TS,
            0.125,
        ),
        '{"timestamp": null, "datetime_iso": "2025-08-02T12:00:00Z"}': (
            "legacy",
            None,
            RUN_TS,
            None,
        ),
        '{"timestamp": "1", "datetime_iso": "2025-08-02T12:00:00Z"}': (
            "legacy",
            None,
            None,
            None,
        ),
        '{"timestamp": 9223372036854775807, "city": ""}': ("legacy", "", None, None),
        '{"city": "A", "rainfall_mm": 1': ("corrupt", None, None, None),
    }
    parsed_df = landing.parse_files(files(spark, expected))
    rows = collect_sorted_rows(
        parsed_df, "file_name", "shape", "city", "record_ts", "rainfall_mm"
    )
    assert [row[1:] for row in rows] == list(expected.values())
