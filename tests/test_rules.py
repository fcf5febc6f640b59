"""Tests for data quality rules and persisted validation results."""

import pytest

from hyetal.operators import rules
from hyetal.operators.rules import Rule
from hyetal.plans.load import import_history
from hyetal.plans.validate import ValidationError, validate_last_day
from tests.rows import at, make_df, mm, make_readings, collect_sorted_rows


@pytest.mark.parametrize(
    ("column", "bound"),
    [
        ("rainfall_mm", text)
        for text in ("", " 1", "1e3", "NaN", "1_0", "٣", "2025-01-01")
    ]
    + [
        ("record_ts", text)
        for text in ("20250101", "2025-1-1", "2025-02-30", "2025-01-01 00:00")
    ],
)
def test_rejects_bounds_that_are_not_plain_numbers_or_dates(spark, column, bound):
    with pytest.raises(ValueError):
        Rule(1, "between", column, bound).broken()


def test_bounds_compare_exactly_at_any_magnitude_and_precision(spark):
    readings_df = make_readings(
        spark, *[("A", "07-01 00:00", amount) for amount in (-0.01, 0, 0.01)]
    )
    tiny, huge = f"0.{'0' * 60}1", "9" * 60
    bounds = [
        (tiny, None),
        (None, f"-{tiny}"),
        (f"-{huge}", huge),
        (huge, None),
        ("0", "0"),
    ]
    suite = [Rule(n, "between", "rainfall_mm", *pair) for n, pair in enumerate(bounds)]
    counts = collect_sorted_rows(
        rules.evaluate_rules(readings_df, suite), "rule_id", "unexpected_count"
    )
    assert counts == [(0, 2), (1, 2), (2, 0), (3, 3), (4, 2)]


def test_suite_success_is_aggregated_across_scans(spark, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_SCAN", 2)
    results_df = rules.evaluate_rules(make_readings(spark, ("A", "07-01 00:00", 501)))
    assert collect_sorted_rows(results_df, "rule_id", "success", "suite_success") == [
        (n, n != 4, False) for n in range(1, 6)
    ]


def test_invalid_reading_fails_for_exactly_one_day_and_all_results_are_persisted(
    spark, warehouse
):
    invalid_row = (1, "A", at("07-30 23:00"), mm(600), None)
    import_history(warehouse, make_df(spark, "rainfall", [invalid_row]))
    last_failure = validate_last_day(warehouse, at("07-31 23:00"))
    first_success = validate_last_day(warehouse, at("07-31 23:00:00.000001"))

    assert (last_failure.passed, first_success.passed) == (False, True)
    first_success.raise_if_failed()
    with pytest.raises(ValidationError):
        last_failure.raise_if_failed()
    stored_results = collect_sorted_rows(
        warehouse.read("validation_results"), "run_name", "suite_success"
    )
    assert (
        stored_results
        == [("rainfall_run_20250731", False)] * 5
        + [("rainfall_run_20250731", True)] * 5
    )
