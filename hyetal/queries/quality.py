"""Data quality checks, and audits of the quality gate and first-write-wins deduplication."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hyetal.operators import audit, gate, hourly, intake, readings, rules
from hyetal.plans.validate import validate, validate_last_day
from hyetal.queries.defaults import CLOCK, open_warehouse
from hyetal.sources.inputs import read_input

_RESULT_COLUMNS = ("element_count", "unexpected_count", "success", "suite_success")


def filter_recent_batch(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return readings in the validation window: the last day plus any future-dated rows."""
    return gate.filter_validation_window(read_input(spark, folder, "rainfall"), clock)


def expect_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count arrivals with a null city, timestamp or rainfall value."""
    return _check_arrivals(
        spark, folder, rules.CITY_NOT_NULL, rules.TIME_NOT_NULL, rules.RAINFALL_NOT_NULL
    )


def expect_timestamp_min(spark: SparkSession, folder: str) -> DataFrame:
    """Count arrivals whose timestamp predates the service."""
    return _check_arrivals(spark, folder, rules.TIME_IN_RANGE)


def expect_value_between(spark: SparkSession, folder: str) -> DataFrame:
    """Count arrivals whose rainfall is negative or above the plausible hourly maximum."""
    return _check_arrivals(spark, folder, rules.RAINFALL_IN_RANGE)


def validate_checkpoint(
    spark: SparkSession,
    folder: str,
    clock: datetime = CLOCK,
    root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the five standard rules on the last day and persist the results.

    Failures are reported in ``suite_success``. With ``strict``, a failure also raises
    ``ValidationError`` after the results are persisted.
    """
    warehouse = open_warehouse(spark, root)
    validation = validate_last_day(
        warehouse, clock, read_input(spark, folder, "rainfall")
    )
    if strict:
        validation.raise_if_failed()
    return validation.results.select(
        "run_name",
        col("rule_id").cast("int").alias("rule_no"),
        col("rule_type").alias("rule"),
        "column_name",
        *_RESULT_COLUMNS,
    )


def validate_suite(
    spark: SparkSession, folder: str, clock: datetime = CLOCK, root: str | None = None
) -> DataFrame:
    """Run the user-defined rule suites on all arrivals and persist the results."""
    suite_rules = rules.read_rules(read_input(spark, folder, "quality_rules"))
    arrivals_df = read_input(spark, folder, "arrivals")
    validation = validate(open_warehouse(spark, root), arrivals_df, clock, suite_rules)
    return validation.results.select("rule_id", "suite_name", *_RESULT_COLUMNS)


def sink_validation_results(
    spark: SparkSession, folder: str, clock: datetime = CLOCK, root: str | None = None
) -> DataFrame:
    """Run the standard rules on the full history and return the updated results table."""
    warehouse = open_warehouse(spark, root)
    validate(warehouse, read_input(spark, folder, "rainfall"), clock)
    return warehouse.read("validation_results").select(
        "run_name", "run_ts", "rule_id", *_RESULT_COLUMNS
    )


def unexpected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per arrival and violated standard rule, for debugging failed checks."""
    violations_df = rules.find_rule_violations(read_input(spark, folder, "arrivals"))
    return violations_df.select(
        "arrival_seq", "rule_no", *intake.READING_COLUMNS
    ).distinct()


def validation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the quality gate for each past load, reporting what was checked and the result."""
    return gate.replay_quality_checks(read_input(spark, folder, "rainfall"))


def blocked_publish_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Report the periods when failed checks left silver stale, and the rows that were blocked."""
    return gate.find_blocked_periods(validation_history(spark, folder))


def bad_reading_audit(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """List each invalid reading, whether the gate checked it and whether it is an hourly value."""
    return gate.audit_bad_readings(read_input(spark, folder, "rainfall"), clock)


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find timestamps for which the service sent conflicting values. Bronze keeps the first."""
    arrivals_df = read_input(spark, folder, "arrivals")
    return intake.find_conflicts(arrivals_df, read_input(spark, folder, "rainfall"))


def late_hour_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver's change history: each load where a late reading replaced an hourly value."""
    return hourly.find_late_revisions(read_input(spark, folder, "rainfall"))


def live_value_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live value and its age as of each dashboard request."""
    requests_df = read_input(spark, folder, "dashboard_requests")
    return readings.get_latest_as_of(requests_df, read_input(spark, folder, "rainfall"))


def audit_published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's point-in-time period total and shortfall from blocked or late data."""
    requests_df = read_input(spark, folder, "dashboard_requests")
    return audit.point_in_time_totals(
        requests_df, read_input(spark, folder, "rainfall")
    )


def _check_arrivals(spark: SparkSession, folder: str, *chosen: rules.Rule) -> DataFrame:
    results_df = rules.evaluate_rules(read_input(spark, folder, "arrivals"), chosen)
    return results_df.select(
        "column_name", "element_count", "unexpected_count", "success"
    )
