"""Run data quality rules and persist all results."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, lit, translate

from hyetal.functions import utc
from hyetal.operators import gate
from hyetal.operators.rules import STANDARD_RULES, Rule, evaluate_rules
from hyetal.session import checkpoint_with_metrics
from hyetal.sources.warehouse import Warehouse, read_date_range

# Stored results are named like rainfall_run_20250731.
RUN_NAME_PREFIX = "rainfall_run_"


class ValidationError(RuntimeError):
    """Raised when readings violate a data quality rule."""


@dataclass(frozen=True)
class ValidationResult:
    """The persisted result of a validation run: one row per rule and the failed rule count."""

    results: DataFrame
    failed_rules: int

    @property
    def passed(self) -> bool:
        """Whether all rules passed."""
        return self.failed_rules == 0

    def raise_if_failed(self) -> None:
        """Raise ``ValidationError`` if any rule failed, for callers that must fail fast."""
        if not self.passed:
            raise ValidationError(f"{self.failed_rules} of the quality rules failed.")


def validate(
    warehouse: Warehouse,
    df: DataFrame,
    run_ts: datetime,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> ValidationResult:
    """Evaluate rules on ``df`` and append the results, pass or fail, stamped with ``run_ts``."""
    run_columns = {"run_ts": lit(run_ts), "attempt": lit(None).cast("int")}
    results_df, metrics = checkpoint_with_metrics(
        with_run_name(evaluate_rules(df, rules).withColumns(run_columns)),
        failed=count_if(~col("success")),
    )
    warehouse.table("validation_results").append(results_df)
    return ValidationResult(results_df, metrics["failed"])


def validate_last_day(
    warehouse: Warehouse, run_ts: datetime, readings_df: DataFrame | None = None
) -> ValidationResult:
    """Run the standard rules on the last day of ``readings_df``, which defaults to bronze."""
    if readings_df is None:
        readings_df = read_date_range(
            warehouse.table("bronze"), gate.window_start(run_ts).date()
        )
    return validate(
        warehouse, gate.filter_validation_window(readings_df, run_ts), run_ts
    )


def with_run_name(results_df: DataFrame) -> DataFrame:
    """Add ``run_name``, which ends in the UTC date of ``run_ts`` as ``yyyyMMdd``."""
    date_suffix = translate(utc.day_of("run_ts").cast("string"), "-", "")
    return results_df.withColumn("run_name", concat(lit(RUN_NAME_PREFIX), date_suffix))
