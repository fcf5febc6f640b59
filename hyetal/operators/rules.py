"""Data quality rules for readings, evaluated in a single pass."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from hyetal.functions import utc

# Maximum number of rules evaluated per scan. Longer lists require additional scans.
RULES_PER_SCAN = 200

_PLAIN_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)", re.ASCII)
_PLAIN_DATE = re.compile(r"\d{4}-\d\d-\d\d", re.ASCII)
_AMOUNT_BOUND_LIMIT = Decimal(10) ** 15


@dataclass(frozen=True)
class Rule:
    """A ``not_null`` check on any reading column, or a ``between`` check on timestamp or rainfall.

    Bounds are inclusive strings: either a date (interpreted as UTC midnight) or a decimal number.
    ``None`` means unbounded, and null values never violate ``between``.
    """

    rule_id: int
    rule_type: str
    column_name: str
    min_value: str | None = None
    max_value: str | None = None
    suite_name: str = "standard"

    def broken(self) -> Column:
        """Return a predicate matching violating rows. Raise ``ValueError`` for an invalid rule."""
        match self.rule_type, self.column_name:
            case "not_null", "city" | "record_ts" | "rainfall_mm":
                return col(self.column_name).isNull()
            case "between", "record_ts":
                low = _parse_time_bound(self.min_value)
                high = _parse_time_bound(self.max_value)
            case "between", "rainfall_mm":
                low = _parse_amount_bound(self.min_value, ROUND_CEILING)
                high = _parse_amount_bound(self.max_value, ROUND_FLOOR)
            case _:
                raise ValueError(
                    f"There is no rule {self.rule_type!r} on {self.column_name!r}."
                )
        value = col(self.column_name)
        too_low = lit(False) if low is None else value < lit(low)
        too_high = lit(False) if high is None else value > lit(high)
        return value.isNotNull() & (too_low | too_high)


# The standard suite, used by the quality gate before publishing.
CITY_NOT_NULL = Rule(1, "not_null", "city")
TIME_NOT_NULL = Rule(2, "not_null", "record_ts")
TIME_IN_RANGE = Rule(3, "between", "record_ts", "2025-01-01")
RAINFALL_IN_RANGE = Rule(4, "between", "rainfall_mm", "0", "500")
RAINFALL_NOT_NULL = Rule(5, "not_null", "rainfall_mm")
STANDARD_RULES = (
    CITY_NOT_NULL,
    TIME_NOT_NULL,
    TIME_IN_RANGE,
    RAINFALL_IN_RANGE,
    RAINFALL_NOT_NULL,
)


def read_rules(table: DataFrame) -> list[Rule]:
    """Collect a manually maintained rules table so each rule can be built into an expression."""
    return [
        Rule(**row.asDict())
        for row in table.select(*Rule.__dataclass_fields__).collect()
    ]


def violates_any(rules: Sequence[Rule] = STANDARD_RULES) -> Column:
    """Return a predicate matching rows that violate at least one rule."""
    return reduce(or_, [rule.broken() for rule in rules], lit(False))


def filter_plausible_rainfall(rows: DataFrame) -> DataFrame:
    """Drop rows with out-of-range rainfall, which would distort outlier-sensitive estimates."""
    return rows.filter(~RAINFALL_IN_RANGE.broken())


def find_rule_violations(
    rows: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule ID in ``rule_no``."""
    rule_ids = array(*[when(rule.broken(), rule.rule_id) for rule in rules])
    return rows.filter(violates_any(rules)).withColumn(
        "rule_no", explode(array_compact(rule_ids))
    )


def evaluate_rules(
    rows: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return one result row per rule, including the overall status of its suite.

    A single violation fails a rule, and empty input passes. An invalid rule fails with a null
    count, so a typo in its definition is not mistaken for clean data.
    """

    def count_violations(rule: Rule) -> Column:
        try:
            return count_if(rule.broken())
        except ValueError:
            return lit(None).cast("bigint")

    def evaluate_chunk(chunk: Sequence[Rule]) -> DataFrame:
        counts = [count_violations(rule).alias(f"_{i}") for i, rule in enumerate(chunk)]
        totals = rows.agg(F.count("*").alias("element_count"), *counts)
        return totals.select(
            explode_rule_results(chunk, [col(f"_{i}") for i in range(len(chunk))])
        )

    if not rules:
        return evaluate_rules(rows).limit(0)
    results = reduce(
        DataFrame.unionByName, map(evaluate_chunk, batched(rules, RULES_PER_SCAN))
    )
    suite_success = bool_and("success").over(Window.partitionBy("suite_name"))
    return results.withColumn("suite_success", suite_success)


def explode_rule_results(rules: Sequence[Rule], counts: Sequence[Column]) -> Column:
    """Explode a row of ``element_count`` and per-rule violation counts into one row per rule."""
    results = [
        struct(
            lit(rule.suite_name).alias("suite_name"),
            lit(rule.rule_id).cast("bigint").alias("rule_id"),
            lit(rule.rule_type).alias("rule_type"),
            lit(rule.column_name).alias("column_name"),
            col("element_count"),
            count.alias("unexpected_count"),
            count.eqNullSafe(0).alias("success"),
        )
        for rule, count in zip(rules, counts, strict=True)
    ]
    return inline(array(*results))


def _parse_time_bound(text: str | None) -> datetime | None:
    if text is None:
        return None
    if not _PLAIN_DATE.fullmatch(text):
        raise ValueError(f"{text!r} is not a date.")
    return utc.midnight(date.fromisoformat(text))


def _parse_amount_bound(text: str | None, rounding: str) -> Decimal | None:
    """Clamp and round a bound to fit a Spark decimal, preserving comparisons to scale-2 amounts."""
    if text is None:
        return None
    if not _PLAIN_NUMBER.fullmatch(text):
        raise ValueError(f"{text!r} is not a decimal number.")
    bound = max(-_AMOUNT_BOUND_LIMIT, min(Decimal(text), _AMOUNT_BOUND_LIMIT))
    return bound.quantize(Decimal("0.01"), rounding)
