"""Column expressions for rainfall amounts and location names."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    regexp_replace,
    rint,
    substring_index,
    when,
)

READING_MM = "decimal(6,2)"
TOTAL_MM = "decimal(16,2)"

# A chart's axis maximum, as a multiple of its peak value.
AXIS_HEADROOM = Decimal("1.1")
CSV_HEADER = "day,total_mm\n"
NULL_PLACEHOLDER = "\N{EN DASH}"


def round_to_hundredths(mm: Column) -> Column:
    """Round a double half-even to two decimals using its exact binary value: 2.675 gives 2.67.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, which introduces
    false ties; ``format_number`` does not. Infinities are preserved.
    """
    formatted = call_function("format_number", mm, lit("0.00"))
    return when(mm == rint(mm), mm).otherwise(formatted.try_cast("double"))


def total(mm: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return or_zero(F.sum(mm))


def or_zero(total_mm: Column | str) -> Column:
    """Cast a total to ``TOTAL_MM``, replacing null with 0."""
    return coalesce(total_mm, lit(0)).cast(TOTAL_MM)


def day_type(total_mm: Column) -> Column:
    """Classify a total as ``wet`` if positive or ``dry`` if zero. Negative totals yield null."""
    return when(total_mm > 0, "wet").when(total_mm == 0, "dry")


def axis_max(peak_mm: Column) -> Column:
    """Return a chart's axis maximum, treating a peak of 0 as 1."""
    return (when(peak_mm != 0, peak_mm).otherwise(1) * lit(AXIS_HEADROOM)).cast(
        "double"
    )


def format_mm(mm: Column) -> Column:
    """Format a decimal amount for the dashboard, showing null as a dash."""
    return coalesce(mm.cast("string"), lit(NULL_PLACEHOLDER))


def format_csv_line(day: Column, total_mm: Column) -> Column:
    """Format a city CSV export line like ``2025-07-02,12.5``: one decimal, or two if needed."""
    amount = regexp_replace(or_zero(total_mm).cast("string"), "0$", "")
    return concat(day.cast("string"), lit(","), amount, lit("\n"))


def city_key(name: Column | str, country: Column | str) -> Column:
    """Build the ``Name,CC`` key that identifies a reading's city."""
    return concat(name, lit(","), country)


def extract_country(city: Column) -> Column:
    """Extract the country code after a city key's last comma, or an empty string if it has none."""
    return when(city.contains(","), substring_index(city, ",", -1)).otherwise("")
