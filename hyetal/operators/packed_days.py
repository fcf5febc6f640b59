"""Compute daily totals from readings in one shuffle, rather than one by hour and one by day.

A reading is packed into a single integer, with its time within the hour in the high bits and its
amount in the low bits. An hour's minimum packed value is its earliest reading, so a city's day
reduces to 24 minimums, which tasks can partially aggregate and then merge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, shiftleft, unix_micros

from hyetal.functions import rain, utc

# Microseconds within an hour need 32 bits. The amount bits fit any value of up to eight digits.
_AMOUNT_BITS = 28
_AMOUNT_MASK = (1 << _AMOUNT_BITS) - 1
# Bias added to the amount in hundredths, so negative values do not borrow from the time bits.
_AMOUNT_OFFSET = 1 << (_AMOUNT_BITS - 1)
_HOUR_COLUMNS = [f"_hour_{hour}" for hour in range(24)]


def totals_per_day(readings: DataFrame, /, **figures: Column) -> DataFrame:
    """Compute the sum, count and peak of the hourly values per city and UTC day.

    ``figures`` are extra aggregates over all the day's readings. The ``packed_hours`` column
    lets ``merge_daily_totals`` combine this result with later ones.
    """
    hundredths = (col("rainfall_mm") * 100).cast("bigint")
    micros_in_hour = pmod(unix_micros("record_ts"), lit(utc.HOUR))
    packed = readings.withColumns(
        {
            "day": utc.day_of("record_ts"),
            "_hour": utc.period_of_day("record_ts", utc.HOUR),
            "_packed": shiftleft(micros_in_hour, _AMOUNT_BITS)
            + hundredths
            + _AMOUNT_OFFSET,
        }
    )
    return _aggregate_packed_hours(packed, "if(_hour = {hour}, _packed, NULL)", figures)


def merge_daily_totals(partial_totals: DataFrame, /, **figures: Column) -> DataFrame:
    """Merge results of ``totals_per_day`` as if their readings had been aggregated together."""
    return _aggregate_packed_hours(partial_totals, "packed_hours[{hour}]", figures)


def _aggregate_packed_hours(
    df: DataFrame, sql_template: str, figures: dict[str, Column]
) -> DataFrame:
    """Take the minimum of ``sql_template`` per city, day and ``{hour}``, and unpack the amounts."""
    daily = df.groupBy("city", "day").agg(
        *[
            expr(f"min({sql_template.format(hour=hour)}) AS {hour_col}")
            for hour, hour_col in enumerate(_HOUR_COLUMNS)
        ],
        *[aggregate.alias(name) for name, aggregate in figures.items()],
    )
    # Unrolled per hour column, because array functions would break whole-stage code generation.
    amount_exprs = [
        f"({hour_col} & {_AMOUNT_MASK}) - {_AMOUNT_OFFSET}"
        for hour_col in _HOUR_COLUMNS
    ]
    total_sql = " + ".join(f"coalesce({amount}, 0)" for amount in amount_exprs)
    hour_count_sql = " + ".join(
        f"if({hour_col} IS NULL, 0L, 1L)" for hour_col in _HOUR_COLUMNS
    )
    peak_sql = f"greatest({', '.join(amount_exprs)})"
    return daily.selectExpr(
        "city",
        "day",
        f"{_hundredths_to_mm_sql(total_sql, rain.TOTAL_MM)} AS total_mm",
        f"{hour_count_sql} AS hours_with_data",
        f"{_hundredths_to_mm_sql(peak_sql, rain.READING_MM)} AS peak_mm",
        f"array({', '.join(_HOUR_COLUMNS)}) AS packed_hours",
        *figures,
    )


def _hundredths_to_mm_sql(hundredths: str, data_type: str) -> str:
    return f"CAST(CAST({hundredths} AS DECIMAL(12,0)) * 0.01 AS {data_type})"
