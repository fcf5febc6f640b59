"""Approximate aggregations that shuffle fixed-size sketches instead of entire groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from hyetal.functions import rain, utc
from hyetal.operators.gate import CHECK_WINDOW
from hyetal.operators.intake import READING_KEY
from hyetal.operators.rules import filter_plausible_rainfall

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_intensity_quantiles(hourly: DataFrame) -> DataFrame:
    """Estimate rainfall intensity quantiles per country over wet hours with plausible values."""
    wet_hours = filter_plausible_rainfall(hourly).filter(col("rainfall_mm") > 0)
    return wet_hours.groupBy(rain.extract_country(col("city")).alias("country")).agg(
        count("*").alias("wet_hours"),
        *_quantiles(col("rainfall_mm"), (50, 90, 99), "mm"),
        F.max("rainfall_mm").alias("max_mm"),
    )


def estimate_ingestion_lag(bronze: DataFrame) -> DataFrame:
    """Estimate daily ingestion lag quantiles and count readings too late for the quality gate."""
    lag = utc.floor_div(utc.micros_between("record_ts", "ingestion_ts"), utc.SECOND)
    loaded = bronze.filter(col("ingestion_ts").isNotNull())
    return loaded.groupBy(utc.day_of("ingestion_ts").alias("load_day")).agg(
        count("*").alias("readings"),
        count_if(lag > int(CHECK_WINDOW.total_seconds())).alias("over_one_day"),
        *_quantiles(lag, (50, 95, 99), "seconds"),
    )


def estimate_distinct_arrivals(arrivals: DataFrame) -> DataFrame:
    """Count polled rows and estimate distinct readings and cities, per day and overall (``all``).

    The overall estimates merge the daily sketches, so the input is scanned only once.
    """
    daily_sketches = (
        arrivals.dropna(subset=list(READING_KEY))
        .groupBy(utc.day_of("run_ts").alias("day"))
        .agg(
            count("*").alias("delivered"),
            hll_sketch_agg(xxhash64(*READING_KEY), SKETCH_BITS).alias("readings"),
            hll_sketch_agg(xxhash64("city"), SKETCH_BITS).alias("cities"),
        )
    )
    # A placeholder row with a null day ensures the overall row exists even for empty input.
    placeholder = arrivals.sparkSession.range(1).select(lit(0).alias("delivered"))
    periods = array_compact(array(col("day").cast("string"), lit("all")))
    return (
        daily_sketches.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("delivered").alias("delivered"),
            hll_sketch_estimate(hll_union_agg("readings")).alias("approx_readings"),
            hll_sketch_estimate(hll_union_agg("cities")).alias("approx_cities"),
        )
    )


def _quantiles(value: Column, percentiles: Sequence[int], unit: str) -> list[Column]:
    quantiles = percentile_approx(
        value, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return [quantiles[i].alias(f"p{pct}_{unit}") for i, pct in enumerate(percentiles)]
