"""Cluster cities into climates by rainfall frequency and intensity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    when,
)

from hyetal.operators.rules import filter_plausible_rainfall
from hyetal.session import checkpoint_with_metrics

CLUSTERS = 5
# One week of data; with less, a city's features reflect short-term weather rather than climate.
MIN_HOURS = 168
MAX_ITERATIONS = 200
# If k-means produces an empty cluster, the fit is retried with the next seed.
SEEDS = range(1, 11)

_FEATURES = ("wet_share", "intensity")


def climate_features(hourly: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Compute each city's fraction of wet hours and the mean ``ln(1 + mm)`` over those hours."""
    is_wet = col("rainfall_mm") > 0
    # Average as decimals so cities with equal values get equal features regardless of row order.
    log_rainfall = when(is_wet, log1p("rainfall_mm").cast("decimal(16,15)"))
    features = (
        filter_plausible_rainfall(hourly)
        .groupBy("city")
        .agg(
            count("*").alias("hours"),
            (count_if(is_wet) / count("*")).alias("wet_share"),
            coalesce(avg(log_rainfall).cast("double"), lit(0.0)).alias("intensity"),
        )
    )
    return features.filter(col("hours") >= min_hours).drop("hours")


def cluster_climates(features: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Add ``cluster_no`` from k-means on the standardised features.

    The model is fitted on distinct points weighted by count, so that cities with identical
    features, such as those where it never rains, cannot dominate centroid initialization.
    """
    features, moments = checkpoint_with_metrics(
        features, **{name: _mean_and_stddev(name) for name in _FEATURES}
    )
    scaled_features = array(*[_standardise(name, *moments[name]) for name in _FEATURES])
    weighted = features.groupBy(*_FEATURES).agg(count("*").alias("weight"))
    points, metrics = checkpoint_with_metrics(
        weighted.withColumn("features", array_to_vector(scaled_features)),
        count=count("*"),
    )
    k = min(num_clusters, metrics["count"])
    if k < 2:
        return features.withColumn("cluster_no", lit(0))

    k_means = KMeans(k=k, weightCol="weight", initSteps=k, maxIter=MAX_ITERATIONS)
    for seed in SEEDS:
        model = k_means.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes):
            break
    predictions = model.transform(
        features.withColumn("features", array_to_vector(scaled_features))
    )
    return predictions.select(*features.columns, col("prediction").alias("cluster_no"))


def _mean_and_stddev(feature: str) -> Column:
    """Return a feature's mean and standard deviation (exactly 0 for a constant feature)."""
    stddev = when(F.min(feature) < F.max(feature), stddev_pop(feature)).otherwise(0.0)
    return array(avg(feature), stddev)


def _standardise(feature: str, mean: float, stddev: float) -> Column:
    return (col(feature) - mean) / stddev if stddev else lit(0.0)
