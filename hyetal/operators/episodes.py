"""Sessionise each city's wet readings into rain episodes, split by gaps of more than an hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from hyetal.functions import rain, utc
from hyetal.operators.rules import filter_plausible_rainfall

MAX_EPISODE_GAP = utc.HOUR


def build_partial_episodes(readings: DataFrame) -> DataFrame:
    """Pre-aggregate plausible wet readings into one partial episode per city and clock hour.

    Readings in the same clock hour always share an episode, so even the highest-volume city can be
    reduced to one row per hour.
    """
    wet_readings = filter_plausible_rainfall(readings).filter(col("rainfall_mm") > 0)
    single_reading_episodes = wet_readings.select(
        "city",
        col("record_ts").alias("first_ts"),
        col("record_ts").alias("last_ts"),
        lit(1).alias("wet_readings"),
        col("rainfall_mm").try_cast(rain.READING_MM).alias("peak_mm"),
    )
    return _aggregate_episodes(single_reading_episodes, utc.hour_start("first_ts"))


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge full or partial episodes that overlap or are at most ``MAX_EPISODE_GAP`` apart."""
    window = Window.partitionBy("city").orderBy("first_ts", "last_ts")
    prev_end = F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = episodes.withColumn(
        "starts", utc.micros_between(prev_end, "first_ts") > MAX_EPISODE_GAP
    )
    with_episode_id = flagged.withColumn("episode", count_if("starts").over(window))
    return _aggregate_episodes(with_episode_id, col("episode"))


def _aggregate_episodes(episodes: DataFrame, group_key: Column) -> DataFrame:
    return (
        episodes.groupBy("city", group_key.alias("_group"))
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("wet_readings").alias("wet_readings"),
            F.max("peak_mm").alias("peak_mm"),
        )
        .drop("_group")
    )
