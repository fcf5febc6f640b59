"""Score readings that pass the range check but may indicate a gauge fault.

Anomalies are relative to each city: a gauge that reports every ten minutes shows smaller changes
than one that reports every three hours, and drizzle repeats values more often than storms do. Three
baselines are therefore estimated per city, on the scale ``ln(1 + mm)``: the typical step between
polling slots, the typical wet level with its spread, and the probability that a wet value repeats.
A score of 1 or more flags a suspected fault.
"""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    greatest,
    lead,
    least,
    lit,
    log1p,
    median,
    nullif,
    shiftright,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from hyetal.functions import utc
from hyetal.operators.joins import repartition_by_key, salted_join
from hyetal.operators.rules import filter_plausible_rainfall
from hyetal.session import checkpoint_with_metrics

# Readings further apart than this are treated as unrelated.
NEIGHBOURHOOD = 6 * utc.HOUR
# Slots on each side of the rolling median window, making it robust to bursts of this length.
BURST_SLOTS = 6
# Spike threshold, in typical steps above the surrounding level.
SPIKE_STEPS = 7.0
# A burst must also be this many standard deviations above the city's typical wet level.
BURST_DEVIATIONS = 5.0
# A gauge is flagged as stuck when the probability of its run of repeats drops to this value.
STUCK_ODDS = 1e-9
# Clip steps to this value so that faults do not inflate the baseline.
MAX_LEARNED_STEP = 1.5
# Floor on the deviation, so that an ordinary shower is not flagged in a low-variance city.
MIN_DEVIATION = 0.6
# Priors for cities with little history. The weight is a number of pseudo-observations.
PRIOR_WEIGHT = 10
PRIOR_STEP = 0.5
PRIOR_LEVEL = 0.7
PRIOR_REPEAT_PROBABILITY = 0.05

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE = 1.4826


def score_readings(readings: DataFrame) -> DataFrame:
    """Add ``spike_score``, ``stuck_score``, their maximum ``score``, and the suspected ``fault``.

    A spike is a reading far above both its neighbours. That test misses consecutive faults, which
    mask each other, and readings isolated by a gap, so a reading also counts as a spike if it is
    far above both the rolling median and the city's typical wet level.

    Every plausible reading is scored; dry readings score 0. Readings have no gauge ID, so a single
    stuck gauge is not detected in a city with several gauges.
    """
    level = col("level")
    is_wet = col("rainfall_mm") > 0
    plausible, counts = checkpoint_with_metrics(
        filter_plausible_rainfall(readings).select("city", "record_ts", "rainfall_mm"),
        all=count("*"),
        wet=count_if(is_wet),
    )
    slotted = plausible.withColumns(
        {
            "slot": utc.period_number("record_ts", utc.POLLING_SLOT),
            "level": log1p("rainfall_mm"),
        }
    )

    def score_against(baseline: Column) -> Column:
        return (level - baseline) / (SPIKE_STEPS * col("usual_step"))

    leave_one_out_mean = try_divide(col("level_sum") - level, col("readings") - 1)
    isolated_score = score_against(greatest(leave_one_out_mean, "neighbour_level"))
    outlier_score = (level - col("usual_level")) / (BURST_DEVIATIONS * col("deviation"))
    burst_score = least(outlier_score, score_against(col("rolling_level")))
    # Larger values spread over more 0.01 mm increments, so exact repeats are less likely.
    repeat_prob = col("repeat_chance") * least(exp(col("usual_level") - level), lit(1))

    slots = _wet_slot_features(slotted, counts["all"])
    keys = ["city", "slot"]
    joined = salted_join(
        slotted.filter(is_wet), slots, keys, "record_ts", count=counts["wet"]
    )
    wet_scores = joined.select(
        *plausible.columns,
        greatest(isolated_score, burst_score, lit(0.0)).alias("spike_score"),
        (col("repeats") * F.log(repeat_prob) / log(STUCK_ODDS)).alias("stuck_score"),
    )
    scored = wet_scores.unionByName(
        plausible.filter(~is_wet), allowMissingColumns=True
    ).fillna(0.0, ["spike_score", "stuck_score"])
    spike_score = col("spike_score")
    stuck_score = col("stuck_score")
    fault = when(stuck_score >= 1, "stuck").when(spike_score >= 1, "spike")
    return scored.withColumns(
        {"score": greatest(spike_score, stuck_score), "fault": fault}
    )


def _wet_slot_features(readings: DataFrame, row_count: int) -> DataFrame:
    """Compute window features and city baselines for each wet polling slot.

    Windows run over slots (at most 144 per city per day) rather than individual readings.
    The partition count scales with ``row_count``, the number of readings.
    """
    keys = ["city", "slot"]
    per_slot = repartition_by_key(readings, keys, row_count).groupBy(*keys)
    slots = per_slot.agg(
        count("*").alias("readings"),
        F.sum("level").alias("level_sum"),
        avg("level").alias("mean_level"),
        when(F.min("level") == F.max("level"), nullif(F.max("level"), lit(0))).alias(
            "held"
        ),
    )
    slots = repartition_by_key(slots, ["city"], row_count)
    window = Window.partitionBy("city").orderBy("slot")

    def neighbour(column: str, offset: int) -> Column:
        gap_micros = (
            F.abs(lead("slot", offset).over(window) - col("slot")) * utc.POLLING_SLOT
        )
        return when(gap_micros <= NEIGHBOURHOOD, lead(column, offset).over(window))

    nearby_levels = collect_list("mean_level").over(
        window.rowsBetween(-BURST_SLOTS, BURST_SLOTS)
    )
    wet_slots = slots.withColumns(
        {
            "neighbour_level": greatest(
                neighbour("mean_level", -1), neighbour("mean_level", 1)
            ),
            "around": nearby_levels,
            "step": F.abs(col("mean_level") - neighbour("mean_level", -1)),
            "is_repeat": coalesce(col("held") == neighbour("held", -1), lit(False)),
        }
    ).filter(col("level_sum") > 0)
    runs = wet_slots.withColumn(
        "run", count_if(~col("is_repeat")).over(window)
    ).withColumns(
        {
            "repeats": count_if("is_repeat").over(Window.partitionBy("city", "run")),
            "rolling_level": sort_array("around")[shiftright(size("around") - 1, 1)],
        }
    )
    return _with_city_baselines(runs.drop("around"))


def _with_city_baselines(wet_slots: DataFrame) -> DataFrame:
    """Add the city's baseline step, level, repeat probability and deviation to each slot."""
    window = Window.partitionBy("city")
    is_run_start = ~col("is_repeat")

    def smooth(total: Column, observations: Column, prior: float) -> Column:
        return (coalesce(total, lit(0)) + PRIOR_WEIGHT * prior) / (
            observations + PRIOR_WEIGHT
        )

    # Count each run once, so a stuck gauge does not bias the baseline level or repeat probability.
    runs = count_if(is_run_start).over(window)
    level = when(is_run_start, col("mean_level"))
    runs_with_repeats = count_if(is_run_start & (col("repeats") > 0)).over(window)
    step = when(col("step").isNotNull(), least("step", lit(MAX_LEARNED_STEP)))
    mean_sq_step = smooth(
        F.sum(step**2).over(window), count(step).over(window), PRIOR_STEP**2
    )
    # In a city with few wet slots, faults could dominate the median.
    has_history = runs > 2 * BURST_SLOTS
    baselines = wet_slots.withColumns(
        {
            "usual_step": sqrt(mean_sq_step),
            "usual_level": when(has_history, median(level).over(window)).otherwise(
                PRIOR_LEVEL
            ),
            "repeat_chance": smooth(runs_with_repeats, runs, PRIOR_REPEAT_PROBABILITY),
        }
    )
    scaled_mad = _MAD_SCALE * median(F.abs(level - col("usual_level"))).over(window)
    deviation = greatest(when(has_history, scaled_mad), lit(MIN_DEVIATION))
    return baselines.withColumn("deviation", deviation)
