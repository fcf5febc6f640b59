"""Exact k-nearest-neighbour search over cities without a cross join, and spatial interpolation.

Cities adjacent on a space-filling curve are usually close, and the k-th nearest of them gives an
upper bound on the distance to a city's true neighbours. Only the surrounding cells of a grid of
that size are then searched. The grid is 3D, so the poles and date line need no special handling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    collect_set,
    cos,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    radians,
    row_number,
    sequence,
    sin,
    sqrt,
    when,
)

from hyetal.functions import utc
from hyetal.functions.utc import DayRange
from hyetal.operators.joins import salted_join
from hyetal.operators.ordering import with_row_numbers
from hyetal.session import checkpoint, checkpoint_with_metrics

EARTH_RADIUS_METRES = 6_371_000
NUM_NEIGHBOURS = 5

_Z_ORDER_BITS = 24
_AXES = ("x", "y", "z")


def find_nearest_cities(positions: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Find the ``k`` nearest neighbours for each row of ``city``, ``lat`` and ``lon``.

    Each ``neighbour`` comes with its great-circle distance in whole ``metres``, at least 1.
    Ties are broken by ascending city name.
    """
    z_ordered = with_row_numbers(
        positions.withColumn("code", _z_order_code()), ["code", "city"], "place"
    )
    curve_neighbours = z_ordered.select("place", *_neighbour_columns())
    nearby_index = explode(sequence(col("place") - k, col("place") + k))
    approx_nearest = _keep_k_nearest(
        z_ordered.withColumn("place", nearby_index).join(curve_neighbours, "place"), k
    )
    search_bounds = approx_nearest.groupBy("city", "lat", "lon").agg(
        (F.max("metres") + 1).alias("reach")
    )
    search_bounds, metrics = checkpoint_with_metrics(
        search_bounds.withColumn("side", F.pow(2, ceil(log2("reach")))),
        sides=collect_set("side"),
    )

    # Among cities with identical coordinates, only the first k + 1 can be a nearest neighbour.
    colocated_rank = row_number().over(Window.partitionBy("lat", "lon").orderBy("city"))
    candidates = z_ordered.withColumn("in_spot", colocated_rank).filter(
        col("in_spot") <= k + 1
    )
    cell_sizes = lit(metrics["sides"]).cast("array<double>")
    candidates = candidates.withColumn("side", explode(cell_sizes))
    queries = search_bounds
    for axis, coordinate in zip(_AXES, _cartesian_coordinates(), strict=True):
        candidates = candidates.withColumn(axis, floor(coordinate / col("side")))
        cell_range = (
            floor((coordinate + sign * col("reach")) / col("side")) for sign in (-1, 1)
        )
        queries = queries.withColumn(axis, explode(sequence(*cell_range)))

    cell_key = ["side", *_AXES]
    candidates = candidates.select(*cell_key, *_neighbour_columns())
    pairs = salted_join(candidates, queries, cell_key, "neighbour", "inner")
    return _keep_k_nearest(pairs, k).select("city", "neighbour", "metres")


def estimate_missing_days(
    daily: DataFrame, positions: DataFrame, date_range: DayRange
) -> DataFrame:
    """Estimate missing daily totals for the cities in ``positions`` from their neighbours' totals.

    The mean is weighted by inverse squared distance. ``donors`` counts the neighbours with a total.
    """
    daily = checkpoint(daily)
    positions = checkpoint(positions)
    dates = utc.date_sequence(lit(date_range.start), lit(date_range.end))
    date_spine = positions.select("city", explode(dates).alias("day"))
    missing_days = date_spine.join(daily, ["city", "day"], "left_anti")
    neighbour_days = missing_days.join(
        checkpoint(find_nearest_cities(positions)), "city", "left"
    )

    neighbour_totals = daily.select(col("city").alias("neighbour"), "day", "total_mm")
    weight = when(col("total_mm").isNotNull(), F.pow("metres", -2))
    estimate = F.sum(weight * col("total_mm")) / F.sum(weight)
    return (
        salted_join(neighbour_days, neighbour_totals, ["neighbour", "day"], "city")
        .groupBy("city", "day")
        .agg(count("total_mm").alias("donors"), estimate.alias("estimate_mm"))
    )


def _keep_k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    delta_lat, delta_lon = (
        radians(col(f"other_{name}") - col(name)) for name in ("lat", "lon")
    )
    cos_lat_product = cos(radians("lat")) * cos(radians("other_lat"))
    haversine = least(
        sin(delta_lat / 2) ** 2 + cos_lat_product * sin(delta_lon / 2) ** 2, lit(1.0)
    )
    metres = greatest(
        F.round(2 * EARTH_RADIUS_METRES * asin(sqrt(haversine))), lit(1.0)
    )
    distances = pairs.filter(col("city") != col("neighbour")).withColumn(
        "metres", metres
    )
    rank = row_number().over(Window.partitionBy("city").orderBy("metres", "neighbour"))
    return distances.withColumn("rank", rank).filter(col("rank") <= k)


def _neighbour_columns() -> list[Column]:
    aliases = {"city": "neighbour", "lat": "other_lat", "lon": "other_lon"}
    return [col(name).alias(alias) for name, alias in aliases.items()]


def _cartesian_coordinates() -> list[Column]:
    """Return Earth-centred x, y, z in metres. Euclidean distance never exceeds surface distance."""
    lat, lon = radians("lat"), radians("lon")
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return [coordinate * EARTH_RADIUS_METRES for coordinate in unit_vector]


def _z_order_code() -> Column:
    """Compute the Z-order code by interleaving the bits of latitude and longitude."""
    bit_exprs = [
        f"shiftleft(floor(({name} + 180) / 361 * {1 << _Z_ORDER_BITS}) & {1 << bit}, {bit + offset})"
        for offset, name in enumerate(("lat", "lon"))
        for bit in range(_Z_ORDER_BITS)
    ]
    return expr(" | ".join(bit_exprs))
