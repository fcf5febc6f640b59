"""Test nearest-neighbour search against a brute-force pairwise comparison."""

from math import asin, cos, radians, sin, sqrt
from random import Random

from hyetal.operators.neighbours import EARTH_RADIUS_METRES, find_nearest_cities
from tests.rows import make_df, sort_rows, collect_sorted_rows

POSITIONS_SCHEMA = "city STRING, lat DOUBLE, lon DOUBLE"


def haversine_distance_metres(a: tuple, b: tuple) -> int:
    (lat_a, lon_a), (lat_b, lon_b) = (map(radians, city[1:]) for city in (a, b))
    sin_half_dlat = sin((lat_b - lat_a) / 2)
    sin_half_dlon = sin((lon_b - lon_a) / 2)
    haversine = min(1, sin_half_dlat**2 + cos(lat_a) * cos(lat_b) * sin_half_dlon**2)
    return max(1, round(2 * EARTH_RADIUS_METRES * asin(sqrt(haversine))))


def test_matches_brute_force_for_sparse_dense_polar_and_colocated_cities(
    spark, as_if_large
):
    uniform = Random(3).uniform
    coords = [(uniform(-90, 90), uniform(-180, 180)) for _ in range(150)]
    coords += [(uniform(48, 48.0002), uniform(2, 2.0002)) for _ in range(100)]
    coords += [(uniform(89.9, 90), uniform(-180, 180)) for _ in range(30)]
    coords += [(uniform(-1, 1), sign * uniform(179, 180)) for sign in (-1, 1) * 15]
    cities = [
        (f"C{n}", *coord) for n, coord in enumerate(coords + [(10.0, 10.0)] * 150)
    ]

    expected = []
    for city in cities:
        neighbours = sorted(
            (haversine_distance_metres(city, other), other[0])
            for other in cities
            if other != city
        )
        expected += [(city[0], name, metres) for metres, name in neighbours[:5]]
    assert collect_sorted_rows(
        find_nearest_cities(make_df(spark, POSITIONS_SCHEMA, cities))
    ) == sort_rows(expected)
