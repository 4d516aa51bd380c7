import math
import random

from rooftally.operators.neighbours import find_nearest_neighbours
from rooftally.sources.tables import create_small_df
from tests.support import assert_rows_equal


def test_nearest_neighbours_match_brute_force_search(spark, any_size):
    rng = random.Random(1)
    locations = [
        *[(0, 0)] * 100,
        *((rng.randint(-6, 6), rng.randint(-6, 6)) for _ in range(100)),
        *((rng.randint(-3000, 3000), rng.randint(-3000, 3000)) for _ in range(100)),
    ]
    points = [
        (f"p{rng.random():.9f}", rng.randrange(2), *coords) for coords in locations
    ]
    points += [
        ("edge", 0, 50_000, 0),
        ("on the radius", 0, 50_600, 800),
        ("beyond", 0, 48_999, 0),
    ]

    expected = []
    for point_id, block, *coords in points:
        neighbours = sorted(
            (math.dist(coords, other_coords), other_id)
            for other_id, other_block, *other_coords in points
            if other_id != point_id
            and other_block == block
            and math.dist(coords, other_coords) <= 1000
        )
        expected += [
            (point_id, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:5], start=1)
        ]

    df = create_small_df(spark, points, "id string, block int, y double, x double")
    result = find_nearest_neighbours(df, ["block"], ["y", "x"], 5, 1000)
    assert_rows_equal(
        result.select("id", "rank_no", "distance", "neighbour.id"), expected
    )
