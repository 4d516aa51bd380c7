"""Exact k-nearest-neighbour search whose cost per point does not grow with point density."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.frames import spread_by
from rooftally.operators.joins import skew_join
from rooftally.operators.ranking import top_rows_per_group
from rooftally.sources.scratch import materialize


def find_nearest_neighbours(
    points: DataFrame,
    blocking_keys: Sequence[str],
    axes: Sequence[str],
    count: int,
    radius: float,
) -> DataFrame:
    """Find each `id`'s `count` nearest neighbours within `radius` that share its blocking keys.

    `points` must have one row per id, whole-number coordinates in `axes` and no nulls. Each row is
    returned once per neighbour, with `rank_no`, `distance` and a `neighbour` struct holding the
    other row's id and any additional columns. Distance ties are broken by id.

    Points at the same location share one search, and only the first `count + 1` of them can be
    neighbours. Each location's search radius is bounded by the smallest enclosing grid cell known
    to contain enough points, so dense areas use fine cells and sparse areas use coarse ones.
    """
    location_keys = [*blocking_keys, *axes]
    min_points = count + 1
    points = materialize(points)
    eligible_points = top_rows_per_group(points, location_keys, ["id"], min_points)
    eligible_points = materialize(spread_by(eligible_points, "id"))

    cell_sizes = [
        2.0**level for level in range(math.ceil(math.log2(2 * radius + 1)) + 1)
    ]
    cell_keys = [*blocking_keys, "side", *(f"{axis}_cell" for axis in axes)]
    grid_df = _assign_grid_cells(eligible_points, axes, cell_sizes)
    search_radii = _compute_search_radii(
        grid_df, location_keys, cell_keys, axes, min_points, radius
    )

    neighbour = F.struct("id", *points.drop("id", *location_keys).columns).alias(
        "neighbour"
    )
    neighbours_df = grid_df.select(
        *cell_keys, neighbour, *(F.col(axis).alias(f"other_{axis}") for axis in axes)
    )
    candidates = (
        _explode_search_cells(
            spread_by(search_radii, "reach", *location_keys), axes, cell_sizes
        )
        .join(neighbours_df, cell_keys)
        .withColumn(
            "distance",
            _euclidean_norm(F.col(axis) - F.col(f"other_{axis}") for axis in axes),
        )
        .filter(F.col("distance") <= F.col("reach"))
    )
    nearest_df = (
        top_rows_per_group(
            candidates, location_keys, ["distance", "neighbour"], min_points
        )
        .groupBy(*location_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    without_self = F.filter(
        "nearest", lambda candidate: candidate["neighbour"]["id"] != F.col("id")
    )
    return (
        skew_join(points, nearest_df, location_keys)
        .select(*points.columns, F.posexplode(F.slice(without_self, 1, count)))
        .select(*points.columns, (F.col("pos") + 1).alias("rank_no"), "col.*")
    )


def _compute_search_radii(
    grid_df: DataFrame,
    location_keys: list[str],
    cell_keys: list[str],
    axes: Sequence[str],
    min_points: int,
    radius: float,
) -> DataFrame:
    """Compute a search radius (`reach`) per location covering `min_points`, capped at `radius`."""
    bounding_boxes = grid_df.groupBy(cell_keys).agg(
        F.count("*").alias("points"),
        *(F.min(axis).alias(f"{axis}_low") for axis in axes),
        *(F.max(axis).alias(f"{axis}_high") for axis in axes),
    )
    far_corner_distance = _euclidean_norm(
        F.greatest(
            F.col(axis) - F.col(f"{axis}_low"), F.col(f"{axis}_high") - F.col(axis)
        )
        for axis in axes
    )
    locations = grid_df.filter(F.col("rank_no") == 1)
    return (
        skew_join(
            locations,
            bounding_boxes.filter(F.col("points") >= min_points),
            cell_keys,
            "left",
        )
        .groupBy(location_keys)
        .agg(F.least(F.min(far_corner_distance), F.lit(radius)).alias("reach"))
    )


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    return F.sqrt(sum(offset * offset for offset in offsets))


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.col("side"))


def _assign_grid_cells(
    points: DataFrame, axes: Sequence[str], cell_sizes: list[float]
) -> DataFrame:
    """Replicate each point once per grid resolution and add its cell indices."""
    grid_df = points.withColumn("side", F.explode(F.lit(cell_sizes)))
    return grid_df.withColumns(
        {f"{axis}_cell": _cell_index(F.col(axis)) for axis in axes}
    )


def _explode_search_cells(
    locations: DataFrame, axes: Sequence[str], cell_sizes: list[float]
) -> DataFrame:
    """List the cells covering each search radius, on the finest grid needing at most 2 per axis."""
    search_radius = F.col("reach")
    min_cell_size = F.coalesce(
        *(F.when(2 * search_radius <= size, size) for size in cell_sizes)
    )
    probes = locations.withColumn("side", min_cell_size)
    for axis in axes:
        cell_range = F.sequence(
            _cell_index(F.col(axis) - search_radius),
            _cell_index(F.col(axis) + search_radius),
        )
        probes = probes.withColumn(f"{axis}_cell", F.explode(cell_range))
    return probes
