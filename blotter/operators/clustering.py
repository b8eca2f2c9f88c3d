"""Deterministic k-means for geographic points. Results do not depend on partitioning.

Initial centres are sampled as in k-means++, with probability proportional to weight times squared distance, but using
a hash instead of random numbers. Lloyd's algorithm then refines them. Every step is an aggregation over all points;
only the centres are collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = tuple[float, float]

# Coordinates are summed as fixed-point integers at this scale, so the result does not depend on summation order.
_STEPS_PER_DEGREE = 2**30


def assign_clusters(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the nearest centre's 1-based index and squared distance to each (``latitude``, ``longitude``) row."""
    distances_sql = ", ".join(
        f"(latitude - {y!r}D) * (latitude - {y!r}D) + (longitude - {x!r}D) * (longitude - {x!r}D)"
        for y, x in centres
    )
    with_distances = points.selectExpr(
        "*", f"CAST(array({distances_sql}) AS ARRAY<DOUBLE>) AS distances"
    )
    nearest_centre_sql = (
        "int(array_position(distances, array_min(distances))) AS centre_no"
    )
    return with_distances.selectExpr(
        *points.columns, nearest_centre_sql, "array_min(distances) AS squared_distance"
    )


def fit_centres(points: DataFrame, k: int, tolerance: float) -> list[Point]:
    """Fit ``k`` centres to distinct ``points`` with a ``weight`` column, and return them sorted.

    With fewer than ``k`` points, returns one centre per point. No cluster is empty, and each centre is within
    ``tolerance`` degrees of its cluster's weighted mean.
    """
    if tolerance * _STEPS_PER_DEGREE < 4:
        raise ValueError(
            f"a tolerance of {tolerance} degrees is finer than the means are computed"
        )
    centres = _sample_new_centres(
        points.withColumn("squared_distance", F.lit(1.0)), min(k, 1)
    )
    while centres:
        assignments = assign_clusters(points, centres)
        # Each sampling round doubles the number of centres, so seeding takes only a few passes.
        if new_centres := _sample_new_centres(
            assignments, min(len(centres), k - len(centres))
        ):
            centres = sorted([*centres, *new_centres])
            continue
        clusters = (
            assignments.groupBy("centre_no")
            .agg(_weighted_mean("latitude"), _weighted_mean("longitude"))
            .collect()
        )
        means = {centres[centre_no - 1]: (y, x) for centre_no, y, x in clusters}
        if len(means) == len(centres) and all(
            math.dist(centre, mean) <= tolerance for centre, mean in means.items()
        ):
            break
        centres = sorted(set(means.values()))
    return centres


def _weighted_mean(column: str) -> Column:
    fixed_point = F.floor(F.col(column) * _STEPS_PER_DEGREE).cast("decimal(13, 0)")
    return (
        F.sum(fixed_point * F.col("weight")).cast("double")
        / F.sum("weight")
        / _STEPS_PER_DEGREE
    )


def _sample_new_centres(assignments: DataFrame, sample_size: int) -> list[Point]:
    """Sample up to ``sample_size`` points that are not already centres.

    Uses weighted sampling without replacement: each point gets an exponentially distributed key with rate
    ``weight * squared_distance``, and the points with the smallest keys are selected.
    """
    if not sample_size:
        return []
    uniform = (
        F.shiftrightunsigned(F.xxhash64("latitude", "longitude"), 12) + 0.5
    ) / 2**52
    sampling_key = -F.log(uniform) / (F.col("weight") * F.col("squared_distance"))
    sampled_rows = (
        assignments.filter("squared_distance > 0")
        .orderBy(sampling_key, "latitude", "longitude")
        .take(sample_size)
    )
    return [(row.latitude, row.longitude) for row in sampled_rows]
