"""Spatial analysis of incidents: density grids, hotspot regions and cluster centres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import cell_index
from blotter.operators.clustering import assign_clusters, fit_centres
from blotter.operators.components import connected_components
from blotter.operators.joins import null_safe_join
from blotter.plans.models import filter_valid_coordinates
from blotter.scratch import materialize, materialize_with_metrics

CELLS_PER_DEGREE = 256

# Offsets to the four neighbours that sort after a cell. Adjacency is symmetric, so the other four are not needed.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _assign_grid_cells(staged: DataFrame, cells_per_degree: int) -> DataFrame:
    cell_cols = {
        "cell_y": cell_index("latitude", cells_per_degree),
        "cell_x": cell_index("longitude", cells_per_degree),
    }
    return filter_valid_coordinates(staged).withColumns(cell_cols)


def build_density_grid(
    staged: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return the incident count and most frequent non-null category for each grid cell."""
    counts = (
        _assign_grid_cells(staged, cells_per_degree)
        .groupBy("cell_y", "cell_x", "offense_category")
        .count()
    )
    return counts.groupBy("cell_y", "cell_x").agg(
        F.sum("count").alias("incidents"),
        F.expr(
            "min_by(offense_category, (offense_category IS NULL, -count, offense_category)) AS top_category"
        ),
    )


def find_hotspots(
    staged: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    threshold_factor: int = 2,
) -> DataFrame:
    """Group cells with at least ``threshold_factor`` times the mean incident count into regions of adjacent cells.

    A region is identified by its first cell, and each cell's row includes its region's totals.
    """
    cells = (
        _assign_grid_cells(staged, cells_per_degree)
        .groupBy("cell_y", "cell_x")
        .agg(F.count("*").alias("incidents"))
    )
    cells, metrics = materialize_with_metrics(
        cells, "cells", cells=F.count("*"), incidents=F.sum("incidents")
    )
    threshold = -(
        -threshold_factor * (metrics["incidents"] or 0) // max(metrics["cells"], 1)
    )

    # Number cells in row-major order. A padding column prevents adjacency from wrapping around the map edges.
    y_offset = 90 * cells_per_degree
    x_offset = 180 * cells_per_degree
    width = 360 * cells_per_degree + 2
    dense_cells = cells.filter(F.col("incidents") >= threshold)
    dense_cells = dense_cells.withColumn(
        "node", F.expr(f"bigint(cell_y + {y_offset}) * {width} + cell_x + {x_offset}")
    )
    neighbour = F.explode(
        F.array(
            *(F.col("node") + dy * width + dx for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS)
        )
    )
    edges = dense_cells.select(
        F.col("node").alias("cell"), neighbour.alias("node")
    ).join(dense_cells, "node", "left_semi")

    region_cells = dense_cells.join(connected_components(edges), "node", "left")
    region_cells = region_cells.withColumn("region", F.coalesce("component", "node"))
    totals = region_cells.groupBy("region").agg(
        F.count("*").alias("region_cells"), F.sum("incidents").alias("region_incidents")
    )
    return null_safe_join(region_cells, totals, ["region"]).selectExpr(
        "cell_y",
        "cell_x",
        "incidents",
        f"int(region div {width} - {y_offset}) AS region_y",
        f"int(region % {width} - {x_offset}) AS region_x",
        "region_cells",
        "region_incidents",
    )


def find_cluster_centres(
    staged: DataFrame, count: int, tolerance: float = 0.001
) -> DataFrame:
    """Return ``count`` k-means centres of geolocated incidents, with incident counts and sums of squared distances."""
    points = materialize(
        filter_valid_coordinates(staged)
        .groupBy("latitude", "longitude")
        .agg(F.count("*").alias("weight")),
        "points",
    )
    centres = fit_centres(points, count, tolerance)
    clusters = assign_clusters(points, centres).groupBy("centre_no")
    clusters = clusters.agg(
        F.expr("sum(weight) AS incidents"),
        F.expr("sum(weight * squared_distance) AS squared_distance"),
    )
    coordinates = (
        F.element_at(
            F.lit([centre[axis] for centre in centres]).cast("array<double>"),
            F.col("centre_no"),
        ).alias(name)
        for axis, name in enumerate(["latitude", "longitude"])
    )
    return clusters.select("centre_no", *coordinates, "incidents", "squared_distance")
