"""Coordinate validation and grid cell indexing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are in range. Returns null if either is null and neither is out of range."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def cell_index(degrees: str | Column, cells_per_degree: float) -> Column:
    """Return the row or column index of the grid cell that contains a coordinate."""
    degrees = F.col(degrees) if isinstance(degrees, str) else degrees
    return F.floor(degrees * cells_per_degree).cast("int")
