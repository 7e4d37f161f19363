"""Geospatial expressions on ``latitude`` and ``longitude`` columns, assuming a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that the coordinates are in range and are not the (0, 0) placeholder."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the ``cell_row`` and ``cell_col`` indices on a regular latitude/longitude grid."""
    return {
        "cell_row": F.floor(F.col("latitude") * cells_per_degree),
        "cell_col": F.floor(F.col("longitude") * cells_per_degree),
    }


def cartesian_km() -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, which avoid pole and date line edge cases."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance_km = F.cos(latitude) * EARTH_RADIUS_KM
    return {
        "x": axis_distance_km * F.cos(longitude),
        "y": axis_distance_km * F.sin(longitude),
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }


def great_circle_km(chord_km: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.asin(F.least(chord_km / diameter, F.lit(1.0))) * diameter
