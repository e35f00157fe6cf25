"""Geospatial distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, struct, when

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return true if latitude and longitude are both non-null and in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Return an Earth-centred (x, y, z) struct in km, continuous at the antimeridian and poles."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return struct(
        (cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_KM).alias("x"),
        (cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_KM).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def chord_km(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two ``to_cartesian`` positions."""
    return sqrt(sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES))


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between ``to_cartesian`` positions, or null if either is null."""
    half_angle_sine = chord_km(a, b) / (2 * EARTH_RADIUS_KM)
    return asin(when(half_angle_sine > 1, 1.0).otherwise(half_angle_sine)) * (
        2 * EARTH_RADIUS_KM
    )


def to_grid_cell(position: Column, cell_size_km: Column | float) -> Column:
    """Return the (x, y, z) index of the cubic grid cell containing a ``to_cartesian`` position."""
    return struct(*(floor(position[axis] / cell_size_km).alias(axis) for axis in AXES))
