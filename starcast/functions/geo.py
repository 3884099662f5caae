"""Locations as 3D Cartesian coordinates, avoiding edge cases at the poles and the antimeridian."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, radians, sin, when

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def position(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in km, or nulls for out-of-range coordinates."""
    radius = when(
        latitude.between(-90, 90) & longitude.between(-180, 180), EARTH_RADIUS_KM
    )
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": radius * cos(lat_rad) * cos(lon_rad),
        "y": radius * cos(lat_rad) * sin(lon_rad),
        "z": radius * sin(lat_rad),
    }


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length in km."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
