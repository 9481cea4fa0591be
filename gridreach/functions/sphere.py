"""Distances on a spherical earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6371008.8


def great_circle_metres(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Compute the haversine distance in metres between two points. Arguments name coordinate columns in degrees."""
    sin_half_dlat = f"sin(radians({other_latitude} - {latitude}) / 2)"
    sin_half_dlon = f"sin(radians({other_longitude} - {longitude}) / 2)"
    haversine = f"{sin_half_dlat} * {sin_half_dlat} + cos(radians({latitude})) * cos(radians({other_latitude})) * {sin_half_dlon} * {sin_half_dlon}"
    return F.expr(f"{2 * EARTH_RADIUS_METRES}D * asin(sqrt({haversine}))")


def unit_vector(latitude: str, longitude: str) -> Column:
    """Convert a point in degrees to an (x, y, z) unit vector struct, for comparing distances without trigonometry."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    return F.expr(
        f"struct(cos({lat_rad}) * cos({lon_rad}) AS x, cos({lat_rad}) * sin({lon_rad}) AS y, sin({lat_rad}) AS z)"
    )
