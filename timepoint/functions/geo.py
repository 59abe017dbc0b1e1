"""Geospatial expressions using a spherical Earth model. Latitude and longitude are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from timepoint.functions import ColumnOrName, column

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_position(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that the coordinates are in range and are not the placeholder (0, 0)."""
    lat, lon = column(lat), column(lon)
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def haversine_distance(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = sin(radians(column(lat2) - column(lat1)) / 2) ** 2
    lon_term = sin(radians(column(lon2) - column(lon1)) / 2) ** 2
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    return (
        2
        * EARTH_RADIUS_METRES
        * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, avoiding edge cases at the poles and antimeridian."""
    lat, lon = radians(lat), radians(lon)
    return {
        "x": EARTH_RADIUS_METRES * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_METRES * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_METRES * sin(lat),
    }
