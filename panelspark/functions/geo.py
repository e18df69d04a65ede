"""Geospatial functions for points on a spherical earth, with coordinates in degrees."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, regexp_extract, sin, sqrt

from panelspark.functions.numeric import clip, finite

# Equatorial radius of the 1924 international ellipsoid.
EARTH_RADIUS_KM = 6378.388

_NUMBER_PATTERN = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?)"
_POINT_PATTERN = (
    rf"(?i)\A\s*POINT\s*\(\s*{_NUMBER_PATTERN}\s+{_NUMBER_PATTERN}\s*\)\s*\z"
)


def parse_wkt_point(point: Column) -> tuple[Column, Column]:
    """Parse a WKT ``POINT(x y)`` into longitude and latitude. Both are null for any other input."""
    longitude, latitude = (
        finite(regexp_extract(point, _POINT_PATTERN, group).try_cast("double"))
        for group in (1, 2)
    )
    return longitude, latitude


def unit_vector(longitude: Column, latitude: Column) -> tuple[Column, Column, Column]:
    """Convert coordinates to a 3D unit vector, which avoids special cases at the poles and the antimeridian."""
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in km."""
    return asin(clip(chord / 2, upper=1.0)) * (2 * EARTH_RADIUS_KM)


def vector_length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum(component * component for component in components))


def great_circle_km(origin: Sequence[Column], destination: Sequence[Column]) -> Column:
    """Return the great-circle distance between unit vectors. It is accurate for close points and 0 for equal ones."""
    return chord_to_km(vector_length(a - b for a, b in zip(origin, destination)))
