"""Geospatial expressions for points represented as ``struct<lat:double, lon:double>`` in degrees.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371

# Match plain decimals within +/-90 and +/-180, so one regex validates both format and range.
_LATITUDE_PATTERN = r"-?0*(?:[1-8]?\d(?:\.\d+)?|90(?:\.0+)?)"
_LONGITUDE_PATTERN = r"-?0*(?:(?:1[0-7]|[1-9])?\d(?:\.\d+)?|180(?:\.0+)?)"
_POINT_PATTERN = rf"\A\( *{_LATITUDE_PATTERN} *, *{_LONGITUDE_PATTERN} *\)\z"


def parse_point(text: str) -> Column:
    """Parse a ``(lat,lon)`` string. Return null unless both values are plain decimals in range."""
    lat = f"try_cast(substr(substring_index({text}, ',', 1), 2) AS double)"
    lon = (
        f"try_cast(substring_index(substring_index({text}, ',', -1), ')', 1) AS double)"
    )
    return expr(
        f"IF({text} RLIKE r'{_POINT_PATTERN}', struct({lat} AS lat, {lon} AS lon), NULL)"
    )


def distance_km(a: str, b: str) -> Column:
    """Return the haversine distance between two points, or null if either is null."""
    lat_term, lon_term = (
        f"pow(sin(radians({b}.{axis} - {a}.{axis}) / 2), 2)" for axis in ("lat", "lon")
    )
    haversine = (
        f"{lat_term} + cos(radians({a}.lat)) * cos(radians({b}.lat)) * {lon_term}"
    )
    # For antipodal points, floating-point error can push the value above 1, outside asin's domain.
    return expr(f"2 * {EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def to_cartesian_metres(point: str) -> list[Column]:
    """Convert a point to Earth-centred x, y, z, avoiding antimeridian and pole discontinuities."""
    lat = f"radians({point}.lat)"
    lon = f"radians({point}.lon)"
    unit_vector = (
        f"cos({lat}) * cos({lon})",
        f"cos({lat}) * sin({lon})",
        f"sin({lat})",
    )
    return [
        expr(f"{EARTH_RADIUS_KM * 1000} * {component}") for component in unit_vector
    ]
