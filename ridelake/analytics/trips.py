"""Ride-level metrics derived from timestamps and coordinates, including for lockless rides."""

from pyspark.sql import DataFrame

from ridelake.functions.geo import distance_km, parse_point
from ridelake.functions.parsing import evaluate_once
from ridelake.functions.times import HOUR, SECOND, elapsed
from ridelake.operators.spatial import join_nearest_site
from ridelake.sources.operational import Source


def with_duration_seconds(rides: DataFrame) -> DataFrame:
    """Add the duration in whole ``seconds``, dropping rides with a null or negative duration."""
    valid_rides = rides.filter("starttime <= endtime")
    return valid_rides.withColumn("seconds", elapsed("starttime", "endtime", SECOND))


def compute_point_distances(rides: DataFrame) -> DataFrame:
    """Return each ride's coordinates, straight-line distance and speed, or null where unknown."""
    rides_with_distance = rides.select(
        "rideid",
        parse_point("startpoint").alias("origin"),
        parse_point("endpoint").alias("destination"),
        (elapsed("starttime", "endtime") / HOUR).alias("hours"),
    ).withColumn("distance_km", distance_km("origin", "destination"))
    return rides_with_distance.selectExpr(
        "rideid",
        "origin.lat AS start_lat",
        "origin.lon AS start_lon",
        "destination.lat AS end_lat",
        "destination.lon AS end_lon",
        "distance_km",
        "IF(hours > 0, distance_km / hours, NULL) AS speed_kmh",
    )


def find_nearest_stations(source: Source, radius_m: int) -> DataFrame:
    """Match rides with a valid end point but no end lock to the nearest station in ``radius_m``."""
    lockless_rides = source["rides"].filter("endlockid IS NULL")
    return join_nearest_site(
        _select_valid_points(lockless_rides, "endpoint", "rideid"),
        _select_valid_points(source["stations"], "gpscoord", "stationid", "district"),
        radius_m,
        row_id="rideid",
        tie_break=["stationid"],
    )


def _select_valid_points(df: DataFrame, point_col: str, *extra_cols: str) -> DataFrame:
    return df.select(
        *extra_cols, evaluate_once(parse_point(point_col)).alias("point")
    ).filter("point IS NOT NULL")
