"""Origin-destination flows between stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from ridelake.analytics.trips import with_duration_seconds
from ridelake.operators.joins import lookup
from ridelake.operators.ordered import compute_median_bounds
from ridelake.session import materialize
from ridelake.sources.links import with_stations
from ridelake.sources.operational import Source

ROUTE_KEYS = ["start_stationid", "end_stationid"]


def get_rides_between_stations(
    source: Source, *station_cols: Column | str
) -> DataFrame:
    """Return rides between two distinct known stations, with ``station_cols`` for both."""
    rides = with_stations(source["rides"], source, *station_cols)
    return rides.filter("start_stationid != end_stationid")


def count_rides_by_route(source: Source) -> DataFrame:
    """Return the ``ride_count`` per observed origin-destination pair, excluding round trips."""
    return (
        get_rides_between_stations(source)
        .groupBy(*ROUTE_KEYS)
        .agg(count("*").alias("ride_count"))
    )


def compute_route_durations(source: Source, min_seconds: int = 0) -> DataFrame:
    """Compute each route's ride count and lower and upper median duration in whole seconds."""
    rides = with_duration_seconds(source["rides"]).filter(col("seconds") >= min_seconds)
    return compute_median_bounds(with_stations(rides, source), ROUTE_KEYS, "seconds")


def get_busiest_routes(source: Source, limit: int) -> DataFrame:
    """Return the top ``limit`` routes by ride count.

    There are far fewer routes than rides and counts are partially aggregated before the shuffle,
    so exact counts cost no more than a sketch would.
    """
    return (
        count_rides_by_route(source)
        .orderBy(desc("ride_count"), *ROUTE_KEYS)
        .limit(limit)
    )


def build_flow_matrix(source: Source) -> DataFrame:
    """Compute the ride count, share of origin departures and median duration per station pair."""
    routes = materialize(compute_route_durations(source))
    origin_totals = routes.groupBy("start_stationid").agg(
        F.sum("row_count").alias("departures")
    )
    return lookup(
        routes, origin_totals, "start_stationid", row_id="end_stationid"
    ).selectExpr(
        *ROUTE_KEYS,
        "row_count AS ride_count",
        "row_count / departures AS origin_share",
        "(lower_middle + upper_middle) / 2 AS median_seconds",
    )


def get_top_destinations(source: Source) -> DataFrame:
    """Return the most frequent destination district per start station and hour of day."""
    rides = source["rides"].filter("starttime IS NOT NULL AND startlockid != endlockid")
    district_counts = (
        with_stations(rides, source, "district")
        .filter("end_district IS NOT NULL")
        .selectExpr(
            "start_stationid AS stationid", "hour(starttime) AS hour", "end_district"
        )
        .groupBy("stationid", "hour", "end_district")
        .agg(count("*").alias("rides"))
    )
    top_destinations = district_counts.groupBy("stationid", "hour").agg(
        expr(
            "min_by(end_district, struct(-rides, end_district)) AS destination_district"
        ),
        F.max("rides").alias("ride_count"),
        F.sum("rides").alias("total_rides"),
    )
    return top_destinations.selectExpr("*", "ride_count / total_rides AS share")
