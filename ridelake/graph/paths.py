"""Fixed-length path queries from rides to their vehicles, stations and districts."""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from ridelake.functions.times import calendar_span, in_time_of_day, wall_clock
from ridelake.graph.store import Graph
from ridelake.operators.joins import LookupChain, lookup

# A path cannot reuse an edge, so its endpoints must differ in lock or station.
_DISTINCT_ENDS = "start_lock_id != end_lock_id OR start_station_id != end_station_id"


def top_vehicles(graph: Graph, limit: int) -> DataFrame:
    """Return the vehicles with the most rides, breaking ties by ID in lexicographic order."""
    counts = graph.rides.groupBy("vehicle_id").agg(count("*").alias("ride_count"))
    matched = counts.join(graph.vehicles, "vehicle_id", "left_semi")
    with_string_ids = matched.selectExpr(
        "string(vehicle_id) AS vehicle_id", "ride_count"
    )
    return with_string_ids.orderBy(desc("ride_count"), "vehicle_id").limit(limit)


def destination_districts(
    graph: Graph, station_id: str, start: time, end: time
) -> DataFrame:
    """Rank destination districts by ride count for a station and time-of-day departure window."""
    # Cast the literal rather than the column to allow predicate pushdown.
    origin_id = lit(station_id).try_cast(
        graph.lock_stations.schema["station_id"].dataType
    )
    is_origin = (col("station_id") == origin_id) & (
        origin_id.cast("string") == station_id
    )
    origin_locks = graph.lock_stations.filter(is_origin)
    rides = graph.rides_from(origin_locks).filter(
        in_time_of_day("start_time", start, end)
    )
    paths = _join_ride_endpoints(rides, start=origin_locks, end=graph.lock_districts)
    return (
        paths.filter(_DISTINCT_ENDS)
        .groupBy(col("end_district").alias("destination_district"))
        .agg(count("*").alias("ride_count"))
        .orderBy(desc("ride_count"))
    )


def district_connections(graph: Graph, limit: int) -> DataFrame:
    """Return the top directed connections between different districts by ride count."""
    paths = _join_ride_endpoints(
        graph.rides, start=graph.lock_districts, end=graph.lock_districts
    )
    return (
        paths.filter(_DISTINCT_ENDS)
        .filter("start_district != end_district")
        .groupBy("start_district", "end_district")
        .agg(count("*").alias("ride_count"))
        .orderBy(desc("ride_count"), "start_district", "end_district")
        .limit(limit)
    )


def idle_vehicles(
    graph: Graph, now: datetime, limit: int, total_elapsed: bool = False
) -> DataFrame:
    """Return vehicles that have not started a ride since their last arrival at a station.

    Idle time is split into calendar units and ranked by the remainder after whole months, so
    40 days ranks below 20. Set ``total_elapsed`` to rank by total idle time instead.
    """
    arrivals = (
        _join_ride_endpoints(graph.rides, end=graph.lock_stations)
        .groupBy("vehicle_id", "end_station_id")
        .agg(F.max("end_time").alias("arrived"))
        .filter(col("arrived") <= wall_clock(now))
    )
    departures = (
        graph.rides.groupBy("vehicle_id")
        .agg(F.max("start_time").alias("last_start"))
        .join(graph.vehicles, "vehicle_id", "left_semi")
    )
    is_idle = "last_start IS NULL OR last_start <= arrived"
    idle = lookup(
        arrivals,
        departures,
        "vehicle_id",
        "left_semi",
        row_id="end_station_id",
        where=is_idle,
    )
    idle_times = idle.withColumn(
        "idle", calendar_span("arrived", wall_clock(now))
    ).selectExpr(
        "string(vehicle_id) AS vehicle_id",
        "string(end_station_id) AS station_id",
        *(
            f"idle.{unit} AS {unit}_idle"
            for unit in ("months", "days", "hours", "minutes")
        ),
        "arrived",
    )
    sort_keys = (
        ["arrived"] if total_elapsed else [desc("days_idle"), desc("minutes_idle")]
    )
    return (
        idle_times.orderBy(*sort_keys, "vehicle_id", "station_id")
        .limit(limit)
        .drop("arrived")
    )


def _join_ride_endpoints(
    rides: DataFrame, **locations_by_endpoint: DataFrame
) -> DataFrame:
    """Join rides to lock locations, one row per path, prefixing joined columns by endpoint."""
    paths = rides
    lookup_chain = LookupChain(rides, "lineid")
    for endpoint, locations in locations_by_endpoint.items():
        prefixed = locations.toDF(*(f"{endpoint}_{name}" for name in locations.columns))
        paths = lookup_chain(paths, prefixed, f"{endpoint}_lock_id", "inner")
    return paths
