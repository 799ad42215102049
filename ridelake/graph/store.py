"""The graph's node and edge tables.

A ride has at most one edge of each type, so its four edges are stored as columns on the ride row
and can be traversed without a join. Rides are hash-bucketed by start lock, so a query for one
station scans only a few files. The other nodes, their edges and the ride ID index are
hash-bucketed by ID, so loading a small batch also scans only a few files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ridelake.graph.extracts import ExtractBatch
from ridelake.operators.joins import lookup
from ridelake.operators.keys import union_all
from ridelake.session import materialize
from ridelake.sources.buckets import BucketPruner
from ridelake.sources.operational import Source
from ridelake.sources.schemas import Schema, string_schema
from ridelake.sources.stored_keys import KeyIndex
from ridelake.sources.tables import Table

# Maps each ride edge type to the column that holds its target node ID.
RIDE_EDGES = {
    "STARTS_AT": "start_lock_id",
    "ENDS_AT": "end_lock_id",
    "USES": "vehicle_id",
    "INITIATED_BY": "user_id",
}

# A node table's first column is its primary key. Rides use the composite key (delivery, lineid).
DISTRICT_SCHEMA = string_schema("district")
STATION_SCHEMA = string_schema(
    "station_id,type,street,number,zipcode,gps_coord,additional_info"
)
LOCK_SCHEMA = string_schema("lock_id,station_lock_nr")
VEHICLE_SCHEMA = {
    **string_schema("vehicle_id,serial_number,type,city"),
    "last_maintenance": "timestamp_ntz",
}
USER_SCHEMA = string_schema("user_id,email,street,number,zipcode,city,country_code")
RIDE_SCHEMA = {
    "delivery": "string",
    "lineid": "bigint",
    "ride_id": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    **dict.fromkeys(RIDE_EDGES.values(), "string"),
}
STATION_DISTRICT_SCHEMA = string_schema("station_id,district")
LOCK_STATION_SCHEMA = string_schema("lock_id,station_id")


class Graph(NamedTuple):
    """Input DataFrames for path queries. An ID with no matching node is not treated as an edge."""

    rides: DataFrame
    vehicles: DataFrame
    lock_stations: DataFrame
    lock_districts: DataFrame
    stored_rides: Table | None = None

    def rides_from(self, locks: DataFrame) -> DataFrame:
        """Return a superset of the rides that start at any ``lock_id`` in ``locks``."""
        if self.stored_rides is None:
            return self.rides
        return self.stored_rides.read(BucketPruner(locks, "lock_id"))

    @classmethod
    def over(cls, source: Source) -> "Graph":
        """Build a graph view directly over the operational tables, keeping their numeric IDs."""
        rides = source["rides"].selectExpr(
            "rideid AS lineid",
            "starttime AS start_time",
            "endtime AS end_time",
            "startlockid AS start_lock_id",
            "endlockid AS end_lock_id",
            "vehicleid AS vehicle_id",
        )
        vehicles = source["vehicles"].selectExpr("vehicleid AS vehicle_id")
        locks = source["station_locks"].selectExpr(
            "lockid AS lock_id", "stationid AS station_id"
        )
        stations = source["stations"].selectExpr("stationid AS station_id", "district")
        return cls(
            rides,
            vehicles,
            locks.dropna(),
            _join_lock_districts(locks, stations.dropna()),
        )


def _join_lock_districts(
    lock_stations: DataFrame, station_districts: DataFrame
) -> DataFrame:
    """Join locks to districts through their stations, returning one row per path."""
    return lookup(
        lock_stations, station_districts, "station_id", "inner", row_id="lock_id"
    )


class GraphStore:
    """Node tables, edge tables and staged extract batches under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.districts = self._by_id("districts", DISTRICT_SCHEMA)
        self.stations = self._by_id("stations", STATION_SCHEMA)
        self.locks = self._by_id("locks", LOCK_SCHEMA)
        self.vehicles = self._by_id("vehicles", VEHICLE_SCHEMA)
        self.users = self._by_id("users", USER_SCHEMA)
        self.rides = Table(
            spark, f"{path}/rides", RIDE_SCHEMA, bucket_by="start_lock_id"
        )
        self.station_districts = self._by_id(
            "station_districts", STATION_DISTRICT_SCHEMA
        )
        self.lock_stations = self._by_id("lock_stations", LOCK_STATION_SCHEMA)
        self.ride_ids = KeyIndex(self.rides, "ride_id", f"{path}/ride_ids")

    def delivery(self, batch_id: str) -> ExtractBatch:
        """Return the staging area for a batch of extracts."""
        return ExtractBatch(self.spark, f"{self.path}/deliveries/{batch_id}")

    def graph(self) -> Graph:
        """Read the stored graph for path queries."""
        locks = self.lock_stations.read()
        # Nodes can have multiple edges, so the join's output size is unknown until materialized.
        paths = materialize(_join_lock_districts(locks, self.station_districts.read()))
        return Graph(self.rides.read(), self.vehicles.read(), locks, paths, self.rides)

    def ride_edges(self, edge_type: str) -> DataFrame:
        """Return the ride key and ``target`` of each edge of the given ``RIDE_EDGES`` type."""
        edges = self.rides.read().selectExpr(
            "delivery", "lineid", f"{RIDE_EDGES[edge_type]} AS target"
        )
        return edges.filter("target IS NOT NULL")

    def element_counts(self) -> DataFrame:
        """Return the ``total`` per ``element`` for the six node types and six edge types."""
        tables = {
            "District": self.districts,
            "Station": self.stations,
            "Lock": self.locks,
            "Vehicle": self.vehicles,
            "User": self.users,
            "STATION_LOCATED_IN": self.station_districts,
            "LOCK_LOCATED_IN": self.lock_stations,
        }
        counts = [
            table.read().selectExpr(f"'{element}' AS element", "count(*) AS total")
            for element, table in tables.items()
        ]
        edge_counts_sql = ", ".join(
            f"'{edge_type}', count({column})"
            for edge_type, column in RIDE_EDGES.items()
        )
        ride_counts_sql = f"stack({1 + len(RIDE_EDGES)}, 'Ride', count(*), {edge_counts_sql}) AS (element, total)"
        return union_all([*counts, self.rides.read().selectExpr(ride_counts_sql)])

    def _by_id(self, name: str, schema: Schema) -> Table:
        return Table(
            self.spark, f"{self.path}/{name}", schema, bucket_by=next(iter(schema))
        )
