"""Entry points for running graph jobs and path queries on a directory of input tables."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ridelake.graph import extracts, loading, paths
from ridelake.graph.store import Graph, GraphStore
from ridelake.operators.joins import lookup
from ridelake.operators.keys import union_with_labels
from ridelake.operators.ordered import with_row_number
from ridelake.plans.graph import build_graph, load_delivery
from ridelake.session import run_in_parallel, materialize, work_folder
from ridelake.sources.operational import Source

# Default as-of timestamp for measuring idle time.
IDLE_UNTIL = datetime(2023, 9, 15, 12)


def _create_store(spark: SparkSession) -> GraphStore:
    return GraphStore(spark, work_folder(spark, "graph"))


def _read_valid_records(spark: SparkSession, data_dir: str, extract: str) -> DataFrame:
    lines = Source.folder(spark, data_dir)["graph_lines"]
    return materialize(
        extracts.parse_extract(lines, extract).filter("reason IS NULL").drop("line")
    )


def _load_graph_from_extracts(spark: SparkSession, data_dir: str) -> GraphStore:
    store = _create_store(spark)
    store.delivery("initial").stage_lines(Source.folder(spark, data_dir)["graph_lines"])
    load_delivery(store, "initial")
    return store


def _build_source_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.over(Source.folder(spark, data_dir))


def build_property_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a graph store from the operational tables and return its node and edge counts."""
    return build_graph(
        Source.folder(spark, data_dir), work_folder(spark, "graph")
    ).element_counts()


def top_up_property_graph(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2023, 6, 1),
    overlap_days: int = 7,
) -> DataFrame:
    """Build the graph up to ``day``, load an overlapping incremental batch and count elements."""
    source = Source.folder(spark, data_dir)
    target = work_folder(spark, "graph")
    initial = source["rides"].filter(f"starttime IS NULL OR starttime < DATE '{day}'")
    incremental = source["rides"].filter(
        f"starttime >= DATE '{day - timedelta(overlap_days)}'"
    )
    build_graph(source.replace(rides=initial), target)
    return build_graph(
        source.replace(rides=incremental), target, "top_up"
    ).element_counts()


def export_graph_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five CSV extracts and return the exported records."""
    source = Source.folder(spark, data_dir)
    extract_dirs = extracts.export_extracts(source, work_folder(spark, "extracts"))
    return extracts.read_exported_records(spark, extract_dirs)


def validate_graph_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extract lines into valid and rejected records, and return each line's status."""
    batch = extracts.ExtractBatch(spark, work_folder(spark, "delivery"))
    batch.stage_lines(Source.folder(spark, data_dir)["graph_lines"])
    return batch.statuses()


def load_graph_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stations extract and return station-to-district edges with station properties."""
    store = _create_store(spark)
    loading.load_stations(store, _read_valid_records(spark, data_dir, "stations.csv"))
    edges = store.station_districts.read()
    return lookup(edges, store.stations.read(), "station_id", row_id="district")


def load_graph_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stations and locks extracts and return the lock-to-station edges."""
    store = _create_store(spark)
    loading.load_stations(store, _read_valid_records(spark, data_dir, "stations.csv"))
    loading.load_locks(store, _read_valid_records(spark, data_dir, "locks.csv"))
    known_stations = store.station_districts.read().selectExpr(
        "station_id", "true AS described"
    )
    edges = lookup(
        store.lock_stations.read(), store.locks.read(), "lock_id", row_id="station_id"
    )
    edges = lookup(edges, known_stations.distinct(), "station_id", row_id="lock_id")
    return edges.selectExpr("* EXCEPT (described)", "described IS NULL AS bare_station")


def load_graph_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vehicles extract and return the vehicle nodes."""
    store = _create_store(spark)
    loading.load_vehicles(store, _read_valid_records(spark, data_dir, "vehicles.csv"))
    return store.vehicles.read()


def load_graph_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users extract and return the user nodes."""
    store = _create_store(spark)
    loading.load_users(store, _read_valid_records(spark, data_dir, "users.csv"))
    return store.users.read()


def load_graph_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five extracts and return the rides with their edge targets."""
    return _load_graph_from_extracts(spark, data_dir).rides.read().drop("delivery")


def delivered_district_connections(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Load the extracts into a graph store and return its busiest district connections."""
    return paths.district_connections(
        _load_graph_from_extracts(spark, data_dir).graph(), limit
    )


def query_stored_graph(
    spark: SparkSession,
    data_dir: str,
    station_id: str = "60000001",
    start: time = time(8),
    end: time = time(9),
    now: datetime = IDLE_UNTIL,
    top_limit: int = 5,
    idle_limit: int = 10,
) -> DataFrame:
    """Load the extracts once, then rank the top vehicles, destinations and idle vehicles."""
    graph = _load_graph_from_extracts(spark, data_dir).graph()
    top = paths.top_vehicles(graph, top_limit)
    destinations = paths.destination_districts(graph, station_id, start, end)
    destinations = destinations.withColumnRenamed("destination_district", "district")
    idle = paths.idle_vehicles(graph, now, idle_limit)
    idle_sort_keys = [
        desc("days_idle"),
        desc("minutes_idle"),
        "vehicle_id",
        "station_id",
    ]
    top, destinations, idle = run_in_parallel(
        spark,
        lambda: with_row_number(top, "rank", desc("ride_count"), "vehicle_id"),
        lambda: with_row_number(destinations, "rank", desc("ride_count"), "district"),
        lambda: with_row_number(idle, "rank", *idle_sort_keys),
    )
    results = union_with_labels(
        "question",
        top_vehicles=top,
        destination_districts=destinations,
        idle_vehicles=idle,
    )
    detail_columns = ["vehicle_id", "station_id", "district", "ride_count"]
    detail_columns += [
        f"{unit}_idle" for unit in ("months", "days", "hours", "minutes")
    ]
    return results.selectExpr("question", "int(rank) AS rank", *detail_columns)


def top_vehicles(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """The most used vehicles."""
    return paths.top_vehicles(_build_source_graph(spark, data_dir), limit)


def destination_districts(
    spark: SparkSession,
    data_dir: str,
    station_id: str = "1",
    start: time = time(8),
    end: time = time(9),
) -> DataFrame:
    """Rank destination districts by ride count for a station and time-of-day departure window."""
    return paths.destination_districts(
        _build_source_graph(spark, data_dir), station_id, start, end
    )


def stored_destination_districts(
    spark: SparkSession,
    data_dir: str,
    station_id: str = "1",
    start: time = time(8),
    end: time = time(9),
) -> DataFrame:
    """Store the operational graph and rank a station's destinations using bucket pruning."""
    store = build_graph(Source.folder(spark, data_dir), work_folder(spark, "graph"))
    return paths.destination_districts(store.graph(), station_id, start, end)


def district_connections(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top directed connections between districts by ride count."""
    return paths.district_connections(_build_source_graph(spark, data_dir), limit)


def idle_vehicles(
    spark: SparkSession, data_dir: str, now: datetime = IDLE_UNTIL, limit: int = 10
) -> DataFrame:
    """Return vehicles that are idle at a station, with their idle time in calendar units."""
    return paths.idle_vehicles(_build_source_graph(spark, data_dir), now, limit)
