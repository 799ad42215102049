"""Build the property graph."""

from ridelake.graph import loading
from ridelake.graph.extracts import export_extracts
from ridelake.graph.store import GraphStore
from ridelake.session import run_in_parallel
from ridelake.sources.operational import Source


def load_delivery(
    store: GraphStore, delivery_name: str, skip_existing: bool = False
) -> None:
    """Load a staged delivery into the graph. Rides are loaded after all the nodes they reference."""
    read_records = store.delivery(delivery_name).records

    def load_stations_and_locks() -> None:
        loading.load_stations(store, read_records("stations.csv"))
        loading.load_locks(store, read_records("locks.csv"))

    run_in_parallel(
        store.spark,
        load_stations_and_locks,
        lambda: loading.load_vehicles(store, read_records("vehicles.csv")),
        lambda: loading.load_users(store, read_records("users.csv")),
    )
    loading.load_rides(store, read_records("rides.csv"), delivery_name, skip_existing)


def build_graph(source: Source, target: str, run_id: str = "initial") -> GraphStore:
    """Export the operational tables as CSV extracts and load them into the graph in ``target``.

    A restart with the same ``run_id`` reuses the extracts and is idempotent. A new ``run_id``
    re-exports the tables and adds any missing nodes and rides. The extracts are gzipped.
    """
    store = GraphStore(source.spark, target)
    extracts = export_extracts(source, f"{target}/extracts", run_id, compression="gzip")
    store.delivery(run_id).stage_files(extracts)
    load_delivery(store, run_id, skip_existing=True)
    loading.require_unique_ids(store.users)
    return store
