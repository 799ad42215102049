"""Load extract records into the graph store.

All entities except rides are merged: the first record for an ID sets the node's properties, and
later records can only add edges. Nodes are written before their edges to prevent dangling edges,
and rerunning an interrupted load completes it.

A small batch reads only the hash buckets of the IDs it references. Node and edge tables with no
new rows are not written, and earlier batches are merged by tiered compaction.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnotnull, isnull, lit, posexplode, when

from ridelake.graph.extracts import parse_extract_time
from ridelake.graph.store import STATION_SCHEMA, GraphStore
from ridelake.operators.joins import LookupChain, lookup, filter_new_keys
from ridelake.operators.keys import first_per_key, union_all
from ridelake.operators.sizing import can_broadcast, inputs_fit_broadcast
from ridelake.session import run_in_parallel, materialize
from ridelake.sources.buckets import BucketPruner
from ridelake.sources.tables import Table

# Maps extract field names to graph property names where they differ.
_PROPERTY_NAMES = {
    "stationid": "station_id",
    "gpscoord": "gps_coord",
    "additionalinfo": "additional_info",
    "lockid": "lock_id",
    "stationlocknr": "station_lock_nr",
    "vehicleid": "vehicle_id",
    "serialnumber": "serial_number",
    "vehicletype": "type",
    "lastmaintenanceon": "last_maintenance",
    "userid": "user_id",
    "rideid": "ride_id",
    "starttime": "start_time",
    "endtime": "end_time",
    "startlockid": "start_lock_id",
    "endlockid": "end_lock_id",
}


class DuplicateNodeError(ValueError):
    """Raised when a node table contains duplicate IDs."""


def load_stations(store: GraphStore, records: DataFrame) -> None:
    """Merge stations, their districts and the edges between them."""
    stations = _to_node_properties(records)
    run_in_parallel(
        store.spark,
        lambda: _merge_nodes(store.stations, stations),
        lambda: _merge_rows(store.districts, stations),
    )
    _merge_rows(store.station_districts, stations)


def load_locks(store: GraphStore, records: DataFrame) -> None:
    """Merge locks and their edges, creating ID-only placeholder nodes for unknown stations."""
    locks = _to_node_properties(records)
    null_properties = {
        name: lit(None) for name in STATION_SCHEMA if name != "station_id"
    }
    run_in_parallel(
        store.spark,
        lambda: _merge_nodes(store.locks, locks),
        lambda: _merge_nodes(store.stations, locks.withColumns(null_properties)),
    )
    _merge_rows(store.lock_stations, locks)


def load_vehicles(store: GraphStore, records: DataFrame) -> None:
    """Merge vehicles."""
    _merge_nodes(store.vehicles, _to_node_properties(records, "last_maintenance"))


def load_users(store: GraphStore, records: DataFrame) -> None:
    """Merge users. Fail if another writer has introduced duplicate IDs into the table."""
    # This write preserves uniqueness and records that in its label, so the next load skips the check.
    version = store.users.version()
    if version and not store.users.has(f"unique{version}"):
        require_unique_ids(store.users)
    _merge_nodes(store.users, _to_node_properties(records), f"unique{version + 1}")


def load_rides(
    store: GraphStore, records: DataFrame, batch_id: str, skip_existing: bool = False
) -> None:
    """Create one ride node per record, with an edge to each existing node it references.

    The load is idempotent for a non-empty ``batch_id``. Rides are appended rather than merged, so
    a ride ID repeated in another batch creates another node unless ``skip_existing`` is set.
    """
    if store.rides.has(batch_id):
        return
    rides = _to_node_properties(records, "start_time", "end_time")
    if skip_existing and store.rides.exists():
        existing_ids = store.ride_ids.up_to_date(BucketPruner(rides, "ride_id"))
        rides = materialize(
            lookup(rides, existing_ids, "ride_id", "left_anti", row_id="lineid")
        )
    linked_rides = nullify_dangling_edges(rides, _get_candidate_targets(store, rides))
    store.rides.compact()
    store.rides.append(
        linked_rides.withColumn("delivery", lit(batch_id)), label=batch_id
    )


def nullify_dangling_edges(
    rides: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Set each edge column to null where its ID is missing from that column's ``targets``.

    When neither side can be broadcast, only the distinct referenced IDs are shuffled, in a single
    pass for all such columns. Rides are then joined to the unmatched IDs, which are usually few.
    """
    shuffle_edges = (
        []
        if inputs_fit_broadcast(rides)
        else [e for e in targets if not can_broadcast(targets[e])]
    )
    lookup_chain = LookupChain(rides, "lineid")
    if shuffle_edges:
        referenced_ids = (
            rides.select(posexplode(array(*shuffle_edges)).alias("edge", "id"))
            .dropna()
            .distinct()
        )
        nodes = (
            targets[e].toDF("id").withColumn("edge", lit(i))
            for i, e in enumerate(shuffle_edges)
        )
        unmatched = materialize(
            referenced_ids.join(union_all(nodes), ["edge", "id"], "left_anti")
        )
    for edge, ids in targets.items():
        lookup_ids = (
            unmatched.filter(f"edge = {shuffle_edges.index(edge)}").select("id")
            if edge in shuffle_edges
            else ids
        )
        flagged = lookup_chain(
            rides, lookup_ids.toDF(edge).withColumn("listed", lit(True)), edge
        )
        node_exists = isnull("listed") if edge in shuffle_edges else isnotnull("listed")
        rides = flagged.withColumn(edge, when(node_exists, col(edge))).drop("listed")
    return rides


def require_unique_ids(table: Table) -> None:
    """Raise :class:`DuplicateNodeError` if the node table contains duplicate IDs."""
    key = next(iter(table.schema))
    duplicate = table.read().groupBy(key).count().filter("count > 1").first()
    if duplicate:
        raise DuplicateNodeError(
            f"{table.path} holds {key} {duplicate[key]!r} more than once"
        )


def _to_node_properties(records: DataFrame, *timestamp_columns: str) -> DataFrame:
    renamed = records.withColumnsRenamed(_PROPERTY_NAMES)
    return renamed.withColumns(
        {name: parse_extract_time(name) for name in timestamp_columns}
    )


def _get_candidate_targets(store: GraphStore, rides: DataFrame) -> dict[str, DataFrame]:
    """Return, per edge column, a superset of the existing node IDs that the rides reference."""
    tables = {
        "start_lock_id": store.locks,
        "end_lock_id": store.locks,
        "vehicle_id": store.vehicles,
        "user_id": store.users,
    }
    is_small_batch = inputs_fit_broadcast(rides)
    return {
        edge: table.read(BucketPruner(rides, edge) if is_small_batch else None).select(
            table.bucket_by
        )
        for edge, table in tables.items()
    }


def _merge_nodes(table: Table, df: DataFrame, label: str = "") -> None:
    key = next(iter(table.schema))
    deduplicated = first_per_key(df.select("lineid", *table.schema), [key], ["lineid"])
    _insert_if_absent(table, deduplicated, key, label=label)


def _merge_rows(table: Table, df: DataFrame) -> None:
    _insert_if_absent(table, df.select(*table.schema).distinct(), *table.schema)


def _insert_if_absent(table: Table, df: DataFrame, *keys: str, label: str = "") -> None:
    if table.exists():
        existing_df = table.read(BucketPruner(df, table.bucket_by))
        # Materialize so the bucket count is based on the new rows' size, not on all scanned input.
        df = materialize(filter_new_keys(df, existing_df, *keys))
        if df.isEmpty():
            return
        table.compact()
    table.append(df, label)
