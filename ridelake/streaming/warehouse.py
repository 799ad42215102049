"""Streaming warehouse loads for rides, rider updates and weather reports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.sources.folders import SUCCESS_MARKER, stream_folders
from ridelake.sources.operational import Source
from ridelake.streaming.batches import start_foreach_batch
from ridelake.warehouse.facts import load_facts
from ridelake.warehouse.late import ClientChanges
from ridelake.warehouse.store import Warehouse
from ridelake.warehouse.weather import ingest_folders


def start_fact_load(
    rides: DataFrame,
    source: Source,
    warehouse: Warehouse,
    every: str | None = None,
    fan_in: int = 8,
) -> StreamingQuery:
    """Stream rides into the fact table, joining each batch to the current dimension snapshots.

    Each batch is a labelled fact load, so replays are idempotent. Batches are compacted in tiers of
    ``fan_in``, and each reads only the hash buckets for its ids. Load the date dimension in
    advance, or rides on missing dates are quarantined until a batch load retries them.
    """
    generation = warehouse.fact_rides.generation()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_source = source.reopened().replace(rides=batch_df)
        load_facts(
            warehouse, batch_source, label=f"rides{generation}-{label}", fan_in=fan_in
        )

    return start_foreach_batch(
        rides, process_batch, warehouse.stream_folder("facts"), every
    )


def start_client_versions(
    updates: DataFrame, source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of rider updates to a client dimension loaded from ``source``.

    Late updates are inserted in event-time order, and duplicates have no effect. Riders and their
    subscriptions are reloaded for each batch. Existing facts always retain a valid client key;
    ``late.restate_facts`` reassigns them to the version effective on their date after a late update.
    """
    changes = ClientChanges(warehouse)
    generation = warehouse.fact_rides.generation()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        changes.apply(batch_df, source.reopened(), f"changes{generation}-{label}")

    checkpoint_path = f"{warehouse.stream_folder('clients')}/checkpoint"
    return start_foreach_batch(updates, process_batch, checkpoint_path, every)


def start_weather_reports(
    root: str,
    warehouse: Warehouse,
    every: str | None = None,
    marker: str = SUCCESS_MARKER,
) -> StreamingQuery:
    """Ingest weather reports from each dated subfolder of ``root`` once it is marked complete.

    Invalid files, including empty ones, are quarantined. Batch replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        ingest_folders(warehouse, batch_df)

    files_df = stream_folders(warehouse.spark, root, marker)
    return start_foreach_batch(
        files_df, process_batch, warehouse.stream_folder("weather"), every
    )
