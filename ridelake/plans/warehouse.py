"""Build and refresh the star schema."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from ridelake.session import run_in_parallel
from ridelake.sources.files import read_files
from ridelake.sources.operational import Source
from ridelake.warehouse.clients import get_source_as_of, load_clients, rebuild_clients
from ridelake.warehouse.dates import load_dates
from ridelake.warehouse.facts import load_facts
from ridelake.warehouse.late import ClientChanges, restate_facts
from ridelake.warehouse.locks import load_locks
from ridelake.warehouse.store import Warehouse
from ridelake.warehouse.weather import (
    ingest_new_folders,
    ingest_weather,
    load_weather_classes,
)


def load_dimensions(
    warehouse: Warehouse,
    source: Source,
    weather_files: DataFrame | None,
    run_date: date,
    whole_days: bool = False,
    calendar_until: date | None = None,
    run_id: str = "",
) -> None:
    """Refresh the four dimensions and the weather reports in parallel."""
    boundary_rides_df = source.outermost_rides()
    steps = [
        lambda: load_clients(warehouse.dim_clients, source, run_date, label=run_id),
        lambda: load_dates(
            warehouse.dim_date, boundary_rides_df, whole_days, calendar_until
        ),
        lambda: load_locks(warehouse.dim_locks, source),
        lambda: load_weather_classes(warehouse.dim_weather),
    ]
    if weather_files is not None:
        steps.append(lambda: ingest_weather(warehouse.weather_reports, weather_files))
    run_in_parallel(warehouse.spark, *steps)


def load_warehouse(
    source: Source,
    weather_files: DataFrame | str | None,
    target: str,
    run_date: date,
    *,
    weather_folders: str | None = None,
    run_id: str = "",
    reset: bool = False,
    rides_before: date | None = None,
    whole_days: bool = False,
    calendar_until: date | None = None,
    null_unknown_distance: bool = False,
) -> Warehouse:
    """Build the warehouse in ``target``, or load it incrementally if it already exists.

    Every load is atomic and only adds missing data, so an interrupted run can be resumed by
    repeating the same call.

    Args:
        weather_files: a directory of reports, or a DataFrame of their ``file_name`` and ``body``.
        run_date: the effective date of the client changes detected by this run.
        weather_folders: a directory of dated report subdirectories; only new ones are ingested.
        run_id: an identifier for this run. Rerunning with the same id, even after later runs,
            does not repeat the client merge or the fact load.
        reset: truncate the warehouse first.
        rides_before: defer rides on or after this date to a later run.
        whole_days: always include the last ride date in the calendar.
        calendar_until: extend the calendar to this date to cover future rides.
        null_unknown_distance: set the distance to null for the placeholder point (0,0).
    """
    if isinstance(weather_files, str):
        weather_files = read_files(source.spark, weather_files)
    warehouse = Warehouse(source.spark, target)
    if reset:
        warehouse.reset()
    if weather_folders:
        ingest_new_folders(warehouse, weather_folders)
    load_dimensions(
        warehouse, source, weather_files, run_date, whole_days, calendar_until, run_id
    )
    if rides_before is not None:
        source = source.during((date.min, rides_before - timedelta(days=1)))
    load_facts(warehouse, source, null_unknown_distance, label=run_id)
    return warehouse


def load_and_refresh(
    source: Source, weather_files: DataFrame | str | None, target: str, run_date: date
) -> Warehouse:
    """Load the rides before ``run_date``, merge riders as of that date, then load remaining rides.

    Each step is labelled, so repeating the call after an interruption skips completed steps.
    """
    initial_label = f"before-{run_date}"
    refresh_label = f"from-{run_date}"
    warehouse = load_warehouse(
        source,
        weather_files,
        target,
        run_date,
        run_id=initial_label,
        rides_before=run_date,
    )
    load_clients(
        warehouse.dim_clients,
        get_source_as_of(source, run_date),
        run_date,
        label=refresh_label,
    )
    load_facts(warehouse, source, label=refresh_label)
    return warehouse


def load_with_history(
    warehouse: Warehouse, source: Source, weather_files: DataFrame | None, run_id: str
) -> None:
    """Run an initial load that backfills the full client version history from known changes."""
    run_in_parallel(
        warehouse.spark,
        lambda: rebuild_clients(warehouse.dim_clients, source, run_id),
        lambda: ClientChanges(warehouse).record(source["rider_updates"], run_id),
    )
    # The clients are already committed under this run's label, so they are not merged again.
    load_warehouse(source, weather_files, warehouse.path, date.max, run_id=run_id)


def deliver_late(
    warehouse: Warehouse,
    source: Source,
    updates_df: DataFrame | None,
    weather_files: DataFrame | None,
    run_id: str,
    full_scan: bool = False,
) -> list[date]:
    """Ingest late-arriving rider changes and weather reports, restate facts and retry rejected rides.

    Reuse the ``run_id`` to resume an interrupted run. Replaying the data under a new id is a no-op.
    Returns the months whose facts were rewritten. With ``full_scan``, all facts are checked.
    """
    if updates_df is not None:
        ClientChanges(warehouse).apply(updates_df, source, f"late-{run_id}")
    if weather_files is not None:
        ingest_weather(warehouse.weather_reports, weather_files)
    restated_months = restate_facts(warehouse, source, full_scan)
    rejected_ids_df = warehouse.fact_rides.rejects().selectExpr("ride_sk AS rideid")
    retry_source = source.replace(
        rides=source["rides"].join(rejected_ids_df, "rideid", "left_semi")
    )
    load_facts(warehouse, retry_source, label=f"retry-{run_id}")
    return restated_months
