"""Entry points that run warehouse jobs and reports on a directory of input tables.

Load jobs write their tables to a new work directory and return the stored data. Reports that do
not need persisted keys use a preview of the star schema instead.
"""

from datetime import date, timedelta
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridelake.functions.times import date_of, wall_clock
from ridelake.operators.joins import lookup
from ridelake.operators.keys import union_with_labels
from ridelake.plans.staging import stage_source
from ridelake.plans.warehouse import (
    deliver_late,
    load_and_refresh,
    load_warehouse,
    load_with_history,
)
from ridelake.session import is_local, materialize, work_folder
from ridelake.sources.database import SETTING_PREFIX, Database
from ridelake.sources.operational import Source
from ridelake.sources.schemas import OPERATIONAL_SCHEMAS
from ridelake.sources.tables import Table
from ridelake.warehouse import (
    clients,
    dates,
    facts,
    layout,
    locks,
    reports,
    spot_checks,
    weather,
)
from ridelake.warehouse.preview import build_preview_key_lookups, build_preview_star
from ridelake.warehouse.store import (
    DIM_CLIENTS_SCHEMA,
    ClientDimension,
    StarSchema,
    Warehouse,
)

# Run date of the second load, for jobs that merge later rider changes.
MERGE_DATE = date(2022, 1, 1)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new work directory."""
    return Warehouse(spark, work_folder(spark, "warehouse"))


def _run_initial_load(source: Source, with_weather: bool = True) -> Warehouse:
    weather_files = source["weather_files"] if with_weather else None
    return load_warehouse(
        source, weather_files, work_folder(source.spark, "warehouse"), MERGE_DATE
    )


def _load_and_merge_clients(source: Source, run_date: date) -> ClientDimension:
    dim_clients = create_warehouse(source.spark).dim_clients
    tariffs = materialize(clients.get_client_tariffs(source))
    for snapshot in (source, clients.get_source_as_of(source, run_date)):
        clients.load_clients(dim_clients, snapshot, run_date, tariffs=tariffs)
    return dim_clients


def _correct_later_changes(
    dim_clients: ClientDimension, source: Source, run_date: date
) -> None:
    later_updates = source["rider_updates"].filter(
        col("changed_at") >= wall_clock(run_date)
    )
    clients.overwrite_addresses(
        dim_clients,
        clients.select_client_details(clients.get_latest_changes(later_updates)),
    )


def _build_refreshed_warehouse(
    source: Source, run_date: date, target: str | None
) -> Warehouse:
    target = target or work_folder(source.spark, "warehouse")
    return load_and_refresh(source, source["weather_files"], target, run_date)


def _load_without_late_data(
    warehouse: Warehouse, source: Source, late_before: date
) -> tuple[DataFrame, DataFrame]:
    """Load all but the rider updates and weather files before ``late_before``, and return those."""
    updates = source["rider_updates"]
    weather_files = source["weather_files"]
    is_late_update = col("changed_at") < wall_clock(late_before)
    is_late_file = (
        weather.parse_file_name_hour() < wall_clock(late_before)
    ).eqNullSafe(True)
    on_time_source = source.replace(rider_updates=updates.filter(~is_late_update))
    load_with_history(
        warehouse, on_time_source, weather_files.filter(~is_late_file), "on-time"
    )
    return updates.filter(is_late_update), weather_files.filter(is_late_file)


def _build_preview(
    spark: SparkSession, data_dir: str, with_weather: bool = False
) -> StarSchema:
    source = Source.folder(spark, data_dir)
    return build_preview_star(source, source["weather_files"] if with_weather else None)


def ride_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and earliest ride start times."""
    return dates.get_ride_time_bounds(Source.folder(spark, data_dir)["rides"])


def load_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension."""
    dim_date = create_warehouse(spark).dim_date
    dates.load_dates(dim_date, Source.folder(spark, data_dir)["rides"])
    return dim_date.read()


def load_weather_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather dimension and return each class with its weather file count."""
    dim_weather = create_warehouse(spark).dim_weather
    weather.load_weather_classes(dim_weather)
    weather_files = Source.folder(spark, data_dir)["weather_files"]
    return weather.count_files_per_class(dim_weather.read(), weather_files)


def ingest_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather reports and return each file with its status and readings."""
    reports_table = create_warehouse(spark).weather_reports
    weather.ingest_weather(
        reports_table, Source.folder(spark, data_dir)["weather_files"]
    )
    return weather.get_file_statuses(reports_table)


def load_lock_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the lock dimension with cleaned station attributes."""
    dim_locks = create_warehouse(spark).dim_locks
    locks.load_locks(dim_locks, Source.folder(spark, data_dir))
    return dim_locks.read().drop("load_run")


def load_client_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the initial SCD version of each subscribed rider."""
    warehouse = create_warehouse(spark)
    clients.load_clients(
        warehouse.dim_clients, Source.folder(spark, data_dir), MERGE_DATE
    )
    return warehouse.dim_clients.read().drop("email")


def merge_client_versions(
    spark: SparkSession, data_dir: str, run_date: date = MERGE_DATE
) -> DataFrame:
    """Load the clients, merge the rider snapshot as of ``run_date``, and return the result."""
    return (
        _load_and_merge_clients(Source.folder(spark, data_dir), run_date)
        .read()
        .drop("email")
    )


def pending_client_changes(
    spark: SparkSession, data_dir: str, run_date: date = MERGE_DATE
) -> DataFrame:
    """Load the clients and return those that a merge on ``run_date`` would insert or version."""
    source = Source.folder(spark, data_dir)
    dim_clients = create_warehouse(spark).dim_clients
    clients.load_clients(dim_clients, source, run_date)
    return clients.find_changes(
        dim_clients.read(), clients.get_source_as_of(source, run_date)
    )


def move_client(
    spark: SparkSession,
    data_dir: str,
    clientid: int = 1,
    address: str = "Teststraat 123, 2610 Wilrijk",
    run_date: date = date(2023, 9, 15),
) -> DataFrame:
    """Change one client's address after a merge and return each row with its change status.

    The same change is applied again a day later to exercise idempotency.
    """
    dim_clients = _load_and_merge_clients(Source.folder(spark, data_dir), MERGE_DATE)
    before = dim_clients.read().selectExpr("client_sk", "scd_active AS was_active")
    for day in (run_date, run_date + timedelta(days=1)):
        clients.move_client(dim_clients, clientid, address, day)
    status = """CASE WHEN was_active IS NULL THEN 'added'
                     WHEN was_active != scd_active THEN 'closed'
                     ELSE 'unchanged' END AS change"""
    comparison = dim_clients.read().join(before, "client_sk", "left")
    return comparison.selectExpr("* EXCEPT (email, was_active)", status)


def overwrite_client_addresses(
    spark: SparkSession, data_dir: str, run_date: date = MERGE_DATE
) -> DataFrame:
    """Merge on ``run_date``, then apply later changes as in-place corrections (SCD Type 1)."""
    source = Source.folder(spark, data_dir)
    dim_clients = _load_and_merge_clients(source, run_date)
    before = dim_clients.read().selectExpr("client_sk", "address AS old_address")
    _correct_later_changes(dim_clients, source, run_date)
    comparison = dim_clients.read().join(before, "client_sk")
    return comparison.selectExpr(
        "* EXCEPT (email, old_address)", "NOT (address <=> old_address) AS overwritten"
    )


def replay_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return every client version that daily merges would have created."""
    dim_clients = create_warehouse(spark).dim_clients
    clients.rebuild_clients(dim_clients, Source.folder(spark, data_dir))
    return dim_clients.read().drop("email")


def client_history(
    spark: SparkSession, data_dir: str, clientid: int = 1, active_only: bool = False
) -> DataFrame:
    """Return one client's versions from the replayed dimension."""
    versions = clients.replay_clients(
        clients.filter_source_by_user(Source.folder(spark, data_dir), clientid)
    )
    keyed_versions = (
        clients.with_client_keys(versions).select(*DIM_CLIENTS_SCHEMA).drop("email")
    )
    return clients.client_history(keyed_versions, clientid, active_only)


def rides_with_client_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride with the rider's address as of the ride date."""
    return clients.get_ride_addresses(Source.folder(spark, data_dir))


def load_fact_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return its facts."""
    fact_rides = _run_initial_load(Source.folder(spark, data_dir)).fact_rides.read()
    return facts.with_duration_in_micros(fact_rides).drop("load_run")


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_date: date = MERGE_DATE,
    target: str | None = None,
) -> DataFrame:
    """Load rides before ``run_date``, merge that day's riders, then load all rides incrementally.

    Pass the ``target`` of an interrupted run to resume it.
    """
    star = _build_refreshed_warehouse(
        Source.folder(spark, data_dir), run_date, target
    ).star()
    versions = star.dim_clients.select("client_sk", "scd_version")
    enriched_facts = lookup(
        reports.join_facts_with_dates(star), versions, "client_sk", row_id="ride_sk"
    )
    return enriched_facts.withColumnRenamed("date", "ride_date").select(
        "ride_sk",
        "load_run",
        "ride_date",
        "clientid",
        "scd_version",
        "weather_sk",
        "distance",
    )


def top_up_fact_rides(
    spark: SparkSession,
    data_dir: str,
    loaded_before: date = MERGE_DATE,
    first_day: date = date(2021, 12, 27),
    last_day: date = date(2022, 1, 2),
) -> DataFrame:
    """Incrementally load a batch that overlaps existing facts, then look up its facts by ID."""
    source = Source.folder(spark, data_dir)
    target = work_folder(spark, "warehouse")
    warehouse = load_warehouse(
        source, source["weather_files"], target, MERGE_DATE, rides_before=loaded_before
    )
    batch = materialize(source.during((first_day, last_day))["rides"])
    facts.load_facts(warehouse, source.replace(rides=batch))
    batch_facts = warehouse.fact_rides.find(batch.selectExpr("rideid AS ride_sk"))
    return facts.with_duration_in_micros(batch_facts)


def restate_late_facts(
    spark: SparkSession,
    data_dir: str,
    late_before: date = MERGE_DATE,
    target: str | None = None,
) -> DataFrame:
    """Compare the facts before and after restating them with late-arriving data.

    Rider updates and weather files before ``late_before`` are excluded from the initial load and
    ingested afterwards. Pass the ``target`` of an interrupted run to resume it.
    """
    source = Source.folder(spark, data_dir)
    warehouse = Warehouse(spark, target or work_folder(spark, "warehouse"))
    late_data = _load_without_late_data(warehouse, source, late_before)

    snapshot_schema = {"ride_sk": "bigint", "weather_sk": "bigint", "address": "string"}
    snapshot_table = Table(
        spark, f"{warehouse.path}/facts_before_restating", snapshot_schema
    )
    snapshot_table.replace(
        reports.join_facts_with_clients(warehouse.star(), "address"), "on-time"
    )
    deliver_late(warehouse, source, *late_data, "late")

    restated_facts = reports.join_facts_with_clients(
        warehouse.star(), "scd_version", "address"
    ).select("ride_sk", "weather_sk", "distance", "clientid", "scd_version", "address")
    original_facts = snapshot_table.read().toDF(
        "ride_sk", "first_weather_sk", "first_address"
    )
    return restated_facts.join(original_facts, "ride_sk", "left")


def rejected_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the rides that an initial load would reject, each with its reason."""
    source = Source.folder(spark, data_dir)
    rides = facts.validate_rides(
        facts.resolve_ride_keys(source["rides"], build_preview_key_lookups(source))
    )
    rejects_table = Table(
        spark, work_folder(spark, "skipped"), {"rideid": "bigint", "reason": "string"}
    )
    rejects_table.replace(
        rides.filter("reason IS NOT NULL").withColumnRenamed("ride_sk", "rideid")
    )
    return rejects_table.read()


def cluster_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, cluster a copy of its facts by month and postcode, and summarize it."""
    warehouse = _run_initial_load(Source.folder(spark, data_dir), with_weather=False)
    layout.cluster_facts(warehouse)
    return layout.summarize_layout(layout.get_clustered_fact_table(warehouse).read())


def resolve_database(spark: SparkSession, prefix: str = SETTING_PREFIX) -> Database:
    """Return the database configured by the settings under ``prefix``.

    If none is configured, a local session falls back to a new embedded Derby database, which is
    only accessible from the same process.
    """
    if database := Database.from_settings(spark, prefix=prefix):
        return database
    folder_url = urlsplit(work_folder(spark, "database"))
    if not is_local(spark) or folder_url.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {prefix}url to a database that all executors can reach."
        )
    return Database(spark, f"jdbc:derby:directory:{folder_url.path};create=true")


def spot_check_warehouse(
    spark: SparkSession,
    data_dir: str,
    ride_zipcode: str = "2660",
    day: date = date(2022, 11, 27),
    fact_zipcode: str = "2060",
    weather_sk: int = 3,
    clientid: int = 1,
    address: str = "TEST ADRES 2610 WILRIJK",
    target: str | None = None,
) -> DataFrame:
    """Spot-check rides, facts and a client after a refresh, then correct that client's address."""
    source = Source.folder(spark, data_dir)
    warehouse = _build_refreshed_warehouse(source, MERGE_DATE, target)
    star = warehouse.star()
    clients.correct_address(warehouse.dim_clients, clientid, address)
    client_columns = [
        "clientid",
        "subscription_type",
        "scd_version",
        "scd_active",
        "address",
    ]
    checks = union_with_labels(
        "check_name",
        source_ride=spot_checks.traced_rides(star, source, ride_zipcode, day),
        fact=spot_checks.traced_facts(star, weather_sk, fact_zipcode),
        client=clients.client_history(star.dim_clients, clientid).select(
            *client_columns
        ),
        corrected=warehouse.dim_clients.read()
        .subtract(star.dim_clients)
        .select(*client_columns),
    )
    return checks.select("check_name", "rideid", "weather_sk", *client_columns)


def rides_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per weekday (Monday to Friday), busiest first."""
    return reports.rides_by_weekday(_build_preview(spark, data_dir))


def distance_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total distance in km per day of the week."""
    totals = reports.sum_distance_by(
        _build_preview(spark, data_dir), "day_of_week", "weekday"
    )
    return totals.withColumnRenamed("weekday", "day")


def distance_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total distance in km per quarter, across all years."""
    return reports.sum_distance_by(_build_preview(spark, data_dir), "quarter")


def distance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total distance in km per month, across all years."""
    return reports.sum_distance_by(_build_preview(spark, data_dir), "month")


def distance_in_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total distance in km for March-April and for July-August 2021."""
    periods = reports.SPRING_AND_SUMMER_HOLIDAY
    star = build_preview_star(Source.folder(spark, data_dir), periods=periods)
    return reports.distance_in_periods(star, periods)


def stored_distance_in_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and compute :func:`distance_in_periods` with month partition pruning."""
    warehouse = _run_initial_load(Source.folder(spark, data_dir), with_weather=False)
    return reports.distance_in_periods(warehouse.star())


def rides_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides in unpleasant, pleasant and neutral weather."""
    return reports.rides_by_weather(_build_preview(spark, data_dir, with_weather=True))


def busiest_month_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest month for each start postcode."""
    return reports.busiest_month_by_zipcode(_build_preview(spark, data_dir))


def rides_by_residence_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by the client's city of residence."""
    return reports.rides_by_residence_city(_build_preview(spark, data_dir))


def lock_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locks by usage."""
    return reports.lock_usage(_build_preview(spark, data_dir))


def cancellation_effect(
    spark: SparkSession, data_dir: str, run_date: date = MERGE_DATE
) -> DataFrame:
    """Compare station usage before and after a merge on ``run_date`` closes client versions."""
    source = Source.folder(spark, data_dir)
    closed_clients = clients.find_changed_clients(source, run_date)
    return reports.compute_closing_effect(
        build_preview_star(source), closed_clients, run_date
    )


def popular_days_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the year by ride count within each season."""
    return reports.popular_days_by_season(_build_preview(spark, data_dir))


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of rides per weekday that start and end at the same lock."""
    return reports.round_trip_share(_build_preview(spark, data_dir))


def facts_for_weather_and_zipcode(
    spark: SparkSession, data_dir: str, weather_sk: int = 3, zipcode: str = "2060"
) -> DataFrame:
    """Build the warehouse and return the facts for one weather class and start postcode."""
    star = _run_initial_load(Source.folder(spark, data_dir)).star()
    return reports.filter_facts(star, weather_sk, zipcode)


def ride_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride totals by year, start district and weather, including all subtotals."""
    return reports.summary_cube(_build_preview(spark, data_dir, with_weather=True))
