"""Tests for warehouse business rules on hand-computed cases, reruns and failure recovery."""

from datetime import date
from decimal import Decimal

import pytest

from ridelake.plans.warehouse import load_dimensions, load_warehouse
from ridelake.sources.operational import Source
from ridelake.sources.tables import VersionedOutput
from ridelake.warehouse import (
    clients,
    dates,
    facts,
    layout,
    locks,
    reports,
    weather,
)
from ridelake.warehouse.preview import build_preview_key_lookups, build_preview_star
from ridelake.warehouse.store import Warehouse
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    assert_same_rows,
    count_files_read,
    get_physical_plan,
    rows_of,
    override_conf,
)
from tests.tables import change, create_df, make_ride, make_rider, weather_file

RUN_DATE = date(2024, 1, 2)
OPEN_END_DATE = date(2040, 1, 1)
VERSION_COLUMNS = ("clientid", "scd_version", "scd_start", "scd_end", "scd_active")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def make_subscription(subscription_id, user_id, tariff=1, validfrom=date(2023, 1, 1)):
    ids = {"subscriptionid": subscription_id, "userid": user_id}
    return {**ids, "subscriptiontypeid": tariff, "validfrom": validfrom}


def test_date_dimension_steps_from_earliest_start_time_and_extends_with_stable_keys(
    source_of, warehouse
):
    rides_df = source_of(
        rides=[make_ride(1, "2024-01-01 10:00"), make_ride(2, "2024-01-03 09:00")]
    )["rides"]
    dates.load_dates(warehouse.dim_date, rides_df)
    assert rows_of(warehouse.dim_date.read()) == [
        (1, date(2024, 1, 1), 1, 1, 2024, 0, 1, "Monday", "January", 1),
        (2, date(2024, 1, 2), 2, 1, 2024, 1, 2, "Tuesday", "January", 1),
    ]

    dates.load_dates(warehouse.dim_date, rides_df, whole_days=True)
    dates.load_dates(
        warehouse.dim_date, source_of(rides=[make_ride(1, "2023-12-31 10:00")])["rides"]
    )
    stored_rows = rows_of(warehouse.dim_date.read(), "date_sk", "day_of_month")
    assert stored_rows == [(1, 1), (2, 2), (3, 3), (4, 31)]


def test_weather_ingestion_classifies_reports_and_accepts_corrected_file(
    source_of, warehouse
):
    observations = [
        ("Rain", 300),
        ("Snow", 270),
        ("Drizzle", 300),
        ("Clear", 288.15),
        ("Clear", 288.16),
    ]
    files = [
        weather_file(f"2000_2024-01-01_0{hour}h.json", *obs)
        for hour, obs in enumerate(observations)
    ]
    files_with_bad_body = [*files[:4], {**files[4], "body": "{"}]
    for batch in (files_with_bad_body, files_with_bad_body, files):
        source = source_of(weather_files=batch)
        weather.ingest_weather(warehouse.weather_reports, source["weather_files"])

    categories = [row[-1] for row in rows_of(warehouse.weather_reports.read())]
    assert categories == [
        "onaangenaam",
        "onaangenaam",
        "neutraal",
        "neutraal",
        "aangenaam",
    ]
    assert rows_of(warehouse.weather_reports.rejects()) == [
        (files[4]["file_name"], "bad_body")
    ]


def test_incremental_lock_load_inserts_only_new_locks(source_of, warehouse):
    locks.load_locks(warehouse.dim_locks, source_of())
    initial_rows = rows_of(warehouse.dim_locks.read())
    updated_stations = [{"stationid": 1, "street": " NIEUW-ZUID", "number": "4b"}]
    incoming_locks = [{"lockid": n, "stationid": 1} for n in (1, 4)]
    locks.load_locks(
        warehouse.dim_locks,
        source_of(stations=updated_stations, station_locks=incoming_locks),
    )

    *existing_rows, inserted_row = rows_of(warehouse.dim_locks.read())
    assert existing_rows == initial_rows and len(initial_rows) == 4
    assert inserted_row[1:] == (
        4,
        None,
        "Nieuw-Zuid 4B",
        "0000",
        "Onbekend",
        "(0,0)",
        "Onbekend",
        2,
    )


def test_only_address_or_country_change_creates_client_version(source_of, warehouse):
    subscriptions = [make_subscription(n, n) for n in range(1, 5)] + [
        make_subscription(5, 5, validfrom=None)
    ]
    start_date = date(2023, 1, 1)
    later_date = date(2024, 6, 1)

    def merge(run_date, *riders):
        source = source_of(riders=list(riders), subscriptions=subscriptions)
        clients.load_clients(warehouse.dim_clients, source, run_date)
        return rows_of(warehouse.dim_clients.read())

    initial_rows = merge(
        RUN_DATE,
        make_rider(1, country_code=None),
        make_rider(2, country_code=None),
        make_rider(3),
    )
    updated_riders = [
        make_rider(1, country_code=None, name="New", city="Stad "),
        make_rider(2),
        make_rider(4),
        make_rider(5),
    ]
    updated_rows = merge(RUN_DATE, *updated_riders)
    assert merge(later_date, *updated_riders) == updated_rows
    assert [row[:3] for row in updated_rows[:3]] == [row[:3] for row in initial_rows]
    assert rows_of(warehouse.dim_clients.rejects()) == [(5, "1", "no_start_date")]

    with pytest.raises(Exception, match="before a change already merged"):
        merge(date(2023, 6, 1), make_rider(2, city="Elders"))
    merge(later_date, make_rider(2, city="STAD"))
    assert rows_of(warehouse.dim_clients.read(), *VERSION_COLUMNS) == [
        (1, 1, start_date, OPEN_END_DATE, True),
        (2, 1, start_date, RUN_DATE, False),
        (2, 2, RUN_DATE, later_date, False),
        (2, 3, later_date, OPEN_END_DATE, True),
        (3, 1, start_date, OPEN_END_DATE, True),
        (4, 1, start_date, OPEN_END_DATE, True),
    ]
    current_df = clients.client_history(
        warehouse.dim_clients.read(), 2, active_only=True
    )
    assert rows_of(current_df, "scd_version") == [(3,)]


def test_correction_updates_active_rows_idempotently_and_is_visible_to_later_merges(
    spark, source_of, warehouse
):
    def merge(city):
        source = source_of(
            riders=[make_rider(1, city=city)], subscriptions=[make_subscription(1, 1)]
        )
        clients.load_clients(warehouse.dim_clients, source, RUN_DATE)

    merge("Stad")
    merge("Dopr")
    corrected_address = "Kade 1\n2000 Dorp"
    corrections_df = create_df(
        spark,
        "clientid bigint, address string",
        [(1, corrected_address), (7, "Unknown")],
    )
    for _ in range(2):
        clients.overwrite_addresses(warehouse.dim_clients, corrections_df)
    expected = [(1, False, "Kade 1\n2000 Stad"), (2, True, corrected_address)]
    assert (
        rows_of(warehouse.dim_clients.read(), "scd_version", "scd_active", "address")
        == expected
    )
    merge("Dorp")
    assert (
        rows_of(warehouse.dim_clients.read(), "scd_version", "scd_active", "address")
        == expected
    )


def test_tracked_scd_columns_are_configurable(source_of, warehouse):
    for name in ("Old", "New"):
        source = source_of(
            riders=[make_rider(1, name=name)], subscriptions=[make_subscription(1, 1)]
        )
        clients.load_clients(warehouse.dim_clients, source, RUN_DATE, tracked=["name"])
    assert rows_of(warehouse.dim_clients.read(), "scd_version", "name") == [
        (1, "Old"),
        (2, "New"),
    ]


def test_replayed_history_matches_daily_merges(source_of, warehouse):
    updates = [
        change(1, 1, "2024-01-01 09:00", city="Undone"),
        change(2, 1, "2024-01-01 09:00"),
        change(3, 2, "2024-01-01 10:00"),
        change(4, 1, "2024-01-02 10:00", city="Away"),
        change(5, 2, "2024-01-02 10:00", country_code=None),
        change(6, 1, "2024-01-03 10:00", name="Back"),
    ]
    subscriptions = [
        make_subscription(1, 1),
        make_subscription(2, 1, tariff=None),
        make_subscription(3, 2),
    ]
    source = source_of(
        rider_updates=updates + updates[3:4], subscriptions=subscriptions
    )
    clients.load_clients(warehouse.dim_clients, source, RUN_DATE)
    for day in (1, 2, 3):
        end_of_day_snapshot = clients.get_source_as_of(source, date(2024, 1, day + 1))
        clients.load_clients(
            warehouse.dim_clients, end_of_day_snapshot, date(2024, 1, day)
        )

    replayed_df = clients.replay_clients(source)
    assert len(rows_of(replayed_df)) == 8
    assert rows_of(replayed_df) == rows_of(
        warehouse.dim_clients.read(), *replayed_df.columns
    )


def test_ride_on_address_change_date_uses_previous_client_version(source_of, warehouse):
    rides = [make_ride(n, f"2024-01-0{n} 10:00") for n in (1, 2, 3)]
    subscriptions = [make_subscription(1, 1), make_subscription(2, 1, tariff=2)]
    clients.load_clients(
        warehouse.dim_clients,
        source_of(rides=rides, subscriptions=subscriptions),
        RUN_DATE,
    )
    updated_source = source_of(
        rides=rides, subscriptions=subscriptions, riders=[make_rider(1, city="Elders")]
    )
    star = load_warehouse(updated_source, None, warehouse.path, RUN_DATE).star()

    assert rows_of(reports.rides_by_residence_city(star)) == [
        ("Elders", 1),
        ("Stad", 2),
    ]
    joined_df = star.fact_rides.join(star.dim_clients, "client_sk")
    assert rows_of(joined_df, "subscription_type") == [("1",)] * 3


def test_distances_and_lock_usage_match_hand_computed_values(source_of):
    end_lock_ids = [3, 1, None]
    source = source_of(
        rides=[
            make_ride(n, "2024-01-01", endlockid=lock_id)
            for n, lock_id in enumerate(end_lock_ids)
        ]
    )
    star = build_preview_star(source)
    km_per_degree = Decimal("111.19")
    distances = rows_of(star.fact_rides, "ride_sk", "distance")
    assert distances == [(0, km_per_degree), (1, 0), (2, km_per_degree)]
    assert rows_of(reports.lock_usage(star)) == [(1, "A", 6), (3, "B", 2)]
    assert rows_of(reports.lock_usage(star, count_endpoints=True)) == [
        (1, "A", 4),
        (3, "B", 1),
    ]

    key_lookups = build_preview_key_lookups(source)
    nullable_distance_df = facts.select_valid_facts(
        facts.resolve_ride_keys(
            source["rides"], key_lookups, null_unknown_distance=True
        )
    )
    assert rows_of(nullable_distance_df, "ride_sk", "distance") == [
        (0, km_per_degree),
        (1, 0),
        (2, None),
    ]


def test_rejected_rides_are_retried_and_loaded_facts_are_immutable(
    source_of, warehouse
):
    rides = [
        make_ride(1, "2024-01-01 10:00", seconds=0),
        make_ride(2, "2024-01-01 10:00", subscriptionid=2),
        make_ride(3, "2024-01-01 10:00", subscriptionid=2, seconds=-1),
    ]
    load_warehouse(source_of(rides=rides), None, warehouse.path, RUN_DATE)
    initial_rows = rows_of(warehouse.fact_rides.read())
    rides[0] = make_ride(1, "2024-01-01 10:00", seconds=99)
    subscriptions = [make_subscription(1, 1), make_subscription(2, 1)]
    facts.load_facts(warehouse, source_of(rides=rides, subscriptions=subscriptions))

    assert rows_of(warehouse.fact_rides.read())[:1] == initial_rows
    assert rows_of(warehouse.fact_rides.read(), "ride_sk", "load_run") == [
        (1, 1),
        (2, 2),
    ]
    assert rows_of(facts.get_unresolved_rejections(warehouse.fact_rides)) == [
        (3, "start_after_end")
    ]
    facts.load_facts(warehouse, source_of(rides=rides, subscriptions=subscriptions))
    quarantined_rows = rows_of(warehouse.fact_rides.rejects(), "ride_sk", "load_run")
    assert quarantined_rows == [(2, 1), (3, 1), (3, 2)]


def test_resumed_build_matches_full_rebuild(source_of, warehouse, monkeypatch):
    files = [weather_file("2000_2024-01-01_10h.json", "Rain")]
    source = source_of(rides=[make_ride(1, "2024-01-01 10:00")], weather_files=files)
    original_save = VersionedOutput.save

    def build(**options):
        load_warehouse(
            source, source["weather_files"], warehouse.path, RUN_DATE, **options
        )
        return [rows_of(table) for table in warehouse.star()]

    def interrupt_build_at(table_name):
        def save_or_fail(output, *args):
            if output.path.endswith(table_name):
                raise InterruptedError
            original_save(output, *args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(VersionedOutput, "save", save_or_fail)
            build()

    interrupt_build_at("weather_reports")
    assert warehouse.dim_locks.exists() and not warehouse.fact_rides.exists()
    interrupt_build_at("fact_rides")
    resumed_tables = build()
    assert [len(table) for table in resumed_tables] == [1, 4, 4, 1, 1]
    assert build(reset=True) == resumed_tables


def test_month_filter_prunes_clustered_fact_partitions(source_of, warehouse):
    rides = [make_ride(month, f"2024-0{month}-01 10:00") for month in (1, 2, 3)]
    load_warehouse(source_of(rides=rides), None, warehouse.path, RUN_DATE)
    for _ in range(2):
        layout.cluster_facts(warehouse)
    clustered_df = layout.get_clustered_fact_table(warehouse).read()
    original_df = warehouse.fact_rides.read()

    assert rows_of(clustered_df, *original_df.columns) == rows_of(original_df)
    assert count_files_read(clustered_df.filter("year = 2024 AND month = 2")) == 1

    february = (date(2024, 2, 1), date(2024, 2, 29))
    report_df = reports.distance_in_periods(
        layout.read_clustered_star(warehouse), [february]
    )
    assert report_df.collect() == [(*february, Decimal("111.19"))]
    assert "IN dynamicpruning" in get_physical_plan(report_df)


def test_small_batch_resolves_keys_without_shuffling_large_dimensions(
    spark, data_root, source_of, warehouse
):
    source = Source.folder(spark, str(data_root / "sf0.1"))
    load_dimensions(warehouse, source, source["weather_files"], RUN_DATE)
    batch_df = source_of(rides=[row.asDict() for row in source["rides"].take(20)])[
        "rides"
    ]

    def resolve_keys():
        key_lookups = facts.read_key_lookups(warehouse, source.replace(rides=batch_df))
        return facts.validate_rides(facts.resolve_ride_keys(batch_df, key_lookups))

    expected = rows_of(resolve_keys())
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, "20k"):
        actual_df = resolve_keys()
        assert "_salt" not in get_physical_plan(actual_df)
        assert "/dim_clients/" not in get_physical_plan(actual_df)
        assert rows_of(actual_df) == expected


def test_reports_match_between_stored_warehouse_and_preview(spark, data_dir, tmp_path):
    source = Source.folder(spark, data_dir)
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, -1):
        stored_star = load_warehouse(
            source, source["weather_files"], str(tmp_path), RUN_DATE
        ).star()
    preview_star = build_preview_star(source, source["weather_files"])
    for report in (
        reports.summary_cube,
        reports.lock_usage,
        reports.rides_by_residence_city,
    ):
        assert_same_rows(report(stored_star).collect(), report(preview_star).collect())
