"""Tests for warehouse reports against hand-computed results for six rides."""

from datetime import date
from decimal import Decimal

import pytest

from ridelake.plans.warehouse import load_warehouse
from ridelake.sources.operational import Source
from ridelake.warehouse import clients, queries, reports
from tests.support import rows_of
from tests.tables import (
    change,
    make_ride,
    make_small_network,
    weather_file,
    write_tables,
)

KM_PER_DEGREE = Decimal("111.19")
EXPECTED_EFFECT = [("B", 0, 1, 1), ("A", 3, 1, -2)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write source tables where rider 1 moves in 2021 and rider 2 appears only in a 2021 update."""
    rides = [
        make_ride(1, "2021-11-29 10:00"),
        make_ride(2, "2021-11-29 11:00", endlockid=1),
        make_ride(3, "2021-12-06 10:00", subscriptionid=2),
        make_ride(4, "2022-01-01 10:00", endlockid=2),
        make_ride(5, "2022-01-03 10:00", endlockid=None),
        make_ride(6, "2022-03-07 10:00", startlockid=3),
    ]
    tables = make_small_network(
        rides=rides,
        subscriptions=[{"subscriptionid": n, "userid": n} for n in (1, 2)],
        rider_updates=[
            change(1, 1, "2021-12-15", city="Dorp"),
            change(2, 2, "2021-12-20"),
        ],
        weather_files=[weather_file("2000_2021-11-29_10h.json", "Rain")],
    )
    return write_tables(tmp_path_factory.mktemp("reports"), **tables)


def test_refresh_retries_new_rider_and_uses_new_version_after_merge_date(spark, folder):
    assert rows_of(queries.refresh_warehouse(spark, folder)) == [
        (1, 1, date(2021, 11, 29), 1, 1, 1, KM_PER_DEGREE),
        (2, 1, date(2021, 11, 29), 1, 1, 4, 0),
        (3, 2, date(2021, 12, 6), 2, 1, 4, KM_PER_DEGREE),
        (4, 2, date(2022, 1, 1), 1, 1, 4, 0),
        (5, 2, date(2022, 1, 3), 1, 2, 4, KM_PER_DEGREE),
        (6, 2, date(2022, 3, 7), 1, 2, 4, 0),
    ]


def test_cancellation_effect_counts_end_date_in_before_period(spark, folder, tmp_path):
    assert queries.cancellation_effect(spark, folder).collect() == EXPECTED_EFFECT
    source = Source.folder(spark, folder)
    merge_date = queries.MERGE_DATE
    warehouse = load_warehouse(source, None, str(tmp_path), merge_date)
    clients.load_clients(
        warehouse.dim_clients, clients.get_source_as_of(source, merge_date), merge_date
    )
    assert reports.cancellation_effect(warehouse.star()).collect() == EXPECTED_EFFECT


def test_busiest_month_breaks_ties_by_earliest_calendar_month(spark, folder):
    busiest_months = rows_of(queries.busiest_month_by_zipcode(spark, folder))
    assert busiest_months == [("2000", "January", 2), ("2100", "March", 1)]


def test_round_trip_requires_same_lock_not_just_same_station(spark, folder):
    shares = queries.round_trip_share(spark, folder).collect()
    assert shares == [("Monday", 4, 2, 50.0), ("Saturday", 1, 0, 0.0)]


def test_popular_days_by_season(spark, folder):
    days = rows_of(queries.popular_days_by_season(spark, folder))
    assert days == [
        (1, 1, "Winter", 1),
        (1, 3, "Winter", 1),
        (3, 7, "Spring", 1),
        (11, 29, "Fall", 2),
    ]
