"""Tests for client key lookups with large numbers of rides and subscriptions."""

from datetime import date

from ridelake.warehouse import facts
from ridelake.warehouse.clients import SCD_OPEN_END_DATE, build_client_timelines
from ridelake.warehouse.preview import build_preview_key_lookups
from tests.large_network import BROADCAST_THRESHOLD_BYTES, generate_subscribers
from tests.support import BROADCAST_THRESHOLD_KEY, rows_of, override_conf
from tests.tables import create_df, make_ride
from tests.test_fact_shuffles import get_columns_shuffled_with


def test_point_in_time_client_lookup_does_not_shuffle_rides(spark, source_of):
    rides = [
        make_ride(n, f"2021-03-0{1 + n % 7} 10:00", subscriptionid=n or None)
        for n in range(2100)
    ]
    source = source_of(rides=rides, **generate_subscribers())
    start_date = date(2021, 3, 2)
    move_date = date(2021, 3, 4)
    versions = [
        (n, n, start_date, SCD_OPEN_END_DATE if n % 50 else move_date, 1)
        for n in range(990)
    ]
    versions += [
        (2**40 + n, n, move_date, SCD_OPEN_END_DATE, 2) for n in range(0, 990, 50)
    ]
    schema_ddl = "client_sk bigint, clientid bigint, scd_start date, scd_end date, scd_version int"
    timelines = build_client_timelines(
        create_df(spark, schema_ddl, versions), "client_sk", rank="scd_version"
    )
    key_lookups = build_preview_key_lookups(source)._replace(client_lines=timelines)

    expected = rows_of(
        facts.validate_rides(facts.resolve_ride_keys(source["rides"], key_lookups))
    )
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, BROADCAST_THRESHOLD_BYTES):
        validated_df = facts.validate_rides(
            facts.resolve_ride_keys(source["rides"], key_lookups)
        )
        assert not get_columns_shuffled_with(validated_df, "rideid")
        assert rows_of(validated_df) == expected
    assert {row[-1] for row in expected} >= {None, "no_subscription", "no_client"}
