"""Tests for lock key lookups when both the ride and lock tables are large."""

from ridelake.warehouse import facts
from ridelake.warehouse.preview import build_preview_key_lookups
from tests.large_network import (
    BROADCAST_THRESHOLD_BYTES,
    generate_locks,
    generate_rides,
)
from tests.support import BROADCAST_THRESHOLD_KEY, rows_of, override_conf
from tests.test_fact_shuffles import get_columns_shuffled_with


def test_lock_lookup_does_not_shuffle_rides(spark, source_of):
    rides = [{**row, "subscriptionid": 1} for row in generate_rides()]
    source = source_of(rides=rides, station_locks=generate_locks())
    key_lookups = build_preview_key_lookups(source)
    expected = rows_of(
        facts.validate_rides(facts.resolve_ride_keys(source["rides"], key_lookups))
    )
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, BROADCAST_THRESHOLD_BYTES):
        validated_df = facts.validate_rides(
            facts.resolve_ride_keys(source["rides"], key_lookups)
        )
        assert not get_columns_shuffled_with(validated_df, "rideid")
        assert rows_of(validated_df) == expected
    assert {row[-1] for row in expected} == {None, "no_start_station", "no_end_lock"}
