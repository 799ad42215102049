"""Tests for filtering new rides against a large set of existing ride IDs."""

from ridelake.warehouse.facts import filter_new_rides
from tests.large_network import BROADCAST_THRESHOLD_BYTES
from tests.support import BROADCAST_THRESHOLD_KEY, rows_of, override_conf
from tests.tables import create_df, make_ride


def test_filter_new_rides_avoids_shuffle_on_large_inputs(
    spark, source_of, written_plans
):
    source = source_of(
        rides=[make_ride(n, "2021-03-01 10:00") for n in [None, *range(5000)]]
    )
    existing_df = create_df(
        spark, "ride_sk bigint", [(None,), *((n,) for n in range(5000) if n % 100)]
    )
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, BROADCAST_THRESHOLD_BYTES):
        new_rides_df = filter_new_rides(source, existing_df)["rides"]
    assert rows_of(new_rides_df, "rideid") == [(n,) for n in range(0, 5000, 100)]
    (plan,) = (plan for plan in written_plans.values() if "starttime" in plan)
    assert "Exchange hashpartitioning" not in plan
