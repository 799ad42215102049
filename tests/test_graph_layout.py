"""Tests that ride nodes are linked without a shuffle and laid out for file pruning by station."""

import random
from collections import Counter
from datetime import time

from ridelake.graph import loading, paths
from ridelake.graph.store import GraphStore
from ridelake.sources.buckets import BUCKET_BYTES_SETTING
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    count_table_files_read,
    get_physical_plan,
    rows_of,
    override_conf,
)
from tests.tables import create_df


def test_single_station_query_prunes_most_ride_files(spark, tmp_path):
    rng = random.Random(1)
    store = GraphStore(spark, str(tmp_path))
    locks = [(str(n), str(n // 3)) for n in range(300)]
    store.locks.append(
        create_df(spark, "lock_id string, station_lock_nr string", locks)
    )
    store.lock_stations.append(
        create_df(spark, "lock_id string, station_id string", locks)
    )
    districts = [(str(n), f"D{n % 4}") for n in range(100)]
    store.station_districts.append(
        create_df(spark, "station_id string, district string", districts)
    )
    lock_pairs = [(rng.randrange(310), rng.randrange(300)) for _ in range(5000)]
    rows = [
        (n, str(start), str(end), "2024-01-01 08:30:00")
        for n, (start, end) in enumerate(lock_pairs)
    ]
    fields = "startlockid endlockid starttime endtime rideid vehicleid userid".split()
    rides_df = create_df(
        spark, "lineid bigint" + "".join(f", {name} string" for name in fields), rows
    )
    with override_conf(spark, BUCKET_BYTES_SETTING, 2000):
        loading.load_rides(store, rides_df, "first")

    result_df = paths.destination_districts(store.graph(), "7", time(8), time(9))
    expected = Counter(
        f"D{end // 3 % 4}"
        for start, end in lock_pairs
        if start // 3 == 7 and start != end
    )
    assert rows_of(result_df) == sorted(expected.items())
    assert (
        count_table_files_read(result_df, "rides") <= 3
        and len(store.rides.read().inputFiles()) == 32
    )


def test_nullify_dangling_edges_avoids_shuffle_on_large_inputs(spark):
    user_ids = [f"{n * 7919 % 100_003}" for n in range(20_000)]
    referenced_ids = [*user_ids[:15_000], *user_ids[:1] * 8000, None, "gone", "gone"]
    rides_df = create_df(
        spark, "lineid bigint, user_id string", enumerate(referenced_ids)
    )
    targets = {"user_id": create_df(spark, "id string", zip(user_ids))}
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, "20k"):
        linked_df = loading.nullify_dangling_edges(rides_df, targets)
        assert "Exchange hashpartitioning" not in get_physical_plan(linked_df)
        assert rows_of(linked_df) == list(enumerate([*referenced_ids[:-2], None, None]))
