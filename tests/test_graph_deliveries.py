"""Tests that the cost of an incremental graph load scales with the delivery, not stored history."""

import random

import pytest

from ridelake.graph import loading
from ridelake.graph.store import USER_SCHEMA, GraphStore
from ridelake.session import materialize
from ridelake.sources.buckets import BUCKET_BYTES_SETTING
from ridelake.sources.tables import Table
from tests.support import rows_of, override_conf
from tests.tables import create_df

RIDE_FIELDS = "rideid userid startlockid endlockid starttime endtime vehicleid".split()


@pytest.fixture
def store(spark, tmp_path):
    return GraphStore(spark, str(tmp_path))


def records(store, fields, rows):
    schema = "lineid bigint" + "".join(f", {name} string" for name in fields)
    numbered_rows = [(lineid, *row) for lineid, row in enumerate(rows)]
    return materialize(create_df(store.spark, schema, numbered_rows).coalesce(1))


def load_user_batch(store, user_ids):
    loading.load_users(store, records(store, USER_SCHEMA, zip(user_ids)))


def load_ride_batch(store, delivery_name, rides, skip_existing=True):
    loading.load_rides(
        store, records(store, RIDE_FIELDS, rides), delivery_name, skip_existing
    )


def test_small_delivery_of_sparse_ids_reads_only_matching_buckets(
    spark, store, monkeypatch
):
    ids = [str(n) for n in random.Random(2).sample(range(10**12), 4000)]
    with override_conf(spark, BUCKET_BYTES_SETTING, 4000):
        load_user_batch(store, ids)
        load_ride_batch(store, "history", zip(ids, ids))
        store.ride_ids.up_to_date()
    tables = (store.users, store.ride_ids, store.rides)
    user_files, ride_id_files, ride_files = (
        set(table.read().inputFiles()) for table in tables
    )
    files_read = set()
    original_rows_in = Table._rows_in

    def spy_rows_in(*args):
        df = original_rows_in(*args)
        files_read.update(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_rows_in", spy_rows_in)
        load_user_batch(store, [ids[0], "new"])
        incoming_rides = [
            (ids[1], ids[1]),
            ("a", ids[0]),
            ("b", "new"),
            ("c", "nobody"),
        ]
        load_ride_batch(store, "today", incoming_rides)

    assert len(user_files) >= 16 and 0 < len(files_read & user_files) <= 3
    assert len(ride_id_files) >= 16 and 0 < len(files_read & ride_id_files) <= 4
    assert not files_read & ride_files
    inserted_df = store.rides.read().filter("delivery = 'today'")
    assert rows_of(inserted_df, "ride_id", "user_id") == [
        ("a", ids[0]),
        ("b", "new"),
        ("c", None),
    ]
    assert rows_of(store.users.read(), "user_id") == sorted(zip([*ids, "new"]))


def test_deliveries_are_compacted_and_redelivery_writes_nothing(store):
    for day in range(9):
        load_user_batch(store, [str(day), str(day + 1)])
    folders = store.users.folders()
    load_user_batch(store, ["0", "9", "9"])

    assert store.users.folders() == folders and len(folders) == 2
    assert rows_of(store.users.read(), "user_id") == [(str(n),) for n in range(10)]


def test_load_raises_on_duplicate_user_appended_by_another_writer(store):
    load_user_batch(store, ["1"])
    store.users.append(store.users.read())
    with pytest.raises(loading.DuplicateNodeError):
        load_user_batch(store, ["2"])


def test_ride_id_index_stays_in_sync_after_unchecked_load_and_reset(store):
    load_ride_batch(store, "first", zip("a"))
    load_ride_batch(store, "second", zip("ab"))
    load_ride_batch(store, "unchecked", zip("bc"), skip_existing=False)
    load_ride_batch(store, "fourth", zip("abcd"))
    assert rows_of(store.rides.read(), "ride_id") == list(zip("abbcd"))

    store.rides.clear()
    load_ride_batch(store, "after_reset", zip("ad"))
    assert rows_of(store.rides.read(), "ride_id") == list(zip("ad"))
    assert rows_of(store.ride_ids.up_to_date()) == list(zip("ad"))
