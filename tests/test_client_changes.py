"""Tests that client dimension updates process only the affected clients."""

import random
from datetime import date, timedelta

from pyspark.sql.functions import lit, xxhash64

from ridelake.cli import main
from ridelake.plans.warehouse import load_warehouse
from ridelake.sources.buckets import BUCKET_BYTES_SETTING, BucketPruner
from ridelake.sources.schemas import to_ddl, empty_frame
from ridelake.sources.tables import PatchableTable
from ridelake.warehouse import clients
from ridelake.warehouse.store import KEY_CHANGES_SCHEMA, Warehouse
from tests.support import get_physical_plan, rows_of, override_conf
from tests.tables import create_df, make_ride, make_rider

RUN_DATE = date(2024, 1, 2)


def test_merge_writes_only_changed_clients(spark, source_of, tmp_path, written_plans):
    subscriptions = [
        {"subscriptionid": n, "userid": n, "validfrom": RUN_DATE} for n in range(41)
    ]
    riders = [make_rider(n) for n in [*range(40), 99]]
    dimension = Warehouse(spark, str(tmp_path)).dim_clients

    def merge_clients(riders, label=""):
        source = source_of(riders=riders, subscriptions=subscriptions)
        written_plans.clear()
        clients.load_clients(dimension, source, RUN_DATE, label=label)
        return source

    with override_conf(spark, BUCKET_BYTES_SETTING, 1000):
        merge_clients(riders)
    unchanged_source = merge_clients(riders)
    assert dimension.version() == 1 and "rides.parquet" not in "".join(
        written_plans.values()
    )
    assert "name#" not in get_physical_plan(
        clients.find_changes(dimension.read(), unchanged_source)
    )

    merge_clients(
        [
            make_rider(0, city="Dorp"),
            make_rider(1, name="Renamed"),
            *riders[2:],
            make_rider(40),
        ],
        "later",
    )
    written_rows = rows_of(
        dimension.labelled("later"), "clientid", "scd_version", "scd_active"
    )
    assert written_rows == [(0, 1, False), (0, 2, True), (40, 1, True)]
    assert dimension.read().count() == 42
    assert rows_of(dimension.shifts.read()) == [
        (0, RUN_DATE + timedelta(1), clients.SCD_OPEN_END_DATE)
    ]


def test_small_patches_do_not_rewrite_large_table(spark, tmp_path):
    table = PatchableTable(
        spark, str(tmp_path), {"id": "bigint", "value": "bigint"}, {}, "id"
    )
    with override_conf(spark, BUCKET_BYTES_SETTING, 50_000):
        table.replace(spark.range(100_000).withColumn("value", xxhash64("id")))
    (base_folder,) = table.folders()
    for batch in range(10):
        table.patch(spark.range(batch, batch + 2, 1, 1).withColumn("value", lit(batch)))
    assert table.folders()[0] == base_folder and len(table.folders()) == 4

    pruned_df = table.read(BucketPruner(spark.range(7, 9), "id"))
    assert rows_of(pruned_df.filter("id IN (7, 8)")) == [(7, 7), (8, 8)]
    assert pruned_df.count() < 100_000 / 7


def test_key_change_log_compaction_preserves_all_periods(spark, tmp_path):
    dimension = Warehouse(spark, str(tmp_path)).dim_clients
    periods = [(n // 2, RUN_DATE, clients.SCD_OPEN_END_DATE) for n in range(9)]
    for period in periods:
        dimension.change(
            empty_frame(spark, dimension.schema),
            create_df(spark, to_ddl(KEY_CHANGES_SCHEMA), [period]),
        )
    assert rows_of(dimension.shifts.read()) == sorted(set(periods))
    assert rows_of(dimension.shifts.since(8)) == periods[-1:]


def test_key_change_periods_cover_all_affected_days(spark):
    rng = random.Random(2)
    days = [RUN_DATE + timedelta(n) for n in range(12)]
    schema_ddl = (
        "clientid int, client_sk int, scd_version int, scd_start date, scd_end date"
    )

    def generate_history():
        return [
            (client, key, key, *sorted(rng.choices(days, k=2)))
            for client in range(60)
            for key in rng.sample(range(3), rng.randint(0, 3))
        ]

    def get_key_as_of(rows, client, day):
        valid_keys = (
            key
            for clientid, key, _, start, end in rows
            if clientid == client and start <= day <= end
        )
        return min(valid_keys, default=None)

    before = generate_history()
    after = [row for row in before if row[0] < 10] + [
        row for row in generate_history() if row[0] >= 10
    ]
    history_dfs = (
        create_df(spark, f"{schema_ddl}, subscription_type string", rows)
        for rows in (before, after)
    )
    change_periods = rows_of(clients.find_key_change_periods(*history_dfs))
    covered = {
        (clientid, day)
        for clientid, start, end in change_periods
        for day in days
        if start <= day <= end
    }
    changed = {
        (client, day)
        for client in range(60)
        for day in days
        if get_key_as_of(before, client, day)
        not in (None, get_key_as_of(after, client, day))
    }
    assert changed <= covered and len(covered) < 1.1 * len(changed)
    assert min(client for client, _ in covered) >= 10


def test_move_client_is_idempotent_and_preserves_facts(source_of, tmp_path, capsys):
    subscriptions = [
        {"subscriptionid": n, "userid": 1, "subscriptiontypeid": n or None}
        for n in (0, 1)
    ]
    source = source_of(
        rides=[make_ride(1, "2024-01-02 10:00")], subscriptions=subscriptions
    )
    warehouse = load_warehouse(source, None, str(tmp_path), RUN_DATE)
    move_date = date(2024, 3, 1)
    original_keys = rows_of(warehouse.dim_clients.read(), "client_sk")
    command = [
        "move-client",
        "--warehouse",
        warehouse.path,
        "--run-date",
        str(move_date),
    ]
    for clientid in "117":
        main([*command, "--clientid", clientid, "--address", " Plein 2 "])

    assert capsys.readouterr().out.splitlines() == [
        "Client 1 was moved.",
        "Client 1 already had the address.",
        "Client 7 has no active row.",
    ]
    clients_df = warehouse.dim_clients.read()
    assert (
        rows_of(clients_df, "client_sk")[:2] == original_keys
        and warehouse.dim_clients.version() == 2
    )
    assert rows_of(
        clients_df, "scd_version", "scd_active", "scd_start", "scd_end", "address"
    ) == [
        *[(1, False, RUN_DATE, move_date, "Kade 1\n2000 Stad")] * 2,
        *[(2, True, move_date, clients.SCD_OPEN_END_DATE, " Plein 2 ")] * 2,
    ]
    assert rows_of(warehouse.fact_rides.read(), "client_sk") == original_keys[:1]
