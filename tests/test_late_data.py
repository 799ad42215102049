"""Tests for late-arriving rider updates and weather, and for resuming interrupted runs."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from ridelake.cli import main
from ridelake.plans.warehouse import deliver_late, load_and_refresh, load_warehouse
from ridelake.sources.database import Transaction
from ridelake.sources.operational import Source, stream_table
from ridelake.sources.schemas import INPUT_SCHEMAS
from ridelake.sources.tables import VersionedOutput
from ridelake.streaming.warehouse import start_client_versions
from ridelake.warehouse import facts, queries, reports
from ridelake.warehouse.store import Warehouse
from tests.support import rows_of
from tests.tables import (
    create_arrow_table,
    change,
    make_ride,
    make_small_network,
    weather_file,
    write_tables,
)

RUN_DATE = date(2022, 1, 1)
RIDES = [make_ride(year, f"{year}-06-01 10:00") for year in (2019, 2020, 2021, 2022)]


def get_cities_by_ride(warehouse):
    joined_df = reports.join_facts_with_clients(warehouse.star(), "address")
    return {
        ride_sk: address.split()[-1]
        for ride_sk, address in rows_of(joined_df, "ride_sk", "address")
    }


@pytest.fixture
def stopping_after_each_step(monkeypatch):
    """Run a job again and again, stopping it after each new write that has a label."""
    original_save = VersionedOutput.save
    interrupted_labels = []

    def save_and_interrupt(output, writer, mode, label="", *args):
        is_new = label and not output.has(label)
        original_save(output, writer, mode, label, *args)
        if is_new:
            interrupted_labels.append(label)
            raise InterruptedError

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(VersionedOutput, "save", save_and_interrupt)
            while True:
                try:
                    return job(), len(interrupted_labels)
                except InterruptedError:
                    pass

    return run


def test_fact_client_keys_resolve_when_updates_stream_out_of_order(
    spark, source_of, tmp_path
):
    source = source_of(rides=RIDES)
    warehouse = load_warehouse(
        source, None, f"{tmp_path}/dw", RUN_DATE, rides_before=date(2020, 1, 1)
    )
    updates_dir = tmp_path / "rider_updates.parquet"
    updates_dir.mkdir()

    def stream_update(update_id, changed_at, city):
        arrow_table = create_arrow_table(
            INPUT_SCHEMAS["rider_updates"],
            [change(update_id, 1, changed_at, city=city)],
        )
        pq.write_table(arrow_table, updates_dir / f"{update_id}.parquet")
        updates_df = stream_table(spark, str(tmp_path), "rider_updates")
        start_client_versions(updates_df, source, warehouse).awaitTermination()

    stream_update(1, "2022-01-01", "Laat")
    stream_update(2, "2021-01-01", "Midden")
    facts.load_facts(warehouse, source)
    assert get_cities_by_ride(warehouse) == {
        2019: "Stad",
        2020: "Stad",
        2021: "Midden",
        2022: "Laat",
    }
    # Update 3 backdates the middle SCD version, and update 4 reverts the latest version.
    stream_update(3, "2020-01-01", "Midden")
    stream_update(4, "2022-01-01 12:00", "Midden")
    assert get_cities_by_ride(warehouse) == {
        2019: "Stad",
        2020: "Stad",
        2021: "Midden",
        2022: "Midden",
    }
    assert rows_of(warehouse.dim_clients.read(), "scd_version") == [(1,), (2,)]

    deliver_late(warehouse, source, None, None, "repair")
    assert get_cities_by_ride(warehouse) == {
        2019: "Stad",
        2020: "Midden",
        2021: "Midden",
        2022: "Midden",
    }
    fact_table = warehouse.fact_rides
    assert (
        fact_table.read()
        .join(warehouse.dim_clients.read(), "client_sk", "left_anti")
        .isEmpty()
    )
    assert fact_table.rejects().isEmpty() and fact_table.generation() == 0


def test_interrupted_refresh_matches_uninterrupted_refresh(
    source_of, tmp_path, stopping_after_each_step
):
    address_changes = [change(1, 1, "2021-01-01", city="Dorp")]
    source = source_of(
        rides=[*RIDES, make_ride(1, "2020-01-01", seconds=-1)],
        rider_updates=address_changes,
    )

    def refresh(name):
        warehouse = load_and_refresh(source, None, f"{tmp_path}/{name}", RUN_DATE)
        return [
            rows_of(df) for df in (*warehouse.star(), warehouse.fact_rides.rejects())
        ]

    expected = refresh("calm")
    assert stopping_after_each_step(lambda: refresh("rough")) == (expected, 4)
    assert list(map(len, expected[3:])) == [2, 4, 1]


def test_interrupted_restatement_resumes_and_redelivery_is_idempotent(
    spark, tmp_path, stopping_after_each_step
):
    tables = make_small_network(
        rides=RIDES[2:],
        rider_updates=[change(1, 1, "2021-01-01", city="Dorp")],
        weather_files=[weather_file("2000_2021-06-01_10h.json", "Rain")],
    )
    source_dir = write_tables(tmp_path / "in", **tables)
    warehouse = Warehouse(spark, f"{tmp_path}/dw")
    restated_df, _ = stopping_after_each_step(
        lambda: queries.restate_late_facts(spark, source_dir, target=warehouse.path)
    )
    assert rows_of(restated_df.drop("distance")) == [
        (2021, 1, 1, 2, "Kade 1\n2000 Dorp", 4, "Kade 1\n2000 Stad"),
        (2022, 4, 1, 2, "Kade 1\n2000 Dorp", 4, "Kade 1\n2000 Stad"),
    ]

    source = Source.folder(spark, source_dir)
    before = list(map(rows_of, warehouse.star()))
    deliver_late(
        warehouse, source, source["rider_updates"], source["weather_files"], "again"
    )
    assert list(map(rows_of, warehouse.star())) == before


def test_republish_updates_only_restated_facts(
    source_of, database, tmp_path, monkeypatch
):
    source = source_of(
        rides=RIDES,
        rider_updates=[change(1, 1, "2022-01-01", city="Dorp")],
        weather_files=[weather_file("2000_2020-06-01_10h.json", "Rain")],
    )
    warehouse = load_warehouse(source, None, str(tmp_path), RUN_DATE)
    command = ["publish", "--warehouse", warehouse.path, "--url", database.url]
    main(command)
    deliver_late(
        warehouse, source, source["rider_updates"], source["weather_files"], "late"
    )
    original_update = Transaction.update
    updated_keys = []

    def spy_update(self, table, key, df):
        if table == "fact_rides":
            updated_keys.append(rows_of(df, key))
        original_update(self, table, key, df)

    monkeypatch.setattr(Transaction, "update", spy_update)
    main(command)
    main(command)
    assert updated_keys == [[(2020,), (2022,)]]
    expected_df = facts.with_duration_in_micros(warehouse.fact_rides.read())
    assert rows_of(database.read("fact_rides")) == rows_of(expected_df)
