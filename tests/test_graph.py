"""Tests for property graph loading and path queries."""

from datetime import datetime, time

import pytest

from ridelake.graph import loading, paths
from ridelake.graph.extracts import (
    EXTRACT_SCHEMAS,
    export_extracts,
    read_exported_records,
    read_extract,
)
from ridelake.graph.store import Graph, GraphStore
from ridelake.plans.graph import build_graph, load_delivery
from ridelake.sources.operational import Source
from tests.support import rows_of, override_conf
from tests.tables import create_df, make_ride


def stage_and_load(store, delivery_name, **lines_by_extract):
    """Stage and load a delivery of CSV lines, keyed by extract name without the extension."""
    lines = [
        (f"{extract}.csv", line)
        for extract, extract_lines in lines_by_extract.items()
        for line in extract_lines
    ]
    numbered_lines = [(lineid, *line) for lineid, line in enumerate(lines)]
    lines_df = create_df(
        store.spark, "lineid bigint, file_name string, line string", numbered_lines
    )
    store.delivery(delivery_name).stage_lines(lines_df)
    load_delivery(store, delivery_name)


def test_later_deliveries_add_edges_and_rides_without_overwriting_nodes(
    spark, tmp_path
):
    store = GraphStore(spark, str(tmp_path))
    ride_line = "1,2024-01-01 08:30:00,,a,a,v,nobody"
    stage_and_load(
        store,
        "first",
        stations=["1,,,old,,,,W,,,,"],
        locks=["a,1,", "b,2,"],
        rides=[ride_line],
    )
    stations = ["1,,,new,,,,W,,,,", "2,,,new,,,,E,,,,"]
    stage_and_load(
        store,
        "second",
        stations=stations,
        locks=["a,2,5"],
        vehicles=["v,,,,"],
        rides=[ride_line],
    )
    load_delivery(store, "second")

    assert rows_of(store.stations.read(), "station_id", "type") == [
        ("1", "old"),
        ("2", None),
    ]
    assert rows_of(store.locks.read()) == [("a", None), ("b", None)]
    assert rows_of(store.lock_stations.read()) == [("a", "1"), ("a", "2"), ("b", "2")]
    assert rows_of(store.ride_edges("USES"), "delivery", "target") == [("second", "v")]
    assert rows_of(store.ride_edges("INITIATED_BY")) == []
    # Both rides return to lock a, so their paths can only continue along its edge to station 2.
    assert rows_of(
        paths.destination_districts(store.graph(), "1", time(8), time(9))
    ) == [("E", 2)]


def test_load_users_raises_on_duplicate_user_id(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    users_df = create_df(
        spark, ", ".join(f"{name} string" for name in store.users.schema), [("1",)] * 2
    )
    store.users.append(users_df)
    with pytest.raises(loading.DuplicateNodeError):
        loading.load_users(store, users_df.selectExpr("*", "1 AS lineid"))


def test_csv_files_are_validated_like_staged_lines(spark, tmp_path):
    # The invalid records are synthetic.
    lines = ['07,"",,"a ""b""\nc\\",', ",x,,,", "2,,,,noon", "3,too,few"]
    file = tmp_path / "vehicles.csv"
    file.write_text("\n".join([EXTRACT_SCHEMAS["vehicles.csv"].header, *lines]) + "\n")
    rows = read_extract(spark, "vehicles.csv", str(file)).orderBy("lineid").collect()

    assert [row.line for row in rows] == lines
    assert [row.reason for row in rows] == [
        None,
        "missing_key",
        "bad_time",
        "malformed",
    ]
    assert rows[0][2:6] == ("07", "", None, 'a "b"\nc\\')


def test_graph_built_from_csv_matches_source_after_restart(spark, data_dir, tmp_path):
    source = Source.folder(spark, data_dir)
    build_graph(
        source.replace(rides=source["rides"].filter("rideid < 1000")), str(tmp_path)
    )
    for _ in range(2):
        store = build_graph(source, str(tmp_path), run_id="second")

    text_columns = ["type", "street", "number", "zipcode", "gpscoord", "additionalinfo"]
    stations_with_district_df = source["stations"].filter("district IS NOT NULL")
    expected = rows_of(
        stations_with_district_df.selectExpr("string(stationid)", *text_columns)
    )
    assert set(expected) <= set(rows_of(store.stations.read()))
    assert store.rides.read().count() == source["rides"].count()
    for query in (
        lambda graph: paths.top_vehicles(graph, 50),
        lambda graph: paths.district_connections(graph, 50),
        lambda graph: paths.idle_vehicles(graph, datetime(2024, 1, 1), 50),
    ):
        assert query(store.graph()).collect() == query(Graph.over(source)).collect()


def test_destination_districts_exclude_returns_to_same_lock(source_of):
    rides = [
        make_ride(1, "2024-01-01 08:30", endlockid=1),
        make_ride(2, "2024-01-01 08:30", endlockid=2),
        make_ride(3, "2024-01-01 09:00"),
    ]
    graph = Graph.over(source_of(rides=rides))
    assert rows_of(paths.destination_districts(graph, "1", time(8), time(9))) == [
        ("W", 1)
    ]


def test_idle_vehicle_ranking_ignores_months_unless_total_elapsed_is_set(source_of):
    rides = [
        make_ride(1, "2024-01-01", seconds=0),
        make_ride(2, "2024-01-21", seconds=0, vehicleid=2),
        make_ride(3, "2024-01-01", vehicleid=3),
        make_ride(4, "2024-02-01", seconds=None, vehicleid=3),
    ]
    graph = Graph.over(
        source_of(rides=rides, vehicles=[{"vehicleid": n} for n in (1, 2, 3)])
    )
    now = datetime(2024, 2, 10, 2, 30)
    expected = [("2", "2", 0, 20, 2, 150), ("1", "2", 1, 9, 2, 150)]
    assert paths.idle_vehicles(graph, now, 10).collect() == expected
    assert (
        paths.idle_vehicles(graph, now, 10, total_elapsed=True).collect()
        == expected[::-1]
    )


def test_multiline_records_round_trip_across_input_splits(spark, source_of, tmp_path):
    header = EXTRACT_SCHEMAS["stations.csv"].header
    notes = [
        "\n",
        "a\r\nb\r",
        '"\n"\n\n',
        f"\n{header}\n",
        "7,like,a,record\n" * 400,
    ] * 3
    stations = [
        {"stationid": n, "additionalinfo": note} for n, note in enumerate(notes)
    ]
    folders = export_extracts(source_of(stations=stations), str(tmp_path))
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", 1000):
        records_df = read_exported_records(spark, folders).filter(
            "file_name = 'stations.csv'"
        )
        actual = rows_of(records_df, "id", "record")
    escaped_notes = [note.replace('"', '""') for note in notes]
    assert actual == [
        (n, f'{n},,,,,,,,,"{note}",,') for n, note in enumerate(escaped_notes)
    ]


def test_special_strings_round_trip_through_extracts(source_of, tmp_path):
    districts = ["", "\\N", "\uffff"]
    stations = [
        {"stationid": n, "district": name} for n, name in enumerate([*districts, None])
    ]
    store = build_graph(source_of(stations=stations), str(tmp_path))
    assert [name for (name,) in rows_of(store.districts.read())] == districts
