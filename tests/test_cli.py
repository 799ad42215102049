"""End-to-end tests for the command-line interface."""

import json
import shlex
import uuid
from datetime import date

import pytest

from ridelake.cli import main
from ridelake.documents.collection import Collection
from ridelake.graph.extracts import EXTRACT_SCHEMAS
from ridelake.graph.store import GraphStore
from tests.support import rows_of, count_rows_read
from tests.tables import make_ride, make_small_network, weather_file, write_tables


def run(base_dir, *commands):
    """Run CLI commands, replacing ``@`` with ``base_dir``."""
    for command in commands:
        main([arg.replace("@", str(base_dir)) for arg in shlex.split(command)])


def run_cli_command(spark, base_dir, command, *columns):
    """Run a CLI command and return its output rows."""
    output_path = f"{base_dir}/{uuid.uuid4()}"
    run(base_dir, f"{command} --output {output_path}")
    return rows_of(spark.read.parquet(output_path), *columns)


def test_check_and_correct_a_stored_warehouse(spark, tmp_path):
    rides = [
        make_ride(1, "2024-01-01 10:00"),
        make_ride(2, "2024-01-01 11:00", subscriptionid=9),
    ]
    write_tables(tmp_path / "in", **make_small_network(rides=rides))
    correct_client_command = (
        "correct-client --warehouse @/dw --address 'Plein 2' --clientid"
    )
    run(
        tmp_path,
        "warehouse --source @/in --target @/dw",
        f"{correct_client_command} 1",
        f"{correct_client_command} 7",
    )

    def run_check(subcommand, *columns):
        return run_cli_command(
            spark, tmp_path, f"check {subcommand} --warehouse @/dw", *columns
        )

    traced_rides = run_check("rides --source @/in --zipcode 2000 --day 2024-01-01")
    assert traced_rides == [(1, 4, 1, 1), (2, None, None, None)]
    assert run_check("facts --weather-sk 4 --zipcode 2000") == traced_rides[:1]
    assert run_check("ride --rideid 1", "clientid", "reason") == [(1, None)]
    assert run_check("ride --rideid 2", "clientid", "reason") == [
        (None, "no_subscription")
    ]
    assert run_check("months") == [(date(2024, 1, 1), 1, 1, 0)]
    assert run_check("client --clientid 1 --active-only", "scd_version", "address") == [
        (1, "Plein 2")
    ]
    assert (
        run_cli_command(
            spark, tmp_path, "query client_history --tables @/in --clientid 7"
        )
        == []
    )


def test_search_collection_after_two_imports(spark, tmp_path):
    for n in (1, 2):
        times = {
            "starttime": f"2024-0{n}-01T10:00:00",
            "endtime": f"2024-0{n}-01T1{n}:00:00",
        }
        (tmp_path / f"in{n}").mkdir()
        (tmp_path / f"in{n}" / f"{n}.json").write_text(
            json.dumps([{"rideid": n, **times}])
        )
        run(tmp_path, f"import-documents --files @/in{n} --target @/rides")

    def run_search(subcommand, column="rideid"):
        return run_cli_command(
            spark, tmp_path, f"search {subcommand} --collection @/rides", column
        )

    assert run_search("period --start 2024-01-01 --end 2024-02-01T10:00 --limit 5") == [
        (1,)
    ]
    assert run_search("long-rides --milliseconds 3600000") == [(2,)]
    assert run_search("bike-type --description E-Bike") == []
    assert run_search("startpoints", "ride_count") == [(2,)]
    january_df = Collection(spark, f"{tmp_path}/rides").on_days(
        date(2024, 1, 1), date(2024, 1, 31)
    )
    assert count_rows_read(january_df) == 1


def test_query_a_stored_graph(spark, tmp_path):
    write_tables(
        tmp_path / "in", **make_small_network(rides=[make_ride(1, "2024-01-01 10:00")])
    )
    run(tmp_path, "graph --source @/in --target @/graph")

    def query_graph(subcommand):
        return run_cli_command(spark, tmp_path, f"paths {subcommand} --graph @/graph")

    assert query_graph("top-vehicles --limit 3") == [("1", 1)]
    assert query_graph("destinations --station-id 1 --start 10:00 --end 11:00") == [
        ("E", 1)
    ]
    assert query_graph("idle-vehicles --now 2024-01-03T11:10 --limit 3") == [
        ("1", "2", 0, 2, 1, 60)
    ]


def test_stage_build_and_report(spark, tmp_path):
    write_tables(
        tmp_path / "source",
        **make_small_network(rides=[make_ride(1, "2024-01-01 10:30")]),
    )
    report = weather_file("2000_2024-01-01_10h.json", "Rain")
    (tmp_path / "weather").mkdir()
    (tmp_path / "weather" / report["file_name"]).write_text(report["body"])

    run(
        tmp_path,
        "stage --source @/source --target @/copy",
        "warehouse --source staged:@/copy --weather @/weather --target @/dw --run-date 2024-02-01",
        "report rides_by_weather --warehouse @/dw --output @/report",
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/report")) == [(1, "onaangenaam", 1)]


def test_ingests_late_arriving_weather_and_restates_affected_month(
    spark, tmp_path, capsys
):
    def write_weather_folder(day, condition):
        report = weather_file(f"2000_{day}_10h.json", condition)
        (tmp_path / "feed" / day).mkdir(parents=True)
        (tmp_path / "feed" / day / report["file_name"]).write_text(report["body"])
        (tmp_path / "feed" / day / "_SUCCESS").touch()

    rides = [make_ride(month, f"2024-0{month}-01 10:30") for month in (1, 2)]
    write_tables(tmp_path / "in", **make_small_network(rides=rides))
    write_weather_folder("2024-02-01", "Clouds")
    run(tmp_path, "warehouse --source @/in --weather-folders @/feed --target @/dw")
    write_weather_folder("2024-01-01", "Rain")
    run(tmp_path, "weather --folders @/feed --warehouse @/dw")
    run(tmp_path, "restate --source @/in --warehouse @/dw --run-id late")
    assert (
        capsys.readouterr().out
        == "New folders: 2024-01-01\nRewritten months: 2024-01\n"
    )
    weather_keys = run_cli_command(
        spark, tmp_path, "report rides_by_weather --warehouse @/dw", "weather_sk"
    )
    assert weather_keys == [(1,), (3,)]


def test_loads_new_rides_directly_into_published_database(spark, tmp_path, database):
    rides = [
        make_ride(1, "2024-01-01 10:00"),
        make_ride(2, "2024-01-01 11:00"),
        make_ride(3, None),
    ]
    write_tables(tmp_path / "old", **make_small_network(rides=rides[:1]))
    write_tables(tmp_path / "new", **make_small_network(rides=rides))
    run(tmp_path, "warehouse --source @/old --target @/dw")
    run(tmp_path, f"publish --warehouse @/dw --url {database.url}")
    with pytest.raises(SystemExit, match="both databases"):
        run(tmp_path, "load-database --source @/new")
    rejected_rows = run_cli_command(
        spark, tmp_path, f"load-database --source @/new --url {database.url}"
    )
    assert rejected_rows == [(3, "missing_time")]
    assert rows_of(database.read("fact_rides"), "ride_sk", "load_run") == [
        (1, 1),
        (2, 2),
    ]


def test_stream_reloads_newer_rides_after_warehouse_reset(spark, tmp_path):
    write_tables(
        tmp_path / "old", **make_small_network(rides=[make_ride(1, "2024-01-01 10:00")])
    )
    write_tables(
        tmp_path / "new", **make_small_network(rides=[make_ride(2, "2024-03-01 09:00")])
    )
    build_command = "warehouse --source @/old --target @/dw --calendar-until 2024-03-01"
    stream_command = "stream rides --tables @/new --warehouse @/dw"
    months_sql = "SELECT ride_sk, month FROM fact_rides JOIN dim_date USING (date_sk)"
    run(
        tmp_path,
        build_command,
        stream_command,
        f"{build_command} --reset",
        stream_command,
    )
    run(tmp_path, f"sql '{months_sql}' --warehouse @/dw --output @/months")
    assert rows_of(spark.read.parquet(f"{tmp_path}/months")) == [(1, 1), (2, 3)]


@pytest.mark.parametrize(
    "command",
    [
        "report lock_usage --warehouse @/typo",
        "warehouse --source staged:@/typo --target @/dw",
    ],
)
def test_missing_path_raises_file_not_found(spark, tmp_path, command):
    with pytest.raises(FileNotFoundError, match="typo"):
        run(tmp_path, command)


def test_import_extracts_with_crlf_line_endings(spark, tmp_path):
    records = {"locks.csv": ["01,7,"], "rides.csv": ["5,,,01,1,,"]}
    for name, schema in EXTRACT_SCHEMAS.items():
        lines = [schema.header, *records.get(name, [])]
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    target = f"{tmp_path}/graph"
    main(
        [
            "import-extracts",
            "--files",
            str(tmp_path),
            "--target",
            target,
            "--delivery",
            "monday",
        ]
    )
    rides_df = GraphStore(spark, target).rides.read()
    assert rows_of(rides_df, "ride_id", "start_lock_id", "end_lock_id") == [
        ("5", "01", None)
    ]


def test_list_and_show_a_query(spark, data_dir, capsys):
    main(["list"])
    assert "top_vehicles: The most used vehicles." in capsys.readouterr().out
    main(["query", "station_zipcodes", "--tables", data_dir])
    assert "2660" in capsys.readouterr().out
