"""Test that a small fact load reads only the weather hours it needs, regardless of history size."""

from datetime import date

from ridelake.operators.sizing import input_bytes
from ridelake.plans.warehouse import load_dimensions
from ridelake.sources.tables import TableWithQuarantine
from ridelake.warehouse.facts import load_facts
from ridelake.warehouse.store import WEATHER_REPORTS_SCHEMA, Warehouse
from ridelake.warehouse.weather import (
    UNKNOWN_SK,
    ingest_weather,
    read_reports_for_rides,
    parse_valid_reports,
)
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    rows_of,
    count_rows_read,
    override_conf,
)
from tests.tables import create_df, make_ride, weather_file


def make_rainy_day_files(spark, day):
    files = [
        weather_file(f"2000_2024-01-{day:02d}_{hour:02d}h.json", "Rain")
        for hour in range(24)
    ]
    # Add a synthetic malformed file.
    rows = [(file["file_name"], file["body"]) for file in files] + [
        (f"broken{day}", "")
    ]
    return create_df(spark, "file_name string, body string", rows)


def test_compacts_batches_and_prunes_unneeded_hours(spark, source_of, tmp_path):
    start_times = ["2024-01-09 23:59", "2024-01-11 00:00"]
    source = source_of(
        rides=[make_ride(ride_id, start) for ride_id, start in enumerate(start_times)]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    reports_table = warehouse.weather_reports
    load_dimensions(warehouse, source, None, date(2024, 1, 1), whole_days=True)
    for day in range(1, 11):
        ingest_weather(reports_table, make_rainy_day_files(spark, day))
    assert (
        len(reports_table.folders()),
        reports_table.read().count(),
        reports_table.rejects().count(),
    ) == (3, 240, 10)

    with override_conf(spark, BROADCAST_THRESHOLD_KEY, input_bytes(source["rides"])):
        assert (
            count_rows_read(
                read_reports_for_rides(reports_table.read(), source["rides"])
            )
            == 24
        )
        load_facts(warehouse, source)
    facts_df = warehouse.fact_rides.read()
    assert rows_of(facts_df, "ride_sk", "weather_sk") == [(0, 1), (1, UNKNOWN_SK)]


def test_reads_reports_stored_without_hour_number(spark, tmp_path):
    reports_table = Warehouse(spark, str(tmp_path)).weather_reports
    legacy_table = TableWithQuarantine(
        spark, reports_table.path, WEATHER_REPORTS_SCHEMA, {"file_name": "string"}
    )
    legacy_table.append(parse_valid_reports(make_rainy_day_files(spark, 1)))
    rides_df = create_df(
        spark,
        "starttime timestamp_ntz",
        [(make_ride(1, "2024-01-01 08:00")["starttime"],)],
    )
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, input_bytes(rides_df)):
        assert read_reports_for_rides(reports_table.read(), rides_df).count() == 24
