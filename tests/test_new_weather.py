"""Tests for re-ingesting a large batch of weather files."""

from ridelake.warehouse.store import Warehouse
from ridelake.warehouse.weather import ingest_weather
from tests.large_network import BROADCAST_THRESHOLD_BYTES
from tests.support import BROADCAST_THRESHOLD_KEY, rows_of, override_conf
from tests.tables import create_df, weather_file


def test_reingesting_weather_files_avoids_shuffle(spark, tmp_path, written_plans):
    files = [
        tuple(weather_file(f"{n}_2021-03-01_10h.json").values()) for n in range(20_000)
    ]
    reports = Warehouse(spark, str(tmp_path)).weather_reports
    ingest_weather(
        reports, create_df(spark, "file_name string, body string", files[2:])
    )
    written_plans.clear()
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, BROADCAST_THRESHOLD_BYTES):
        ingest_weather(
            reports, create_df(spark, "file_name string, body string", files)
        )
    assert rows_of(reports.since(1), "zipcode") == [("0",), ("1",)]
    (plan,) = (plan for plan in written_plans.values() if "body" in plan)
    assert "Exchange hashpartitioning" not in plan
