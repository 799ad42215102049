"""Tests for aggregating hourly weather reports into periods."""

from datetime import datetime

from ridelake.warehouse.weather import pack_weather_periods
from tests.support import get_physical_plan
from tests.tables import create_df


def test_shuffles_once_and_preserves_duplicate_reports(spark):
    reports = [
        ("2000", datetime(2021, 3, 1, hour), sk)
        for hour, sk in [(1, 1), (2, 2), (2, 3)]
    ]
    periods_df = pack_weather_periods(
        create_df(
            spark,
            "zipcode string, hour_start timestamp_ntz, weather_sk bigint",
            reports,
        )
    )
    assert get_physical_plan(periods_df).count("Exchange") == 1
    assert sorted(sorted(row.by_hour.values()) for row in periods_df.collect()) == [
        [1, 2],
        [3],
    ]
