"""Tests for how often a fact load shuffles rides and which columns it shuffles."""

from datetime import datetime, timedelta

from ridelake.functions.times import HOUR, time_bucket_start, time_bucket
from ridelake.operators.joins import LookupChain, lookup, materialize_if_small
from ridelake.operators.sizing import input_bytes
from ridelake.warehouse import facts
from ridelake.warehouse.preview import build_preview_key_lookups
from ridelake.warehouse.weather import pack_weather_periods, with_weather
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    get_physical_plan,
    rows_of,
    override_conf,
)
from tests.tables import create_df, make_ride, weather_file


def get_columns_shuffled_with(df, key):
    """Return the names of all columns that are shuffled together with ``key``."""
    with override_conf(df.sparkSession, "spark.sql.adaptive.enabled", False):
        stack = [df.select("*")._jdf.queryExecution().executedPlan()]
    shuffled_columns = set()
    while stack:
        node = stack.pop()
        stack.extend(map(node.children().apply, range(node.children().size())))
        if node.nodeName() == "Exchange" and key in (
            columns := set(node.schema().fieldNames())
        ):
            shuffled_columns |= columns
    return shuffled_columns


def test_ride_lookups_do_not_shuffle_redundant_columns(source_of, no_broadcast):
    report = weather_file("2000_2021-03-28_02h.json", "Rain")
    source = source_of(rides=[make_ride(1, "2021-03-28 02:30")], weather_files=[report])
    key_lookups = build_preview_key_lookups(source, source["weather_files"])
    key_lookups = key_lookups._replace(dates=key_lookups.dates.hint("broadcast"))
    validated_df = facts.validate_rides(
        facts.resolve_ride_keys(source["rides"], key_lookups)
    )
    shuffled_columns = get_columns_shuffled_with(validated_df, "rideid")
    assert "duration" in shuffled_columns and not shuffled_columns & {
        "starttime",
        "endtime",
        "end_point",
        "km",
    }
    expected = (datetime(2021, 3, 28, 2), timedelta(minutes=10), 1, None)
    assert rows_of(validated_df, "hour_start", "duration", "weather_sk", "reason") == [
        expected
    ]


def test_broadcasts_small_table_derived_from_large_input(spark):
    notes_df = create_df(
        spark, "key bigint, note string", [(n % 50, f"{n**7}") for n in range(20_000)]
    )
    lookup_df = notes_df.groupBy("key").count()
    input_df = spark.range(10**5).selectExpr("id", "id % 50 AS key")
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, input_bytes(notes_df) // 4):
        joined_df = lookup(
            input_df, materialize_if_small(lookup_df), "key", row_id="id"
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)
        assert joined_df.filter("count = 400").count() == 10**5


def test_packing_weather_reduces_rows_and_preserves_hourly_lookups(spark, no_broadcast):
    hours = [datetime(1969, 12, 1) + timedelta(hours=n) for n in range(2000)]
    weather_sk_by_hour = {hour: n % 3 + 1 for n, hour in enumerate(hours) if n % 7}
    reports = [("2000", *item) for item in weather_sk_by_hour.items()] + [
        ("2100", hours[0], 1)
    ]
    periods_df = pack_weather_periods(
        create_df(
            spark,
            "zipcode string, hour_start timestamp_ntz, weather_sk bigint",
            reports,
        )
    )
    assert periods_df.count() <= 5

    ride_starts = [("2000", hour + timedelta(minutes=59)) for hour in hours]
    rides_df = create_df(spark, "zipcode string, at timestamp_ntz", ride_starts)
    rides_df = rides_df.withColumn("hour", time_bucket("at", HOUR))
    joined_df = with_weather(
        rides_df,
        periods_df,
        "sk",
        LookupChain(rides_df, "hour"),
        via=lambda origin: origin,
    )
    expected = [(hour, weather_sk_by_hour.get(hour)) for hour in hours]
    assert rows_of(joined_df.select(time_bucket_start("hour", HOUR), "sk")) == expected


def test_filter_new_rides_prunes_coordinate_columns(spark, source_of, written_plans):
    source = source_of(
        rides=[make_ride(n, "2021-03-01 10:00", startpoint="(1,2)") for n in (1, 2)]
    )
    new_rides_df = facts.filter_new_rides(
        source, create_df(spark, "ride_sk bigint", [(1,)])
    )["rides"]
    assert rows_of(new_rides_df, "rideid") == [(2,)]
    (plan,) = written_plans.values()
    assert "startpoint" not in plan and "endpoint" not in plan
