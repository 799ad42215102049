"""Tests for staged rides: partition pruning by month and bucketed joins with subscriptions."""

import random
import re
from collections import Counter
from datetime import date

import pytest

from ridelake.analytics.demand import get_rides_from_zipcode
from ridelake.operators.sizing import input_bytes
from ridelake.plans.staging import stage_source
from ridelake.plans.warehouse import load_warehouse
from ridelake.sources.buckets import BUCKET_BYTES_SETTING
from ridelake.sources.links import rides_with_user
from ridelake.sources.operational import Source
from ridelake.sources.staging import StagedSource, stage_rides
from ridelake.sources.tables import VersionedOutput
from ridelake.warehouse.dates import build_ride_calendar
from ridelake.warehouse.preview import build_preview_star
from ridelake.warehouse.reports import distance_in_periods
from tests.support import (
    count_table_files_read,
    get_physical_plan,
    rows_of,
    override_conf,
)
from tests.tables import make_ride, make_rider, make_small_network, write_tables

NUM_BUCKETS = 4


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    """Build six months of skewed rides: a third share one subscription and a sixth have none."""
    rng = random.Random(3)
    rides = [
        make_ride(
            rng.getrandbits(60),
            f"2021-{rng.randint(1, 6):02d}-{rng.randint(1, 28):02d} {rng.choice(['00', '23'])}:00",
            subscriptionid=rng.choice([1, 1, None, *rng.choices(range(2, 220), k=3)]),
        )
        for _ in range(3000)
    ]
    tables = make_small_network(
        rides=[*rides, make_ride(1, None)],
        subscriptions=[
            {"subscriptionid": n, "userid": n // 2 + 1} for n in range(1, 200)
        ],
        riders=[make_rider(n) for n in range(90)],
    )
    return Source.folder(
        spark, write_tables(tmp_path_factory.mktemp("source"), **tables)
    )


@pytest.fixture(scope="module")
def staged(original, tmp_path_factory):
    return stage_source(
        original, str(tmp_path_factory.mktemp("copy") / "it's here"), NUM_BUCKETS
    )


def test_staging_preserves_rows_and_leaves_no_permanent_catalog_tables(
    spark, original, staged
):
    for name in ("rides", "subscriptions"):
        assert rows_of(staged[name]) == rows_of(original[name])
    staged.rides_and_subscriptions()
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_rides_join_subscriptions_without_shuffle(original, staged, no_broadcast):
    joined_df = rides_with_user(staged, "left")
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "Exchange" not in get_physical_plan(joined_df)
    expected_df = rides_with_user(original, "left")
    assert rows_of(joined_df, *expected_df.columns) == rows_of(expected_df)


def test_default_bucket_count_bounds_join_partition_size(spark, original, tmp_path):
    with override_conf(
        spark, BUCKET_BYTES_SETTING, input_bytes(original["rides"]) // 8
    ):
        stage_rides(original, str(tmp_path))
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined_df = rides_with_user(StagedSource(spark, str(tmp_path)), "left")
        rows_per_partition = Counter(
            rows_of(joined_df.selectExpr("spark_partition_id()"))
        )
    assert (
        rows_per_partition.total() == 3001
        and max(rows_per_partition.values()) < 3001 / 4
    )


def test_skewed_subscriptions_are_salted_across_buckets(staged):
    bucket_expr = r"regexp_extract(input_file_name(), '_(\\d{5})\\.')"
    assignments = rows_of(staged["rides"].selectExpr("subscriptionid", bucket_expr))
    assert (
        max(Counter(bucket for _, bucket in assignments).values())
        < 1.5 * len(assignments) / NUM_BUCKETS
    )
    bucket_counts = Counter(subscription for subscription, _ in set(assignments))
    assert {
        subscription
        for subscription, num_buckets in bucket_counts.items()
        if num_buckets > 1
    } == {1, None}


def test_fact_load_does_not_shuffle_rides_for_client_lookup(
    original, staged, tmp_path, no_broadcast, written_plans
):
    facts_df = load_warehouse(
        staged, None, str(tmp_path), date(2022, 1, 1)
    ).fact_rides.read()
    (plan,) = (
        plan for folder, plan in written_plans.items() if "/fact_rides/" in folder
    )
    join_subplan = re.search(
        r"SortMergeJoin \[subscriptionid.*?FileScan", plan, re.DOTALL
    )[0]
    assert "subscription_salt" in join_subplan and "Exchange" not in join_subplan
    columns = ("ride_sk", "date_sk", "clientid", "distance")
    assert rows_of(facts_df, *columns) == rows_of(
        build_preview_star(original).fact_rides, *columns
    )


def test_single_day_query_scans_only_its_month_partition(original, staged):
    actual_df, expected_df = (
        get_rides_from_zipcode(s, "2000", date(2021, 3, 1)) for s in (staged, original)
    )
    assert rows_of(actual_df) == rows_of(expected_df) != []
    assert count_table_files_read(actual_df, "rides") == NUM_BUCKETS


def test_period_report_scans_only_matching_and_first_and_last_partitions(
    original, staged
):
    periods = [(date(2021, 2, 20), date(2021, 3, 5))]
    actual_df, expected_df = (
        distance_in_periods(build_preview_star(source, periods=periods), periods)
        for source in (staged, original)
    )
    assert rows_of(actual_df) == rows_of(expected_df)
    assert count_table_files_read(actual_df, "rides") == 2 * NUM_BUCKETS
    assert count_table_files_read(staged.outermost_rides(), "rides") == 2 * NUM_BUCKETS


def test_calendar_filter_uses_dynamic_partition_pruning(original, staged):
    dates_df = build_ride_calendar(original["rides"]).filter(
        "month_name = 'May' AND weekday = 'Sunday'"
    )
    actual_df = staged.on_dates(dates_df)["rides"]
    assert rows_of(actual_df) == rows_of(original.on_dates(dates_df)["rides"]) != []
    assert (
        "dynamicpruning" in get_physical_plan(actual_df)
        and count_table_files_read(actual_df, "rides") == NUM_BUCKETS
    )


def test_tables_from_different_staging_runs_are_not_joined_on_salt(
    spark, original, tmp_path, monkeypatch
):
    stage_rides(original, str(tmp_path), buckets=1)
    original_save = VersionedOutput.save

    def save_only_rides(output, *args):
        if not output.path.endswith("/rides"):
            raise InterruptedError
        original_save(output, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedOutput, "save", save_only_rides)
        stage_rides(original, str(tmp_path), buckets=2)
    actual_df, expected_df = (
        rides_with_user(s) for s in (StagedSource(spark, str(tmp_path)), original)
    )
    assert rows_of(actual_df, "rideid", "userid") == rows_of(
        expected_df, "rideid", "userid"
    )
