"""Tests that high-cardinality aggregations stay correct with bounded task size as input grows."""

import random
import re
from collections import Counter

import pytest

from ridelake.analytics.stations import compute_inventory_requirements
from ridelake.operators.sizing import input_bytes
from ridelake.operators.totals import sum_by
from ridelake.sources.operational import Source
from ridelake.streaming.queries import stream_station_hourly_flow
from ridelake.warehouse.preview import build_preview_star
from ridelake.warehouse.reports import summary_cube
from tests.support import get_physical_plan, rows_of, override_conf, get_sql_rows
from tests.tables import (
    create_df,
    make_ride,
    make_rider,
    make_small_network,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(8)
    rides = [
        make_ride(
            ride_id,
            f"202{rng.randint(1, 2)}-05-0{rng.randint(1, 3)} 10:0{rng.randint(0, 2)}:0{ride_id % 3}",
            seconds=rng.choice([0, 1, 60, 4000]),
            startlockid=rng.randint(1, 3),
            endlockid=rng.choice([1, 2, 3, None]),
            subscriptionid=rng.randint(1, 400),
        )
        for ride_id in range(1500)
    ]
    tables = make_small_network(
        rides=rides,
        subscriptions=[{"subscriptionid": n, "userid": n} for n in range(400)],
        riders=[make_rider(n) for n in range(400)],
    )
    return write_tables(tmp_path_factory.mktemp("source"), **tables)


def force_small_scan_partitions(df):
    """Temporarily lower maxPartitionBytes so that scanning `df` yields one partition per core."""
    spark = df.sparkSession
    partition_bytes = input_bytes(df) // spark.sparkContext.defaultParallelism
    return override_conf(spark, "spark.sql.files.maxPartitionBytes", partition_bytes)


def get_fixed_partition_counts(df):
    """Return the partition count of each shuffle that AQE is not allowed to coalesce."""
    return [
        int(n)
        for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


def test_sum_by_is_exact_for_skewed_and_null_keys(spark):
    input_rows = [(n, [7, None, n][n % 3], n) for n in range(900)]
    df = create_df(spark, "id bigint, key bigint, value bigint", input_rows)
    expected = Counter()
    for _, key, value in input_rows:
        expected[key] += value
    with force_small_scan_partitions(df):
        assert dict(sum_by(df, ["key"], ["value"], row_id="id").collect()) == expected


def test_inventory_requirements_scale_partitions_with_input_size(spark, folder):
    source = Source.folder(spark, folder)
    with force_small_scan_partitions(source["rides"]):
        requirements_df = compute_inventory_requirements(source)
        partition_counts = get_fixed_partition_counts(requirements_df)
        assert (
            len(partition_counts) == 3
            and min(partition_counts) > 8 * spark.sparkContext.defaultParallelism
        )
        assert rows_of(requirements_df) == get_sql_rows(folder, "station_stock_needs")


def test_hourly_flow_is_written_and_read_with_bounded_task_size(
    spark, folder, written_plans
):
    with force_small_scan_partitions(Source.folder(spark, folder)["rides"]):
        flow_rows = rows_of(stream_station_hourly_flow(spark, folder))
    (plan,) = (plan for path, plan in written_plans.items() if "/counts/" in path)
    assert plan.count("REPARTITION_BY_NUM") == 2
    assert flow_rows == get_sql_rows(folder, "station_hourly_flow")


def test_cube_counts_clients_without_shuffling_expanded_rows(spark, folder):
    source = Source.folder(spark, folder)
    with force_small_scan_partitions(source["rides"]):
        cube_df = summary_cube(build_preview_star(source, source["weather_files"]))
        client_shuffles = re.findall(
            r"Exchange hashpartitioning\(.*clientid.*", get_physical_plan(cube_df)
        )
        assert len(client_shuffles) == len(get_fixed_partition_counts(cube_df)) == 2
        assert not any("subset" in shuffle for shuffle in client_shuffles)
        assert rows_of(cube_df) == get_sql_rows(folder, "ride_summary_cube")
