"""Tests for scans and shuffles in physical plans when dimensions are too large to broadcast."""

import re
from datetime import date

import pytest

from ridelake.cli import QUERIES
from ridelake.plans.warehouse import load_dimensions
from ridelake.sources.operational import Source
from ridelake.warehouse.facts import load_facts
from ridelake.warehouse.store import Warehouse
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("no_broadcast")


def find_scans(plan, table):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


@pytest.mark.parametrize(
    "query, table, pushed",
    [
        ("distance_in_periods", "rides", "GreaterThanOrEqual(starttime,2021-07-01"),
        ("destination_districts", "station_locks", "EqualTo(stationid,1)"),
        ("client_history", "rider_updates", "EqualTo(userid,1)"),
        ("client_history", "subscriptions", "EqualTo(userid,1)"),
    ],
)
def test_query_filters_are_pushed_down_to_scan(spark, data_dir, query, table, pushed):
    plan = get_physical_plan(QUERIES[query](spark, data_dir))
    assert any(
        pushed in scan.partition("PushedFilters")[2] for scan in find_scans(plan, table)
    )


def test_fact_load_samples_once_and_joins_subscription_and_client_in_one_shuffle(
    spark, data_dir, tmp_path, written_plans
):
    source = Source.folder(spark, data_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    load_dimensions(warehouse, source, source["weather_files"], date(2022, 1, 1))
    written_plans.clear()
    load_facts(warehouse, source)

    sample_plan, facts_plan = (
        plan for path, plan in written_plans.items() if "/settled/" not in path
    )
    assert len(find_scans(sample_plan, "rides")) == 1
    # The joins above the first scan in the plan are the ones that process the full ride records.
    join_keys = re.findall(
        r"SortMergeJoin \[(?:coalesce\()?([a-z]+)", facts_plan.partition("FileScan")[0]
    )
    assert join_keys == [
        "date",
        "zipcode",
        "startlockid",
        "endlockid",
        "subscriptionid",
    ]


def test_report_scans_rides_once_and_materializes_only_a_sample(
    spark, data_dir, written_plans
):
    assert (
        len(
            find_scans(
                get_physical_plan(QUERIES["cancellation_effect"](spark, data_dir)),
                "rides",
            )
        )
        == 1
    )
    assert len(written_plans) == 1 and "fact_rides" not in "".join(written_plans)


def test_export_scans_rides_once(spark, data_dir, written_plans):
    QUERIES["export_ride_documents"](spark, data_dir)
    (plan,) = written_plans.values()
    assert len(find_scans(plan, "rides")) == 1
