"""Tests that fact restatements touch only affected months and loads only matching ID buckets."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ridelake.plans.warehouse import load_warehouse
from ridelake.sources.buckets import BUCKET_BYTES_SETTING, BucketPruner, bucket_count
from ridelake.sources.tables import TableWithQuarantine
from ridelake.warehouse import reports
from ridelake.warehouse.fact_table import FACT_RIDES_SCHEMA, FactTable
from ridelake.warehouse.facts import load_facts
from ridelake.warehouse.weather import ingest_weather
from tests.support import rows_of, override_conf
from tests.tables import change, create_df, make_ride

JANUARY, FEBRUARY, MARCH, APRIL = MONTHS = [
    date(2021, month, 1) for month in (1, 2, 3, 4)
]


def make_facts(ids_df):
    """Build synthetic facts across three months, with every tenth ride marked as rejected."""
    overrides = {
        "ride_sk": "id",
        "weather_sk": "4",
        "hour_start": "make_timestamp_ntz(2021, int(id % 3) + 1, 1, 8, 0, 0)",
        "reason": "IF(id % 10 = 0, 'no_client', NULL)",
    }
    column_exprs = dict.fromkeys(FACT_RIDES_SCHEMA, "NULL") | overrides
    return ids_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def list_month_folders(table):
    return sorted(folder.name for folder in Path(table.path).glob("*/section=facts/*"))


@pytest.fixture
def facts(spark, tmp_path):
    return FactTable(spark, str(tmp_path / "odd [name]"))


@pytest.fixture
def months_asked_for(monkeypatch):
    """Record the months read through ``FactTable.by_month``, with None marking a full scan."""
    original_by_month = FactTable.by_month
    requested_months = set()

    def spy_by_month(table, months=None):
        requested_months.update([None] if months is None else months)
        return original_by_month(table, months)

    monkeypatch.setattr(FactTable, "by_month", spy_by_month)
    return requested_months


def test_replace_months_is_atomic(spark, facts):
    facts.append(make_facts(spark.range(30)))
    snapshot_df = facts.read()
    original_rows = rows_of(facts.read())
    selected_months_df = facts.by_month([JANUARY, MARCH])
    failing_expr = F.expr("IF(month(hour_start) = 3, raise_error('disk on fire'), 1)")
    with pytest.raises(Exception, match="disk on fire"):
        facts.replace_months(selected_months_df.withColumn("weather_sk", failing_expr))
    # Simulate a write interrupted mid-commit, which leaves only some month partitions in place.
    Path(facts.path, "00000002-append-0000aaaa/section=facts/part=2021-01-01r1").mkdir(
        parents=True
    )
    assert rows_of(facts.read()) == original_rows

    facts.replace_months(selected_months_df.withColumn("weather_sk", lit(1)))
    weather_counts_df = facts.by_month().groupBy("start_month", "weather_sk").count()
    assert rows_of(weather_counts_df) == [
        (JANUARY, 1, 9),
        (FEBRUARY, 4, 9),
        (MARCH, 1, 9),
    ]
    assert rows_of(snapshot_df) == original_rows
    replaced_partitions = [Path(folder).name for folder in facts.superseded_folders()]
    assert replaced_partitions == ["part=2021-01-01r0", "part=2021-03-01r0"]


def test_append_and_compaction_after_replace_keep_exactly_the_current_facts(
    spark, facts
):
    facts.append(make_facts(spark.range(30)))
    facts.append(make_facts(spark.range(30, 60)))
    facts.compact(fan_in=2)
    facts.replace_months(facts.by_month([JANUARY]).withColumn("weather_sk", lit(1)))
    facts.append(make_facts(spark.range(60, 90)))
    expected = [(n, 1 if n < 60 and n % 3 == 0 else 4) for n in range(90) if n % 10]
    assert rows_of(facts.read(), "ride_sk", "weather_sk") == expected

    facts.compact(fan_in=2)
    assert len(facts.folders()) == 1
    assert rows_of(facts.read(), "ride_sk", "weather_sk") == expected
    assert rows_of(facts.ride_keys(), "ride_sk") == [(n,) for n, _ in expected]
    assert rows_of(facts.rejects(), "ride_sk") == [(n,) for n in range(0, 90, 10)]


def test_random_id_batches_prune_buckets_and_do_not_rewrite_initial_load(spark, facts):
    random_ids = random.Random(5).sample(range(2**62), 200_000)
    facts.append(
        make_facts(create_df(spark, "id bigint", zip(random_ids[100:]))), buckets=32
    )
    (initial_load_folder,) = facts.folders()
    for batch in range(7):
        new_id, existing_ids = random_ids[batch], random_ids[-2 * batch - 2 :][:2]
        batch_df = create_df(spark, "id bigint", zip([new_id, *existing_ids]))
        keys_df = facts.ride_keys(BucketPruner(batch_df, "id"))
        scanned_ids = {ride_sk for (ride_sk,) in keys_df.select("ride_sk").collect()}
        assert len(keys_df.inputFiles()) <= 3 + len(facts.folders()) - 1 <= 6
        assert {n for n in existing_ids if n % 10} <= scanned_ids and len(
            scanned_ids
        ) < len(random_ids) / 10
        facts.append(make_facts(batch_df.filter(col("id") == new_id)))
        facts.compact(fan_in=3)
    assert facts.folders()[0] == initial_load_folder

    target_id = next(n for n in random_ids[100:] if n % 10)
    fact_df = facts.find(create_df(spark, "ride_sk bigint", [(target_id,), (-1,)]))
    assert rows_of(fact_df, "ride_sk") == [(target_id,)]
    scanned_partitions = {
        Path(file).parent.name
        for file in fact_df.inputFiles()
        if "section=facts" in file
    }
    assert scanned_partitions == {f"part={MONTHS[target_id % 3]}r0"}


def test_read_raises_when_facts_are_not_partitioned_by_month(spark, facts):
    TableWithQuarantine(spark, facts.path, {"id": "bigint"}, {}).append(spark.range(1))
    with pytest.raises(ValueError, match="not stored by month"):
        facts.read()


def test_bucket_count_scales_with_write_size(spark):
    with override_conf(spark, BUCKET_BYTES_SETTING, 800):
        counts = [
            bucket_count(spark.range(num_rows))
            for num_rows in (0, 100, 101, 500, 10**12)
        ]
    assert counts == [1, 1, 2, 8, 2**14]


def test_load_deduplicates_rides_across_months(spark, source_of, tmp_path):
    rides = [make_ride(n * 10**9, f"2021-0{n % 4 + 1}-10 10:00") for n in range(12)]
    second_batch = [
        make_ride(0, "2021-03-10 10:00"),
        make_ride(5, "2021-03-10 10:00"),
        make_ride(6, None),
    ]
    with override_conf(spark, BUCKET_BYTES_SETTING, 600):
        warehouse = load_warehouse(source_of(rides=rides), None, str(tmp_path), APRIL)
        load_facts(warehouse, source_of(rides=second_batch))
    fact_table = warehouse.fact_rides
    assert len(fact_table.ride_keys().inputFiles()) > 4
    assert rows_of(fact_table.read().filter("load_run = 2"), "ride_sk") == [(5,)]
    assert rows_of(fact_table.rejects()) == [(6, 2, "missing_time")]
