"""Tests that streaming jobs match batch results despite out-of-order data, crashes and restarts."""

import os
import random
import time
import uuid
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, year

from ridelake.graph.queries import IDLE_UNTIL
from ridelake.plain_sql import statement
from ridelake.plans.warehouse import load_dimensions
from ridelake.sources.files import stream_files
from ridelake.sources.operational import Source, stream_table
from ridelake.sources.schemas import INPUT_SCHEMAS
from ridelake.sources.tables import VersionedOutput, Table
from ridelake.streaming.batches import IncrementalAggregate, start_foreach_batch
from ridelake.streaming.documents import DeduplicatedDocuments
from ridelake.streaming.rides import HourlyFlow, Journeys, VehiclePositions
from ridelake.streaming.warehouse import start_client_versions, start_fact_load
from ridelake.streaming.weather import RideWeather
from ridelake.warehouse.clients import load_clients
from ridelake.warehouse.facts import get_unresolved_rejections, with_duration_in_micros
from ridelake.warehouse.store import Warehouse
from tests.support import assert_matches_sql, rows_of
from tests.tables import create_arrow_table, make_ride


def backdate(file, months):
    """Set a file's timestamps to `months` months ago to simulate a late-arriving file."""
    mtime = time.time() - months * 30 * 86_400
    os.utime(file, (mtime, mtime))


@pytest.fixture
def source(spark, data_dir):
    return Source.folder(spark, data_dir)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run_roughly(spark, data_dir, tmp_path, monkeypatch):
    """Return a runner that feeds a job three out-of-order micro-batches and injects failures.

    The second micro-batch is retried repeatedly, failing after each of its writes in turn.
    """
    original_save = VersionedOutput.save

    def make_failing_save(fail_after):
        write_counter = count(1)

        def save_and_fail(*args):
            original_save(*args)
            if next(write_counter) == fail_after:
                raise InterruptedError("power cut")

        return save_and_fail

    def write_input_batch(table_name, batch_id):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        row_order = random.Random(1).sample(range(len(table)), len(table))
        folder = Path(tmp_path, "inbox", f"{table_name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(row_order[batch_id::3]), folder / f"{batch_id}.parquet"
        )
        backdate(folder / f"{batch_id}.parquet", months=batch_id)

    def run(start_query, *table_names, writes=1):
        def process_batches(*batch_ids):
            for name in table_names:
                for batch_id in batch_ids:
                    write_input_batch(name, batch_id)
            input_dir = str(tmp_path / "inbox")
            streams = [
                stream_table(spark, input_dir, name, maxFilesPerTrigger=1)
                for name in table_names
            ]
            start_query(*streams).awaitTermination()

        process_batches(0)
        for name in table_names:
            write_input_batch(name, 1)
        for fail_after in range(1, writes + 1):
            monkeypatch.setattr(VersionedOutput, "save", make_failing_save(fail_after))
            with pytest.raises(StreamingQueryException, match="power cut"):
                process_batches()
        monkeypatch.undo()
        process_batches(2)

    return run


def test_fact_load(spark, source, data_dir, target, run_roughly):
    warehouse = Warehouse(spark, target)
    load_dimensions(warehouse, source, source["weather_files"], date(2022, 1, 1))
    run_roughly(
        lambda rides_stream: start_fact_load(rides_stream, source, warehouse, fan_in=2),
        "rides",
    )

    facts_df = with_duration_in_micros(warehouse.fact_rides.read())
    ignored_columns = ("client_sk", "start_lock_sk", "end_lock_sk", "load_run")
    assert_matches_sql(facts_df, data_dir, statement("ride_facts"), ignored_columns)
    assert_matches_sql(
        get_unresolved_rejections(warehouse.fact_rides),
        data_dir,
        statement("rejected_rides"),
    )
    quarantine_df = warehouse.fact_rides.rejects().selectExpr(
        "ride_sk AS rideid", "reason"
    )
    assert_matches_sql(quarantine_df, data_dir, statement("rejected_rides"))
    assert len(warehouse.fact_rides.folders()) == 2


def test_client_versions_and_surrogate_keys(
    spark, source, data_dir, target, run_roughly
):
    warehouse = Warehouse(spark, target)
    load_clients(warehouse.dim_clients, source, date(2022, 1, 1))
    key_columns = ("client_sk", "clientid", "subscription_type")
    initial_keys = rows_of(warehouse.dim_clients.read(), *key_columns)
    run_roughly(
        lambda updates_stream: start_client_versions(updates_stream, source, warehouse),
        "rider_updates",
        writes=2,
    )

    final_df = warehouse.dim_clients.read().drop("email")
    rows = assert_matches_sql(
        final_df, data_dir, statement("replayed_client_versions"), ["client_sk"]
    )
    assert len({row.client_sk for row in rows}) == len(rows)
    assert set(initial_keys) <= set(
        rows_of(final_df.filter("scd_version = 1"), *key_columns)
    )


def test_ride_weather(spark, source, data_dir, target, run_roughly):
    job = RideWeather(spark, target, fan_in=2)
    run_roughly(
        lambda *streams: job.start(*streams, source), "rides", "weather_files", writes=3
    )
    assert_matches_sql(job.read(), data_dir, statement("paired_ride_weather"))
    earlier_matches_df = job.pairs.read().subtract(job.pairs.labelled("batch2"))
    assert (
        job.waiting.read().join(earlier_matches_df, "rideid").isEmpty()
        and not earlier_matches_df.isEmpty()
    )
    assert [
        len(table.folders()) for table in (job.pairs, job.waiting, job.reports)
    ] == [2, 2, 2]


def test_document_deduplication(spark, data_dir, target, run_roughly):
    job = DeduplicatedDocuments(spark, target)
    run_roughly(job.start, "ride_archive", writes=2)

    documents_df = job.read().withColumn(
        "vehicleid", get("vehicle_info", 0)["vehicleid"]
    )
    assert_matches_sql(
        documents_df, data_dir, statement("unique_documents"), ["vehicle_info"]
    )
    malformed_files = rows_of(job.broken_files.read())
    assert ("odd_3.json", "[null]") in malformed_files and len(
        set(malformed_files)
    ) == len(malformed_files)


def test_document_deduplication_from_file_stream(spark, tmp_path, target):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = DeduplicatedDocuments(spark, target)
    for months, name in enumerate(["b.json", "a.json"]):
        (input_dir / name).write_text('[{"rideid": 1}]')
        backdate(input_dir / name, months)
        job.start(stream_files(spark, str(input_dir))).awaitTermination()
    assert rows_of(job.read(), "rideid", "copies", "file_name") == [(1, 2, "a.json")]


def test_hourly_flow(spark, source, data_dir, target, run_roughly):
    job = HourlyFlow(spark, target)
    run_roughly(lambda rides_stream: job.start(rides_stream, source), "rides")
    assert_matches_sql(job.read(), data_dir, statement("station_hourly_flow"))


def test_running_stream_picks_up_new_locks(spark, tmp_path, target):
    def append_rows(table_name, *rows):
        temp_file = tmp_path / f"{uuid.uuid4()}.parquet"
        pq.write_table(
            create_arrow_table(INPUT_SCHEMAS[table_name], list(rows)), temp_file
        )
        (tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
        temp_file.rename(tmp_path / f"{table_name}.parquet" / temp_file.name)

    append_rows("stations", {"stationid": 1})
    append_rows("station_locks", {"lockid": 1, "stationid": 1})
    append_rows("rides", make_ride(1, "2024-01-01"))
    job = HourlyFlow(spark, target)
    folder = str(tmp_path)
    rides_stream = stream_table(spark, folder, "rides")
    query = job.start(rides_stream, Source.folder(spark, folder), every="1 second")
    try:
        query.processAllAvailable()
        append_rows("station_locks", {"lockid": 2, "stationid": 1})
        append_rows("rides", make_ride(2, "2024-01-01", startlockid=2))
        # Wait twice: the first call may return after a listing that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.read(), "departures") == [(2,)]


def test_vehicle_positions(spark, source, data_dir, target, run_roughly):
    job = VehiclePositions(spark, target)
    run_roughly(lambda rides_stream: job.start(rides_stream, source), "rides")
    assert_matches_sql(job.read(IDLE_UNTIL), data_dir, statement("vehicle_positions"))


def test_journeys(spark, data_dir, target, run_roughly):
    job = Journeys(spark, target)
    run_roughly(job.start, "rides")
    assert_matches_sql(job.read(), data_dir, statement("subscription_journeys"))


@pytest.mark.parametrize("column", ["year", "subscriptionid"])
def test_stream_from_partitioned_table_matches_unpartitioned_table(
    spark, source_of, tmp_path, target, column
):
    rides = [
        make_ride(n, f"202{n % 2}-01-01 10:{n}0", subscriptionid=n // 4)
        for n in range(6)
    ]
    unpartitioned_df = source_of(rides=rides)["rides"]
    with_year_df = unpartitioned_df.withColumn("year", year("starttime"))
    with_year_df.write.partitionBy(column).parquet(f"{tmp_path}/in [1]/rides.parquet")
    sink = Table(spark, target, INPUT_SCHEMAS["rides"])
    rides_stream = stream_table(spark, f"{tmp_path}/in [1]", "rides")
    start_foreach_batch(
        rides_stream, sink.append, f"{tmp_path}/progress"
    ).awaitTermination()
    assert rows_of(sink.read()) == rows_of(unpartitioned_df)


def test_compaction_bounds_folder_count_and_keeps_replays_idempotent(spark, target):
    table = Table(spark, target, {"id": "bigint", "total": "bigint"})

    def sum_totals(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    aggregate = IncrementalAggregate(table, sum_totals, fan_in=2)
    for batch_id in (0, 1, 2, 2, 1, 3, 4):
        aggregate.upsert(spark.range(2).withColumn("total", lit(1)), f"batch{batch_id}")
    assert rows_of(aggregate.read()) == [(0, 5), (1, 5)]
    assert len(table.folders()) == 2
