"""Tests for the files written when migrating rides to a document collection."""

import gzip
import json

import pyarrow.parquet as pq
import pytest

from ridelake.plans.documents import migrate_rides
from tests.support import BROADCAST_THRESHOLD_KEY, rows_of, override_conf
from tests.tables import make_ride


def test_migration_stages_rides_as_compressed_json_arrays(source_of, tmp_path):
    rides = [make_ride(n, f"{2018 + 2 * (n % 3)}-05-01 10:00") for n in range(900)]
    collection = migrate_rides(source_of(rides=rides), str(tmp_path))
    assert rows_of(collection.read(), "rideid") == [(n,) for n in range(900)]

    compressed = [
        path.read_bytes() for path in tmp_path.glob("export/*/slice=*/part-*")
    ]
    decompressed = [gzip.decompress(payload) for payload in compressed]
    assert sorted(
        doc["rideid"] for payload in decompressed for doc in json.loads(payload)
    ) == list(range(900))
    assert 4 * sum(map(len, compressed)) < sum(map(len, decompressed))


@pytest.mark.parametrize("limit", [2**20, -1])
def test_migration_sorts_rides_once(spark, source_of, tmp_path, written_plans, limit):
    rides = [
        make_ride(n, f"{2016 + n % 7}-05-01 10:00:00.{n * 7 % 900:06d}")
        for n in range(900)
    ]
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, limit):
        migrate_rides(source_of(rides=rides), str(tmp_path))
    (export_plan,) = (
        plan for folder, plan in written_plans.items() if "/export/" in folder
    )
    shared_day_plan, store_plan = (
        plan for plan in written_plans.values() if "FileScan json" in plan
    )
    assert (
        export_plan.count("REPARTITION_BY_NUM") == 1
        and "hashpartitioning(slice" not in export_plan
    )
    assert "Exchange" not in shared_day_plan + store_plan

    files = [pq.ParquetFile(path) for path in tmp_path.glob("documents/*/*/*.parquet")]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
    starts_by_file = sorted(file.read()["starttime"].to_pylist() for file in files)
    assert [start for starts in starts_by_file for start in starts] == sorted(
        row["starttime"] for row in rides
    )
