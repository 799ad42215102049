"""Tests for table storage, file sources, JDBC databases and staging."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from ridelake.operators.joins import build_key_range_filter
from ridelake.plans.staging import stage_source
from ridelake.session import work_folder
from ridelake.sources.database import SETTING_PREFIX, Database
from ridelake.sources.dialects import TableDefinition
from ridelake.sources.files import read_files
from ridelake.sources.operational import SchemaMismatch, Source
from ridelake.sources.schemas import OPERATIONAL_SCHEMAS, primary_key
from ridelake.sources.tables import PatchableTable, TableWithQuarantine, Table
from tests.support import (
    assert_same_rows,
    count_files_read,
    rows_of,
    count_rows_read,
    override_conf,
)
from tests.tables import (
    create_arrow_table,
    create_df,
    make_ride,
    make_small_network,
    write_tables,
)

ID_SCHEMA = {"id": "bigint"}


def create_failing_df(spark):
    return spark.range(0, 8, 1, 8).selectExpr(
        "IF(id = 7, raise_error('disk on fire'), id) AS id"
    )


def test_compaction_bounds_active_folders_and_scan_size_over_many_batches(
    spark, tmp_path
):
    table = TableWithQuarantine(spark, str(tmp_path), ID_SCHEMA, kept=ID_SCHEMA)
    folder_counts = []
    for batch_id in range(20):
        batch_df = spark.range(batch_id * 40_000, (batch_id + 1) * 40_000, 1, 1)
        batch_df = batch_df.selectExpr(
            "id", "IF(id % 1000 = 0, 'thousand', NULL) AS reason"
        )
        table.compact("id", fan_in=3)
        table.append(batch_df, f"b{batch_id}")
        folder_counts.append(len(table.folders()))
    assert max(folder_counts) == 6 and table.appends() == 20 and table.has("b0")
    assert (table.read().distinct().count(), table.rejects().count()) == (799_200, 800)

    recent_and_late_df = create_df(
        spark, "id bigint", [(5,), *((799_500 + 2 * n,) for n in range(200))]
    )
    pruned_df = table.read().filter(
        build_key_range_filter(recent_and_late_df, "id")("id")
    )
    assert recent_and_late_df.subtract(pruned_df).isEmpty()
    assert count_rows_read(pruned_df) <= 60_000 and count_files_read(pruned_df) <= 12


def test_table_reads_only_committed_writes_and_retains_old_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name]"), ID_SCHEMA)
    assert table.read().dtypes == [("id", "bigint")] and table.highest("id") == 0

    table.append(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(create_failing_df(spark))
    table.append(spark.range(2, 3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))

    assert rows_of(snapshot_df) == [(0,), (1,), (2,)]
    assert rows_of(table.read()) == [(10,), (11,), (12,)]
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [
        True,
        True,
    ]


def test_labelled_append_is_idempotent_even_after_replace(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(1), "batch-1")
    table.replace(table.read())
    table.append(spark.range(5), "batch-1")
    assert rows_of(table.read()) == [(0,)]
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")


def test_rows_with_rejection_reason_are_quarantined(spark, tmp_path):
    table = TableWithQuarantine(spark, str(tmp_path), ID_SCHEMA, kept=ID_SCHEMA)
    table.append(spark.range(1).selectExpr("id", "'zero' AS reason"))
    assert rows_of(table.read()) == []
    table.append(
        spark.range(1, 3).selectExpr("id", "IF(id = 2, 'even', NULL) AS reason")
    )
    assert rows_of(table.read()) == [(1,)]
    assert rows_of(table.rejects()) == [(0, "zero"), (2, "even")]


def test_patch_replaces_all_rows_per_key_before_and_after_compaction(spark, tmp_path):
    table = PatchableTable(
        spark, str(tmp_path), {"value": "string", **ID_SCHEMA}, ID_SCHEMA, entity="id"
    )
    initial_rows = [(1, "a", None), (1, "b", None), (2, "c", None), (9, "d", "unknown")]
    table.replace(
        create_df(spark, "id bigint, value string, reason string", initial_rows)
    )
    for rows, expected in (
        ([(1, "e"), (3, "f"), (3, "g")], "cefg"),
        ([], "cefg"),
        ([(3, "h")], "ceh"),
        ([(1, "i")], "chi"),
    ):
        table.patch(create_df(spark, "id bigint, value string", rows), fold_after=3)
        assert "".join(value for value, _ in rows_of(table.read())) == expected
    assert len(table.folders()) == 1
    assert rows_of(table.rejects()) == [(9, "unknown")]


def test_work_folders_are_under_shared_checkpoint_dir(spark):
    first = work_folder(spark, "test")
    second = work_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_read_files_preserves_names_and_contents(spark, tmp_path):
    files = {" 20 (2)%41.json": "é\r\n", "empty.json": ""}
    for name, body in files.items():
        (tmp_path / name).write_bytes(body.encode())
    assert dict(read_files(spark, str(tmp_path)).collect()) == files


def test_staging_rejects_schema_mismatch_before_writing(spark, tmp_path):
    folder = write_tables(tmp_path / "source")
    mismatched_table = create_arrow_table(
        {"biketypeid": "int", "biketypedescription": "string"}, []
    )
    pq.write_table(mismatched_table, f"{folder}/bike_types.parquet")
    with pytest.raises(SchemaMismatch, match="bike_types"):
        stage_source(
            Source.folder(spark, folder, check=True), str(tmp_path / "staging")
        )
    assert not (tmp_path / "staging").exists()


def test_staging_from_database_copies_each_row_once(spark, tmp_path, database):
    rides = [
        make_ride(-5, "2021-03-28 02:30:00.000001"),
        make_ride(2**40, None, startpoint=""),
    ]
    original = Source.folder(
        spark, write_tables(tmp_path / "in", **make_small_network(rides=rides))
    )
    for name in OPERATIONAL_SCHEMAS:
        database.create(TableDefinition(name, primary_key(name)), original[name])

    for _ in range(2):
        staged = stage_source(Source.database(database), str(tmp_path / "staging"))
    for name in OPERATIONAL_SCHEMAS:
        assert_same_rows(staged[name].collect(), original[name].collect())
    assert rows_of(staged["rides"], "starttime")[1] == (
        datetime(2021, 3, 28, 2, 30, 0, 1),
    )


def test_database_create_is_atomic_and_enforces_key_constraints(spark, database):
    database.create(
        TableDefinition("numbers", "id"), spark.range(2).union(spark.range(2))
    )
    assert rows_of(database.read("numbers")) == [(0,), (1,)]

    notes_df = spark.range(3).selectExpr(
        "id", "id AS number", "repeat('é', 40000) AS note"
    )
    definition = TableDefinition("notes", "id", {"number": "numbers"})
    with pytest.raises(Py4JJavaError, match="Foreign key"):
        database.create(definition, notes_df)
    assert not database.has_table("notes")
    database.create(definition, notes_df.filter("id = 1"))
    assert rows_of(database.read("notes")) == [(1, 1, "é" * 40_000)]


def test_database_insert_is_atomic_and_deduplicates(spark, database):
    database.create(TableDefinition("numbers", "id"), spark.range(0))
    with pytest.raises(Exception, match="disk on fire"):
        database.insert("numbers", create_failing_df(spark))
    database.insert("numbers", spark.range(3, 5).union(spark.range(3, 5)))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.insert("numbers", spark.range(4))
    assert rows_of(database.read("numbers")) == [(3,), (4,)]


def test_database_url_is_read_from_spark_conf(spark):
    assert Database.from_settings(spark) is None
    with override_conf(spark, SETTING_PREFIX + "url", "jdbc:derby:memory:unused"):
        assert Database.from_settings(spark).url == "jdbc:derby:memory:unused"
