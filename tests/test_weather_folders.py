"""Tests for weather ingestion from dated subfolders. The empty and misnamed files are synthetic."""

from pathlib import Path

import pytest

from ridelake.sources.folders import SUCCESS_MARKER, read_folders, list_ready_folders
from ridelake.streaming.warehouse import start_weather_reports
from ridelake.warehouse.store import Warehouse
from ridelake.warehouse.weather import ingest_new_folders
from tests.support import rows_of
from tests.tables import weather_file

FIRST, SECOND, THIRD = (f"2000_2024-01-0{day}_10h.json" for day in (1, 2, 3))


def write_weather_folder(
    folder: Path, files: dict[str, str], complete: bool = True
) -> None:
    """Write a report with each file's weather condition, or an empty file if it is blank."""
    for name, condition in (files | ({SUCCESS_MARKER: ""} if complete else {})).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(condition and weather_file(name, condition)["body"])


def by_stream(warehouse, root):
    start_weather_reports(root, warehouse).awaitTermination()


@pytest.mark.parametrize("ingest", [ingest_new_folders, by_stream])
def test_only_new_folders_are_listed_and_empty_files_are_reported(
    spark, tmp_path, ingest
):
    root = tmp_path / "in box [1]"
    warehouse = Warehouse(spark, f"{tmp_path}/dw")
    write_weather_folder(
        root / "2024-01-02", {SECOND: "Rain", THIRD: "", "notes.txt": "Rain"}
    )
    write_weather_folder(root / "2024-01-03", {THIRD: "Snow"}, complete=False)
    ingest(warehouse, str(root))
    assert rows_of(warehouse.weather_reports.read(), "file_name") == [(SECOND,)]

    # Add a late file to a processed folder. It would be ingested if that folder were listed again.
    write_weather_folder(root / "2024-01-02", {"2000_2024-01-02_11h.json": "Rain"})
    write_weather_folder(root / "2024-01-03", {})
    write_weather_folder(root / "2024-01-01", {f"2000/{FIRST}": "Clear", THIRD: ""})
    ingest(warehouse, str(root))
    reports_table = warehouse.weather_reports
    conditions = rows_of(reports_table.read(), "file_name", "sky")
    assert conditions == [(FIRST, "clear"), (SECOND, "rain"), (THIRD, "snow")]
    assert rows_of(reports_table.rejects()) == [
        (THIRD, "bad_body"),
        ("notes.txt", "bad_name"),
    ]
    ingestion_log = rows_of(warehouse.weather_folders.read())
    assert ingestion_log == [
        ("2024-01-01", 2, 1),
        ("2024-01-02", 3, 1),
        ("2024-01-03", 1, 0),
    ]


def test_single_folder_is_read_in_parallel_and_hidden_paths_are_skipped(
    spark, tmp_path
):
    file_names = [f"{n} %41.gz" for n in range(50)]
    hidden_files = [".draft", "_temporary/0/part"]
    write_weather_folder(
        tmp_path / "day=2024-01-01",
        dict.fromkeys(file_names + hidden_files, "Rain"),
        complete=False,
    )
    write_weather_folder(tmp_path / "_2024-01-02", {})
    write_weather_folder(tmp_path / "manuals", {})
    assert list_ready_folders(str(tmp_path)) == []
    files_df = read_folders(
        spark, str(tmp_path), list_ready_folders(str(tmp_path), marker="")
    )
    assert rows_of(files_df, "file_name") == sorted(zip(file_names))
    assert files_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
