"""A data source for small files in dated subfolders, listed and read on the executors.

A feed of hourly reports for every postcode soon has too many files to list on one machine. Only
the subfolder names, such as ``2024-06-01`` or ``2024-06-01T10``, are listed on the driver. Each
task lists its assigned subfolder and, unlike Spark's file sources, includes empty files.

A subfolder is ready once it contains its marker file, and must not change afterwards. Files are
opened through ``pyarrow.fs``, so the root must be a shared path or a URI that PyArrow can open.
"""

import json
import os
import re
import sys
import zlib
from collections.abc import Collection, Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUCCESS_MARKER = "_SUCCESS"

_DATED_FOLDER_PATTERN = re.compile(r"(?![._]).*\d{4}-\d\d-\d\d")
_FILES_PER_BATCH = 1000
_FILE_SCHEMA = pa.schema(
    {"folder": pa.string(), "file_name": pa.string(), "content": pa.binary()}
)


def list_ready_folders(
    root: str, exclude: Collection[str] = (), marker: str = SUCCESS_MARKER
) -> list[str]:
    """List the names of ready dated subfolders. Those in ``exclude`` are skipped without a check.

    If ``marker`` is empty, a subfolder is ready as soon as it exists.
    """
    file_system, path = fs.FileSystem.from_uri(_to_absolute_path(root))
    entries = file_system.get_file_info(fs.FileSelector(path))
    names = {
        entry.base_name for entry in entries if entry.type == fs.FileType.Directory
    }
    new_folders = sorted(filter(_DATED_FOLDER_PATTERN.match, names.difference(exclude)))
    if not marker:
        return new_folders
    markers = file_system.get_file_info(
        [f"{path}/{name}/{marker}" for name in new_folders]
    )
    return [
        name for name, marker_info in zip(new_folders, markers) if marker_info.is_file
    ]


def read_folders(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Read the ``folder``, ``file_name`` and ``body`` of each file under the given subfolders.

    Names that start with ``.`` or ``_`` are treated as hidden and skipped.
    """
    options = _options(spark, root) | {"folders": json.dumps(list(folders))}
    return _decode_body(
        spark.read.load(format=_DatedFolderDataSource.name(), **options)
    )


def stream_folders(
    spark: SparkSession, root: str, marker: str = SUCCESS_MARKER
) -> DataFrame:
    """Stream subfolders as they become ready, regardless of date. See :func:`read_folders`."""
    options = _options(spark, root) | {"marker": marker}
    return _decode_body(
        spark.readStream.load(format=_DatedFolderDataSource.name(), **options)
    )


def _options(spark: SparkSession, root: str) -> dict[str, object]:
    spark.dataSource.register(_DatedFolderDataSource)
    return {
        "root": _to_absolute_path(root),
        "tasks": spark.sparkContext.defaultParallelism,
    }


def _to_absolute_path(root: str) -> str:
    return root if re.match(r"\w+:/", root) else os.path.abspath(root)


def _decode_body(binary_df: DataFrame) -> DataFrame:
    return binary_df.selectExpr(
        "folder", "file_name", "CAST(content AS string) AS body"
    )


class _FolderReaderBase:
    """Shards each subfolder's files across tasks, so that even one subfolder uses all cores."""

    def __init__(self, options: Mapping[str, str]):
        self.options = options

    def tasks_for(self, folders: Sequence[str]) -> list[InputPartition]:
        n_shards = max(int(self.options["tasks"]) // max(len(folders), 1), 1)
        return [
            InputPartition((name, i, n_shards))
            for name in folders
            for i in range(n_shards)
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        folder, shard_id, n_shards = partition.value
        file_system, root = fs.FileSystem.from_uri(self.options["root"])
        folder_path = f"{root.rstrip('/')}/{folder}"
        shard_files = [
            entry
            for entry in file_system.get_file_info(
                fs.FileSelector(folder_path, recursive=True)
            )
            if entry.is_file
            and not re.search(r"/[._]", entry.path.removeprefix(folder_path))
            and zlib.crc32(entry.base_name.encode()) % n_shards == shard_id
        ]

        def read_file(entry: fs.FileInfo) -> dict[str, object]:
            with file_system.open_input_stream(entry.path, compression=None) as stream:
                return {
                    "folder": folder,
                    "file_name": entry.base_name,
                    "content": stream.read(),
                }

        for start in range(0, len(shard_files), _FILES_PER_BATCH):
            rows = list(map(read_file, shard_files[start : start + _FILES_PER_BATCH]))
            yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)


class _FolderBatchReader(_FolderReaderBase, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.tasks_for(json.loads(self.options["folders"]))


class _FolderStreamReader(_FolderReaderBase, DataSourceStreamReader):
    """Tracks all subfolders seen so far in its offset, which grows only with the dates covered."""

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self.ready: list[str] = []

    def initialOffset(self) -> dict:
        return {"folders": []}

    def latestOffset(self) -> dict:
        self.ready += list_ready_folders(
            self.options["root"], self.ready, self.options["marker"]
        )
        return {"folders": sorted(self.ready)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.tasks_for(sorted(set(end["folders"]) - set(start["folders"])))


class _DatedFolderDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "ridelake_dated_folders"

    def schema(self) -> str:
        return "folder string, file_name string, content binary"

    def reader(self, schema: object) -> DataSourceReader:
        return _FolderBatchReader(self.options)

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _FolderStreamReader(self.options)
