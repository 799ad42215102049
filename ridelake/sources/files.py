"""Helpers for listing folders and reading raw files as rows of ``file_name`` and ``body``."""

import re
from collections.abc import Iterable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.schemas import FILE_SCHEMA, Schema, to_ddl, literal_frame

# By default, a file stream ignores files more than a week older than the newest file it has seen.
ACCEPT_LATE_FILES = {"maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_EMPTY_FILE_STATUS_PATTERN = re.compile(r"/([^/]*); isDirectory=false; length=0;")


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a wildcard pattern on any file system that Spark can read."""
    jvm, (file_system, path) = spark._jvm, _get_filesystem_and_path(spark, pattern)
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    # Fetch the listing as one string to keep the number of Py4J calls constant.
    return jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, so that it resolves consistently across Spark."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def stored_bytes(spark: SparkSession, folders: Iterable[str]) -> int:
    """Return the total size in bytes of all files under the given folders."""
    resolved = (_get_filesystem_and_path(spark, folder) for folder in folders)
    return sum(
        file_system.getContentSummary(path).getLength()
        for file_system, path in resolved
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, **options: object
) -> DataFrame:
    """Stream a Parquet file or folder as files arrive, producing the same rows as a batch read.

    The folder may be partitioned, including by columns not in ``schema``. ``options`` are passed
    to the file source.
    """
    location = literal_pattern(path.rstrip("/"))
    if glob_paths(spark, f"{location}/*=*"):
        options = {"basePath": path, **options}
    # The file source accepts a single file only if its path is a glob pattern.
    parent, slash, name = location.rpartition("/")
    reader = spark.readStream.schema(to_ddl(schema)).options(
        **ACCEPT_LATE_FILES | options
    )
    return reader.parquet(f"{parent}{slash}{{{name}}}").select(*schema)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each UTF-8 file in a folder as a row, skipping names that start with ``.`` or ``_``."""
    binary_df = spark.read.format("binaryFile").load(literal_pattern(folder))
    empty_files = [(name, "") for name in _list_empty_files(binary_df)]
    df = _select_name_and_body(binary_df)
    return (
        df.union(literal_frame(spark, FILE_SCHEMA, empty_files)) if empty_files else df
    )


def stream_files(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream files as they arrive. Like :func:`read_files`, except that empty files are skipped."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(**ACCEPT_LATE_FILES | options)
    return _select_name_and_body(reader.load(literal_pattern(folder)))


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _list_empty_files(binary_df: DataFrame) -> Iterator[str]:
    """Yield the names of zero-byte files from Spark's file index, since the scan skips them."""
    statuses = (
        binary_df._jdf.queryExecution().analyzed().relation().location().allFiles()
    )
    batches = statuses.grouped(10_000)
    while batches.hasNext():
        yield from _EMPTY_FILE_STATUS_PATTERN.findall(batches.next().mkString("/"))


def _select_name_and_body(binary_df: DataFrame) -> DataFrame:
    return binary_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "CAST(content AS string) AS body"
    )
