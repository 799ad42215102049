"""Corpus readers and the text and word-splitting helpers shared by all corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    split,
    struct,
    xxhash64,
)

from ridelake.session import work_folder
from ridelake.sources.files import literal_pattern
from ridelake.sources.schemas import Schema

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(literal_pattern(f"{data_dir}/{name}.parquet"))


def ensure_parquet_source(docs: DataFrame, schema: Schema) -> str:
    """Return a streamable Parquet path with exactly the rows of ``docs``, typed as in ``schema``.

    If ``docs`` is a direct scan of one file or directory, partitioned or not, that path is reused.
    With any reader option, filter or other transformation, the DataFrame is written out instead.
    """
    spark = docs.sparkSession
    path = _get_direct_scan_path(docs)
    if path and set(schema.items()) <= set(docs.dtypes):
        if spark.read.parquet(literal_pattern(path)).dtypes == docs.dtypes:
            return path
    path = work_folder(spark, "documents")
    cast_columns = {
        name: col(name).cast(data_type) for name, data_type in schema.items()
    }
    docs.withColumns(cast_columns).write.parquet(path)
    return path


def _get_direct_scan_path(docs: DataFrame) -> str | None:
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.catalogTable().isDefined():
        return None
    relation = plan.relation()
    if relation.toString() != "parquet" or relation.options().keys().mkString() not in (
        "",
        "path",
    ):
        return None
    root_paths = relation.location().rootPaths()
    has_data_columns = {"doc_id", "text"} <= set(relation.dataSchema().fieldNames())
    return (
        root_paths.head().toString()
        if root_paths.size() == 1 and has_data_columns
        else None
    )


def sanitise_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def row_hash() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows even when ids are duplicated or null."""
    return xxhash64("doc_id", sanitise_text())


def pack_rows(df: DataFrame, **keys: Column) -> DataFrame:
    """Nest all columns in a ``packed`` struct to avoid name collisions, and add the key columns."""
    return df.select(
        struct("*").alias("packed"), *(v.alias(k) for k, v in keys.items())
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 1 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, _ARROW_BATCH_BYTES)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, using small batches."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(apply, return_type)(*columns)
