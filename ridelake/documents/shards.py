"""Range-partition a collection by start time into balanced shards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from ridelake.documents.collection import STORED_DOCUMENT_SCHEMA
from ridelake.documents.search import filter_by_start_time
from ridelake.functions.times import epoch_micros, wall_clock
from ridelake.sources.tables import Table, clustered

# Shard bounds (in microseconds) are partition columns, so filtering on them prunes other shards.
_SHARD_COLUMNS = {"shard": "int", "above_us": "bigint", "up_to_us": "bigint"}
_UNBOUNDED = 2**63 - 1
_QUANTILE_RELATIVE_ERROR = 0.001


def get_shard_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for :func:`write_shards`."""
    return Table(
        spark, path, {**STORED_DOCUMENT_SCHEMA, **_SHARD_COLUMNS}, list(_SHARD_COLUMNS)
    )


def write_shards(documents: DataFrame, table: Table, shard_count: int = 3) -> None:
    """Write the documents to shards numbered from 1, each sorted by start time.

    Documents with equal start times share a shard, and null start times go to the first shard.
    """
    df = documents.withColumn("start_us", epoch_micros("starttime"))
    probabilities = [i / shard_count for i in range(1, shard_count)]
    splits = sorted(
        {
            int(q)
            for q in df.approxQuantile(
                "start_us", probabilities, _QUANTILE_RELATIVE_ERROR
            )
        }
    )
    bounds = lit([-_UNBOUNDED, *splits, _UNBOUNDED])
    shard_id = expr(
        " + ".join(["1", *(f"IF(start_us > {split}, 1, 0)" for split in splits)])
    )
    sharded_df = df.withColumn("shard", shard_id).withColumns(
        {"above_us": get(bounds, col("shard") - 1), "up_to_us": get(bounds, "shard")}
    )
    table.replace(clustered(sharded_df, *_SHARD_COLUMNS, "starttime", "file_name"))


def read_period(table: Table, start: datetime, end: datetime) -> DataFrame:
    """Read the documents with ``start <= starttime < end``, pruning shards outside that range."""
    start_us = epoch_micros(wall_clock(start))
    end_us = epoch_micros(wall_clock(end))
    pruned_df = table.read().filter(
        (col("up_to_us") >= start_us) & (col("above_us") < end_us)
    )
    return filter_by_start_time(pruned_df, start, end).drop(*_SHARD_COLUMNS)


def summarise_shards(table: Table) -> DataFrame:
    """Return each shard's document count and start time range, excluding null start times."""
    documents = table.read().filter("starttime IS NOT NULL")
    return documents.groupBy("shard").agg(
        count("*").alias("documents"),
        F.min("starttime").alias("first_start"),
        F.max("starttime").alias("last_start"),
    )
