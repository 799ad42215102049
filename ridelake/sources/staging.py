"""Staged copies of the operational tables, with rides laid out for downstream jobs.

Rides are partitioned by start month and sorted by day, so date filters can prune partitions. Both
rides and subscriptions are bucketed by subscription, so they join without a shuffle. A hot
subscription would skew its bucket, so its rides are spread across several stored salt values and
the subscription row is replicated once per salt.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod

from ridelake.functions.times import date_of, month_start
from ridelake.operators.sizing import UNKNOWN_SIZE, input_bytes
from ridelake.session import configured, run_in_parallel, materialize
from ridelake.sources.buckets import bucket_count
from ridelake.sources.files import literal_pattern, glob_paths, qualify_path
from ridelake.sources.operational import SALT_COLUMN, Period, Source
from ridelake.sources.schemas import INPUT_SCHEMAS, to_ddl
from ridelake.sources.tables import Table

_BUCKET_KEY = ("subscriptionid", SALT_COLUMN)
# Columns added during staging. Parquet predicate pushdown works on dates but not on timestamp_ntz.
_EXTRA_COLUMNS = {
    "rides": {SALT_COLUMN: "int", "start_day": "date", "start_month": "date"},
    "subscriptions": {SALT_COLUMN: "int"},
}
# Limit the rides per salted key to the average bucket size divided by this value.
_KEYS_PER_BUCKET = 8
# Matches the label shared by the two bucketed tables written in the same run.
_PAIR_LABEL_PATTERN = re.compile(r"(\d+)buckets_[0-9a-f]+\Z")


class StagedSource(Source):
    """A source backed by a staging folder. ``ride_filter`` is applied to the rides as stored."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ride_filter: Callable[[DataFrame], DataFrame] = lambda rides: rides,
    ):
        super().__init__(spark, self._open_copy)
        self.path = path
        self._choose = ride_filter

    def during(self, *periods: Period) -> "StagedSource":
        """Return a source with rides filtered to the periods, pruning other month partitions."""

        def in_period(start_date: date, end_date: date) -> Column:
            in_months = col("start_month").between(start_date.replace(day=1), end_date)
            return in_months & col("start_day").between(start_date, end_date)

        condition = reduce(or_, (in_period(*period) for period in periods))
        return self._narrowed(lambda rides: rides.filter(condition))

    def on_dates(self, calendar: DataFrame) -> "StagedSource":
        """Return a source with only the rides starting on a ``date`` in a filtered calendar.

        With dynamic partition pruning, Spark reads the calendar first and scans only its months.
        """
        dates = calendar.select(col("date").alias("start_day")).distinct()
        # There are fewer than four million possible dates, so broadcasting is always safe.
        date_keys = broadcast(dates.withColumn("start_month", month_start("start_day")))
        return self._narrowed(
            lambda rides: rides.join(date_keys, date_keys.columns, "left_semi")
        )

    def outermost_rides(self) -> DataFrame:
        """Return the rides in the first and last month partitions, ignoring any ride filter."""
        table = staged_table(self.spark, self.path, "rides").require()
        pattern = f"{literal_pattern(table.folders()[0])}/start_month=[0-9]*"
        months = sorted(
            path.rpartition("=")[2] for path in glob_paths(self.spark, pattern)
        )
        bounds = map(date.fromisoformat, months[:1] + months[-1:])
        return (
            table.read()
            .filter(col("start_month").isin(*bounds))
            .select(*INPUT_SCHEMAS["rides"])
        )

    def rides_and_subscriptions(self) -> tuple[DataFrame, DataFrame]:
        """Return the bucketed, salted rides and subscriptions.

        Falls back to the unsalted tables if a run was interrupted after writing only one of them.
        """
        tables = [
            staged_table(self.spark, self.path, name).require()
            for name in _EXTRA_COLUMNS
        ]
        ride_label, sub_label = (
            _PAIR_LABEL_PATTERN.search(table.folders()[0]) for table in tables
        )
        if not (ride_label and sub_label and ride_label[0] == sub_label[0]):
            return super().rides_and_subscriptions()
        rides, subscriptions = (
            _read_buckets(table, label.string, int(label[1]))
            for table, label in zip(tables, (ride_label, sub_label))
        )
        return (
            self._choose(rides).select(*INPUT_SCHEMAS["rides"], SALT_COLUMN),
            subscriptions,
        )

    def _narrowed(
        self, ride_filter: Callable[[DataFrame], DataFrame]
    ) -> "StagedSource":
        return StagedSource(
            self.spark, self.path, lambda rides: ride_filter(self._choose(rides))
        )

    def _open_copy(self, name: str) -> DataFrame:
        df = staged_table(self.spark, self.path, name).require().read()
        if name == "rides":
            df = self._choose(df)
        elif name == "subscriptions":
            df = df.filter(col(SALT_COLUMN) == 0)
        return df.select(*INPUT_SCHEMAS[name])


def staged_table(spark: SparkSession, path: str, name: str) -> Table:
    """Return the ``Table`` for the staged copy of an input table."""
    schema = {**INPUT_SCHEMAS[name], **_EXTRA_COLUMNS.get(name, {})}
    partition_by = ["start_month"] if name == "rides" else []
    return Table(spark, qualify_path(spark, f"{path}/{name}"), schema, partition_by)


def stage_rides(source: Source, path: str, buckets: int | None = None) -> None:
    """Overwrite the staged rides and subscriptions. ``buckets`` defaults to a size-based count."""
    rides = source["rides"]
    if input_bytes(rides) >= UNKNOWN_SIZE:
        # JDBC sources report no size. Materialize to measure it and to read the database only once.
        rides = materialize(rides)
    # A single task reads and sorts a whole bucket, which has a file in every month partition.
    buckets = buckets or bucket_count(rides)
    hot_keys = _find_hot_subscriptions(rides, buckets * _KEYS_PER_BUCKET)

    def with_salt_count(rows: DataFrame) -> DataFrame:
        joined = rows.join(
            broadcast(hot_keys), expr("subscriptionid <=> busy_id"), "left"
        )
        return joined.fillna({"salts": 1})

    def write_bucketed(name: str, rows: DataFrame, order: str) -> None:
        table = staged_table(source.spark, path, name)
        table.save(_BucketWriter(rows, table, buckets, order), "replace", label)

    label = f"{buckets}buckets_{uuid.uuid4().hex[:8]}"
    salted_rides = with_salt_count(rides).withColumns(
        {
            SALT_COLUMN: pmod(F.hash("rideid"), "salts"),
            "start_day": date_of("starttime"),
            "start_month": month_start("starttime"),
        }
    )
    salts = expr("explode(sequence(0, salts - 1))")
    salted_subscriptions = with_salt_count(source["subscriptions"]).withColumn(
        SALT_COLUMN, salts
    )
    run_in_parallel(
        source.spark,
        lambda: write_bucketed("rides", salted_rides, "start_day"),
        lambda: write_bucketed("subscriptions", salted_subscriptions, "subscriptionid"),
    )


def _find_hot_subscriptions(rides: DataFrame, n_splits: int) -> DataFrame:
    """Return the ids and salt counts of subscriptions with over ``1 / n_splits`` of all rides.

    The result always has fewer than ``n_splits`` rows.
    """
    threshold = max(math.ceil(rides.count() / n_splits), 1)
    hot_keys = rides.groupBy("subscriptionid").count().filter(col("count") > threshold)
    salt_count_expr = f"int(ceil(count / {threshold})) AS salts"
    return materialize(
        hot_keys.selectExpr("subscriptionid AS busy_id", salt_count_expr)
    )


class _BucketWriter:
    """Writes buckets to a folder via a temporary table, as Spark only buckets catalog tables."""

    def __init__(self, rows: DataFrame, table: Table, buckets: int, order: str):
        self._spark = table.spark
        bucketed = rows.withColumn("bucket", pmod(F.hash(*_BUCKET_KEY), lit(buckets)))
        rebalanced = bucketed.hint("rebalance", *table.partition_by, "bucket").select(
            *table.schema
        )
        writer = (
            rebalanced.write.format("parquet")
            .bucketBy(buckets, *_BUCKET_KEY)
            .sortBy(order)
        )
        self._writer = (
            writer.partitionBy(table.partition_by) if table.partition_by else writer
        )

    def option(self, name: str, value: object) -> Self:
        self._writer.option(name, value)
        return self

    def save(self, folder: str) -> None:
        with _temporary_table_name(self._spark) as name:
            self._writer.saveAsTable(name, path=folder)


def _read_buckets(table: Table, folder: str, buckets: int) -> DataFrame:
    partition_clause = "".join(
        f"PARTITIONED BY ({column})" for column in table.partition_by
    )
    location = re.sub(r"[\\']", r"\\\g<0>", literal_pattern(folder))
    # Discover partitions from the folder, so the DataFrame stays valid after the table is dropped.
    conf_overrides = {"spark.sql.hive.manageFilesourcePartitions": False}
    with _temporary_table_name(table.spark) as name, configured(
        table.spark, conf_overrides
    ):
        table.spark.sql(
            f"""CREATE TABLE {name} ({to_ddl(table.schema)}) USING parquet {partition_clause}
                CLUSTERED BY ({", ".join(_BUCKET_KEY)}) INTO {buckets} BUCKETS
                LOCATION '{location}'"""
        )
        return table.spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    name = f"ridelake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
