"""Fact table storage, partitioned so that jobs touch only the months and ride IDs they need.

Each write has up to three sections, which are committed atomically::

    section=facts/part=2021-06-01r0    facts, partitioned by start month and revision
    section=keys/part=5of64            their ride IDs, hash-bucketed
    section=rejects/part=5of64         rejected rides, hash-bucketed

Readers use the latest revision of each month. Writing a new revision therefore replaces a month
without affecting other months or deleting files that a running query is reading.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, col, concat, expr, lit, try_element_at, when

from ridelake.functions.times import month_start
from ridelake.operators.keys import union_with_labels
from ridelake.session import materialize
from ridelake.sources.buckets import (
    BucketPruner,
    bucket_count,
    bucket_name_for_key,
    partitioned_writer,
)
from ridelake.sources.schemas import Schema, conform_to_schema, empty_frame
from ridelake.sources.tables import VersionedOutput, scan_parquet

# Facts store natural keys alongside surrogate keys, so tracing a fact to its source or counting
# distinct clients needs no join.
FACT_RIDES_SCHEMA = {
    "ride_sk": "bigint",
    "date_sk": "bigint",
    "weather_sk": "bigint",
    "client_sk": "bigint",
    "start_lock_sk": "bigint",
    "end_lock_sk": "bigint",
    "clientid": "bigint",
    "start_lockid": "bigint",
    "end_lockid": "bigint",
    "duration": "interval day to second",
    "distance": "decimal(10,2)",
    "load_run": "int",
}

# Storing the start hour allows a fact to be restated without reading its source ride.
_STORED_FACT_SCHEMA = {**FACT_RIDES_SCHEMA, "hour_start": "timestamp_ntz"}
_SECTION_SCHEMAS: Mapping[str, Schema] = {
    "facts": _STORED_FACT_SCHEMA,
    "keys": {"ride_sk": "bigint", "hour_start": "timestamp_ntz"},
    "rejects": {"ride_sk": "bigint", "load_run": "int", "reason": "string"},
}
_VALIDATED_RIDE_SCHEMA = {**_STORED_FACT_SCHEMA, "reason": "string"}


class _MonthFolder(NamedTuple):
    month: date
    revision: int
    path: str


class FactTable(VersionedOutput):
    """Ride facts partitioned by start month, with hash-bucketed ride IDs and rejected rides."""

    def read(self) -> DataFrame:
        """Return a snapshot of the current facts, unaffected by later writes."""
        return self.by_month().select(*FACT_RIDES_SCHEMA)

    def by_month(self, months: Collection[date] | None = None) -> DataFrame:
        """Read all or selected months, including ``hour_start``, ``start_month`` and ``revision``.

        Months are identified by their first day. Filters and joins on ``start_month`` use
        partition pruning.
        """
        return self._facts_in(self.folders(), months)

    def revisions(self) -> dict[date, int]:
        """Return the number of times each stored month has been replaced, in month order."""
        return _get_latest_revisions(self._month_folders(self.folders()))

    def ride_keys(self, pruner: BucketPruner | None = None) -> DataFrame:
        """Read each fact's ``ride_sk`` and ``hour_start``, optionally pruning buckets."""
        return self._bucketed("keys", self.folders(), pruner)

    def rejects(self, pruner: BucketPruner | None = None) -> DataFrame:
        """Read rejections (``ride_sk``, ``load_run``, ``reason``), optionally pruning buckets."""
        return self._bucketed("rejects", self.folders(), pruner)

    def find(self, rides: DataFrame) -> DataFrame:
        """Look up facts by ``ride_sk``, scanning only the matching buckets and months."""
        ride_ids = rides.select("ride_sk").distinct()
        keys = materialize(
            self.ride_keys(BucketPruner(ride_ids, "ride_sk")).join(ride_ids, "ride_sk")
        )
        months = [
            month
            for (month,) in keys.select(month_start("hour_start")).distinct().collect()
        ]
        return (
            self.by_month(months)
            .join(keys, "ride_sk", "left_semi")
            .select(*FACT_RIDES_SCHEMA)
        )

    def append(
        self, rides: DataFrame, label: str = "", buckets: int | None = None
    ) -> None:
        """Append rides with fact columns, ``hour_start`` and a nullable rejection ``reason``."""
        section_expr = (
            "explode(IF(reason IS NULL, array('facts', 'keys'), array('rejects')))"
        )
        df = conform_to_schema(rides, _VALIDATED_RIDE_SCHEMA).withColumn(
            "section", expr(section_expr)
        )
        writer = _writer(df, self.revisions(), buckets or bucket_count(rides))
        self.save(writer, "append", label)

    def replace_months(self, facts: DataFrame) -> None:
        """Atomically overwrite the month partitions in which the given facts start.

        ``facts`` must contain the same rides that :meth:`by_month` returns for those months,
        although their dimension keys may differ.
        """
        next_revisions = {
            month: revision + 1 for month, revision in self.revisions().items()
        }
        df = union_with_labels(
            "section", facts=conform_to_schema(facts, _STORED_FACT_SCHEMA)
        )
        self.save(_writer(df, next_revisions), "append")

    def compact(self, fan_in: int = 8) -> None:
        """Compact the latest writes in tiers of ``fan_in``, omitting superseded month revisions."""

        def build_compaction_writer(folders: list[str]) -> DataFrameWriter:
            df = union_with_labels(
                "section",
                facts=self._facts_in(folders).select(*_STORED_FACT_SCHEMA),
                keys=self._bucketed("keys", folders),
                rejects=self._bucketed("rejects", folders),
            )
            return _writer(df, self.revisions(), bucket_count(df))

        self._merge_tiers(build_compaction_writer, fan_in)

    def clear(self) -> None:
        """Truncate the table."""
        self.save(
            empty_frame(self.spark, FACT_RIDES_SCHEMA).write.format("parquet"),
            "replace",
        )

    def superseded_folders(self) -> list[str]:
        """List the write and month folders unused by new readers, for a retention job to delete."""
        partitions = self._month_folders(self.folders())
        latest_revisions = _get_latest_revisions(partitions)
        superseded = [
            path
            for month, revision, path in partitions
            if revision < latest_revisions[month]
        ]
        return super().superseded_folders() + superseded

    def _month_folders(self, folders: Sequence[str]) -> list[_MonthFolder]:
        partitions = []
        for path in self._inside(folders, "section=facts/part=*"):
            month, _, revision = path.rpartition("=")[2].partition("r")
            partitions.append(
                _MonthFolder(date.fromisoformat(month), int(revision), path)
            )
        if not partitions and self._inside(folders, "rejected=*"):
            raise ValueError(
                f"The facts in {self.path} are not stored by month. Reset and reload."
            )
        return sorted(partitions)

    def _facts_in(
        self, folders: Sequence[str], months: Collection[date] | None = None
    ) -> DataFrame:
        partitions = self._month_folders(folders)
        latest_revisions = {
            item
            for item in _get_latest_revisions(partitions).items()
            if months is None or item[0] in months
        }
        paths = [
            path
            for month, revision, path in partitions
            if (month, revision) in latest_revisions
        ]
        # ignoreInvalidPartitionPaths lets Spark discover partitions across multiple write folders.
        options = {"basePath": self.path, "ignoreInvalidPartitionPaths": True}
        df = scan_parquet(
            self.spark, paths, {**_STORED_FACT_SCHEMA, "part": "string"}, **options
        )
        return df.selectExpr(
            *_STORED_FACT_SCHEMA,
            "date(substring_index(part, 'r', 1)) AS start_month",
            "int(substring_index(part, 'r', -1)) AS revision",
        )

    def _bucketed(
        self, section: str, folders: Sequence[str], pruner: BucketPruner | None = None
    ) -> DataFrame:
        paths = self._inside(folders, f"section={section}/part=*")
        return scan_parquet(
            self.spark,
            pruner.among(paths) if pruner else paths,
            _SECTION_SCHEMAS[section],
        )


def _get_latest_revisions(sorted_partitions: Sequence[_MonthFolder]) -> dict[date, int]:
    return {month: revision for month, revision, _ in sorted_partitions}


def _writer(
    df: DataFrame, revisions: Mapping[date, int], buckets: int = 1
) -> DataFrameWriter:
    """Build a partitioned writer, nulling columns outside the schema of each row's ``section``."""

    def null_if_unused(name: str) -> Column:
        sections = [
            section for section, schema in _SECTION_SCHEMAS.items() if name in schema
        ]
        return when(col("section").isin(sections), col(name)).alias(name)

    is_fact = col("section") == "facts"
    partition_key = when(is_fact, _build_month_partition_key(revisions)).otherwise(
        bucket_name_for_key("ride_sk", buckets)
    )
    data_cols = [null_if_unused(name) for name in df.columns if name != "section"]
    output_df = df.select("section", partition_key.alias("part"), *data_cols)
    return partitioned_writer(output_df, ["section", "part"], "date_sk", "ride_sk")


def _build_month_partition_key(revisions: Mapping[date, int]) -> Column:
    month = month_start("hour_start")
    revision = lit("0")
    if map_entries := [
        f"DATE '{start_month}', '{rev}'"
        for start_month, rev in revisions.items()
        if rev
    ]:
        revision_by_month = expr(f"map({', '.join(map_entries)})")
        revision = coalesce(try_element_at(revision_by_month, month), revision)
    return concat(month.cast("string"), lit("r"), revision)
