"""Versioned outputs with atomic commits.

Each write goes to a new numbered subfolder and is committed once Spark adds its ``_SUCCESS``
marker. Readers load the latest committed replacement and the committed appends after it, using a
merge commit in place of the commits it compacted. As a result, a failed job has no visible effect,
a job can overwrite its own input, and nothing is ever deleted or renamed. Each output supports
only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ridelake.operators.keys import union_all
from ridelake.sources.buckets import (
    BucketPruner,
    bucket_count,
    bucket_name_for_key,
    partitioned_writer,
    parquet_writer,
)
from ridelake.sources.files import literal_pattern, glob_paths, stored_bytes
from ridelake.sources.schemas import Schema, conform_to_schema, to_ddl, empty_frame

_LABEL_PATTERN = re.compile(r"[\w.-]*")
_SUBFOLDER_PATTERN = re.compile(
    rf"(\d+)-(append|replace|merge)(?:(\d+)r(\d+))?-[0-9a-f]{{8}}-?({_LABEL_PATTERN.pattern})"
)


class _Commit(NamedTuple):
    """Metadata for a commit folder covering versions ``first`` through ``number``."""

    number: int
    revision: int
    first: int
    mode: str
    label: str
    name: str


class VersionedOutput:
    """A folder of numbered commits in any file format.

    A write may have a label, such as a batch id. Each label is committed at most once, which makes
    retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def save(
        self,
        writer: DataFrameWriter,
        mode: str,
        label: str = "",
        first_version: int = 1,
    ) -> None:
        """Commit a configured writer's output in ``append``, ``replace`` or ``merge`` mode.

        A ``merge`` supersedes the commits from ``first_version`` onward and keeps the same version.
        """
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-', not {label!r}"
            )
        if self.has(label):
            return
        version, revision, *_ = max(self._current(), default=(0, 0))
        if mode == "merge":
            prefix = f"{version:08d}-merge{first_version}r{revision + 1}"
        else:
            prefix = f"{version + 1:08d}-{mode}"
        folder = "-".join(
            filter(None, [f"{self.path}/{prefix}", uuid.uuid4().hex[:8], label])
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            folder
        )

    def has(self, label: str) -> bool:
        """Return whether the label is non-empty and has already been committed."""
        return bool(
            label and self._complete([c for c in self._listed() if c.label == label])
        )

    def folders(self) -> list[str]:
        """Return the active commit folders, oldest first."""
        return self._paths(self._current())

    def superseded_folders(self) -> list[str]:
        """Return committed folders that new readers no longer need, for retention cleanup."""
        completed = self._complete(self._listed())
        active = self._current()
        # The latest replacement identifies the generation, so retain it even after compaction.
        replacements = [commit for commit in completed if commit.mode == "replace"]
        return self._paths(
            [c for c in completed if c not in active + replacements[-1:]]
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def require(self) -> Self:
        """Return this output, or raise if it has no commits, so a wrong path is not read as empty."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return self

    def version(self) -> int:
        """Return the current version. Appends and replacements increment it; merges do not."""
        return max((commit.number for commit in self._current()), default=0)

    def appends(self) -> int:
        """Return the number of appends since the latest replacement."""
        return self.version() - self.generation()

    def generation(self) -> int:
        """Return the version of the latest committed replacement, or 0 if there is none."""
        replacements = (
            commit for commit in reversed(self._listed()) if commit.mode == "replace"
        )
        return next(
            (commit.number for commit in replacements if self._complete([commit])), 0
        )

    def _merge_tiers(
        self, build_writer: Callable[[list[str]], DataFrameWriter], fan_in: int
    ) -> None:
        """Compact the latest ``fan_in`` commits while they span similar numbers of versions.

        After n appends, O(log n) commits are active and each row has been rewritten O(log n) times.
        An initial load is not rewritten while it is much larger than the later commits combined.
        """
        while len(active := self._current()) >= fan_in:
            candidates = active[-fan_in:]
            spans = [commit.number - commit.first + 1 for commit in candidates]
            if max(spans) >= fan_in * min(spans):
                return
            if candidates == active and self._first_outweighs_rest(fan_in):
                return
            self.save(
                build_writer(self._paths(candidates)), "merge", "", candidates[0].first
            )

    def _first_outweighs_rest(self, size_ratio: int = 1) -> bool:
        base, *deltas = self.folders()
        return stored_bytes(self.spark, [base]) > size_ratio * stored_bytes(
            self.spark, deltas
        )

    def _current(self) -> list[_Commit]:
        """Return the active commits without checking success markers across the full history."""
        commits = self._listed()
        while True:
            active: list[_Commit] = []
            for commit in reversed(commits):
                if not active or commit.number < active[-1].first:
                    active.append(commit)
            incomplete = set(active) - set(self._complete(active))
            if not incomplete:
                return active[::-1]
            commits = [commit for commit in commits if commit not in incomplete]

    def _listed(self) -> list[_Commit]:
        paths = glob_paths(self.spark, f"{literal_pattern(self.path)}/*")
        commits = []
        for match in filter(
            None, (_SUBFOLDER_PATTERN.fullmatch(path.split("/")[-1]) for path in paths)
        ):
            version, mode, first_version, revision, label = match.groups("0")
            first_version = version if mode == "append" else first_version
            commits.append(
                _Commit(
                    int(version),
                    int(revision),
                    int(first_version),
                    mode,
                    label,
                    match[0],
                )
            )
        return sorted(commits)

    def _complete(self, commits: Sequence[_Commit]) -> list[_Commit]:
        committed_names = {
            marker.split("/")[-2]
            for marker in self._inside(self._paths(commits), "_SUCCESS")
        }
        return [commit for commit in commits if commit.name in committed_names]

    def _inside(self, folders: Sequence[str], pattern: str) -> list[str]:
        """Return the paths matching a glob pattern in any of the given commit folders."""
        names = ",".join(folder.rpartition("/")[2] for folder in folders)
        glob_pattern = f"{literal_pattern(self.path)}/{{{names}}}/{pattern}"
        return glob_paths(self.spark, glob_pattern) if folders else []

    def _paths(self, commits: Sequence[_Commit]) -> list[str]:
        return [f"{self.path}/{commit.name}" for commit in commits]


class Table(VersionedOutput):
    """A Parquet table with a declared schema. It reads as empty until the first commit.

    If ``bucket_by`` is set, each write is hash-bucketed by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.bucket_by = bucket_by

    def read(self, pruner: BucketPruner | None = None) -> DataFrame:
        """Read the current snapshot, with optional bucket pruning. Later writes do not affect it."""
        return self._rows_in(self.folders(), pruner)

    def labelled(self, label: str) -> DataFrame:
        """Read the rows committed under a label, unless they have since been compacted."""
        return self._rows_in(
            self._paths([c for c in self._current() if c.label == label])
        )

    def since(self, version: int) -> DataFrame:
        """Read the rows committed after a :meth:`version`, plus any compacted with them."""
        return self._rows_in(
            self._paths([c for c in self._current() if c.number > version])
        )

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to the table."""
        if self.partition_by:
            raise ValueError(f"The partitioned table {self.path} can only be replaced")
        self.save(self._writer(df), "append", label)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with the given rows."""
        self.save(self._writer(df), "replace", label)

    def compact(
        self,
        *sort_columns: str,
        fan_in: int = 8,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the latest commits in tiers of ``fan_in``, sorted by ``sort_columns``.

        ``keep`` can aggregate or filter the rows before they are rewritten.
        """

        def build_writer(folders: list[str]) -> DataFrameWriter:
            return self._writer(
                self._with_side_rows(keep(self._rows_in(folders)), folders),
                sort_columns,
            )

        self._merge_tiers(build_writer, fan_in)

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(empty_frame(self.spark, self.schema))

    def highest(self, column: str) -> int:
        """Return the maximum value of a key column, or 0 if there is none."""
        return (self.read().agg(F.max(column)).first()[0] or 0) if self.exists() else 0

    def _rows_in(
        self, folders: Sequence[str], pruner: BucketPruner | None = None
    ) -> DataFrame:
        return self._section(folders, "", self.schema, pruner)

    def _with_side_rows(self, df: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Return ``df`` plus any auxiliary rows in ``folders`` that compaction must preserve."""
        return df

    def _section(
        self,
        folders: Sequence[str],
        prefix: str,
        schema: Schema,
        pruner: BucketPruner | None,
    ) -> DataFrame:
        if pruner and self.bucket_by:
            folders = pruner.among(self._inside(folders, f"{prefix}[^._]*"))
        elif prefix:
            folders = self._inside(folders, prefix)
        return scan_parquet(
            self.spark, folders, schema, recursiveFileLookup=not self.partition_by
        )

    def _filed(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``df`` conformed to the storage schema, along with its partition columns."""
        return conform_to_schema(df, self.schema), self.partition_by

    def _writer(
        self, df: DataFrame, sort_columns: Sequence[str] = ()
    ) -> DataFrameWriter:
        df, partition_columns = self._filed(df)
        if self.bucket_by and (num_buckets := bucket_count(df)) > 1:
            df = df.withColumn(
                "bucket", bucket_name_for_key(self.bucket_by, num_buckets)
            )
            return partitioned_writer(
                df, [*partition_columns, "bucket"], self.bucket_by, *sort_columns
            )
        writer = parquet_writer(
            clustered(df, *partition_columns, *sort_columns) if sort_columns else df
        )
        return writer.partitionBy(partition_columns) if partition_columns else writer


class TableWithQuarantine(Table):
    """A table that quarantines rows written with a non-null ``reason``.

    Valid and rejected rows are written in one pass and committed atomically. ``kept`` is the schema
    of the columns retained for rejected rows, in addition to ``reason``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        kept: Schema,
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, schema, bucket_by=bucket_by)
        self.reject_schema = {**kept, "reason": "string"}

    def rejects(self) -> DataFrame:
        """Read the quarantined rows."""
        return self._rejects_in(self.folders())

    def _rows_in(
        self, folders: Sequence[str], pruner: BucketPruner | None = None
    ) -> DataFrame:
        return self._section(folders, "rejected=false/", self.schema, pruner)

    def _rejects_in(self, folders: Sequence[str]) -> DataFrame:
        return self._section(folders, "rejected=true/", self.reject_schema, None)

    def _with_side_rows(self, df: DataFrame, folders: Sequence[str]) -> DataFrame:
        return df.unionByName(self._rejects_in(folders), allowMissingColumns=True)

    def _filed(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        schema, rejected_expr = self.schema, "false"
        if "reason" in df.columns:
            schema = {**schema, **self.reject_schema}
            rejected_expr = "reason IS NOT NULL"
        return conform_to_schema(df, schema).selectExpr(
            "*", f"{rejected_expr} AS rejected"
        ), ["rejected"]


class PatchableTable(TableWithQuarantine):
    """A merge-on-read table bucketed by entity key for selective lookups and upserts."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, kept: Schema, entity: str
    ):
        super().__init__(spark, path, schema, kept, bucket_by=entity)
        self.entity = entity

    def patch(self, df: DataFrame, label: str = "", fold_after: int = 3) -> None:
        """Upsert by entity key, replacing all existing rows for each entity in ``df``.

        Patches are compacted in tiers. The full table is rewritten only when there are more than
        ``fold_after`` patches and their combined size is at least that of the base commit.
        """
        self.append(df, label)
        folders = self.folders()
        if len(folders) - 1 > fold_after and not self._first_outweighs_rest():
            self.save(self._writer(self._with_side_rows(self.read(), folders)), "merge")
        else:
            self.compact()

    def highest(self, column: str) -> int:
        """Return a key column's maximum across active commits, including superseded rows, or 0."""
        all_versions_df = super()._rows_in(self.folders())
        return (
            (all_versions_df.agg(F.max(column)).first()[0] or 0) if self.exists() else 0
        )

    def _rows_in(
        self, folders: Sequence[str], pruner: BucketPruner | None = None
    ) -> DataFrame:
        """Read each entity's rows from the latest of the given folders that contains it."""
        read_folders = super()._rows_in
        base_df = read_folders(folders[:1], pruner)
        patch_dfs = [read_folders([folder], pruner) for folder in folders[1:]]
        if not patch_dfs:
            return base_df
        all_patches_df = union_all(
            df.withColumn("layer", lit(i)) for i, df in enumerate(patch_dfs)
        )
        is_latest_expr = (
            f"layer = max(layer) OVER (PARTITION BY {self.entity}) AS topmost"
        )
        latest_df = (
            all_patches_df.selectExpr("*", is_latest_expr).filter("topmost")
            if patch_dfs[1:]
            else all_patches_df
        )
        unchanged_df = base_df.join(all_patches_df, self.entity, "left_anti")
        return unchanged_df.select(*self.schema).union(latest_df.select(*self.schema))


def scan_parquet(
    spark: SparkSession, paths: Sequence[str], schema: Schema, **options: object
) -> DataFrame:
    """Read Parquet files or folders, returning an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return empty_frame(spark, schema)
    return (
        spark.read.schema(to_ddl(schema))
        .options(**options)
        .parquet(*map(literal_pattern, paths))
    )


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort by ``columns`` to enable data skipping on the written files.

    Use a high-cardinality column last so that a skewed value can span multiple files.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)
