"""Export ride documents as JSON array files, sliced by start date."""

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import permutations
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from ridelake.documents.nesting import DOCUMENT_SCHEMA
from ridelake.functions.times import elapsed, on_days, wall_clock
from ridelake.operators.sizing import input_bytes
from ridelake.sources.files import literal_pattern
from ridelake.sources.schemas import to_ddl
from ridelake.sources.tables import VersionedOutput

# Inclusive start date range of each slice. The first two slices overlap by one day.
SLICES = (
    (date(2015, 9, 22), date(2019, 9, 22)),
    (date(2019, 9, 22), date(2021, 9, 22)),
    (date(2021, 9, 23), date.max),
)

# JSON array files are not splittable, so limit them to about 8 MB.
DOCUMENTS_PER_FILE = 25_000
_MIN_BYTES_PER_TASK = 2**19


def slice_documents(
    documents: DataFrame,
    slices: Sequence[tuple[date, date]] = SLICES,
    disjoint: bool = False,
) -> DataFrame:
    """Assign each document to every matching ``slice``, or only the first if ``disjoint``."""
    conditions = [on_days("starttime", *date_range) for date_range in slices]
    slice_ids = [when(condition, i) for i, condition in enumerate(conditions, start=1)]
    slice_id = coalesce(*slice_ids) if disjoint else explode(array(*slice_ids))
    return (
        documents.filter(reduce(or_, conditions))
        .withColumn("slice", slice_id)
        .dropna(subset="slice")
    )


def is_in_slice_overlap() -> Column:
    """Check whether a document's start date also falls in a slice other than its own ``slice``."""
    overlap_conditions = [
        (col("slice") == slice_id) & on_days("starttime", *other_range)
        for (slice_id, date_range), (_, other_range) in permutations(
            enumerate(SLICES, start=1), 2
        )
        if date_range[0] <= other_range[1] and other_range[0] <= date_range[1]
    ]
    return reduce(or_, overlap_conditions, lit(False))


def partition_by_time_range(rides: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Partition rides into balanced start time ranges, adding the partition id as ``task``.

    Rides with a null start time are dropped. Range bounds are computed from ``reference_df``, a
    cheaper DataFrame with the same ids and times. Start times are salted with a fraction of a
    microsecond so that rides with equal times can span several partitions.
    """

    def add_range_key(df: DataFrame) -> DataFrame:
        # Use an offset from a date within the data so a double has enough precision for the salt.
        micros = elapsed(wall_clock(SLICES[-1][0]), "starttime")
        salted_micros = micros + expr("pmod(xxhash64(rideid), 1024) / 1024")
        return df.filter("starttime IS NOT NULL").withColumn("moment", salted_micros)

    num_tasks = _estimate_task_count(rides)
    probabilities = [i / num_tasks for i in range(1, num_tasks)]
    bounds = (
        add_range_key(reference_df).approxQuantile(
            "moment", probabilities, 0.1 / num_tasks
        )
        if probabilities
        else []
    )
    splits = [-math.inf, *sorted(set(bounds) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="moment", outputCol="task"
    ).transform(add_range_key(rides))
    assigned_df = bucketed_df.drop("moment").withColumn(
        "task", expr(f"int(task) % {num_tasks}")
    )
    return assigned_df.repartitionById(num_tasks, "task")


def export_documents(
    sliced_df: DataFrame,
    output: VersionedOutput,
    documents_per_file: int = DOCUMENTS_PER_FILE,
    label: str = "",
    num_tasks: int | None = None,
    compression: str = "none",
) -> None:
    """Overwrite the export with one numbered folder of JSON array files per slice.

    Documents are hash-partitioned across ``num_tasks``, estimated from the input size by default.
    Arrays are written line by line and never held in memory. A full file has one line per document
    plus one for the closing bracket. ``compression`` is a codec such as ``gzip``.

    Input from :func:`partition_by_time_range` keeps its partitioning, so each file then covers a
    range of start times.
    """
    if "task" in sliced_df.columns:
        partitioned_df = sliced_df
        sort_cols = ["starttime", "rideid"]
    else:
        num_tasks = num_tasks or _estimate_task_count(sliced_df)
        hashed_df = sliced_df.withColumn(
            "task", expr(f"int(pmod(xxhash64(rideid), {num_tasks}))")
        )
        partitioned_df = hashed_df.repartitionById(num_tasks, "task")
        sort_cols = ["rideid"]
    window = Window.partitionBy("slice", "task").orderBy(*sort_cols)
    numbered_df = partitioned_df.withColumns(
        {
            "place": (row_number().over(window) - 1) % documents_per_file,
            "is_last": lead("slice").over(window).isNull(),
        }
    )
    writer = (
        _to_json_array_lines(numbered_df, documents_per_file)
        .write.format("text")
        .partitionBy("slice")
    )
    writer = writer.options(
        maxRecordsPerFile=documents_per_file + 1, compression=compression
    )
    output.save(writer, "replace", label)


def _estimate_task_count(df: DataFrame) -> int:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(input_bytes(df) // _MIN_BYTES_PER_TASK + 1, shuffle_partitions)


def _to_json_array_lines(numbered_df: DataFrame, documents_per_file: int) -> DataFrame:
    iso_times = {
        name: expr(f"replace(string({name}), ' ', 'T')")
        for name in ("starttime", "endtime")
    }
    document_json = to_json(struct(*DOCUMENT_SCHEMA), {"ignoreNullFields": "false"})
    lines_expr = f"""array(IF(place = 0, '[', ',') || document,
                      IF(is_last OR place = {documents_per_file - 1}, ']', NULL))"""
    return (
        numbered_df.withColumns(iso_times)
        .withColumn("document", document_json)
        .selectExpr("slice", f"explode({lines_expr}) AS value")
        .dropna()
    )


def read_export(output: VersionedOutput) -> DataFrame:
    """Read exported documents with their ``slice`` and ``file_name``. Fails on malformed files."""
    reader = output.spark.read.schema(to_ddl({**DOCUMENT_SCHEMA, "slice": "int"}))
    (folder,) = output.require().folders()
    df = reader.json(literal_pattern(folder), multiLine=True, mode="FAILFAST")
    return df.selectExpr(
        "*", "concat('slice=', slice, '/', _metadata.file_name) AS file_name"
    )
