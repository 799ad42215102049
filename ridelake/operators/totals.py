"""Sum aggregations over high-cardinality keys, with bounded task sizes.

Spark sizes tasks by compressed bytes, and an aggregation holds all of a task's groups in memory.
When nearly every row is its own group, the groups take about thirty times the compressed size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from ridelake.operators.sizing import UNKNOWN_SIZE, input_bytes

# Number of aggregation tasks per maximum-size input split.
_TASKS_PER_SPLIT = 16
_MAX_TASKS = 2**15


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, which must not be skewed, scaling the partition count with input size.

    An input small enough for a single wave of tasks is returned unchanged.
    """
    num_partitions = _task_count(df)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *,
    row_id: str,
    finer: Sequence[str] = (),
) -> DataFrame:
    """Sum ``value_cols`` grouped by the ``keys`` and ``finer`` columns, tolerating skewed keys.

    Large inputs are salted evenly with a hash of ``row_id`` and pre-aggregated.
    The partial sums are then repartitioned by ``keys`` for the final aggregation.
    """
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    if num_partitions := _task_count(df):
        salted_df = df.withColumn("_lane", pmod(xxhash64(row_id), lit(num_partitions)))
        salted_groups = salted_df.repartition(
            num_partitions, *keys, *finer, "_lane"
        ).groupBy(*keys, *finer, "_lane")
        df = salted_groups.agg(*sum_exprs).repartition(num_partitions, *keys)
    return df.groupBy(*keys, *finer).agg(*sum_exprs)


def _task_count(df: DataFrame) -> int | None:
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    num_tasks = math.ceil(
        _TASKS_PER_SPLIT * size_bytes / spark._jconf.filesMaxPartitionBytes()
    )
    is_large = (
        size_bytes < UNKNOWN_SIZE and num_tasks > spark.sparkContext.defaultParallelism
    )
    return min(num_tasks, _MAX_TASKS) if is_large else None
