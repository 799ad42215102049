"""Size estimates for choosing join strategies and partitioning. They never affect results."""

from dataclasses import dataclass, field
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

# The size Spark reports for an input without statistics, such as a database table.
UNKNOWN_SIZE = 2**63 - 1
# Spark's broadcast threshold assumes compressed files. Decoded rows may exceed it by this factor.
_DECODED_SIZE_FACTOR = 4
# Inputs up to this multiple of the threshold are scanned to see whether the selected data is small.
_SIZE_CHECK_FACTOR = 1024
# Spark gives a scan task at least this much compressed input.
_MIN_SPLIT_BYTES = 4 * 2**20
# Below this size, a shuffle takes longer than parsing everything in one task.
_MIN_REPARTITION_BYTES = 2**19


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files."""
    return sum(source.stored_bytes for source in _get_plan_leaves(df))


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Return whether the combined inputs are small enough to broadcast, both on disk and decoded.

    Small files are decoded once to measure them, and the result is cached.
    """
    threshold = _get_broadcast_threshold(df)
    inputs = _get_plan_leaves(df)
    if sum(source.stored_bytes for source in inputs) > threshold:
        return False
    return sum(map(_decoded_input_bytes, inputs)) <= _DECODED_SIZE_FACTOR * threshold


def can_broadcast(df: DataFrame) -> bool:
    """Whether a frame's decoded rows suit ``spark.sql.autoBroadcastJoinThreshold``.

    The frame must not hold more rows than its inputs, give or take a small constant factor, so
    that small inputs settle it. Some rows or columns of one larger table are measured themselves.
    """
    if inputs_fit_broadcast(df):
        return True
    is_measurable = is_broadcast_candidate(df) and is_plain_scan(df)
    return is_measurable and estimate_decoded_bytes(
        df
    ) <= _DECODED_SIZE_FACTOR * _get_broadcast_threshold(df)


def is_broadcast_candidate(df: DataFrame) -> bool:
    """Return whether the inputs are small enough that the result might fit in a broadcast."""
    return input_bytes(df) <= _SIZE_CHECK_FACTOR * _get_broadcast_threshold(df)


def prevent_broadcast(df: DataFrame, strategy: str = "merge") -> DataFrame:
    """Add a join hint if Spark would auto-broadcast the DataFrame based on its compressed size."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return df.hint(strategy) if estimated_bytes <= _get_broadcast_threshold(df) else df


def estimate_decoded_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size. This triggers a Spark job."""
    size_exprs = (
        _bytes_of(f"`{column.name}`", column.dataType) for column in df.schema
    )
    return df.selectExpr(f"sum({' + '.join(['8L', *size_exprs])})").first()[0] or 0


def repartition_for_parallelism(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition expensive-to-parse rows across all cores if the scan would leave cores idle.

    Text compresses so well that a scan with only a few tasks can take minutes to process. Large
    inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or not _MIN_REPARTITION_BYTES < input_bytes(df) < parallelism * _MIN_SPLIT_BYTES
    ):
        return df
    return df.repartition(parallelism, row_id)


@dataclass(frozen=True)
class _PlanLeaf:
    """A leaf node of a logical plan. Leaves that read the same files compare equal."""

    identity: int
    stored_bytes: int
    plan: JavaObject = field(compare=False)
    spark: SparkSession = field(compare=False)


def _get_plan_leaves(df: DataFrame) -> list[_PlanLeaf]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        _PlanLeaf(
            leaf.semanticHash(), int(leaf.stats().sizeInBytes()), leaf, df.sparkSession
        )
        for leaf in map(leaves.apply, range(leaves.size()))
    ]


def _decoded_input_bytes(source: _PlanLeaf) -> int:
    is_relation = source.plan.nodeName() == "LogicalRelation"
    return _decoded_file_bytes(source) if is_relation else source.stored_bytes


@lru_cache(maxsize=256)
def _decoded_file_bytes(source: _PlanLeaf) -> int:
    jdf = source.spark._jsparkSession.baseRelationToDataFrame(source.plan.relation())
    return estimate_decoded_bytes(DataFrame(jdf, source.spark).coalesce(1))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether a DataFrame only filters and projects a single stored table."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _bytes_of(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType | BinaryType):
        return f"8L + nvl(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            ["16L", *(_bytes_of(f"{expr}.`{f.name}`", f.dataType) for f in dtype)]
        )
    if isinstance(dtype, ArrayType) and isinstance(
        dtype.elementType, IntegerType | DateType
    ):
        return f"nvl(16L + 4L * array_size({expr}), 8L)"
    if isinstance(dtype, ArrayType):
        element_size = _bytes_of("item", dtype.elementType)
        return (
            f"nvl(aggregate({expr}, 16L, (total, item) -> total + {element_size}), 8L)"
        )
    if isinstance(dtype, MapType):
        keys_size = _bytes_of(f"map_keys({expr})", ArrayType(dtype.keyType))
        return f"{keys_size} + {_bytes_of(f'map_values({expr})', ArrayType(dtype.valueType))}"
    return "8L"
