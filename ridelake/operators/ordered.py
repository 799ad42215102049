"""Exact order statistics that avoid sorting all rows of a key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    shiftright,
    struct,
)

from ridelake.operators.joins import sample_keys, lookup
from ridelake.session import materialize

# Ranks and medians sort each block of 2**12 consecutive values independently.
_RANK_BLOCK_BITS = 12
# Ranges are hash-partitioned, so an even distribution needs many ranges per partition.
_RANGES_PER_PARTITION = 32
_MAX_RANGES = 8192


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the ``carry`` columns from the preceding row of the same key.

    The last ``order`` column must be a unique tiebreaker. Rows are split into evenly sized ranges,
    regardless of key or timestamp skew, and the lag is first computed within each range. A second
    window per key then links only the first and last row of each range. ``origin`` is a cheaper
    DataFrame from which to sample the range boundaries.
    """
    carry_struct = struct(*carry)
    range_index = _sampled_range_index(df if origin is None else origin, [key, *order])
    block_window = Window.partitionBy(key, "_block").orderBy(*order)
    lagged = df.withColumn("_block", range_index).withColumns(
        {
            "previous": lag(carry_struct).over(block_window),
            "_next": lead(lit(True)).over(block_window),
        }
    )
    regrouped = lagged.withColumn(
        "_block", expr("IF(previous IS NULL OR _next IS NULL, NULL, _block)")
    )
    linked = regrouped.withColumn(
        "previous", coalesce("previous", lag(carry_struct).over(block_window))
    )
    return linked.drop("_block", "_next")


def _sampled_range_index(df: DataFrame, order: Sequence[str]) -> Column:
    """Build an expression that finds a row's range index by binary search of sampled boundaries."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = sample_keys(df, order[-1]).orderBy(F.hash(order[-1]))
    hex_encoded = sample.select(
        *(F.hex(col(column).cast("string")) for column in order)
    ).dropna()
    boundaries = hex_encoded.take(
        min(_RANGES_PER_PARTITION * num_partitions, _MAX_RANGES)
    )
    if not boundaries:
        return lit(0)
    literals = (
        "struct(" + ", ".join(f"string(X'{value}')" for value in row) + ")"
        for row in boundaries
    )
    struct_type = df.select(*order).schema.simpleString()
    boundaries_sql = (
        f"sort_array(CAST(array({', '.join(literals)}) AS array<{struct_type}>))"
    )
    steps_sql = ", ".join(
        str(2**power) for power in reversed(range(len(boundaries).bit_length()))
    )
    predicate = f"get({boundaries_sql}, at + step - 1) <= struct({', '.join(order)})"
    return expr(
        f"aggregate(array({steps_sql}), 0, (at, step) -> IF({predicate}, at + step, at))"
    )


def with_row_number(df: DataFrame, output_col: str, *order: Column | str) -> DataFrame:
    """Materialize the sorted rows and add a global row number starting at 1.

    Rows are numbered within each range partition; only the partition sizes are collected.
    """
    id_exprs = [
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    ]
    sorted_df = materialize(df.orderBy(*order).selectExpr("*", *id_exprs))
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    # The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
    row_number_sql = (
        f"array({', '.join(map(str, offsets))})[_range] + _serial % {2**33}"
    )
    return sorted_df.withColumn(output_col, expr(row_number_sql)).drop(
        "_range", "_serial"
    )


def compute_median_bounds(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``row_count`` and the median bounds ``lower_middle`` and ``upper_middle`` per key.

    ``value`` must be a non-null integer column. Rows are counted per value, then per block of
    values. Only a key's block totals are shuffled to a single task, and only the one or two
    blocks containing its median are sorted.
    """
    value_counts = df.groupBy(struct(*keys).alias("_key"), value).agg(
        count("*").alias("_rows")
    )
    value_counts = materialize(
        value_counts.withColumn("_block", shiftright(value, _RANK_BLOCK_BITS))
    )
    block_counts = value_counts.groupBy("_key", "_block").agg(
        F.sum("_rows").alias("_rows")
    )
    median_blocks = (
        block_counts.withColumn("_offset", _count_rows_above("_block", "_key"))
        .withColumn("_all", F.sum("_rows").over(Window.partitionBy("_key")))
        .filter("2 * _offset <= _all AND _all <= 2 * (_offset + _rows)")
    )
    candidates = value_counts.join(median_blocks.drop("_rows"), ["_key", "_block"])
    ranked = candidates.withColumn(
        "_above", col("_offset") + _count_rows_above(value, "_key", "_block")
    )
    return ranked.groupBy(*(col(f"_key.{key}").alias(key) for key in keys)).agg(
        F.max("_all").alias("row_count"),
        expr(f"min({value}) FILTER (WHERE 2 * _above <= _all) AS lower_middle"),
        expr(f"min({value}) FILTER (WHERE 2 * _above < _all) AS upper_middle"),
    )


def with_rank(
    df: DataFrame, key: str, value: str, output_col: str, *, row_id: str
) -> DataFrame:
    """Rank rows within each key by descending integer ``value``, like SQL ``RANK``.

    Values are counted, ranked within small blocks and offset by the row counts of higher blocks.
    ``df`` is read three times.
    """
    value_counts = df.groupBy(key, value).agg(count("*").alias("_rows"))
    value_counts = value_counts.withColumn(
        "_block", shiftright(value, _RANK_BLOCK_BITS)
    )
    block_counts = value_counts.groupBy(key, "_block").agg(
        F.sum("_rows").alias("_rows")
    )
    offsets = block_counts.select(
        key, "_block", _count_rows_above("_block", key).alias("_offset")
    )
    local_ranks = value_counts.withColumn(
        "_above", _count_rows_above(value, key, "_block")
    )
    ranks = lookup(local_ranks, offsets, [key, "_block"], row_id=value, null_safe=True)
    ranks = ranks.selectExpr(key, value, f"1 + _offset + _above AS {output_col}")
    return lookup(df, ranks, [key, value], row_id=row_id, null_safe=True)


def _count_rows_above(value: str, *partition_cols: str) -> Column:
    return F.sum("_rows").over(
        Window.partitionBy(*partition_cols).orderBy(desc(value))
    ) - col("_rows")
