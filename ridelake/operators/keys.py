"""Operators for unions, deduplication, surrogate key generation and key profiling."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, get, lit

# Number of hash buckets for surrogate key generation, each with an independent counter.
SURROGATE_KEY_BUCKETS = 2**16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(label_col: str, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, storing each one's keyword in ``label_col``. Missing columns are null."""
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by the SQL expressions in ``order``, using map-side aggregation."""
    return _select_row_per_key(df, keys, order, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by the SQL expressions in ``order``, using map-side aggregation."""
    return _select_row_per_key(df, keys, order, "max_by")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols_sql = ", ".join(column for column in df.columns if column not in keys)
    selected_row = expr(
        f"{agg_func}(struct({value_cols_sql}), struct({', '.join(order)})) AS _picked"
    )
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_picked.*")


def with_surrogate_keys(
    df: DataFrame, key_col: str, entity: str, order: Sequence[str] = (), after: int = 0
) -> DataFrame:
    """Fill missing keys with unique values above ``after``, increasing by ``order`` per entity.

    Entities are hashed into buckets, and each bucket increments by ``SURROGATE_KEY_BUCKETS`` from
    its own offset. This needs one shuffle and no global sort. The keys have gaps but are
    deterministic, so a retried task generates the same values.
    """
    existing_key_sql = key_col if key_col in df.columns else "NULL"
    bucket_sql = f"pmod(xxhash64({entity}), {SURROGATE_KEY_BUCKETS})"
    sequence_sql = f"""count_if({existing_key_sql} IS NULL) OVER (
        PARTITION BY {bucket_sql} ORDER BY {", ".join([entity, *order])} ROWS UNBOUNDED PRECEDING)"""
    new_key_sql = (
        f"{after} + ({sequence_sql} - 1) * {SURROGATE_KEY_BUCKETS} + {bucket_sql} + 1"
    )
    return df.withColumn(key_col, expr(f"coalesce({existing_key_sql}, {new_key_sql})"))


class KeyColumn(NamedTuple):
    """A key column to profile. For a foreign key, ``targets`` is one column of referenced keys."""

    table_name: str
    column_name: str
    rows: DataFrame
    targets: DataFrame | None = None


def profile_keys(columns: Sequence[KeyColumn]) -> DataFrame:
    """Count null, duplicate and orphaned values of multiple key columns in two shuffles in total.

    Returns one row per column, even for empty tables.
    """
    spark = columns[0].rows.sparkSession
    tagged_dfs = [
        spark.range(len(columns), numPartitions=1).selectExpr(
            "int(id) AS position",
            "bigint(NULL) AS value",
            "0 AS uses",
            "false AS is_target",
        )
    ]
    for position, column in enumerate(columns):
        position_sql = f"{position} AS position"
        value_sql = f"{column.column_name} AS value"
        tagged_dfs.append(
            column.rows.selectExpr(
                position_sql, value_sql, "1 AS uses", "false AS is_target"
            )
        )
        if column.targets is not None:
            targets = column.targets.toDF("value")
            tagged_dfs.append(
                targets.selectExpr(
                    position_sql, "value", "0 AS uses", "true AS is_target"
                )
            )
    value_counts = (
        union_all(tagged_dfs)
        .groupBy("position", "value")
        .agg(F.sum("uses").alias("uses"), bool_or("is_target").alias("is_target"))
    )
    return value_counts.groupBy(
        get(lit([column.table_name for column in columns]), "position").alias(
            "table_name"
        ),
        get(lit([column.column_name for column in columns]), "position").alias(
            "column_name"
        ),
    ).agg(
        expr("sum(uses) AS row_count"),
        expr("sum(IF(value IS NULL, uses, 0)) AS null_rows"),
        expr("sum(IF(value IS NOT NULL AND uses > 1, uses, 0)) AS repeated_rows"),
        expr("sum(IF(value IS NOT NULL AND NOT is_target, uses, 0)) AS orphan_rows"),
        expr("count_if(value IS NOT NULL AND NOT is_target) AS orphan_values"),
        expr("count_if(is_target AND uses = 0) AS unused_targets"),
    )
