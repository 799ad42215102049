"""Hash-bucketed directories that enable pruning for key lookups, even when the keys are scattered.

Each write picks its own bucket count, a power of two proportional to its size, and names its
directories like ``5of64``. A key lookup therefore reads one bucket of bounded size per live write,
and a micro-batch is not split into tiny files just because its table is large.
"""

import math
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

from ridelake.operators.sizing import UNKNOWN_SIZE, input_bytes
from ridelake.session import COMPRESSION

# Session config key for the target number of input bytes per bucket.
BUCKET_BYTES_SETTING = "spark.ridelake.bucketBytes"
MAX_BUCKETS = 2**14

_DEFAULT_BUCKET_BYTES = 32 * 2**20
_BUCKET_FOLDER_PATTERN = re.compile(r"=(\d+)of(\d+)\Z")


def bucket_count(rows: DataFrame) -> int:
    """Return the number of buckets to use when writing ``rows``."""
    conf = rows.sparkSession.conf
    size_bytes = input_bytes(rows)
    if size_bytes < UNKNOWN_SIZE:
        required_buckets = math.ceil(
            size_bytes / int(conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES)))
        )
    else:
        required_buckets = int(conf.get("spark.sql.shuffle.partitions"))
    return min(2 ** max(required_buckets - 1, 0).bit_length(), MAX_BUCKETS)


def bucket_name_for_key(key: str, num_buckets: int) -> Column:
    """Return the bucket name for a key. Null keys are also assigned a bucket."""
    return concat(_bucket_id(key, num_buckets).cast("string"), lit(f"of{num_buckets}"))


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for compressed Parquet files."""
    return rows.write.format("parquet").option("compression", COMPRESSION)


def partitioned_writer(
    rows: DataFrame, partition_cols: Sequence[str], *sort_cols: str
) -> DataFrameWriter:
    """Return a Parquet writer that emits few sorted files per partition and splits skewed ones."""
    sorted_df = rows.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *sort_cols
    )
    return parquet_writer(sorted_df).partitionBy(*partition_cols)


class BucketPruner:
    """Prunes buckets that cannot contain any value of the ``key`` column of ``rows``.

    The rows are scanned at most once, and not at all for tables too small to have multiple
    buckets. At most ``MAX_BUCKETS`` bucket ids are collected to the driver.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._key = key

    def among(self, paths: Sequence[str]) -> list[str]:
        """Return ``paths`` without the bucket directories that cannot contain any of the keys."""
        matches = filter(None, map(_BUCKET_FOLDER_PATTERN.search, paths))
        bucket_by_path = {
            match.string: (int(match[1]), int(match[2])) for match in matches
        }
        bucket_counts = {count for _, count in bucket_by_path.values() if count > 1}
        candidate_buckets = {(0, 1)} | {
            (n % count, count) for count in bucket_counts for n in self._finest
        }
        return [
            path
            for path in paths
            if path not in bucket_by_path or bucket_by_path[path] in candidate_buckets
        ]

    @cached_property
    def _finest(self) -> list[int]:
        bucket_ids_df = self._rows.select(_bucket_id(self._key, MAX_BUCKETS)).distinct()
        return [bucket_id for (bucket_id,) in bucket_ids_df.collect()]


def _bucket_id(key: str, num_buckets: int) -> Column:
    # Hash the key as a string so an id maps to the same bucket regardless of its integer type.
    return pmod(xxhash64(col(key).cast("string")), lit(num_buckets))
