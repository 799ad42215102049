"""Skew-aware joins to lookup tables with one or a few rows per key."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, expr, lit, pmod, sequence

from ridelake.operators.sizing import (
    UNKNOWN_SIZE,
    can_broadcast,
    input_bytes,
    is_plain_scan,
    prevent_broadcast,
    inputs_fit_broadcast,
    is_broadcast_candidate,
)
from ridelake.session import materialize

# After salting this many of the most frequent keys, no other key holds over 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Salts are hash-partitioned, so an even distribution needs more salts than partitions.
_SALTS_PER_PARTITION = 4
_MIN_SALTS = 512
# Hot keys are salted in frequency tiers, each at one eighth of the previous tier's row share.
_TIER_STEP = 8
# Minimum number of sampled rows for a key to count as hot.
_MIN_HOT_KEY_ROWS = 16
# Target sample size for hot key detection: on the order of 100,000 rows.
_PROFILE_BYTES = 4 * 2**20
# Limits on the batch keys collected to build a range filter, and on the ranges in that filter.
_MAX_IN_LIST_KEYS = 20_000
_MAX_RANGES = 32


class SkewAwareJoiner:
    """Join a DataFrame to one or more tables on the same, possibly skewed, join keys.

    The strategy depends on the input sizes:

    * If the table is small, it is broadcast.
    * If ``rows`` is small, such as a micro-batch, its keys are broadcast to prune the table.
    * Otherwise both sides are shuffled. Hot keys are salted across partitions using ``row_id``,
      a column that distinguishes rows within a key, and only those keys are replicated on the
      table side.

    ``origin`` is a cheaper DataFrame with all the ids and keys of ``rows``, such as the input of
    an earlier join. It is read instead of ``rows`` to profile the keys. If given, ``sample`` is
    called to supply an existing sample of it.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        row_id: str,
        origin: DataFrame | None = None,
        sample: Callable[[], DataFrame] | None = None,
    ):
        self.rows = rows
        self.keys = [on] if isinstance(on, str) else list(on)
        self.row_id = row_id
        self.origin = rows if origin is None else origin
        self._sample = sample or (lambda: sample_keys(self.origin, row_id))

    def join(
        self,
        table: DataFrame,
        how: str = "left",
        where: str = "true",
        null_safe: bool = False,
        sized_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join to a table whose join key columns have the same names.

        ``where`` is an additional SQL join condition; ``null_safe`` lets null keys match.
        ``sized_like`` is a materialized DataFrame of the same shape, used instead of ``table``
        for the broadcast size check.
        """
        if can_broadcast(table if sized_like is None else sized_like):
            return self._match(self.rows, broadcast(table), how, where, null_safe)
        if inputs_fit_broadcast(self.origin):
            pruned_table = _semi_join_keys(table, self.origin, self.keys)
            return self._match(self.rows, pruned_table, how, where, null_safe)
        return self.salted_join(prevent_broadcast(table), how, where, null_safe)

    def salted_join(
        self, table: DataFrame, how: str, where: str = "true", null_safe: bool = False
    ) -> DataFrame:
        """Join with hot keys salted, regardless of the input sizes."""
        num_salts = self._salts_per_key
        salted_rows = self.rows.withColumn(
            "_salt", pmod(F.hash(self.row_id), num_salts)
        )
        replicated = table.withColumn(
            "_table_salt", explode(sequence(lit(0), num_salts - 1))
        )
        joined = self._match(
            salted_rows,
            replicated,
            how,
            f"_salt = _table_salt AND ({where})",
            null_safe,
        )
        return joined.drop("_salt", "_table_salt")

    def _match(
        self, rows: DataFrame, table: DataFrame, how: str, where: str, null_safe: bool
    ) -> DataFrame:
        key_aliases = {key: f"_table_{key}" for key in self.keys}
        equality_op = "<=>" if null_safe else "="
        conditions = [
            f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
        ] + [f"({where})"]
        joined = rows.join(
            table.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
        )
        return joined.drop(*key_aliases.values())

    @cached_property
    def _salts_per_key(self) -> Column:
        """Expression for the number of salts per key. Affects partitioning, never join results."""
        dtypes = dict(self.rows.dtypes)
        cast_keys_sql = ", ".join(
            f"try_cast({key} AS {dtypes[key]})" for key in self.keys
        )
        key_hash_sql = f"xxhash64({cast_keys_sql})"
        # The rollup's grand total has a null fingerprint and sorts first.
        key_counts = (
            self._sample()
            .selectExpr(f"{key_hash_sql} AS fingerprint")
            .rollup("fingerprint")
            .count()
            .filter(f"count >= {_MIN_HOT_KEY_ROWS}")
            .orderBy(desc("count"), "fingerprint")
            .take(MAX_HOT_KEYS + 1)
        )
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        max_salts = max(_SALTS_PER_PARTITION * num_partitions, _MIN_SALTS)
        tiers: dict[int, list[str]] = {}
        for key_hash, row_count in key_counts[1:]:
            tier = math.floor(math.log(key_counts[0]["count"] / row_count, _TIER_STEP))
            tiers.setdefault(math.ceil(max_salts / _TIER_STEP**tier), []).append(
                f"{key_hash}L"
            )
        salts_sql = "1"
        for num_salts, key_hashes in tiers.items():
            if num_salts > 1:
                salts_sql = f"IF({key_hash_sql} IN ({', '.join(key_hashes)}), {num_salts}, {salts_sql})"
        return expr(salts_sql)


class LookupChain:
    """A series of lookups that share one sample of ``origin`` for hot key detection."""

    def __init__(self, origin: DataFrame, row_id: str):
        self.origin = origin
        self.row_id = row_id

    def __call__(
        self,
        rows: DataFrame,
        table: DataFrame,
        on: str | Sequence[str],
        how: str = "left",
        *,
        null_safe: bool = False,
        via: Callable[[DataFrame], DataFrame] = lambda origin: origin,
    ) -> DataFrame:
        """Join like :func:`lookup`. ``via`` adds any join key columns missing from ``origin``."""
        joiner = SkewAwareJoiner(
            rows, on, self.row_id, via(self.origin), lambda: via(self.sample)
        )
        return joiner.join(table, how, null_safe=null_safe)

    @cached_property
    def sample(self) -> DataFrame:
        """Sample of ``origin`` from :func:`sample_keys`, materialized on first access."""
        return materialize(sample_keys(self.origin, self.row_id).hint("rebalance"))


def sample_keys(rows: DataFrame, row_id: str) -> DataFrame:
    """Return a roughly fixed-size sample of the rows for planning a shuffle."""
    size_bytes = input_bytes(rows)
    fraction = (
        _PROFILE_BYTES / size_bytes if _PROFILE_BYTES < size_bytes < UNKNOWN_SIZE else 1
    )
    # Unlike DataFrame.sample, a hash predicate is pushed down through upstream joins.
    return rows.filter(f"abs(xxhash64({row_id}) / pow(2, 63)) <= {fraction}D")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    row_id: str,
    origin: DataFrame | None = None,
    where: str = "true",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table on the given keys. See :class:`SkewAwareJoiner`."""
    return SkewAwareJoiner(rows, on, row_id, origin).join(table, how, where, null_safe)


def materialize_if_small(table: DataFrame) -> DataFrame:
    """Materialize a derived table if it may be small enough to broadcast but its inputs are not.

    Materializing a narrow table is far cheaper than shuffling the large side of the join.
    """
    if (
        is_plain_scan(table)
        or inputs_fit_broadcast(table)
        or not is_broadcast_candidate(table)
    ):
        return table
    return materialize(table)


def nest_child(
    parents: DataFrame, children: DataFrame, on: str, output_col: str, *, row_id: str
) -> DataFrame:
    """Replace the join key ``on`` with ``output_col``, a one-element array of the matching child.

    The array is null if no child matches.
    """
    nested_children = children.selectExpr(on, f"array(struct(*)) AS {output_col}")
    return lookup(parents, nested_children, on, row_id=row_id).drop(on)


def filter_new_keys(rows: DataFrame, existing: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is not in ``existing``, using a null-safe anti join.

    Keys must be unique on each side. A small batch scans the existing keys without shuffling them.
    """
    if not inputs_fit_broadcast(existing) and inputs_fit_broadcast(rows):
        existing = _semi_join_keys(existing, rows, keys)
    return _filter_by_keys(rows, existing, keys, "left_anti")


def prune_lookup_table(table: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Prune a large table to the keys in ``rows`` and materialize it, if ``rows`` is small.

    The join result still passes the size check, so the next lookup also treats it as small.
    """
    if inputs_fit_broadcast(table) or not inputs_fit_broadcast(rows):
        return table
    return materialize(_semi_join_keys(table, rows, keys))


def build_key_range_filter(rows: DataFrame, key: str) -> Callable[[str], Column]:
    """Return a function that builds a range predicate covering every non-null ``key`` in ``rows``.

    A small batch is covered by a few ranges that exclude the widest gaps between its keys. When
    pushed down to a table sorted by key, these skip data that the batch does not touch. A large
    batch uses a single min/max range. The key must be an integer.
    """
    non_null_keys = rows.select(key).dropna()
    values = sorted(
        row[0] for row in non_null_keys.distinct().take(_MAX_IN_LIST_KEYS + 1)
    )
    if len(values) > _MAX_IN_LIST_KEYS:
        ranges = [non_null_keys.agg(F.min(key), F.max(key)).first()]
    else:
        indices_by_gap = sorted(
            range(1, len(values)), key=lambda i: values[i - 1] - values[i]
        )
        split_points = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(values)})
        ranges = [
            (values[start], values[end - 1]) for start, end in pairwise(split_points)
        ]
    bounds = [f"{low}L AND {high}L" for low, high in ranges]
    return lambda column: expr(
        " OR ".join(f"{column} BETWEEN {bound}" for bound in bounds) or "false"
    )


def _semi_join_keys(
    table: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    broadcast_keys = broadcast(small_df.select(*keys).distinct())
    return _filter_by_keys(table, broadcast_keys, keys, "left_semi")


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_condition = " AND ".join(f"{key} <=> _other_{key}" for key in keys)
    other_keys = other.selectExpr(*(f"{key} AS _other_{key}" for key in keys))
    return rows.join(other_keys, expr(join_condition), how)
