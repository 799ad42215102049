"""Tests for lookup joins against tables packed into blocks of IDs."""

from ridelake.operators.packed import PackedLookupChain, pack_table
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    get_physical_plan,
    rows_of,
    override_conf,
)
from tests.tables import create_df

BOUNDARY_VALUES = [None, -(2**63), 2**63 - 1, 2**31, -(2**31) - 1, 2**32]


def test_packed_table_join_matches_regular_join(spark):
    keys = [*(n for n in range(-300, 300) if n % 5), *BOUNDARY_VALUES]
    values = [*BOUNDARY_VALUES, *range(-20, 21)]
    entries = [
        (key, values[i % len(values)], i % 7 or None, [None, "a"][i // 50 % 2])
        for i, key in enumerate(keys)
    ]
    lookup_df = create_df(
        spark, "key bigint, wide bigint, small int, kind string", entries[::-1]
    )
    df = create_df(
        spark, "key bigint", [(n,) for n in [*range(-400, 400), 1, *BOUNDARY_VALUES]]
    )
    packed = pack_table(lookup_df, "key", varying=["wide", "small"])
    right_df = lookup_df.withColumnRenamed("key", "other")
    for how, null_safe in [("left", False), ("inner", True), ("left_anti", True)]:
        join_condition = (
            df.key.eqNullSafe(right_df.other) if null_safe else df.key == right_df.other
        )
        expected_df = df.join(right_df, join_condition, how).drop("other")
        assert rows_of(packed.join(df, how, null_safe)) == rows_of(expected_df)


def test_packed_lookup_shuffles_only_for_sparse_or_duplicate_keys(spark):
    def is_shuffled(keys):
        lookup_df = create_df(
            spark, "key bigint, value bigint", [(key, key % 997) for key in keys]
        )
        df = create_df(spark, "id bigint, key bigint", enumerate([-1, *keys]))
        with override_conf(spark, BROADCAST_THRESHOLD_KEY, 8000):
            joined_df = PackedLookupChain(df, "id", varying=["value"])(
                df, lookup_df, "key"
            )
            assert rows_of(joined_df) == rows_of(
                df.join(lookup_df, "key", "left"), "id", "key", "value"
            )
            return "Exchange hashpartitioning" in get_physical_plan(joined_df)

    assert not is_shuffled(range(3000))
    assert is_shuffled([7, *range(3000)])
    assert is_shuffled(range(0, 3_000_000, 1000))
