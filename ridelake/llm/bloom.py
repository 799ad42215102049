"""A blocked Bloom filter built from SQL expressions, and joins that use it to reduce shuffling."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# A block is one cache line of eight 64-bit words. Each key sets one bit per word.
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


class BlockedBloomFilter:
    """A Bloom filter over ``keys``, stored as a table of blocks (Putze, Sanders and Singler, 2007).

    The table is broadcast and capped at ``max_blocks`` rows of 64 bytes (64 MB by default). Past
    that cap, additional keys only increase the false positive rate. At 16 bits per key, the rate
    is about 0.1%.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: int = 16, max_blocks: int = 2**20
    ):
        self.key_types = keys.dtypes
        self.blocks = min(
            max(math.ceil(keys.count() * bits_per_key / _BLOCK_BITS), 1), max_blocks
        )
        block, masks = self._address(keys)
        words = (bit_or(mask).alias(f"word{i}") for i, mask in enumerate(masks))
        self.table = keys.groupBy(block.alias("block")).agg(*words)

    def split(
        self, df: DataFrame, only: Column | bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches that satisfy ``only`` and all remaining rows."""
        block, masks = self._address(df)
        table = self.table.toDF(*self.table.columns)
        bit_checks = (
            table[f"word{i}"].bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
        )
        may_match = coalesce(reduce(operator.and_, bit_checks) & only, lit(False))
        probed = df.join(broadcast(table), block == table["block"], "left")
        return probed.filter(may_match).select(df["*"]), probed.filter(
            ~may_match
        ).select(df["*"])

    def _address(self, df: DataFrame) -> tuple[Column, list[Column]]:
        key_hash = xxhash64(
            *(df[name].cast(data_type) for name, data_type in self.key_types)
        )
        bit_offsets = (
            shiftright(xxhash64(key_hash), 6 * i).bitwiseAND(63)
            for i in range(_WORDS_PER_BLOCK)
        )
        one = lit(1).cast("long")
        masks = [
            call_function("shiftleft", one, offset.cast("int"))
            for offset in bit_offsets
        ]
        return pmod(key_hash, lit(self.blocks)), masks


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to rows matching ``keys`` without shuffling it. May keep false positives."""
    return BlockedBloomFilter(keys).split(df)[0]


def bloom_join(
    left: DataFrame, right: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join, shuffling only the left rows that may have a match."""
    candidates, unmatched = BlockedBloomFilter(right.select(*join_keys)).split(left)
    return candidates.join(right, list(join_keys), how).unionByName(
        unmatched, allowMissingColumns=True
    )
