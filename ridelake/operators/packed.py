"""Lookup joins on integer keys for tables that are too large to broadcast unpacked.

Nearby ids with equal values are packed into one row, with a bitmask recording which ids are present.
Sequential ids then take a few bits or bytes each, so a broadcast join can replace the shuffle. A
table that is still too large, such as one with sparse ids, falls back to a regular join.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import IntegralType

from ridelake.operators.joins import LookupChain
from ridelake.operators.sizing import (
    can_broadcast,
    inputs_fit_broadcast,
    is_broadcast_candidate,
)
from ridelake.session import materialize

# Ids in a block differ only in this many low bits. Each word of the block's bitmask covers 64 ids.
_BLOCK_BITS = 7
_WORDS = range(2**_BLOCK_BITS // 64)


class PackedTable(NamedTuple):
    """A table's materialized ``blocks`` and the SQL that unpacks its ``values`` for a ``key``."""

    blocks: DataFrame
    key: str
    values: Sequence[str]

    def join(
        self, rows: DataFrame, how: str = "left", null_safe: bool = False
    ) -> DataFrame:
        """Join ``rows`` as if to the unpacked table. Supports inner and all left join types."""
        block_condition = (
            f"{_block_id_sql(self.key)} {'<=>' if null_safe else '='} _block"
        )
        mask_condition = " OR ".join(
            f"(_mask{word} & {_bit_mask_sql(self.key, word)}) != 0" for word in _WORDS
        )
        joined_df = rows.join(
            broadcast(self.blocks),
            F.expr(f"{block_condition} AND ({mask_condition})"),
            how,
        )
        if "_block" not in joined_df.columns:
            return joined_df
        return joined_df.select(*rows.columns, *map(F.expr, self.values))


def pack_to_avoid_shuffle(
    rows: DataFrame, table: DataFrame, key: str, varying: Collection[str] = ()
) -> PackedTable | None:
    """Like :func:`pack_table`, but also return None if the join already needs no shuffle."""
    if not is_integer(rows, key) or inputs_fit_broadcast(rows) or can_broadcast(table):
        return None
    return pack_table(table, key, varying)


def pack_table(
    table: DataFrame, key: str, varying: Collection[str] = ()
) -> PackedTable | None:
    """Pack a table into blocks, or return None if they cannot be broadcast or would lose duplicates.

    Columns named in ``varying`` differ per id, so their values are stored in arrays sorted by id.
    """
    if not is_integer(table, key) or not is_broadcast_candidate(table):
        return None
    group_exprs = [f"{_block_id_sql(key)} AS _block"]
    element_exprs = {}
    unpack_exprs = []
    for name, dtype in table.drop(key).dtypes:
        lookup_expr = f"get(_all_{name}, {_bit_rank_sql(key)})"
        if name not in varying:
            group_exprs.append(name)
            unpack_exprs.append(name)
        elif dtype == "bigint":
            # The upper 32 bits rarely differ, so only the lower 32 are stored per id.
            group_exprs.append(f"shiftright({name}, 32) AS _upper_{name}")
            element_exprs[name] = f"int(shiftright(shiftleft({name}, 32), 32))"
            unpack_exprs.append(
                f"shiftleft(_upper_{name}, 32) | (bigint({lookup_expr}) & {2**32 - 1}) AS {name}"
            )
        else:
            element_exprs[name] = name
            unpack_exprs.append(f"{lookup_expr} AS {name}")

    struct_fields = ", ".join(
        [key, *(f"{expr} AS {name}" for name, expr in element_exprs.items())]
    )
    array_aggs = [
        f"sort_array(collect_list(struct({struct_fields}))).{name} AS _all_{name}"
        for name in element_exprs
    ]
    mask_aggs = [
        f"bit_or({_bit_mask_sql(key, word)}) AS _mask{word}" for word in _WORDS
    ]
    grouped = table.groupBy(*map(F.expr, group_exprs))
    aggregated_df = materialize(
        grouped.agg(*map(F.expr, ["count(*) AS _rows", *mask_aggs, *array_aggs]))
    )
    id_count_expr = " + ".join(f"bit_count(_mask{word})" for word in _WORDS)
    blocks_df = aggregated_df.drop("_rows")
    is_usable = (
        can_broadcast(blocks_df)
        and aggregated_df.filter(f"_rows > {id_count_expr}").isEmpty()
    )
    return PackedTable(blocks_df, key, unpack_exprs) if is_usable else None


class PackedLookupChain(LookupChain):
    """A lookup chain that tries :func:`pack_table` before falling back to a shuffle join."""

    def __init__(self, origin: DataFrame, row_id: str, varying: Collection[str] = ()):
        super().__init__(origin, row_id)
        self.varying = varying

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
        is_origin_key = isinstance(on, str) and on in self.origin.columns
        if is_origin_key and (
            packed := pack_to_avoid_shuffle(self.origin, table, on, self.varying)
        ):
            return packed.join(rows, how, null_safe)
        return super().__call__(rows, table, on, how, null_safe=null_safe, via=via)


def is_integer(rows: DataFrame, column: str) -> bool:
    """Return whether a column has an integral type."""
    return isinstance(rows.schema[column].dataType, IntegralType)


def _block_id_sql(key: str) -> str:
    return f"shiftright(bigint({key}), {_BLOCK_BITS})"


def _block_offset_sql(key: str) -> str:
    """Return SQL for an id's offset within its block. A null id gets its own block."""
    return f"int(nvl(bigint({key}), 0) & {2**_BLOCK_BITS - 1})"


def _bit_mask_sql(key: str, word: int) -> str:
    return f"IF({_block_offset_sql(key)} DIV 64 = {word}, shiftleft(1L, {_block_offset_sql(key)} % 64), 0L)"


def _bit_rank_sql(key: str) -> str:
    """Return SQL that counts the set bits below this id's position in the bitmask."""
    lower_bits_mask = f"~shiftleft(-1L, {_block_offset_sql(key)} % 64)"
    word_index = f"{_block_offset_sql(key)} DIV 64"
    return " + ".join(
        f"bit_count(_mask{word} & IF({word_index} > {word}, -1L, IF({word_index} = {word}, {lower_bits_mask}, 0L)))"
        for word in _WORDS
    )
