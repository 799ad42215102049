"""Split oversized blocks of a Jaccard similarity join on templated text using exact signatures.

Templated text has no rare shingles, but it does have rare shingle combinations. Shingles that
occur in the same sets are grouped into one *phrase*, and phrases are ordered by ascending document
frequency. A signature is a candidate prefix of the phrases that a set shares with a match. Each set
emits every signature that leaves enough shingles to reach the threshold, so two matching sets
always share a signature. Signatures start with one phrase and are extended a phrase at a time, only
when their block is oversized and splitting it reduces the cost.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    struct,
    xxhash64,
)

from ridelake.operators.joins import lookup
from ridelake.session import materialize

MEMBER_COLUMNS = ["block", "node", "label", "weight"]

# Blocks that are still oversized at this many phrases are searched in tiles, not split further.
_MAX_SIGNATURE_LENGTH = 8


def build_tile_plans(members: DataFrame, capacity: int, *extra_keys: str) -> DataFrame:
    """Build a tile plan for each ``block`` whose members are not all connected yet.

    ``core`` is the label with the largest total weight. ``chunks`` is the chunk count for all
    members, and ``rest_chunks`` for those outside the core. ``cost`` is the total weight sent to
    tasks to search the block.
    """
    keys = ["block", *extra_keys]
    weight = expr(f"sum(least(weight, {capacity})) AS weight")
    label_weights = members.groupBy(*keys, "label").agg(weight)
    block_stats = label_weights.groupBy(*keys).agg(
        expr("max(struct(weight, label)).label AS core"),
        expr("double(sum(weight)) AS total"),
        expr("double(sum(weight) - max(weight)) AS rest"),
    )
    return block_stats.filter("rest > 0").selectExpr(
        *keys,
        "core",
        f"ceil(total / {capacity}) AS chunks",
        f"ceil(rest / {capacity}) AS rest_chunks",
        "IF(chunks = 1, total, rest * chunks + total * rest_chunks) AS cost",
    )


def split_blocks(
    members: DataFrame, sets: DataFrame, percent: int, capacity: int
) -> DataFrame:
    """Split blocks so that any two matching members with different labels still share a block.

    Both ``members`` and the result have ``MEMBER_COLUMNS``. The input blocks are returned if
    splitting would cost more, e.g. for two dense clusters just below the similarity threshold.
    """
    nodes = (
        members.select("node", "label", "weight")
        .distinct()
        .join(sets.hint("merge"), "node")
    )
    phrases = materialize(_extract_shared_phrases(nodes))
    empty_signatures = nodes.selectExpr(
        "0L AS block",
        "node",
        "label",
        "weight",
        "size",
        "0L AS smallest",
        "0L AS matched",
    ).withColumn("unread", col("size"))
    signatures = materialize(_extend_signatures(empty_signatures, phrases, percent))
    plans = materialize(_plan_blocks(signatures, percent, capacity))
    finalized = []
    for _ in range(_MAX_SIGNATURE_LENGTH - 1):
        oversized_plans = plans.filter("rest_chunks > 1 AND can_grow")
        if oversized_plans.isEmpty():
            break
        candidates = materialize(
            _find_split_candidates(signatures, oversized_plans, phrases, percent)
        )
        extended = materialize(
            _extend_signatures(
                _get_candidate_members(signatures, candidates, percent),
                phrases,
                percent,
            )
        )
        extended_plans = materialize(_plan_blocks(extended, percent, capacity))
        to_split = materialize(_select_blocks_to_split(candidates, extended_plans))
        finalized.append(
            _get_candidate_members(
                signatures, plans.join(to_split, "block", "left_anti"), percent
            )
        )
        signatures = extended
        plans = materialize(
            lookup(
                extended_plans, to_split.toDF("stem"), "stem", "inner", row_id="block"
            )
        )
    finalized.append(_get_candidate_members(signatures, plans, percent))
    result = materialize(
        reduce(DataFrame.union, (df.select(MEMBER_COLUMNS) for df in finalized))
    )
    return min(
        members.select(MEMBER_COLUMNS),
        result,
        key=lambda blocks: _total_cost(blocks, capacity),
    )


def _extract_shared_phrases(nodes: DataFrame) -> DataFrame:
    """Return the shared ``phrases`` of each ``node``.

    Each phrase has an ``id``, a ``length`` and the number of shingles ``after`` it. A zero-length
    sentinel phrase terminates each set, to cover matches that share no further phrases.
    """
    postings = nodes.select("node", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("node")).alias("id")
    )
    shared_shingles = materialize(shingle_stats.filter("holders > 1"))
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "id")
    sentinel = expr("named_struct('id', 0L, 'length', 0L, 'after', 0L)")
    return (
        lookup(postings, shared_shingles, "shingle", "inner", row_id="node")
        .groupBy("node", "holders", "id")
        .agg(count("*").alias("length"))
        .withColumn("after", F.sum("length").over(frequency_window) - col("length"))
        .groupBy("node")
        .agg(collect_list(struct("id", "length", "after")).alias("phrases"))
        .withColumn("phrases", array_append("phrases", sentinel))
    )


def _with_next_phrases(
    signatures: DataFrame, phrases: DataFrame, percent: int
) -> DataFrame:
    """Add ``steps``, the phrases that can extend a signature and still leave enough overlap."""
    is_remaining = "step.length + step.after <= unread"
    has_enough_overlap = _sufficient_overlap_sql(
        "(matched + step.length + step.after)", percent
    )
    next_phrases = expr(
        f"filter(phrases, step -> {is_remaining} AND {has_enough_overlap})"
    )
    return signatures.join(phrases.hint("merge"), "node").withColumn(
        "steps", next_phrases
    )


def _extend_signatures(
    signatures: DataFrame, phrases: DataFrame, percent: int
) -> DataFrame:
    """Extend each signature by one phrase, recording the parent signature as ``stem``.

    ``matched`` counts the shingles in a signature, and ``unread`` the set's shingles after it.
    """
    exploded = _with_next_phrases(signatures, phrases, percent).withColumn(
        "step", explode("steps")
    )
    return exploded.selectExpr(
        "xxhash64(block, step.id) AS block",
        "node",
        "label",
        "weight",
        "size",
        "block AS stem",
        "matched + step.length AS matched",
        "step.after AS unread",
        "step.length = 0 AS is_last",
    )


def _plan_blocks(signatures: DataFrame, percent: int, capacity: int) -> DataFrame:
    """Build tile plans with ``smallest``, the minimum size of a match's smaller set per block.

    The smaller set must share a larger fraction of its shingles. Blocks in which no set can do so
    contain no matches and are pruned.
    """
    can_be_smaller = f"{100 + percent}L * (matched + unread) >= {2 * percent} * size"
    bounds = signatures.groupBy("block").agg(
        expr(f"min(size) FILTER (WHERE {can_be_smaller}) AS smallest"),
        expr("NOT bool_or(is_last) AS can_grow"),
    )
    matchable = bounds.filter("smallest IS NOT NULL")
    return build_tile_plans(signatures, capacity, "stem").join(
        matchable.hint("merge"), "block"
    )


def _get_candidate_members(
    signatures: DataFrame, plans: DataFrame, percent: int
) -> DataFrame:
    """Return the members of each planned block that can overlap enough with its smallest set."""
    members = lookup(
        signatures, plans.select("block", "smallest"), "block", "inner", row_id="node"
    )
    return members.filter(_sufficient_overlap_sql("(matched + unread)", percent))


def _find_split_candidates(
    signatures: DataFrame, oversized_plans: DataFrame, phrases: DataFrame, percent: int
) -> DataFrame:
    """Return the plans of oversized blocks whose members have fewer next phrases than tiles."""
    members = _with_next_phrases(
        _get_candidate_members(signatures, oversized_plans, percent), phrases, percent
    )
    min_costs = members.groupBy("block").agg(
        expr("sum(double(weight) * size(steps)) AS least_cost")
    )
    return oversized_plans.join(min_costs, "block").filter("least_cost < cost")


def _select_blocks_to_split(
    candidates: DataFrame, extended_plans: DataFrame
) -> DataFrame:
    split_costs = extended_plans.groupBy(col("stem").alias("block")).agg(
        F.sum("cost").alias("parts")
    )
    return (
        candidates.join(split_costs, "block", "left")
        .filter("nvl(parts, 0) <= cost")
        .select("block")
    )


def _total_cost(members: DataFrame, capacity: int) -> float:
    return build_tile_plans(members, capacity).agg(F.sum("cost")).first()[0] or 0.0


def _sufficient_overlap_sql(overlap: str, percent: int) -> str:
    """Return a SQL predicate for whether ``overlap`` can meet the Jaccard threshold.

    It compares a set of ``size`` shingles with one of at least ``smallest`` shingles.
    """
    return (
        f"100L * {overlap} >= {percent} * size"
        f" AND {100 + percent}L * {overlap} >= {percent} * (size + smallest)"
    )
