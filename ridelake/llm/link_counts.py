"""Count neighbours within the components of a Jaccard join without materialising the pairs.

Jaccard distance satisfies the triangle inequality, so all sets within half the distance threshold
of their component's majority shingle set are mutual neighbours. One aggregation counts this core
regardless of size. Only non-core sets are compared against their component, in bounded-size tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, xxhash64

from ridelake.llm.divide_skip import find_similar_pairs
from ridelake.llm.shingles import sort_sets_by_size
from ridelake.operators.joins import lookup
from ridelake.session import materialize


def count_neighbours(
    members: DataFrame, sets: DataFrame, percent: int, capacity: int
) -> DataFrame:
    """Return ``partners`` per ``node``: the number of similar documents with a different set.

    ``members`` contains each grouped ``node`` with its ``root``, ``weight`` and document count
    ``copies``. ``sets`` contains its ``size`` and ``shingles``. Each tile holds two chunks, each
    with a total weight of about ``capacity``.
    """
    flagged = materialize(
        _with_core_flag(members.join(sets.hint("merge"), "node"), percent)
    )
    totals = flagged.groupBy("root").agg(
        expr("sum(IF(in_core, copies, 0)) AS core_copies"),
        expr(
            f"ceil(sum(IF(in_core, least(weight, {capacity}), 0)) / {capacity}) AS core_chunks"
        ),
        expr(
            f"ceil(sum(IF(in_core, 0, least(weight, {capacity}))) / {capacity}) AS rest_chunks"
        ),
    )
    members_with_totals = lookup(flagged, materialize(totals), "root", row_id="node")
    core_counts = members_with_totals.filter("in_core").selectExpr(
        "node", "core_copies - copies AS partners"
    )
    pairwise_counts = _search(
        _build_comparison_tasks(members_with_totals.filter("rest_chunks > 0")),
        sets,
        percent,
    )
    return (
        core_counts.union(pairwise_counts)
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )


def _with_core_flag(members: DataFrame, percent: int) -> DataFrame:
    postings = members.select("node", "root", explode("shingles").alias("shingle"))
    shingle_counts = materialize(
        postings.groupBy("root", "shingle").count().filter("count > 1")
    )
    component_sizes = materialize(
        members.groupBy("root").agg(count("*").alias("nodes"))
    )
    majority_counts = lookup(
        shingle_counts, component_sizes, "root", row_id="shingle"
    ).filter("2 * count > nodes")
    majority_shingles = materialize(majority_counts.select("root", "shingle"))
    centre_sizes = majority_shingles.groupBy("root").agg(count("*").alias("centre"))
    majority_postings = lookup(
        postings, majority_shingles, ["root", "shingle"], "inner", row_id="node"
    )
    overlaps = majority_postings.groupBy("node").agg(count("*").alias("overlap"))
    members_with_overlap = materialize(
        members.drop("shingles").join(overlaps, "node", "left")
    )
    in_core_expr = f"200 * overlap >= {100 + percent} * (size + centre - overlap)"
    return lookup(members_with_overlap, centre_sizes, "root", row_id="node").selectExpr(
        "node",
        "root",
        "weight",
        "copies",
        f"coalesce({in_core_expr}, false) AS in_core",
    )


def _build_comparison_tasks(members: DataFrame) -> DataFrame:
    """Build tasks that cover each node pair in a component exactly once, except core-core pairs."""
    chunk_expr = "IF(in_core, rest_chunks + pmod(draw, core_chunks), pmod(draw, rest_chunks)) AS own"
    other_chunk_expr = (
        "explode(sequence(0, rest_chunks + IF(in_core, 0, core_chunks) - 1)) AS other"
    )
    replicated = members.withColumn("draw", xxhash64("node")).selectExpr(
        "*", chunk_expr, other_chunk_expr
    )
    return replicated.selectExpr(
        "array(root, least(own, other), greatest(own, other)) AS task",
        "node",
        "copies",
        "IF(own = other, node, own) AS side",
    )


def _search(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def count_tile_neighbours(table: pa.Table) -> pa.Table:
        table, sorted_sets = sort_sets_by_size(table)
        copies = table["copies"].to_numpy()
        neighbour_counts = np.zeros_like(copies)
        for left, right in find_similar_pairs(
            sorted_sets, table["side"].to_numpy(), percent
        ):
            neighbour_counts[left] += copies[right]
            neighbour_counts[right] += copies[left]
        return pa.table({"node": table["node"], "partners": neighbour_counts})

    tiles_with_sets = tiles.join(sets.hint("merge"), "node")
    return tiles_with_sets.groupBy("task").applyInArrow(
        count_tile_neighbours, "node bigint, partners bigint"
    )
