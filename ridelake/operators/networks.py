"""Iterative graph algorithms on DataFrames of ``node`` ids and ``src``, ``dst`` edges.

Edges must be unique per pair, with no self-loops. Each iteration is a join and an aggregation.
State is checkpointed to the shared work directory, which keeps query plans short and limits
recomputation after an executor failure to one step.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ridelake.operators.joins import SkewAwareJoiner, lookup
from ridelake.operators.keys import first_per_key, last_per_key, union_all
from ridelake.session import materialize

_RANK_CHECKPOINT_INTERVAL = 6
_RANK_MOMENTUM = 0.2
# Modularity gains below this fraction of a node's strength are treated as rounding error.
_EPSILON = 1e-12
_BIDIRECTIONAL_EDGES_SQL = "stack(2, src, dst, dst, src) AS (src, dst)"


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each node's PageRank ``score`` using edge ``weight``, to a relative ``tolerance``.

    Dangling nodes distribute their score evenly to all nodes. That only scales the solution of
    ``mass = 1 + damping * inflow``, so this equation is solved and normalized once at the end.
    If no node's residual exceeds r, every mass and the total mass are within a factor of 1 +/- r
    of the solution, which gives the convergence criterion.

    Momentum saves about 40% of the iterations when flows are roughly symmetric. It hurts on
    directed cycles, so it is disabled as soon as it converges more slowly than plain iteration.
    """
    outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = lookup(edges, outflow, "src", row_id="dst").selectExpr(
        "src", "dst", f"{damping}D * weight / outflow AS share"
    )
    # Zero-weight self-loops keep every node in the state and carry its previous masses forward.
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0D AS share")
    edge_joiner = SkewAwareJoiner(
        materialize(transitions.unionByName(self_loops)), "src", row_id="dst"
    )
    initial_mass = f"{1 / (1 - damping)}D"
    state = materialize(
        nodes.selectExpr(
            "node AS src", f"{initial_mass} AS mass", f"{initial_mass} AS last_mass"
        )
    )
    momentum, residual = _RANK_MOMENTUM, math.inf
    while residual > tolerance / (2 + tolerance):
        checkpoint = state
        for _ in range(_RANK_CHECKPOINT_INTERVAL):
            state = _run_page_rank_iteration(
                edge_joiner.join(state, "inner", sized_like=checkpoint), momentum
            )
        state = materialize(state)
        expected_residual = residual * damping**_RANK_CHECKPOINT_INTERVAL
        residual = state.selectExpr("max(abs(balanced - last_mass))").first()[0] or 0
        if residual > expected_residual:
            momentum = 0
    total_mass = state.agg(F.sum("balanced")).scalar()
    return state.select(
        col("src").alias("node"), (col("balanced") / total_mass).alias("score")
    )


def _run_page_rank_iteration(contributions: DataFrame, momentum: float) -> DataFrame:
    return (
        contributions.groupBy("dst")
        .agg(
            expr("1 + sum(share * mass) AS balanced"),
            expr("max(mass) FILTER (WHERE src = dst) AS own_mass"),
            expr("max(last_mass) FILTER (WHERE src = dst) AS older_mass"),
        )
        .selectExpr(
            "dst AS src",
            "balanced",
            f"balanced + {momentum}D * (balanced - older_mass) AS mass",
            "own_mass AS last_mass",
        )
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``component``, labelled by its minimum node id, and the component ``size``.

    Edges are treated as undirected. Each iteration merges every node into the one with the lowest
    hash among itself and its neighbours. The graph shrinks by a constant factor on average, so
    even a long chain takes O(log n) iterations (randomised contraction; Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    active_edges = materialize(edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL))
    contractions: list[DataFrame] = []
    while not active_edges.isEmpty():
        candidates = active_edges.selectExpr(
            "src", "explode(array(src, dst)) AS choice"
        )
        representative = expr(
            f"min_by(choice, xxhash64({len(contractions)}, choice)) AS leader"
        )
        contraction = materialize(candidates.groupBy("src").agg(representative))
        contractions.append(contraction)
        remapped = lookup(
            active_edges, contraction.toDF("src", "new_src"), "src", row_id="dst"
        )
        remapped = lookup(
            remapped,
            contraction.toDF("dst", "new_dst"),
            "dst",
            row_id="src",
            origin=active_edges,
        )
        contracted_edges = remapped.filter("new_src != new_dst").selectExpr(
            "new_src AS src", "new_dst AS dst"
        )
        active_edges = materialize(contracted_edges.distinct())
    return _relabel_by_min_node(_resolve_labels(nodes, contractions), "component")


def _resolve_labels(nodes: DataFrame, contractions: list[DataFrame]) -> DataFrame:
    """Resolve each node's final ``label``, composing the latest (smallest) contractions first."""
    *earlier_contractions, labels = [
        nodes.selectExpr("node AS src", "node AS leader"),
        *contractions,
    ]
    for contraction in reversed(earlier_contractions):
        joined = lookup(
            contraction, labels.toDF("leader", "last_leader"), "leader", row_id="src"
        )
        labels = joined.selectExpr("src", "coalesce(last_leader, leader) AS leader")
    return materialize(labels.toDF("node", "label"))


def _relabel_by_min_node(labels: DataFrame, output_col: str) -> DataFrame:
    groups = labels.groupBy("label").agg(
        F.min("node").alias(output_col), count("*").alias("size")
    )
    return lookup(labels, groups, "label", row_id="node").select(
        "node", output_col, "size"
    )


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``total`` path cost from any origin to each reachable node.

    Edge ``cost`` must be positive. ``origin`` is the path's start node, with ties broken by lowest
    id. Each iteration expands only the nodes whose best path improved in the previous one.
    """
    edge_joiner = SkewAwareJoiner(edges, "src", row_id="dst")
    state = origins.selectExpr(
        "node", "0L AS total", "node AS origin", "true AS improved"
    )
    state = materialize(state)
    while not state.filter("improved").isEmpty():
        frontier = state.filter("improved").selectExpr("node AS src", "total", "origin")
        candidates = edge_joiner.join(frontier, "inner").selectExpr(
            "dst AS node", "total + cost AS total", "origin", "true AS improved"
        )
        current_paths = state.withColumn("improved", lit(False))
        best_paths = first_per_key(
            current_paths.unionByName(candidates),
            ["node"],
            ["total", "origin", "improved"],
        )
        state = materialize(best_paths)
    return state.drop("improved")


def communities(
    regions: DataFrame,
    edges: DataFrame,
    resolution: float = 1.0,
    max_sweeps: int = 1000,
) -> DataFrame:
    """Return each node's ``community``, labelled by its minimum node id, and the community ``size``.

    ``regions`` maps every ``node`` to a ``region``, and edges are undirected with a ``weight``.
    Nodes repeatedly move to the neighbouring community with the highest modularity gain (Barber
    and Clark, "Detecting network communities by propagating labels under constraints", 2009).
    Modularity is computed per region, so adding distant regions does not coarsen communities. A
    higher ``resolution`` gives smaller communities.

    A region converges once no move would increase its modularity, and is then excluded from later
    sweeps. Raises ``RuntimeError`` if any region has not converged after ``max_sweeps``.
    """
    region_edges = materialize(_get_intra_region_edges(regions, edges))
    node_strengths = region_edges.groupBy("src", "region").agg(
        F.sum("weight").alias("strength")
    )
    region_strengths = region_edges.groupBy("region").agg(
        F.sum("weight").alias("region_strength")
    )
    state = materialize(
        lookup(node_strengths, region_strengths, "region", row_id="src").selectExpr(
            "src AS node",
            "region",
            "src AS label",
            "strength",
            f"{resolution}D * strength / greatest(region_strength, 1) AS pull",
        )
    )
    edge_joiner = SkewAwareJoiner(region_edges.drop("region"), "dst", row_id="src")
    converged_dfs = []
    for sweep in range(max_sweeps):
        next_state = materialize(_move_nodes(state, edge_joiner, sweep))
        active_regions = next_state.filter("unsettled").select("region").distinct()
        region_joiner = SkewAwareJoiner(next_state, "region", row_id="node")
        converged_dfs.append(region_joiner.join(active_regions, "left_anti"))
        if active_regions.isEmpty():
            return _relabel_by_min_node(
                materialize(union_all(converged_dfs)), "community"
            )
        state = materialize(region_joiner.join(active_regions, "left_semi"))
    raise RuntimeError(f"The communities have not settled after {max_sweeps} sweeps")


def _get_intra_region_edges(regions: DataFrame, edges: DataFrame) -> DataFrame:
    """Return intra-region edges in both directions, plus a zero-weight self-loop per node."""
    with_src_region = lookup(
        edges, regions.selectExpr("node AS src", "region"), "src", row_id="dst"
    )
    dst_regions = regions.selectExpr("node AS dst", "region")
    region_edges = lookup(
        with_src_region, dst_regions, ["dst", "region"], "left_semi", row_id="src"
    )
    bidirectional_edges = region_edges.selectExpr(
        _BIDIRECTIONAL_EDGES_SQL, "region", "weight"
    )
    self_loops = regions.selectExpr(
        "node AS src", "node AS dst", "region", "0L AS weight"
    )
    return bidirectional_edges.unionByName(self_loops)


def _move_nodes(
    state: DataFrame, edge_joiner: SkewAwareJoiner, sweep: int
) -> DataFrame:
    """Run one label propagation sweep, skipping a varying third of the nodes to avoid oscillation."""
    community_weights = (
        edge_joiner.join(state.selectExpr("node AS dst", "label AS option"), "inner")
        .groupBy(col("src").alias("node"), "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = state.groupBy(col("label").alias("option")).agg(
        F.sum("strength").alias("volume")
    )
    candidates = lookup(community_weights, volumes, "option", row_id="node")
    candidates = lookup(
        candidates,
        state.drop("unsettled"),
        "node",
        row_id="option",
        origin=community_weights,
    )
    gain_sql = f"weight - pull * volume + IF(option = label, (pull + {_EPSILON}) * strength, 0)"
    best_moves = last_per_key(
        candidates, ["node"], [gain_sql, "option = label", "option"]
    )
    return best_moves.selectExpr(
        "node",
        "region",
        f"IF(pmod(xxhash64({sweep}, node), 3) = 0, label, option) AS label",
        "strength",
        "pull",
        "option != label AS unsettled",
    )
