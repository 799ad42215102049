"""Connected components for edges that already form shallow trees, as similarity joins produce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ridelake.operators.joins import lookup
from ridelake.session import materialize


def flatten(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``parent``.

    The minimum node itself gets no row. Each iteration redirects a node's edge to its smallest
    parent to the grandparent, and its other edges to the parents of both endpoints (Liu and
    Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). The edge
    count never increases, and the number of iterations is logarithmic in the longest path.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("own"))
        joined = lookup(edges, min_parents, "node", row_id="parent")
        joined = lookup(
            joined,
            min_parents.toDF("parent", "above"),
            "parent",
            row_id="node",
            origin=edges,
        )
        redirected = joined.selectExpr(
            "IF(parent = own, node, own) AS one", "coalesce(above, parent) AS other"
        ).filter("one != other")
        oriented = redirected.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        )
        edges = materialize(oriented.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    child_degrees = endpoints.groupBy("node").agg(
        expr("max(is_child) * count(*) AS uses")
    )
    return child_degrees.filter("uses > 1").count() == 0
