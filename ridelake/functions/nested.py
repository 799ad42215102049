"""Predicates on nested arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exists, lit


def nested_contains(path: str, value: object) -> Column:
    """Check whether any leaf along a dotted path through arrays of structs equals ``value``.

    In ``a.b.c``, the column ``a`` and its field ``b`` are arrays and ``c`` is the leaf.
    """

    def matches(node: Column, fields: list[str]) -> Column:
        if not fields:
            return node.eqNullSafe(value)
        return exists(node, lambda element: matches(element[fields[0]], fields[1:]))

    column, *fields = path.split(".")
    return coalesce(matches(col(column), fields), lit(False))
