"""Operators for hierarchies stored as adjacency lists, with one parent pointer per node."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fraudmart.functions.nulls import all_not_null
from fraudmart.storage.scratch import materialize


def ancestor_closure(nodes: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return the reflexive transitive closure as ``node``, ``ancestor`` and whether that ancestor ``is_root``.

    A root is a node whose parent is null or missing; nodes in or below a cycle have no root. Each pass self-joins
    the closure, doubling the depth covered, until no new pairs are found.
    """
    ids = nodes.selectExpr(f"{id_column} AS parent")
    parents = nodes.join(ids, nodes[parent_column] == ids["parent"], "left").select(
        id_column, ids["parent"]
    )
    edges = parents.selectExpr(
        f"{id_column} AS node", f"explode(array({id_column}, parent)) AS ancestor"
    )

    closure = materialize(edges.filter(all_not_null("ancestor")).distinct())
    size, previous_size = closure.count(), 0
    while size > previous_size:
        paths = closure.toDF("node", "via").join(closure.toDF("via", "ancestor"), "via")
        closure = materialize(paths.select("node", "ancestor").distinct())
        size, previous_size = closure.count(), size

    roots = parents.selectExpr(f"{id_column} AS ancestor", "parent IS NULL AS is_root")
    return closure.join(roots, "ancestor").select("node", "ancestor", "is_root")
