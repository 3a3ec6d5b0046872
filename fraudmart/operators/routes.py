"""Multi-source shortest paths in an undirected graph, with no depth limit.

A search that advances one step per job is slow on long chains (paths of degree-2 nodes), so each chain is first
contracted into a single weighted arc. Contraction uses pointer jumping, which doubles arc length at each step, so a
chain of a million nodes takes twenty steps. The search then runs between the remaining junction nodes. It reads the
arcs without rewriting them, and Spark joins a small frontier to them without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from fraudmart.operators.joins import lookup, union_all
from fraudmart.storage.scratch import Scratch, materialize

_DOUBLINGS_PER_PASS = 2
_STEPS_PER_PASS = 2

# Merge the routes from this many passes into one table to keep query plans short.
_PASSES_PER_MERGE = 8


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``distance`` and the lowest ``source`` at that distance.

    ``edges`` lists each edge once, as ``one`` and ``other``. ``sources`` maps each ``node`` to its ``source`` ID.
    """
    with Scratch() as scratch:
        initial_routes = scratch.store(
            sources.selectExpr("node", "0L AS distance", "source")
        )
        arcs = scratch.store(_build_arcs(edges, initial_routes))
        shortcuts = _contract_chains(arcs.filter("from_chain OR into_chain"), scratch)
        junction_arcs = arcs.filter("NOT from_chain AND NOT into_chain")
        junction_routes = _find_shortest_paths(
            junction_arcs.unionByName(shortcuts.filter("NOT from_chain")),
            initial_routes,
            scratch,
        )

        # A node inside a chain is reached through one of the chain's two endpoints.
        into_chain_arcs = shortcuts.filter("from_chain").selectExpr(
            "head AS node", "node AS head", "length"
        )
        return materialize(
            _best(
                junction_routes.unionByName(
                    _extend_routes(junction_routes, into_chain_arcs)
                )
            )
        )


def _build_arcs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Build both directed arcs of each edge. An arc leaves ``node`` via ``first`` and enters ``head`` from ``last``."""
    arcs = edges.selectExpr("stack(2, one, other, other, one) AS (node, head)")
    chain_nodes = (
        arcs.groupBy("node")
        .count()
        .filter("count = 2")
        .join(sources, "node", "left_anti")
    )
    for endpoint, flag in (("node", "from_chain"), ("head", "into_chain")):
        arcs = lookup(
            arcs,
            chain_nodes.selectExpr(f"node AS {endpoint}", f"true AS {flag}"),
            endpoint,
        ).fillna({flag: False})
    return arcs.selectExpr("*", "head AS first", "node AS last", "1L AS length")


def _contract_chains(arcs: DataFrame, scratch: Scratch) -> DataFrame:
    """Extend each arc along its chain to a junction. Arcs in an isolated cycle never reach one and are dropped."""
    checkpoints, pending_count = [], None
    while True:
        for _ in range(_DOUBLINGS_PER_PASS):
            next_arcs = arcs.filter("from_chain").select(struct("*").alias("next"))
            arcs = arcs.join(
                next_arcs, expr("next.node <=> head AND next.first != last"), "left"
            ).selectExpr(
                "node",
                "coalesce(next.head, head) AS head",
                "from_chain",
                "coalesce(next.into_chain, false) AS into_chain",
                "first",
                "coalesce(next.last, last) AS last",
                "length + coalesce(next.length, 0) AS length",
            )
        arcs = scratch.store(arcs)
        scratch.release(*checkpoints)
        checkpoints = [arcs]
        previous_count = pending_count
        pending_count = arcs.filter("into_chain").count()
        if pending_count in (0, previous_count):
            return arcs.filter("NOT into_chain")


def _find_shortest_paths(
    arcs: DataFrame, initial_routes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return routes that include the shortest one to each junction. Only improved routes enter the next frontier."""
    route_batches = [initial_routes]
    frontier = initial_routes
    while not frontier.isEmpty():
        steps = [frontier]
        for _ in range(_STEPS_PER_PASS):
            steps.append(scratch.store(_best(_extend_routes(steps[-1], arcs))))
        candidates = union_all(steps[1:])
        existing = union_all(route_batches).join(
            candidates.select("node"), "node", "left_semi"
        )
        combined = union_all(
            [
                existing.withColumn("is_new", lit(False)),
                candidates.withColumn("is_new", lit(True)),
            ]
        )
        frontier = scratch.store(_best(combined).filter("is_new").drop("is_new"))
        scratch.release(*steps[1:])

        if len(route_batches) == _PASSES_PER_MERGE:
            merged = scratch.store(_best(union_all(route_batches)))
            scratch.release(*route_batches)
            route_batches = [merged]
        route_batches.append(frontier)
    return union_all(route_batches)


def _extend_routes(routes: DataFrame, arcs: DataFrame) -> DataFrame:
    return lookup(arcs, routes, "node", "inner").selectExpr(
        "head AS node", "distance + length AS distance", "source"
    )


def _best(routes: DataFrame) -> DataFrame:
    """Return the minimum row per node, ordered by ``distance``, ``source`` and any remaining columns."""
    best_route = F.min(struct(*routes.drop("node").columns)).alias("best")
    return routes.groupBy("node").agg(best_route).select("node", "best.*")
