"""Graph algorithms on a bipartite graph of members and the links they share.

The input has non-null ``member`` and ``link`` columns; members that share a link are neighbours. Neighbour pairs
are never enumerated. Values propagate from members to links and back by aggregation, so even a link shared by
millions costs only one row per member. Each pass is materialized to shared storage, which keeps query plans short
and lets a job survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, greatest, least

from fraudmart.operators.joins import lookup, union_all
from fraudmart.operators.routes import find_nearest_sources
from fraudmart.storage.scratch import Scratch, materialize

# Maximum number of hops in a pass before its result is materialized.
_HOPS_PER_PASS = 5

# An edge points to either a shared `link` or a private one, which is identified by its `holder`.
_ANY_LINK = ("link", "holder")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` that has a neighbour with its ``component``, identified by an arbitrary member."""
    return components_of_pairs(
        _filter_shared_links(memberships).select("member", "lowest")
    )


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """Compute ``connected_components`` for a graph given as the two-column edge list ``pairs``.

    Each pass contracts every member into the nearby member with the lowest random priority and drops the resulting
    self-loops and duplicate edges. The graph shrinks geometrically, so a chain of any length needs only a logarithmic
    number of passes (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    with Scratch() as scratch:
        edges = scratch.store(_normalize_edges(pairs, *pairs.columns))
        mappings = []
        for seed, hops in enumerate(_hop_schedule()):
            mapping = scratch.store(_elect_leaders(edges, hops, seed))
            mappings.append(mapping)
            relabelled = lookup(
                lookup(edges, mapping.toDF("low", "one"), "low"),
                mapping.toDF("high", "other"),
                "high",
            )
            edges, previous_edges = (
                scratch.store(_normalize_edges(relabelled, "one", "other")),
                edges,
            )
            scratch.release(previous_edges)
            if edges.isEmpty():
                break

        components = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = components.selectExpr(
                "member AS component", "component AS merged_into"
            )
            components = lookup(mapping, final_labels, "component").selectExpr(
                "member", "coalesce(merged_into, component) AS component"
            )
        return materialize(components)


def compute_hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``member`` reachable from ``sources`` with its minimum ``hops`` and nearest ``source``.

    Ties go to the lowest source. Members and links are both nodes, so one hop is two edges. Depth is unlimited.
    """
    member_type = memberships.schema["member"].dataType.simpleString()
    edges = _filter_shared_links(memberships).selectExpr(
        "'m' || member AS one", "'l' || link AS other"
    )
    routes = find_nearest_sources(
        edges,
        sources.selectExpr("'m' || member AS node", "member AS source").distinct(),
    )
    return routes.filter("startswith(node, 'm')").selectExpr(
        f"CAST(substring(node, 2) AS {member_type}) AS member",
        "CAST(distance DIV 2 AS INT) AS hops",
        "source",
    )


def smooth_over_links(
    memberships: DataFrame, values: DataFrame, iterations: int, self_weight: float
) -> DataFrame:
    """Add a ``smoothed`` column to ``values``, which has one row per ``member`` with its initial value in ``own``.

    Each iteration sets every link to the mean of its members, then every member to a weighted average of its initial
    value and the mean of its links. Members without neighbours keep their initial value and are not iterated.
    """
    with Scratch() as scratch:
        smoothed = materialize(
            _run_smoothing(memberships, values, iterations, self_weight, scratch)
        )
    return values.join(smoothed, "member", "left").withColumn(
        "smoothed", coalesce("smoothed", "own")
    )


def _run_smoothing(
    memberships: DataFrame,
    values: DataFrame,
    iterations: int,
    self_weight: float,
    scratch: Scratch,
) -> DataFrame:
    degrees = memberships.distinct().groupBy("member").agg(count("*").alias("degree"))
    shared_links = scratch.store(_filter_shared_links(memberships).drop("lowest"))
    members = (
        shared_links.groupBy("member")
        .agg(count("*").alias("shared"))
        .join(degrees, "member")
        .join(values, "member")
    )

    # A member's private links all return its current value, so they are collapsed into one weighted link.
    shared_edges = lookup(shared_links, members, "member", "inner").selectExpr(
        "member", "own", "link", "1 / degree AS weight"
    )
    private_edges = members.selectExpr(
        "member", "own", "member AS holder", "1 - shared / degree AS weight"
    )
    edges = scratch.store(union_all([shared_edges, private_edges]))

    smoothed_expr = self_weight * col("own") + (1 - self_weight) * expr(
        "sum(weight * mean) / sum(weight)"
    )
    messages = edges.withColumn("smoothed", col("own"))
    current = values.selectExpr("member", "own AS smoothed")
    for iteration in range(1, iterations + 1):
        link_means = messages.groupBy(*_ANY_LINK).agg(avg("smoothed").alias("mean"))
        by_member = lookup(edges, link_means, _ANY_LINK, "inner").groupBy(
            "member", "own"
        )
        current = by_member.agg(smoothed_expr.alias("smoothed")).drop("own")
        if iteration % _HOPS_PER_PASS == 0 and iteration < iterations:
            current = scratch.store(current)
        messages = lookup(edges, current, "member", "inner")
    return current


def _filter_shared_links(memberships: DataFrame) -> DataFrame:
    """Return the distinct memberships of multi-member links (usually few), with each link's ``lowest`` member."""
    member_bounds = memberships.groupBy("link").agg(
        F.min("member").alias("lowest"), F.max("member").alias("highest")
    )
    return lookup(
        memberships.distinct(),
        member_bounds.filter("lowest < highest").drop("highest"),
        "link",
        "inner",
    )


def _normalize_edges(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Order each edge's endpoints as ``low`` and ``high``, and remove duplicates and self-loops."""
    edges = df.select(
        least(src_column, dst_column).alias("low"),
        greatest(src_column, dst_column).alias("high"),
    )
    return edges.filter("low < high").distinct()


def _elect_leaders(edges: DataFrame, hops: int, seed: int) -> DataFrame:
    """Assign each ``member`` a ``component``: the member with the lowest random priority within ``hops``."""
    leader_expr = expr(f"min_by(component, xxhash64(component, {seed})) AS component")
    arcs = edges.selectExpr("stack(2, low, high, high, low) AS (member, neighbour)")
    candidates = arcs.selectExpr(
        "member", "explode(array(member, neighbour)) AS component"
    )
    for _ in range(hops):
        leaders = candidates.groupBy("member").agg(leader_expr)
        candidates = lookup(
            arcs, leaders.toDF("neighbour", "component"), "neighbour", "inner"
        )
    return leaders


def _hop_schedule() -> Iterator[int]:
    """Return the hop count for each pass: low while the graph is large, and higher once hops are cheap."""
    return chain([2, 4], repeat(_HOPS_PER_PASS))
