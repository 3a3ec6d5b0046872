"""An LSH forest over MinHash signatures, implemented as sorted tables (Bawa, Condie and Ganesan, "LSH Forest").

Each tree reads a slice of the signature at a different offset; that slice is the node's *label* in the tree. Nodes
with a common label prefix form a *region* (an LSH bucket), and when sorted by label, adjacent nodes share the
longest prefixes. A region is split only until it is small enough, so dense clusters of near-duplicates use long
prefixes and isolated pairs use short ones. The regions at the minimum depth are the *roots*.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    substring,
    xxhash64,
)

from fraudmart.llm.shingles import SIGNATURE_BYTES
from fraudmart.operators.joins import lookup


@dataclass(frozen=True)
class LshForest:
    trees: int
    depths: tuple[int, ...] = (5, 8, 13, 21)
    leaf_size: int = 16
    neighbours: int = 2

    @classmethod
    def for_similarity(cls, similarity: float, miss_probability: float) -> LshForest:
        """Return the smallest forest with a false negative rate of at most ``miss_probability`` at ``similarity``.

        A false negative is a pair of sets that does not share a root in any tree.
        """
        collision_prob = similarity ** cls.depths[0]
        return cls(
            1
            if collision_prob == 1
            else math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
        )

    @property
    def signature_length(self) -> int:
        """Number of MinHash values required. Each tree's root uses disjoint values, so trees are independent trials."""
        return (self.trees - 1) * self.depths[0] + self.depths[-1]

    def entries(self, nodes: DataFrame) -> DataFrame:
        """Return ``node``, ``root``, ``root_size`` and ``label`` per node and tree, excluding singleton roots.

        ``nodes`` must have ``node`` and ``signature``. Most nodes have no collisions in any tree, so labels are
        attached only after filtering.
        """
        exploded_df = nodes.select(
            "node", "signature", explode(lit(list(range(self.trees)))).alias("tree")
        )
        node_roots = exploded_df.select(
            "node", "tree", xxhash64("tree", self._label(self.depths[0])).alias("root")
        )
        shared_roots = (
            node_roots.groupBy("root")
            .agg(count("*").alias("root_size"))
            .filter("root_size > 1")
        )
        collisions = lookup(node_roots, shared_roots, "root", "inner").join(
            nodes.select("node", "signature"), "node"
        )
        return collisions.select(
            "node", "root", "root_size", self._label(self.depths[-1]).alias("label")
        )

    def nearest(self, entries: DataFrame) -> DataFrame:
        """Pair each ``node`` with the adjacent nodes (``other``) that share its longest prefixes across all trees."""
        leaf_window = Window.partitionBy("leaf").orderBy("label", "node")
        adjacent_df = self.leaves(entries).withColumn(
            "next", lead(struct("node", "label")).over(leaf_window)
        )
        common_prefix_length = sum(
            (_prefix("label", depth) == _prefix("next.label", depth)).cast("int")
            for depth in range(1, self.depths[-1] + 1)
        )
        symmetric_pairs = adjacent_df.filter("next IS NOT NULL").select(
            expr("stack(2, node, next.node, next.node, node) AS (node, other)"),
            common_prefix_length.alias("depth"),
        )
        max_depths = symmetric_pairs.groupBy("node", "other").agg(
            F.max("depth").alias("depth")
        )
        rank = row_number().over(
            Window.partitionBy("node").orderBy(desc("depth"), "other")
        )
        return (
            max_depths.withColumn("rank", rank)
            .filter(col("rank") <= self.neighbours)
            .select("node", "other")
        )

    def leaves(self, entries: DataFrame) -> DataFrame:
        """Assign each entry a ``leaf``, the shallowest region with at most ``leaf_size`` nodes, and its ``depth``.

        Regions that are still too large at the maximum depth are hash-partitioned into leaves of about that size.
        """
        levels = entries.select(
            "node", "root", "label", explode(lit(list(self.depths))).alias("depth")
        )
        levels = levels.withColumn(
            "region", xxhash64("root", _prefix("label", col("depth")))
        )
        with_counts_df = lookup(
            levels, levels.groupBy("region").count(), "region", "inner"
        )
        leaf_candidates = with_counts_df.filter(
            (col("count") <= self.leaf_size) | (col("depth") == self.depths[-1])
        )
        leaf = xxhash64(
            "region",
            pmod(xxhash64("node", "root"), ceil(col("count") / self.leaf_size)),
        )
        min_depth_aggs = (
            min_by(leaf, "depth").alias("leaf"),
            F.min("depth").alias("depth"),
        )
        return leaf_candidates.groupBy("node", "root", "label").agg(*min_depth_aggs)

    def _label(self, depth: int) -> Column:
        start = col("tree") * (self.depths[0] * SIGNATURE_BYTES) + 1
        return substring("signature", start, depth * SIGNATURE_BYTES)


def build_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Merge roots that have the same hub (most central node), returning ``hub``, its ``centrality`` and ``node``.

    A node's centrality is the sum of its root sizes. Among edited copies this selects the original, which is more
    similar to each copy than the copies are to each other. Nodes that share any root also share a neighbourhood.
    """
    centrality_df = entries.withColumn(
        "centrality", F.sum("root_size").over(Window.partitionBy("node"))
    )
    hubs = centrality_df.groupBy("root").agg(
        F.max(struct("centrality", col("node").alias("hub"))).alias("best")
    )
    return (
        lookup(entries.select("root", "node"), hubs, "root", "inner")
        .select("best.*", "node")
        .distinct()
    )


def _prefix(label_col: str, depth: Column | int) -> Column:
    return substring(label_col, 1, depth * SIGNATURE_BYTES)
