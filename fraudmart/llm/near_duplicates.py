"""Near-duplicate detection: generate MinHash candidates with an LSH forest and verify them on the full shingle sets.

1. Documents with identical sets are collapsed into one *node*, so exact duplicates add no further cost.
2. Each node is compared with its hub and its nearest neighbours in the forest, a few pairs per node, and the
   verified edges are grouped into connected components.
3. Neighbourhoods that still span multiple components are resolved exactly. Nodes with too many unique shingles are
   pruned, and the rest are compared block by block, distributed across tasks that return only the edges that merge
   components.

Any two documents that share a root in any tree are therefore either connected or proven to be below the threshold.
Only the last step can be superlinear, in a large cluster of texts that have no unique shingles and whose pairwise
similarities all fall just below the threshold.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from fraudmart.llm.arrays import from_lists, segment_sums, to_binary, to_lists
from fraudmart.llm.lsh_forest import LshForest, build_neighbourhoods
from fraudmart.llm.rows import DOCUMENT_KEY, document_key, pack_row
from fraudmart.llm.shingles import (
    intersection_sizes,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from fraudmart.llm.text import mix64
from fraudmart.llm.workers import map_column
from fraudmart.operators.graph import components_of_pairs
from fraudmart.operators.joins import lookup
from fraudmart.storage.scratch import Scratch, materialize

# These two columns form a 128-bit hash of a shingle set.
_SET_KEY = ("set_sum", "set_mixed_sum")

# Minimum weight of a set, in shingles, when sizing blocks. This also bounds the number of sets per block.
_MIN_WEIGHT = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the ``DOCUMENT_KEY`` columns for each row.

    Documents match if their shingle sets have a Jaccard similarity of at least ``min_percent``. There are no false
    positives, and a pair exactly at the threshold is missed with probability at most ``miss_probability``.
    ``component_id`` is the lowest id in the connected component, and that document is marked ``kept``.

    Texts that are null or have no words never match. Null ids sort last, and ties on the lowest id are broken by
    text hash. Duplicate rows get the same result. Long texts are not truncated, empty input gives empty output, and
    other columns are ignored.
    """
    if not 1 <= min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    forest = LshForest.for_similarity(min_percent / 100, miss_probability)
    texts = docs.select(*document_key(), "doc_id", "text")
    sketch_fn = partial(_compute_sketches, shingle_words, forest.signature_length)

    with Scratch() as scratch:
        sketches = map_column(
            texts,
            "text",
            sketch_fn,
            "n_shingles long, set_sum long, set_mixed_sum long, signature binary",
        )
        sketches = scratch.store(sketches)
        nodes = scratch.store(_deduplicate_sets(sketches))
        entries = scratch.store(forest.entries(nodes))
        neighbourhoods = scratch.store(build_neighbourhoods(entries))
        shingle_sets = scratch.store(
            _compute_shingle_sets(
                nodes.join(neighbourhoods, "node", "left_semi"), texts, shingle_words
            )
        )

        hub_pairs = neighbourhoods.groupBy("node").agg(
            max_by("hub", "centrality").alias("other")
        )
        components = components_of_pairs(
            _verify_candidate_pairs(
                forest.nearest(entries).union(hub_pairs), shingle_sets, min_percent
            )
        )
        nodes = _relabel_components(
            nodes.withColumn("component", col("node")), components
        )

        members = neighbourhoods.selectExpr(
            "hub", "node", "node AS component", "hub AS hub_component"
        )
        unresolved_df = scratch.store(
            _filter_multi_component_neighbourhoods(
                _relabel_components(
                    _relabel_components(members, components),
                    components,
                    "hub_component",
                )
            )
        )
        candidates = scratch.store(
            _prune_by_overlap_bound(unresolved_df, shingle_sets, min_percent)
        )
        cross_edges = scratch.store(
            _find_cross_component_edges(
                _filter_multi_component_neighbourhoods(candidates),
                shingle_sets,
                min_percent,
                block_shingles,
            )
        )
        if not cross_edges.isEmpty():
            nodes = _relabel_components(nodes, components_of_pairs(cross_edges))
        return materialize(_build_dedup_results(sketches, nodes))


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return the row ``find_near_duplicate_groups`` keeps per group, unchanged. Identical rows are deduplicated too."""
    dropped_keys = (
        find_near_duplicate_groups(docs, min_percent, shingle_words)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY)
    )
    retained_df = docs.select(pack_row(), *document_key()).join(
        dropped_keys, list(DOCUMENT_KEY), "left_anti"
    )
    # The window reuses the join's partitioning, so the texts are shuffled only once.
    dedup_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        col("row").dropFields("text").cast("string")
    )
    return (
        retained_df.withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .select("row.*")
    )


def _compute_sketches(width: int, length: int, column: pa.Array) -> dict:
    shingles, bounds = compute_shingle_sets(column, width)
    return {
        "n_shingles": np.diff(bounds),
        "set_sum": segment_sums(shingles, bounds, np.uint64).view(np.int64),
        "set_mixed_sum": segment_sums(mix64(shingles), bounds, np.uint64).view(
            np.int64
        ),
        "signature": to_binary(
            compute_minhash_signatures(shingles, bounds, length).ravel(),
            length * np.arange(len(bounds)),
        ),
    }


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct set, with its ``first`` document. Node ids are stable once materialized."""
    first_doc = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy(*_SET_KEY)
        .agg(first_doc, first("signature").alias("signature"))
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _compute_shingle_sets(nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Recompute the full shingle sets for the given nodes only, since the sets are larger than their texts."""

    def shingle_batch(column: pa.Array) -> dict:
        shingles, bounds = compute_shingle_sets(column, width)
        return {
            "size": np.diff(bounds),
            "shingles": to_lists(shingles.view(np.int64), bounds),
        }

    node_texts = lookup(
        texts,
        nodes.select("node", *(f"first.{name}" for name in DOCUMENT_KEY)),
        DOCUMENT_KEY,
        "inner",
    )
    return map_column(
        node_texts.select("node", "text").distinct(),
        "text",
        shingle_batch,
        "size long, shingles array<long>",
    )


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, min_percent: int
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return 100 * overlap >= min_percent * (size_sum - overlap)


def _verify_candidate_pairs(
    candidates: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    pairs = candidates.filter("node <> other").selectExpr(
        "least(node, other) AS low", "greatest(node, other) AS high"
    )
    pairs = pairs.distinct()
    for side in ("low", "high"):
        pairs = lookup(
            pairs,
            shingle_sets.toDF(side, f"{side}_size", f"{side}_shingles"),
            side,
            "inner",
        )
    overlap = size(array_intersect("low_shingles", "high_shingles")).cast("long")
    return pairs.filter(
        _meets_jaccard_threshold(
            overlap, col("low_size") + col("high_size"), min_percent
        )
    ).select("low", "high")


def _relabel_components(
    df: DataFrame, components: DataFrame, column: str = "component"
) -> DataFrame:
    joined_df = lookup(df, components.toDF(column, "merged_into"), column)
    return joined_df.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )


def _filter_multi_component_neighbourhoods(members: DataFrame) -> DataFrame:
    """Keep the members of neighbourhoods that span more than one component."""
    hub_flags = members.groupBy("hub").agg(
        (F.min("component") < F.max("component")).alias("divided")
    )
    return lookup(
        members, hub_flags.filter("divided").select("hub"), "hub", "left_semi"
    )


def _prune_by_overlap_bound(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Drop members whose upper bound on Jaccard similarity is below the threshold.

    The bound assumes that all of a member's non-unique shingles overlap with the smallest set in its neighbourhood.
    """
    member_sets = shingle_sets.join(members, "node", "left_semi")
    nodes_by_shingle = member_sets.select(
        "node", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = nodes_by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).filter("node = last")
    unique_counts = unique_shingles.groupBy("node").agg(count("*").alias("own"))

    member_sizes = members.join(shingle_sets.select("node", "size"), "node")
    min_sizes = member_sizes.groupBy("hub").agg(F.min("size").alias("smallest"))
    max_overlap = col("size") - coalesce("own", lit(0))
    can_match = _meets_jaccard_threshold(
        max_overlap, col("size") + greatest("smallest", max_overlap), min_percent
    )
    return (
        lookup(
            member_sizes.join(unique_counts, "node", "left"), min_sizes, "hub", "inner"
        )
        .filter(can_match)
        .drop("own", "smallest")
    )


def _find_cross_component_edges(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, block_shingles: int
) -> DataFrame:
    """Find the remaining edges between components by exact blockwise comparison.

    In each neighbourhood, members outside the hub's component are hashed into the first (outer) blocks, and members
    inside it into the remaining (inner) blocks. Each task compares an outer block with itself or a later block.
    Inner blocks are already connected, so they are not compared with each other.
    """
    is_outer = col("component") != col("hub_component")
    weight = greatest("size", lit(_MIN_WEIGHT))
    block_counts = members.groupBy("hub").agg(
        ceil(F.sum(when(is_outer, weight).otherwise(0)) / block_shingles).alias(
            "outer_blocks"
        ),
        ceil(F.sum(when(is_outer, 0).otherwise(weight)) / block_shingles).alias(
            "inner_blocks"
        ),
    )
    block = when(is_outer, expr("pmod(xxhash64(node), outer_blocks)")).otherwise(
        expr("outer_blocks + pmod(xxhash64(node), inner_blocks)")
    )
    n_comparisons = col("outer_blocks") + when(is_outer, col("inner_blocks")).otherwise(
        0
    )
    block_pairs = lookup(members, block_counts, "hub", "inner").select(
        "hub",
        "node",
        "component",
        block.alias("block"),
        explode(sequence(lit(0), n_comparisons - 1)).alias("partner"),
    )
    block_pairs = block_pairs.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )
    grouped_blocks = block_pairs.join(shingle_sets, "node").groupBy(
        "hub", "left", "right"
    )
    return grouped_blocks.applyInArrow(
        lambda blocks: _compare_blocks(blocks, min_percent), "one long, other long"
    )


def _compare_blocks(blocks: pa.Table, min_percent: int) -> pa.Table:
    left, right = (
        blocks.filter(pc.equal(blocks["block"], blocks[side]))
        for side in ("left", "right")
    )
    overlaps = intersection_sizes(
        *(from_lists(side["shingles"].combine_chunks()) for side in (left, right))
    )
    size_sums = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
    rows, columns = np.nonzero(
        _meets_jaccard_threshold(overlaps, size_sums, min_percent)
    )
    src, dst = _spanning_forest_edges(
        left["component"].to_numpy()[rows], right["component"].to_numpy()[columns]
    )
    return pa.table({"one": src, "other": dst})


def _spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use union-find to reduce an edge list to a forest with the same connected components."""
    vertices, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = indices.reshape(2, -1)
    parent = np.arange(len(vertices))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    non_roots = np.flatnonzero(parent != np.arange(len(vertices)))
    return vertices[non_roots], vertices[parent[non_roots]]


def _build_dedup_results(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    canonical_docs = nodes.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_by_set = lookup(
        nodes.select(*_SET_KEY, "component"), canonical_docs, "component", "inner"
    )
    return lookup(sketches, canonical_by_set, _SET_KEY).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles = 0, doc_id, leader.doc_id) AS component_id",
        "n_shingles = 0 OR (id_order = leader.id_order AND text_hash = leader.text_hash) AS kept",
        *DOCUMENT_KEY,
    )
