"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., "iDistance").

Each vector is keyed by its nearest pivot and its distance from it. The table is sorted by that key and split into
*pages*, so each page covers a distance range around one pivot. Queries are sorted the same way and batched into
*blocks*.

A search takes two passes. The first probes only the pages containing each query's own key, which gives a lower
bound on its k-th score and therefore a search radius. The second joins each block to the pages that the triangle
inequality cannot prune at that radius. Pruning depends on the data: clustered vectors need few pages, while
unclustered vectors need a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    size,
    xxhash64,
)

from fraudmart.llm.pivot_geometry import (
    NO_SCORE_THRESHOLD,
    Geometry,
    Page,
    QueryBatch,
    distances,
    search_page,
)
from fraudmart.llm.workers import map_batches
from fraudmart.operators.ordering import with_global_row_number
from fraudmart.storage.scratch import Scratch, materialize

_SEARCH_RANGES_TYPE = pa.list_(
    pa.struct({"pivot": pa.int64(), "low": pa.float64(), "high": pa.float64()})
)


@dataclass(frozen=True)
class PivotIndex:
    """An index with one row per ``page``: its ``pivot``, ``inner`` and ``outer`` distance, and packed ``content``."""

    geometry: Geometry
    pages: DataFrame

    def search(self, queries: DataFrame, k: int, block_queries: int = 256) -> DataFrame:
        """Return up to ``k`` top inner product matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same schema as the indexed table. Ties go to the smaller ``vec_id``, and a query never
        matches its own id. Rows with nulls are dropped. Queries are deduplicated by id, keeping the maximum vector.
        """
        if k < 1:
            raise ValueError("k must be positive")
        deduplicated = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        with Scratch() as scratch:
            keyed = _sort_by_pivot_distance(
                deduplicated, self.geometry, self.geometry.query_points, scratch
            )
            keyed = keyed.withColumn("block", expr(f"(place - 1) DIV {block_queries}"))
            initial_hits = self._best(
                keyed.withColumn("floor", lit(NO_SCORE_THRESHOLD)),
                k,
                scratch,
                at_own_key=True,
            )
            thresholds = initial_hits.filter(col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            with_thresholds = keyed.join(thresholds, "vec_id", "left").withColumn(
                "floor", coalesce("floor", lit(NO_SCORE_THRESHOLD))
            )
            return materialize(
                self._best(with_thresholds, k, scratch, at_own_key=False)
            )

    def _best(
        self, queries: DataFrame, k: int, scratch: Scratch, at_own_key: bool
    ) -> DataFrame:
        geometry = self.geometry
        blocks = scratch.store(
            queries.groupBy("block").applyInArrow(
                lambda block: _pack_query_block(geometry, block, at_own_key),
                "block long, queries binary, reach array<struct<pivot: long, low: double, high: double>>",
            )
        )
        page_ranges = self.pages.select("page", "pivot", "inner", "outer")
        candidate_pairs = blocks.selectExpr("block", "inline(reach)").join(
            page_ranges, "pivot"
        )
        candidate_pairs = candidate_pairs.filter(
            "low <= outer AND inner <= high"
        ).select("block", "page")
        # The (block, page) pairs are small but expensive to process, so repartition evenly before joining the payloads.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        joined = candidate_pairs.repartition(num_partitions, "block").join(
            blocks.select("block", "queries"), "block"
        )
        joined = joined.repartition(num_partitions, "page").join(
            self.pages.select("page", "pivot", "content"), "page"
        )

        hits = map_batches(
            joined,
            partial(_search_pages, geometry, k, at_own_key),
            "query_id long, vec_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def build_pivot_index(
    vectors: DataFrame,
    pivots: int = 32,
    sample_size: int = 4096,
    page_components: int = 1 << 18,
) -> PivotIndex:
    """Build an index over ``vectors``, which has ``vec_id`` and an integer array column ``vector``.

    Pivots are fitted on at most ``sample_size`` vectors and affect only performance, not results. Rows with a null
    id, vector or component are dropped, shorter vectors are zero-padded, and duplicate rows are indexed separately.
    Pages hold about ``page_components`` values, even when the data is skewed toward one pivot or vector.
    Other columns are ignored, and an index over an empty table returns no matches.
    """
    vectors = _filter_valid_vectors(vectors)
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    dimensions, max_squared_norm = vectors.agg(
        F.max(size("vector")), F.max(squared_norm)
    ).first()
    geometry = Geometry(dimensions or 1, math.sqrt(max_squared_norm or 1))
    sample = vectors.orderBy(xxhash64("vec_id", "vector")).limit(sample_size).toArrow()
    geometry = geometry.with_pivots(
        geometry.matrix(sample["vector"].combine_chunks()), pivots
    )

    bucket_id = expr(
        f"(place - 1) DIV {math.ceil(page_components / geometry.dimensions)}"
    )
    with Scratch() as scratch:
        bucketed = _sort_by_pivot_distance(
            vectors, geometry, geometry.indexed_points, scratch
        ).withColumn("run", bucket_id)
        pages = bucketed.groupBy("pivot", "run").applyInArrow(
            lambda page: _pack_page(geometry, page),
            "page long, pivot long, inner double, outer double, content binary",
        )
        return PivotIndex(geometry, materialize(pages))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )


def _sort_by_pivot_distance(
    vectors: DataFrame,
    geometry: Geometry,
    to_points: Callable[[np.ndarray], np.ndarray],
    scratch: Scratch,
) -> DataFrame:
    """Add the nearest ``pivot``, the ``distance`` to it, and a global row number (``place``) ordered by both."""

    def assign_pivots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot_distances = distances(
                to_points(geometry.matrix(batch["vector"])), geometry.pivots
            )
            with_pivot = batch.append_column(
                "pivot", pa.array(pivot_distances.argmin(axis=1))
            )
            yield with_pivot.append_column(
                "distance", pa.array(pivot_distances.min(axis=1))
            )

    keyed = map_batches(
        vectors,
        assign_pivots,
        "vec_id long, vector array<long>, pivot long, distance double",
    )
    return with_global_row_number(
        keyed, ["pivot", "distance", "vec_id"], "place", scratch
    )


def _pack_vectors(geometry: Geometry, rows: pa.Table, *metadata: np.ndarray) -> bytes:
    """Serialize vectors as a matrix of 8-byte values, with each row holding the id, ``metadata`` and components."""
    vectors = geometry.matrix(rows["vector"].combine_chunks())
    columns = [
        rows["vec_id"].to_numpy(),
        *(column.view(np.int64) for column in metadata),
        vectors,
    ]
    return np.column_stack(columns).tobytes()


def _unpack_vectors(
    geometry: Geometry, packed: pa.Scalar, num_metadata_cols: int
) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.int64).reshape(
        -1, 1 + num_metadata_cols + geometry.dimensions
    )


def _pack_page(geometry: Geometry, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    pivot_distances = rows["distance"].to_numpy()
    metadata = {
        "page": rows["place"][:1],
        "pivot": rows["pivot"][:1],
        "inner": pivot_distances[:1],
        "outer": pivot_distances[-1:],
    }
    return pa.table(
        {**metadata, "content": [_pack_vectors(geometry, rows, pivot_distances)]}
    )


def _pack_query_block(geometry: Geometry, rows: pa.Table, at_own_key: bool) -> pa.Table:
    """Serialize a block of queries and compute the distance range it must search around each pivot."""
    nearest_pivots = rows["pivot"].to_numpy()
    thresholds = rows["floor"].to_numpy()
    vectors = geometry.matrix(rows["vector"].combine_chunks())
    radii = np.zeros(len(rows)) if at_own_key else geometry.radii(vectors, thresholds)
    search_ranges = []
    for pivot, pivot_distances in enumerate(
        distances(geometry.query_points(vectors), geometry.pivots).T
    ):
        is_active = (nearest_pivots == pivot) | (not at_own_key)
        if is_active.any():
            search_ranges.append(
                (
                    pivot,
                    (pivot_distances - radii)[is_active].min(),
                    (pivot_distances + radii)[is_active].max(),
                )
            )
    queries = _pack_vectors(geometry, rows, nearest_pivots, thresholds)
    return pa.table(
        {
            "block": rows["block"][:1],
            "queries": [queries],
            "reach": pa.array([search_ranges], _SEARCH_RANGES_TYPE),
        }
    )


def _search_pages(
    geometry: Geometry, k: int, at_own_key: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pivot, content, queries in zip(
            batch["pivot"].to_pylist(), batch["content"], batch["queries"]
        ):
            page_rows = _unpack_vectors(geometry, content, 1)
            query_rows = _unpack_vectors(geometry, queries, 2)
            if at_own_key:
                query_rows = query_rows[query_rows[:, 1] == pivot]
            page = Page(
                pivot,
                page_rows[:, 0],
                page_rows[:, 1].view(np.float64),
                page_rows[:, 2:],
            )
            hits, _ = search_page(
                geometry,
                page,
                QueryBatch(query_rows[:, 0], query_rows[:, 2], query_rows[:, 3:]),
                k,
            )
            yield pa.record_batch(list(hits.T.copy()), ["query_id", "vec_id", "score"])
