import numpy as np
import pytest

from fraudmart.llm.pivot_geometry import (
    NO_SCORE_THRESHOLD,
    Geometry,
    Page,
    QueryBatch,
    distances,
    search_page,
)
from fraudmart.llm.pivot_search import build_pivot_index
from fraudmart.llm.queries import pivot_top_k
from tests.llm.corpora import run_reference_query, write_corpus
from tests.support import sort_rows, rows_of

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_nearest_neighbours(vectors, queries, k):
    neighbours = []
    for query_id, query in queries:
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sort_rows(neighbours)


def test_top_k_matches_reference_sql_on_sample(spark, sample):
    assert rows_of(pivot_top_k(spark, sample)) == run_reference_query(
        sample, "top_inner_products"
    )


def test_search_is_exact_with_unequal_norms_ties_and_many_duplicates(spark, as_if_huge):
    rng = np.random.default_rng(3)
    clustered = rng.integers(-900, 900, (6, 4))[
        rng.integers(6, size=500)
    ] + rng.integers(-40, 40, (500, 4))
    edge_cases = [
        [0, 0, 0, 0],
        [],
        [5],
        [1, 2, 3, 4, 5],
        *[[700, 700, -700, 700]] * 250,
    ]
    vectors = list(
        enumerate([*(clustered // rng.integers(1, 4, (500, 1))).tolist(), *edge_cases])
    )
    vectors.append(vectors[10])
    queries = [*vectors[::20], *vectors[501:506], (9000, [1, 0, 0, 0, 0, 99])]

    index = build_pivot_index(
        spark.createDataFrame(vectors, VECTORS_SCHEMA),
        pivots=8,
        sample_size=100,
        page_components=300,
    )
    assert (
        index.pages.count() > 12
        and index.pages.selectExpr("max(length(content))").first()[0] <= 60 * 7 * 8
    )
    neighbours_df = index.search(
        spark.createDataFrame([*queries, queries[0], (None, [1])], VECTORS_SCHEMA),
        k=7,
        block_queries=5,
    )
    assert rows_of(neighbours_df) == brute_force_nearest_neighbours(vectors, queries, 7)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    vectors = {
        0: [1, 0],
        1: [0.5, 9],
        2: [-0.0001, 0],
        3: None,
        100: [None, 1],
        5: [np.nan, 1],
        200: [-np.inf, 1],
    }
    corpus_dir = write_corpus(
        tmp_path,
        embeddings=[
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in vectors.items()
        ],
    )
    assert rows_of(pivot_top_k(spark, corpus_dir)) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 2, -1024),
    ]


def test_empty_table_returns_no_neighbours(spark, empty_corpus):
    assert rows_of(pivot_top_k(spark, empty_corpus)) == []


def test_triangle_inequality_prunes_most_candidates_in_page():
    angles = np.linspace(0, 3, 5000)
    vectors = np.rint(
        10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    geometry = Geometry(
        2, np.linalg.norm(vectors, axis=1).max(), np.array([[1.0, 0, 0]])
    )
    pivot_distances = distances(geometry.indexed_points(vectors), geometry.pivots)[:, 0]
    order = np.argsort(pivot_distances)
    query_ids = np.array([100, 2500])
    queries = QueryBatch(query_ids, np.full(2, NO_SCORE_THRESHOLD), vectors[query_ids])
    hits, n_scored = search_page(
        geometry, Page(0, order, pivot_distances[order], vectors[order]), queries, 5
    )

    vector_rows = list(enumerate(vectors.tolist()))
    expected = brute_force_nearest_neighbours(
        vector_rows, [vector_rows[100], vector_rows[2500]], 5
    )
    assert (
        hits.tolist()
        == [[query_id, vec_id, score] for query_id, _, vec_id, score in expected]
        and n_scored < 1500
    )


def test_inner_products_are_exact_beyond_double_precision():
    large_vector = np.array([[2**30 + 1, 3]])
    assert (
        Geometry(2, 2.0**30 + 2).scores(large_vector, large_vector).item()
        == (2**30 + 1) ** 2 + 9
    )
    with pytest.raises(OverflowError):
        Geometry(2, 2.0**40).scores(large_vector, large_vector)
