import random
from itertools import combinations

import pyarrow as pa
import pytest

from fraudmart.llm.lsh_forest import LshForest
from fraudmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fraudmart.llm.queries import lsh_forest_duplicates, read
from fraudmart.llm.shingles import compute_shingle_sets, compute_minhash_signatures
from tests.llm.corpora import (
    run_reference_query,
    create_documents_df_from_texts,
    generate_text,
    split_words,
)
from tests.support import rows_of

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(texts, min_percent):
    shingle_sets = []
    for words in (split_words(text, lower=True) for text in texts):
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= min_percent * len(shingle_sets[i] | shingle_sets[j]):
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def make_numbered_words(start, count, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, start + count))


def make_edited_copies(num_copies, edit_counts, num_variants):
    """Build copies of one text with words replaced at a small set of positions, so that the same edits recur."""
    rng, copies = random.Random(num_copies), []
    for _ in range(num_copies):
        words = generate_text(num_copies, 150).split()
        for position in rng.sample(range(5, 150, 12), rng.choice(edit_counts)):
            words[position] = f"edit{rng.randrange(num_variants)}"
        copies.append(" ".join(words))
    return copies


@pytest.mark.parametrize("name", ["sample", "odd_corpus", "empty_corpus"])
def test_groups_match_reference_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert rows_of(lsh_forest_duplicates(spark, folder)) == run_reference_query(
        folder, "near_duplicate_components"
    )


def test_thresholds_chains_dense_clusters_and_boilerplate_match_brute_force(
    spark, as_if_huge
):
    at_threshold = [
        make_numbered_words(0, size + 4, f"p{pair}_")
        for pair in range(30)
        for size in (100, 85)
    ]
    below_threshold = [
        make_numbered_words(0, size + 4, f"q{pair}_")
        for pair in range(30)
        for size in (100, 84)
    ]
    chain = [make_numbered_words(6 * step, 104) for step in range(40)]
    boilerplate = [
        generate_text("notice", 40) + " " + generate_text(seed, 2 + seed % 9)
        for seed in range(80)
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        *boilerplate,
        *make_edited_copies(200, [0, 1, 2, 3, 4], 50),
    ]
    texts += make_edited_copies(150, [3, 4], 2)
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(
        create_documents_df_from_texts(spark, texts),
        min_percent=85,
        block_shingles=20_000,
    )
    assert rows_of(groups, *RESULT_COLUMNS) == brute_force_near_duplicates(texts, 85)


def test_finds_duplicate_pairs_missed_by_nearest_neighbour_search(spark, monkeypatch):
    monkeypatch.setattr(
        LshForest,
        "nearest",
        lambda forest, entries: entries.selectExpr("node", "node AS other"),
    )
    texts = make_edited_copies(120, [2, 3, 4], 2)
    expected = brute_force_near_duplicates(texts, 85)
    assert 3 < sum(is_kept for *_, is_kept in expected) < 60
    assert (
        rows_of(
            find_near_duplicate_groups(
                create_documents_df_from_texts(spark, texts), 85, block_shingles=8000
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_null_ids_rank_last_and_identical_rows_are_deduplicated(spark, unruly_corpus):
    docs = read(spark, unruly_corpus, "documents")
    groups = rows_of(find_near_duplicate_groups(docs), *RESULT_COLUMNS)
    assert groups[:3] == [
        (None, 0, None, True),
        (None, 76, None, True),
        (None, 76, 3, False),
    ]
    assert groups[3:] == [
        (doc_id, 76, doc_id, True) for doc_id in (0, 1, 1, 2, 2, 3, 4, 5)
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.schema == docs.schema and set(rows_of(deduplicated)) <= set(
        rows_of(docs)
    )
    assert rows_of(deduplicated, "doc_id") == [
        (doc_id,) for doc_id in (None, None, 0, 1, 2, 2, 3, 4, 5)
    ]


def test_minhash_signatures_estimate_jaccard_similarity():
    left_signature, right_signature, empty_signature = compute_minhash_signatures(
        *compute_shingle_sets(
            pa.array([make_numbered_words(0, 204), make_numbered_words(50, 204), ""]), 5
        ),
        4000,
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        150 / 250, abs=0.03
    ) and not empty_signature.any()


def test_forest_splits_only_buckets_that_exceed_leaf_size(spark):
    def make_signature(*values):
        return b"".join(value.to_bytes(2) for value in values)

    oversized_bucket = [
        make_signature(1, group, member) for group in range(3) for member in range(2)
    ]
    signatures = [
        *oversized_bucket,
        make_signature(2, 0, 0),
        make_signature(2, 5, 5),
        make_signature(3, 0, 0),
    ]
    forest = LshForest(trees=1, depths=(1, 2, 3), leaf_size=2, neighbours=1)
    entries = forest.entries(
        spark.createDataFrame(
            list(enumerate(signatures)), "node long, signature binary"
        )
    )
    assert rows_of(forest.leaves(entries), "node", "depth") == [
        *((node, 2) for node in range(6)),
        (6, 1),
        (7, 1),
    ]
    assert rows_of(forest.nearest(entries)) == [(node, node ^ 1) for node in range(8)]
