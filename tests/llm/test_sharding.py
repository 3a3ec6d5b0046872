import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest

from fraudmart.llm.queries import hilbert_sharding, read
from fraudmart.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_stats,
    write_shards,
)
from tests.llm.corpora import read_stored_rows
from tests.support import sort_rows, rows_of


def assert_shards_balanced_and_contiguous(assignments, n_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(n_shards)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    cell_columns = [f"c{axis}" for axis in range(dimensions)]
    grid_df = spark.createDataFrame(
        list(product(range(2**bits), repeat=dimensions)), cell_columns
    )
    indexed_df = grid_df.selectExpr("*", "array(*) AS point").withColumn(
        "index", hilbert_index(cell_columns, bits)
    )
    indexes, points = zip(*rows_of(indexed_df, "index", "point"))
    assert indexes == tuple(range(2 ** (bits * dimensions)))
    assert {sum(abs(a - b) for a, b in zip(*step)) for step in pairwise(points)} == {1}


def test_assigns_all_rows_to_balanced_shards(spark, corpus):
    encoded_docs = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_stored_rows(corpus)
    ]
    sharded_df = hilbert_sharding(spark, corpus)
    expected = [
        (doc_id, len(text_bytes) + 16, zlib.crc32(text_bytes), "rows", None)
        for doc_id, text_bytes in encoded_docs
    ]
    assert rows_of(
        sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)
    assert_shards_balanced_and_contiguous(rows_of(sharded_df, "shard", "slot"), 40)


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    # The second dimension is heavily skewed, which equi-depth bucketing compensates for.
    docs_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS day", "pow(1.5, id DIV 64) AS size"
    )
    write_shards(
        assign_hilbert_shards(docs_df, ["day", "size"], shards=16),
        str(tmp_path / "shards"),
        16,
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 16
    stats_df = compute_shard_stats(
        spark.read.parquet(str(tmp_path / "shards")), ["day", "size"]
    )
    assert stats_df.filter("20 BETWEEN min_day AND max_day").count() == 4
    assert stats_df.filter("1000 BETWEEN min_size AND max_size").count() == 4


def test_splits_hot_cell_across_all_shards_and_preserves_other_columns(
    spark, as_if_huge, odd_corpus
):
    docs_df = read(spark, odd_corpus, "documents")
    sharded_df = assign_hilbert_shards(docs_df, ["row", "value_0"], shards=5)
    assert sharded_df.columns == docs_df.columns
    assert rows_of(sharded_df, "doc_id", "row", "cell_0", "place") == rows_of(
        docs_df, "doc_id", "row", "cell_0", "place"
    )
    assignments = [row[1:] for row in rows_of(sharded_df, "doc_id", "shard", "slot")]
    assert assignments == sorted(assignments)
    assert_shards_balanced_and_contiguous(assignments, 5)
