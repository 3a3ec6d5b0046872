"""Queries that run each operator with its production parameters on the full tables in a folder.

The folder contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels.parquet``
(``doc_id``, ``quality``) and ``embeddings.parquet`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32

from fraudmart.llm import mixing
from fraudmart.llm.language_id import train_language_identifier
from fraudmart.llm.language_model import train_language_model
from fraudmart.llm.near_duplicates import find_near_duplicate_groups
from fraudmart.llm.packing import split_documents, pack_pieces
from fraudmart.llm.pivot_search import build_pivot_index
from fraudmart.llm.quality import apply_cutoffs, calibrate_cutoffs, with_measures
from fraudmart.llm.repeated_spans import remove_repeated_spans
from fraudmart.llm.rows import DOCUMENT_KEY
from fraudmart.llm.sharding import assign_hilbert_shards
from fraudmart.llm.token_files import write_token_files
from fraudmart.llm.tokenizer import DocumentTokenizer, resolve_tokenizer_path
from fraudmart.llm.unigrams import compute_add_one_scores
from fraudmart.operators.joins import lookup
from fraudmart.sources.shop import get_table_path
from fraudmart.storage.scratch import materialize, create_temporary_folder

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(get_table_path(folder, table))


def load_packing_tokenizer(tokenizer_dir: str | None = None) -> DocumentTokenizer:
    return DocumentTokenizer(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=0
    )


def compute_mixing_rates(doc_sizes: DataFrame) -> DataFrame:
    weighted_sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(doc_sizes), SOURCE_WEIGHTS
    )
    return mixing.with_best_seeds(
        mixing.compute_sampling_rates(weighted_sources), doc_sizes
    )


def huffman_token_files(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to Huffman-coded token files, then read them back and return per-document metadata."""
    tokenizer = DocumentTokenizer(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    files = write_token_files(
        read(spark, folder, "documents"),
        output_dir or create_temporary_folder(spark),
        tokenizer,
    )
    return files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "coded_bytes"
    )


def pivot_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 inner product matches for every 100th embedding, with components quantized to 1/1024."""
    finite_embeddings = read(spark, folder, "embeddings").filter(
        "forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    vectors = finite_embeddings.selectExpr(
        "vec_id", "transform(embedding, x -> floor(1024 * double(x))) AS vector"
    )
    return build_pivot_index(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def bloom_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a Bloom-filter model and an exact unigram model, both trained on six of seven folds."""
    docs = read(spark, folder, "documents")
    held_out = _is_held_out(folds=7)
    baseline_scores = compute_add_one_scores(docs, docs.filter(~held_out))
    scores = train_language_model(docs.filter(~held_out)).score(docs).drop("n_tokens")
    return lookup(scores, baseline_scores, DOCUMENT_KEY).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    doc_sizes = mixing.compute_document_sizes(
        read(spark, folder, "documents"), mixing.word_count()
    )
    mixed = mixing.with_copy_counts(doc_sizes, compute_mixing_rates(doc_sizes))
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def risk_controlled_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Apply quality rules to all documents, using cutoffs calibrated per language on the labelled subset."""
    docs = read(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = materialize(with_measures(docs).drop("text"))
    evaluated = apply_cutoffs(
        measured, calibrate_cutoffs(measured, read(spark, folder, "labels"))
    )
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return evaluated.select(
        "doc_id",
        *base_columns,
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def minimum_slack_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    pieces = split_documents(
        read(spark, folder, "documents"), load_packing_tokenizer(tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def lsh_forest_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on five-word shingles."""
    return find_near_duplicate_groups(
        read(spark, folder, "documents"), min_percent=85
    ).drop(*DOCUMENT_KEY)


def byte_cnn_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a byte-level CNN trained on three of four folds."""
    docs = read(spark, folder, "documents")
    held_out = _is_held_out(folds=4)
    predictions = train_language_identifier(docs.filter(~held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def hilbert_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Partition documents into 40 shards of equal row count along a Hilbert curve over language, source and size."""
    doc_metadata = read(spark, folder, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32",
    )
    sharded = assign_hilbert_shards(
        materialize(doc_metadata),
        ["lang", "source", "size"],
        SHARDS,
        ties=["text_crc32", "doc_id"],
    )
    shard_columns = [
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "curve_index",
    ]
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_columns)


def sentence_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate sentence spans and return each document's remaining text and removed word count."""
    return remove_repeated_spans(
        read(spark, folder, "documents").select("doc_id", "text")
    )


def _is_held_out(folds: int) -> Column:
    """Return a predicate for the held-out fold, assigned by a checksum of the id. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
