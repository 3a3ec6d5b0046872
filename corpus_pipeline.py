"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py /data/corpus /data/packed

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory containing ``documents.parquet`` and ``labels.parquet``. All stages except the last preserve their input
columns, including any extra ones. Every stage accepts nulls in any column and returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, when

from fraudmart.llm.mixing import compute_document_sizes, mix_sources, word_count
from fraudmart.llm.near_duplicates import drop_near_duplicates
from fraudmart.llm.packing import assemble_sequences, split_documents, pack_pieces
from fraudmart.llm.quality import apply_cutoffs, calibrate_cutoffs, with_measures
from fraudmart.llm.queries import compute_mixing_rates, load_packing_tokenizer, read
from fraudmart.llm.repeated_spans import remove_repeated_spans
from fraudmart.llm.rows import unpack_row, pack_row
from fraudmart.session import build_session
from fraudmart.storage.scratch import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the calibrated quality rules, including null, empty and very short texts."""
    metrics = with_measures(docs.select(pack_row(), "doc_id", "lang", "text"))
    cutoffs = calibrate_cutoffs(metrics, read(spark, sf_dir, "labels"))
    return apply_cutoffs(metrics, cutoffs).filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact copies, repeated rows and near-duplicates (80% similarity), keeping the lowest id."""
    return drop_near_duplicates(docs, min_percent=80, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier text spans, update ``n_chars``, and drop documents left empty as a result."""
    row_without_text = pack_row().withField("text", lit("")).alias("row")
    deduplicated = remove_repeated_spans(
        docs.select(row_without_text, "doc_id", "text")
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col("removed_words") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unpack_row(deduplicated.filter("removed_words = 0 OR text <> ''"), **updates)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their ``doc_id``."""
    return mix_sources(
        docs, compute_mixing_rates(compute_document_sizes(docs, word_count()))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token ``ids`` and position in a training sequence."""
    return pack_pieces(
        split_documents(docs, load_packing_tokenizer()).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in shared storage."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read(spark, sf_dir, "documents")
    previous_outputs = []
    with Scratch() as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, mix and pack a corpus into training sequences."
    )
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.source)).write.parquet(args.target)


if __name__ == "__main__":
    main()
