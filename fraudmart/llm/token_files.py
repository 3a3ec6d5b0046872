"""On-disk storage for tokenized corpora, compressed with a single corpus-wide Huffman code.

A token file folder contains:

* ``documents/``: Parquet files sorted by ascending ``doc_id``. Each row has ``doc_id``, its file number (``part``),
  its token ``offset`` within that file, ``n_tokens``, and the ``bits`` and ``checkpoints`` produced by ``huffman``.
* ``manifest.json``, written last: each token ID's code length, the block size, and each file's global token offset.

Parquet is only the container. It lets Spark commit the files on any storage, and lets readers skip to a ``doc_id``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    col,
    crc32,
    explode,
    length,
    lit,
    percentile_approx,
    sequence,
)

from fraudmart.llm.arrays import lengths_to_bounds, from_binary, to_binary
from fraudmart.llm.huffman import HuffmanCode, limited_code_lengths
from fraudmart.llm.rows import id_order
from fraudmart.llm.tokenizer import DocumentTokenizer
from fraudmart.llm.workers import iter_chunks, map_column, map_batches
from fraudmart.storage.files import StoragePath
from fraudmart.storage.scratch import Scratch

_ENCODED_SCHEMA = (
    "doc_id long, part int, n_tokens long, bits binary, checkpoints array<long>"
)
_STORAGE_SCHEMA = f"{_ENCODED_SCHEMA}, offset long"

# Huffman coding allocates several 8-byte values per token, so it uses smaller chunks than text processing.
_CODING_CHUNK_BYTES = 1 << 18


class TokenFiles:
    """Reader for a fully written folder of token files."""

    def __init__(self, spark: SparkSession, folder: str):
        manifest = json.loads(StoragePath(spark, f"{folder}/manifest.json").read_text())
        self.code = HuffmanCode(manifest["code_lengths"], manifest["block_size"])
        self._part_starts = np.array(manifest["part_starts"], np.int64)
        self._rows = spark.read.schema(_STORAGE_SCHEMA).parquet(f"{folder}/documents")

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``coded_bytes`` and the decoded ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers.
        """
        code, part_starts = self.code, self._part_starts

        def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, "bits", _CODING_CHUNK_BYTES):
                counts = chunk["n_tokens"].to_numpy()
                ids = code.decode(chunk["bits"], chunk["checkpoints"], counts)
                columns = {
                    "doc_id": chunk["doc_id"],
                    "start": part_starts[chunk["part"].to_numpy()]
                    + chunk["offset"].to_numpy(),
                    "n_tokens": counts,
                    "coded_bytes": chunk["coded_bytes"],
                    "ids": to_binary(
                        ids.astype("<u4", copy=False), lengths_to_bounds(counts)
                    ),
                }
                yield pa.record_batch(columns)

        encoded_df = self._rows.withColumn("coded_bytes", length("bits").cast("long"))
        return map_batches(
            encoded_df,
            decode,
            "doc_id long, start long, n_tokens long, coded_bytes long, ids binary",
        )

    def read_range(self, doc_id: int, start: int, end: int) -> list[int]:
        """Return a document's token IDs at positions ``[start, end)``, decoding only the blocks that contain them."""
        row = self._rows.filter(col("doc_id") == doc_id).first()
        if row is None:
            raise KeyError(doc_id)
        block_size = self.code.block_size
        end = min(end, row["n_tokens"])
        if start >= end:
            return []
        blocks = pa.array(
            [row["checkpoints"][start // block_size : math.ceil(end / block_size)]]
        )
        ids = self.code.decode(
            pa.array([bytes(row["bits"])]),
            blocks,
            np.array([end - start // block_size * block_size]),
        )
        return ids[start % block_size :].tolist()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    max_code_bits: int = 18,
    block_size: int = 256,
    ids_per_file: int = 100_000_000,
) -> TokenFiles:
    """Tokenize each full text once, count the tokens, and write them to ``folder`` with an optimal Huffman code.

    A null or empty text yields only the end token. Every row is written, including duplicates; null document IDs
    sort last, and ties are broken by checksum. Long texts span more blocks, empty input produces files with no
    documents, and other columns are ignored. Raises if ``folder`` already contains token files.

    Files are sized by ``ids_per_file``, even when long documents are clustered or many texts share a ``doc_id``.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    with Scratch() as scratch:
        tokens_df = map_column(
            texts_df,
            "text",
            lambda column: _tokenize(tokenizer_bc.value, column),
            "n_tokens long, ids binary",
        )
        tokens_df = scratch.store(tokens_df)
        counts = _count_token_ids(tokens_df, tokenizer.dtype, tokenizer.id_limit)
        code = HuffmanCode(limited_code_lengths(counts, max_code_bits), block_size)

        num_partitions = max(
            math.ceil(counts.sum() / ids_per_file),
            spark.sparkContext.defaultParallelism,
        )
        encode = partial(
            _encode,
            code,
            tokenizer.dtype,
            _compute_partition_bounds(tokens_df, num_partitions),
        )
        # Encode before repartitioning, which cuts the shuffle size by more than half.
        keyed_df = tokens_df.withColumns(
            {"id_order": id_order(), "checksum": crc32("ids")}
        )
        encoded_df = map_batches(
            keyed_df, encode, f"{_ENCODED_SCHEMA}, checksum long"
        ).repartitionById(num_partitions, "part")
        sorted_df = encoded_df.sortWithinPartitions(
            asc_nulls_last("doc_id"), "checksum", "bits"
        ).drop("checksum")
        map_batches(sorted_df, _with_offsets, _STORAGE_SCHEMA).write.parquet(
            f"{folder}/documents"
        )

    written_df = spark.read.schema(_STORAGE_SCHEMA).parquet(f"{folder}/documents")
    part_sizes = dict(written_df.groupBy("part").sum("n_tokens").collect())
    manifest = {
        "block_size": block_size,
        "part_starts": lengths_to_bounds(
            np.array([part_sizes.get(part, 0) for part in range(num_partitions)])
        ).tolist(),
        "code_lengths": code.lengths.tolist(),
    }
    StoragePath(spark, f"{folder}/manifest.json").write_text(json.dumps(manifest))
    return TokenFiles(spark, folder)


def _tokenize(tokenizer: DocumentTokenizer, column: pa.Array) -> dict:
    ids, bounds = tokenizer.encode(column)
    return {"n_tokens": np.diff(bounds), "ids": to_binary(ids, bounds)}


def _count_token_ids(
    tokens_df: DataFrame, dtype: np.dtype, id_limit: int
) -> np.ndarray:
    """Count occurrences of each token ID in the corpus. Collects at most one row per vocabulary entry."""

    def count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(id_limit, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            partial_counts += np.bincount(
                from_binary(chunk["ids"], dtype)[0], minlength=id_limit
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "seen": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        map_batches(tokens_df.select("ids"), count_ids, "id long, seen long")
        .groupBy("id")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros(id_limit, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compute_partition_bounds(tokens_df: DataFrame, num_partitions: int) -> np.ndarray:
    """Return document ID upper bounds that balance tokens across partitions. A skewed ID can be the bound of several.

    Spark's range partitioning would balance row counts instead, and would re-encode all documents to sample them.
    """
    mean_tokens = tokens_df.agg(avg("n_tokens")).first()[0] or 1
    # Weight each document by repeating it ceil(n_tokens / mean_tokens) times, which at most doubles the row count.
    weighted_df = tokens_df.select(
        "doc_id", explode(sequence(lit(1), ceil(col("n_tokens") / mean_tokens)))
    )
    fractions = [part / num_partitions for part in range(1, num_partitions + 1)]
    quantiles = weighted_df.agg(
        percentile_approx(id_order(), fractions, max(10_000, 10 * num_partitions))
    ).first()[0]
    return np.array((quantiles or [])[:-1], np.int64)


def _encode(
    code: HuffmanCode,
    dtype: np.dtype,
    last_ids: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "ids", _CODING_CHUNK_BYTES):
        ids, bounds = from_binary(chunk["ids"], dtype)
        bits, checkpoints = code.encode(ids, bounds)
        start, end = (
            np.searchsorted(last_ids, chunk["id_order"].to_numpy(), side)
            for side in ("left", "right")
        )
        part = (start + ((end - start) * chunk["checksum"].to_numpy() >> 32)).astype(
            np.int32
        )
        columns = [
            chunk["doc_id"],
            part,
            np.diff(bounds),
            bits,
            checkpoints,
            chunk["checksum"],
        ]
        yield pa.record_batch(
            columns, ["doc_id", "part", "n_tokens", "bits", "checkpoints", "checksum"]
        )


def _with_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_offset = 0
    for batch in batches:
        offsets = next_offset + lengths_to_bounds(batch["n_tokens"].to_numpy())
        next_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))
