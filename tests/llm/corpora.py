"""Small test corpora. All texts, including the low-quality and malformed ones, are synthetic."""

from __future__ import annotations

import random
import re
import struct
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from fraudmart.definitions import load_sql_definition
from fraudmart.llm.tokenizer import resolve_tokenizer_path
from tests.support import sort_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row id_order text_hash size count number node component kept score copies copy draw rate weight place "
    "n_words measures stratum good shard slot curve_index value_0 cell_0 removed_words cleared ids length offset "
    "piece guess lang_pred vector pivot distance bundle held_out"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh".split(),
    "de": "sch ung ein ver ich keit ge be ü ß tz pf au".split(),
    "fr": "eau oi é è ç ment ier aux que elle ré ê eux".split(),
}


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def generate_text(seed: int | str, word_count: int, lang: str = "en") -> str:
    """Generate exactly ``word_count`` words in sentences and lines. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(word_count)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 8, 2], k=word_count - 1)
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    ).capitalize()


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_edge_case_documents() -> list[dict]:
    """Build documents with unique ids, covering nulls, empty, very long and duplicate texts, and unusual characters."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "one two three four",
        "12345 !!! ...",
        "É é no break space 中文没有空格。 😀 nul\x00inside <|endoftext|> it's é",
        "x" * 3000,
        "again and again " * 200,
        "same line\n\nsame line\r\nsame line\n \n \n",
        generate_text("long", 200_000),
        generate_text("copied", 120),
        generate_text("copied", 120),
        generate_text("copied", 120).replace(" ", "  "),
        generate_text("copied", 120) + " and more",
        *(generate_text(seed, 40 + 30 * seed) for seed in range(12)),
    ]
    langs = ["en", "de", None]
    sources = ["web", "Web", None, "é", "books"]
    return [
        make_document(7 * index - 30, text, langs[index % 3], sources[index % 5])
        for index, text in enumerate(texts)
    ]


def make_documents_with_invalid_ids() -> list[dict]:
    """Build documents with null ids, a duplicate row, and one id shared by two different texts."""
    return [
        *(make_document(doc_id, generate_text(doc_id, 80)) for doc_id in range(6)),
        make_document(1, generate_text(1, 80)),
        make_document(2, generate_text("another text", 80)),
        make_document(None, generate_text(3, 80)),
        make_document(None, generate_text("no id", 80)),
        make_document(None, None, None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA))


def create_documents_df_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_documents_df(
        spark, (make_document(doc_id, text) for doc_id, text in enumerate(texts))
    )


def write_corpus(
    folder: Path,
    documents: Sequence[dict] = (),
    labels: Sequence[dict] = (),
    embeddings: Sequence[dict] = (),
) -> str:
    """Write the three corpus tables as Parquet, each with an extra column for every conflicting column name."""
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
        "embeddings": (embeddings, EMBEDDINGS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(list(rows), schema)
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column_name, pa.array([f"own {column_name}"] * len(rows), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_stored_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_reference_query(folder: str, query_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
            )
        return sort_rows(connection.sql(load_sql_definition(query_name)).fetchall())


def get_reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    """Return the token ids from encoding the full text directly with the ``tokenizers`` library."""
    return _library(tokenizer_name).encode(text or "", add_special_tokens=False).ids


def compute_token_ids_crc(token_ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 2


@cache
def _library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer
