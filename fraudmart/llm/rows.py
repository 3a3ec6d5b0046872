"""Document keys and helpers for adding columns without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Composite key that identifies and orders documents. Neither column is ever null.
DOCUMENT_KEY = ("id_order", "text_hash")

_NULL_ID_SENTINEL = 2**63 - 1


def id_order() -> Column:
    """Return a sort key for ``doc_id`` that orders nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which work as a join key even with null or duplicate ids."""
    return [id_order().alias("id_order"), xxhash64("text").alias("text_hash")]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **added: Column) -> DataFrame:
    """Expand the struct created by ``pack_row`` and append the ``added`` columns, replacing any with the same name."""
    row = col("row")
    for name, column in added.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
