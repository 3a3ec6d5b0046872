"""Table schemas: ``shop`` for the source, ``star`` for the warehouse."""

from fraudmart.schemas.table import Field, Table

__all__ = ["Field", "Table"]
