"""Table schema definitions. Parquet enforces no constraints, so readers, loaders and checks get them from here."""

from __future__ import annotations

from dataclasses import dataclass

# Monetary totals have ten more digits of precision than individual amounts.
MONEY_TOTAL_TYPE = "decimal(25,2)"
RATE_TYPE = "decimal(5,4)"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``parent`` declares a foreign key to the first column of the named table."""

    name: str
    type: str
    required: bool = False
    default: str | int | bool | None = None
    max_length: int | None = None
    at_least: int | None = None
    at_most: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table schema. The first ``key_width`` columns form the primary key; ``unique`` lists the unique keys."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    key_width: int = 1

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """The primary key, followed by the unique keys."""
        return [tuple(self.columns[: self.key_width]), *self.unique]

    @property
    def natural_key(self) -> list[str]:
        """The columns that identify a row in the source: the first unique key if any, otherwise the primary key."""
        return list(self.unique[0] if self.unique else self.keys[0])

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]
