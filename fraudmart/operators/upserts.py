"""Incrementally updated tables, stored as plain partitioned Parquet so that any reader can use them."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, expr, lit

from fraudmart.operators.joins import lookup, union_all
from fraudmart.storage.folder import TableFolder
from fraudmart.storage.records import DoubleBufferedRecord

# The two kinds of delta folder: changes that may replace existing rows, and insert-only rows.
_CHANGED, _ADDED = "delta", "added"


@dataclass(frozen=True)
class Delta:
    """The version and partitions of staged changes, which take effect only once committed."""

    version: int
    parts: list[int]
    kinds: Sequence[str] = (_CHANGED,)


class KeyedTable:
    """A merge-on-read table with one row per ``key``. Upsert cost scales with the changes, not the table size.

    Changes are written once, as a delta. Every ``compact_every`` deltas, they are compacted into the affected
    partitions without listing any others. ``read`` always includes the deltas; the base files under
    ``<folder>/<name>`` are up to date after each compaction, which by default follows every upsert.

    ``partition`` is an integer column, or a SQL expression that is stored as the column ``part``. Any step can be
    safely retried after an interruption. Concurrent writers are not supported.
    """

    def __init__(
        self,
        folder: TableFolder,
        name: str,
        schema: str,
        key: Sequence[str],
        partition: str,
        compact_every: int = 1,
    ):
        self._folder = folder
        self._name = name
        self._part = partition if partition.isidentifier() else "part"
        self._derived = (
            {} if partition.isidentifier() else {"part": expr(partition).cast("bigint")}
        )
        self._schema = f"{schema}, part bigint" if self._derived else schema
        self._key = list(dict.fromkeys([*key, self._part]))
        self._compact_every = compact_every
        self._working = folder.subfolder(f"_working/{name}")
        self._state = DoubleBufferedRecord(self._working, "state")

    def read(
        self, partitions: Collection[int] | None = None, after: Delta | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), optionally applying the uncommitted delta ``after``."""
        return self._current(self._read_state(), partitions, after).drop(*self._derived)

    def note(self) -> dict:
        """Return the metadata from the most recent commit that included a ``note``."""
        return self._read_state()["note"]

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        self.commit(self.prepare(df, removed))

    def prepare(
        self,
        df: DataFrame | None = None,
        removed: DataFrame | None = None,
        added: DataFrame | None = None,
    ) -> Delta:
        """Stage a delta that deletes the ``removed`` rows and then upserts ``df``.

        Alternatively, ``df`` may mark deletes in an ``is_removed`` column. A row that moves to another partition
        must be deleted from its old one. Pass rows whose keys have never been in the table as ``added``, so that
        reads can skip the anti-join for them.
        """
        state = self._read_state()
        changes = (
            df
            if df is None or "is_removed" in df.columns
            else df.withColumn("is_removed", lit(False))
        )
        if removed is not None:
            tombstones = removed.withColumn("is_removed", lit(True))
            changes = tombstones if changes is None else changes.unionByName(tombstones)

        def write_delta(kind: str, delta_df: DataFrame) -> list[int]:
            written = self._working.replace(
                f"{kind}_{len(state['deltas'])}", delta_df.withColumns(self._derived)
            )
            return written.agg(collect_set(self._part)).first()[0]

        inputs = {_CHANGED: changes, _ADDED: added}
        partitions = {
            kind: write_delta(kind, delta_df)
            for kind, delta_df in inputs.items()
            if delta_df is not None
        }
        return Delta(
            state["version"] + 1,
            sorted(set().union(*partitions.values())),
            list(filter(partitions.get, partitions)),
        )

    def prepared(self, delta: Delta) -> DataFrame:
        """Return the rows that a delta upserts or deletes. The delta must be non-empty and uncommitted."""
        delta_index = len(self._read_state()["deltas"])
        paths = (self._working.path(f"{kind}_{delta_index}") for kind in delta.kinds)
        return (
            self._folder.spark.read.schema(self._schema)
            .parquet(*paths)
            .drop(*self._derived)
        )

    def commit(self, delta: Delta, note: dict | None = None) -> None:
        """Commit a delta unless it is empty or already committed, then run compaction if it is due."""
        state = self._read_state()
        if delta.parts and delta.version > state["version"]:
            state["kinds"] = [*self._kinds(state), delta.kinds]
            state |= {
                "version": delta.version,
                "deltas": [*state["deltas"], delta.parts],
            }
            state["note"] = note or state["note"]
            self._state.write(state)
        self._folder.file(self._name).make_folder()
        if state["folded"]:
            state = self._install(state)
        if len(state["deltas"]) >= self._compact_every:
            self.compact()

    def compact(self) -> None:
        """Merge all deltas into the table's base files.

        Merged rows are staged before existing partitions are overwritten, so an interruption cannot lose data.
        """
        state = self._read_state()
        if state["folded"]:
            state = self._install(state)
        affected_partitions = sorted(
            {partition for partitions in state["deltas"] for partition in partitions}
        )
        if not affected_partitions:
            return
        merged = self._current(state, affected_partitions)
        if self._folder.partitions(self._name, self._part).isdisjoint(
            affected_partitions
        ):
            self._folder.replace_partitions(
                self._name, merged, self._part, affected_partitions
            )
            self._state.write(state | {"deltas": []})
        else:
            self._working.replace("folded", merged)
            self._state.write(state | {"deltas": [], "folded": affected_partitions})
            self._install(self._read_state())

    def _install(self, state: dict) -> dict:
        compacted = self._working.read("folded", self._schema)
        self._folder.replace_partitions(
            self._name, compacted, self._part, state["folded"]
        )
        self._state.write(state | {"folded": []})
        return state | {"folded": []}

    def _current(
        self,
        state: dict,
        partitions: Collection[int] | None,
        after: Delta | None = None,
    ) -> DataFrame:
        base_partitions = self._folder.partitions(self._name, self._part) - set(
            state["folded"]
        )
        predicate = (
            lit(True) if partitions is None else col(self._part).isin(list(partitions))
        )
        df = self._folder.read_partitions(
            self._name,
            self._schema,
            self._part,
            (
                base_partitions
                if partitions is None
                else base_partitions.intersection(partitions)
            ),
        )
        reader = self._folder.spark.read
        if state["folded"]:
            df = df.unionByName(
                reader.schema(self._schema)
                .parquet(self._working.path("folded"))
                .filter(predicate)
            )

        delta_kinds = self._kinds(state) + (
            [after.kinds] if after and after.parts else []
        )

        def read_deltas(kind: str, schema: str) -> list[DataFrame]:
            paths = (
                self._working.path(f"{kind}_{index}")
                for index, kinds in enumerate(delta_kinds)
                if kind in kinds
            )
            return [
                reader.schema(schema).parquet(path).filter(predicate) for path in paths
            ]

        df = union_all([df, *read_deltas(_ADDED, self._schema)])
        deltas = read_deltas(_CHANGED, f"{self._schema}, is_removed boolean")
        if not deltas:
            return df
        changes = union_all(
            delta.withColumn("_delta", lit(index)) for index, delta in enumerate(deltas)
        )
        unchanged = lookup(df, changes.select(*self._key), self._key, "left_anti")
        if len(deltas) > 1:
            latest_per_key = changes.groupBy(*self._key).agg(
                F.max("_delta").alias("_delta")
            )
            changes = lookup(
                changes, latest_per_key, latest_per_key.columns, "left_semi"
            )
        return unchanged.unionByName(
            changes.filter("NOT is_removed").select(*df.columns)
        )

    @staticmethod
    def _kinds(state: dict) -> list[Sequence[str]]:
        """Return the folder kinds of each committed delta."""
        delta_count = len(state["deltas"])
        return state.get("kinds", [[_CHANGED]] * delta_count)[:delta_count]

    def _read_state(self) -> dict:
        return {
            "version": 0,
            "deltas": [],
            "folded": [],
            "note": {},
        } | self._state.read()


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric difference, marking ``before`` rows ``is_removed``. Inputs must not contain duplicates."""
    combined = after.withColumn("is_removed", lit(False)).unionByName(
        before.withColumn("is_removed", lit(True))
    )
    counts = combined.groupBy(*after.columns).agg(
        bool_or("is_removed").alias("is_removed"), count("*").alias("_n")
    )
    return counts.filter("_n = 1").drop("_n")
