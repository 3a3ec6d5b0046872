"""Incremental merge of new and corrected orders into the transaction fact and its dimensions.

::

    <root>/<table>              the six dimensions and the fact table, which is partitioned by day
    <root>/quarantine/<table>   rows that currently fail validation
    <root>/keys/<table>         every surrogate key ever assigned, so that a reinserted row reuses its key
    <root>/keys/orders          the latest version of each order, limited to the columns the star schema needs
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from fraudmart.functions.dates import date_key
from fraudmart.operators.grouping import collect_distinct_values, last_row
from fraudmart.operators.joins import lookup, union_all
from fraudmart.operators.upserts import Delta, KeyedTable, difference
from fraudmart.operators.validation import cast_to_schema
from fraudmart.plans.calendar import Calendar
from fraudmart.plans.corrections import CORRECTION_ORDER
from fraudmart.plans.facts import LINE_KEY, get_source_key_columns
from fraudmart.plans.star import (
    SourceInputs,
    filter_accepted_rows,
    filter_rejected_rows,
    validated,
    assign_next_surrogate_keys,
)
from fraudmart.plans.warehouse import Warehouse
from fraudmart.schemas import Field, Table
from fraudmart.schemas.shop import CORRECTION_LOGS
from fraudmart.schemas.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_DEVICE,
    DIM_LOCATION,
    DIMENSIONS,
    FACT_TRANSACTIONS,
)
from fraudmart.session import run_concurrently
from fraudmart.sources.shop import Source, with_table_overrides
from fraudmart.storage.records import DoubleBufferedRecord
from fraudmart.storage.scratch import Scratch

# Tables are partitioned into blocks of consecutive keys, so that inserts touch only the last block.
_KEYS_PER_BLOCK = 1_000_000

# The ledger tables have no external readers, so they accumulate this many deltas before compaction.
_MAX_LEDGER_DELTAS = 8

# Wide enough for any amount or coordinate in the source.
_WIDE_DECIMAL_TYPE = "decimal(22,7)"

# Dimensions that an order references directly. The others are derived from its items and payments.
_ORDER_DIMENSIONS = (DIM_CUSTOMER, DIM_LOCATION, DIM_DEVICE)

# Order columns used to build the dimensions and the fact table.
_ORDER_LEVEL_COLUMNS = (
    *(
        "order_id",
        "customer_id",
        "order_date",
        "promo_id",
        "is_flagged",
        "device_fingerprint",
        "ip_address",
    ),
    *("total_amount", "discount_amount", "shipping_cost", "net_amount"),
    *("shipping_city", "shipping_province", "shipping_lat", "shipping_lng"),
)

ScopeFilter = Callable[[DataFrame], DataFrame]


class TransactionMerge:
    """Keeps the transaction fact equal to a full load of the latest order versions, with stable surrogate keys.

    All changes in a batch are staged first and then committed, dimensions before the fact. An interrupted commit
    is completed by the next merge, and a batch with no newer order versions writes nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        calendar: Calendar | None = None,
    ):
        self.warehouse = Warehouse(spark, target, calendar, partition_facts=True)
        ledger_folder = self.warehouse.tables.subfolder("keys")
        self._commits = DoubleBufferedRecord(ledger_folder, "commits")
        self._stores: dict[str, KeyedTable] = {}
        for table in (*DIMENSIONS, FACT_TRANSACTIONS):
            name = table.name
            key = [table.id_column]
            block_expr = f"{table.id_column} DIV {_KEYS_PER_BLOCK}"
            date_partition = "date_key" if table is FACT_TRANSACTIONS else None
            key_map_ddl = _to_ddl(table.fields[0], *_get_natural_key_fields(table))
            quarantine_ddl = _to_ddl(*_get_quarantine_fields(table))
            natural_key = [field.name for field in _get_natural_key_fields(table)]
            self._stores |= {
                f"keys/{name}": KeyedTable(
                    ledger_folder,
                    name,
                    key_map_ddl,
                    key,
                    block_expr,
                    _MAX_LEDGER_DELTAS,
                ),
                name: KeyedTable(
                    self.warehouse.tables,
                    name,
                    table.ddl,
                    key,
                    date_partition or block_expr,
                ),
                f"quarantine/{name}": KeyedTable(
                    self.warehouse.quarantine,
                    name,
                    quarantine_ddl,
                    natural_key,
                    date_partition or "0",
                ),
            }
        month_expr = "year(order_date) * 100 + month(order_date)"
        orders_ddl = _to_ddl(
            *map(
                CORRECTION_LOGS["shop_orders"].field,
                (*_ORDER_LEVEL_COLUMNS, *CORRECTION_ORDER),
            )
        )
        self._stores["keys/orders"] = KeyedTable(
            ledger_folder,
            "orders",
            orders_ddl,
            ["order_id"],
            month_expr,
            _MAX_LEDGER_DELTAS,
        )

    def merge(self, source: Source, orders: DataFrame, corrections: DataFrame) -> None:
        """Merge a batch of ``shop_orders`` and ``order_corrections`` rows. ``source`` provides all other tables.

        Corrections supersede the original order and later corrections supersede earlier ones, regardless of arrival
        order. The first merge into a target also loads the customers and devices that have no orders.
        """
        self._commit()
        ledger = self._stores["keys/orders"]
        is_initial_load = not self._commits.read()
        with Scratch() as scratch:
            incoming = union_all([corrections, orders]).select(
                *_ORDER_LEVEL_COLUMNS, *CORRECTION_ORDER
            )
            version = struct(*CORRECTION_ORDER)
            existing = ledger.read().join(incoming, "order_id", "left_semi")
            existing = existing.select(
                "order_id", version.alias("held_rank"), struct("*").alias("held")
            )
            candidates = last_row(incoming, ["order_id"], CORRECTION_ORDER).join(
                existing, "order_id", "left"
            )
            changes = scratch.store(
                candidates.filter(isnull("held") | (version > col("held_rank"))).drop(
                    "held_rank"
                )
            )
            if changes.isEmpty() and not is_initial_load:
                return

            inserts = changes.filter("held IS NULL").drop("held")
            updates = changes.filter("held IS NOT NULL")
            upserts = changes.drop("held")
            superseded = updates.select("held.*")
            deltas = {
                "keys/orders": ledger.prepare(
                    updates.drop("held"), removed=superseded, added=inserts
                )
            }
            current_orders = ledger.read(after=deltas["keys/orders"])
            changed_orders = upserts.unionByName(superseded)
            prepare_dimension = partial(
                self._revise_dimension,
                source,
                current_orders,
                None if is_initial_load else changed_orders,
                scratch,
            )
            for dimension_deltas in run_concurrently(
                self.warehouse.spark,
                (partial(prepare_dimension, table) for table in DIMENSIONS),
            ):
                deltas |= dimension_deltas
            deltas |= self._revise_fact(source, upserts, superseded, deltas, scratch)

        if is_initial_load:
            self.warehouse.load([DIM_DATE])
        self._commits.write(
            {"pending": {name: asdict(delta) for name, delta in deltas.items()}}
        )
        self._commit()

    def _revise_dimension(
        self,
        source: Source,
        orders: DataFrame,
        changed_orders: DataFrame | None,
        scratch: Scratch,
        table: Table,
    ) -> dict[str, Delta]:
        """Revalidate the rows referenced by the old or new versions in ``changed_orders``, or all rows if it is None."""
        spark = self.warehouse.spark
        rows = SourceInputs(
            spark, with_table_overrides(spark, source, shop_orders=orders)
        ).rows_of(table)
        if changed_orders is None:
            return self._revise(table, rows, lambda df: df, scratch)
        if table in _ORDER_DIMENSIONS:
            affected_keys = scratch.store(
                changed_orders.select(*get_source_key_columns(table))
                .toDF(*table.natural_key)
                .distinct()
            )
        else:
            rows = scratch.store(
                SourceInputs.of_orders(spark, source, changed_orders).rows_of(table)
            )
            affected_keys = rows.select(*table.natural_key)
        scope = partial(
            lookup, table=affected_keys, on=table.natural_key, how="left_semi"
        )
        return self._revise(table, scope(rows), scope, scratch)

    def _revise_fact(
        self,
        source: Source,
        upserts: DataFrame,
        superseded: DataFrame,
        deltas: dict[str, Delta],
        scratch: Scratch,
    ) -> dict[str, Delta]:
        """Rebuild the fact rows for ``upserts`` and for orders whose customer, location or device changed validity."""
        dimensions = {
            table.name: self._stores[table.name].read(after=deltas[table.name])
            for table in DIMENSIONS
        }
        existing_orders = self._stores["keys/orders"].read()
        affected_dfs = [existing_orders.limit(0)]
        for table in _ORDER_DIMENSIONS:
            if deltas[table.name].parts and existing_orders.inputFiles():
                join_key = get_source_key_columns(table)
                changes = self._stores[table.name].prepared(deltas[table.name])
                # An update appears twice (before and after), so a key that appears once is an insert or a delete.
                inserted_or_deleted = (
                    changes.groupBy(*table.natural_key)
                    .count()
                    .filter("count = 1")
                    .drop("count")
                )
                affected_dfs.append(
                    lookup(
                        existing_orders,
                        scratch.store(inserted_or_deleted.toDF(*join_key)),
                        join_key,
                        "left_semi",
                    )
                )
        dependent_orders = scratch.store(
            union_all(affected_dfs).join(superseded, "order_id", "left_anti").distinct()
        )

        # Only previously merged orders can have stored fact rows or surrogate keys.
        existing_order_ids = scratch.store(
            superseded.unionByName(dependent_orders).select("order_id")
        )
        scope = partial(
            lookup, table=existing_order_ids, on="order_id", how="left_semi"
        )
        orders = upserts.unionByName(dependent_orders)
        days = collect_distinct_values(
            orders.unionByName(superseded).select(date_key("order_date").alias("day")),
            "day",
        )
        fact_rows = SourceInputs.of_orders(
            self.warehouse.spark, source, orders
        ).rows_of(FACT_TRANSACTIONS, dimensions)
        return self._revise(FACT_TRANSACTIONS, fact_rows, scope, scratch, days)

    def _revise(
        self,
        table: Table,
        rows: DataFrame,
        scope: ScopeFilter,
        scratch: Scratch,
        days: Collection[int] | None = None,
    ) -> dict[str, Delta]:
        """Stage the deltas that sync the stored rows within ``scope`` with ``rows``."""
        key_map = self._stores[f"keys/{table.name}"].read()
        natural_key = [field.name for field in _get_natural_key_fields(table)]
        validated_rows = scratch.store(
            lookup(
                validated(rows, table, self.warehouse.calendar),
                scope(key_map),
                natural_key,
            )
        )
        is_new = isnull(table.id_column)
        new_rows = assign_next_surrogate_keys(
            filter_accepted_rows(validated_rows).filter(is_new).drop(table.id_column),
            table,
            key_map,
            scratch,
        )
        desired_state = {
            table.name: cast_to_schema(
                filter_accepted_rows(validated_rows).filter(~is_new), table.fields
            ),
            f"quarantine/{table.name}": cast_to_schema(
                filter_rejected_rows(validated_rows), _get_quarantine_fields(table)
            ),
        }
        changes = {
            name: difference(scope(self._stores[name].read(days)), rows)
            for name, rows in desired_state.items()
        }
        # Rows with newly assigned keys cannot be in the table yet, so they are inserted without a diff.
        inserts = {
            table.name: cast_to_schema(new_rows, table.fields),
            f"keys/{table.name}": new_rows.select(*key_map.columns),
        }
        store_names = list(changes | inserts)
        prepare_tasks = (
            partial(
                self._stores[name].prepare, changes.get(name), added=inserts.get(name)
            )
            for name in store_names
        )
        return dict(
            zip(store_names, run_concurrently(self.warehouse.spark, prepare_tasks))
        )

    def _commit(self) -> None:
        pending = self._commits.read().get("pending")
        if not pending:
            return
        for is_fact in (False, True):
            store_names = (
                name
                for name in pending
                if name.endswith(FACT_TRANSACTIONS.name) == is_fact
            )
            commit_tasks = (
                partial(self._stores[name].commit, Delta(**pending[name]))
                for name in store_names
            )
            run_concurrently(self.warehouse.spark, commit_tasks)
        self._commits.write({"pending": {}})


def _get_natural_key_fields(table: Table) -> list[Field]:
    """Return the fields that identify a row in the source system."""
    if table is FACT_TRANSACTIONS:
        return [Field(name, "bigint") for name in LINE_KEY]
    return [table.field(name) for name in table.natural_key]


def _get_quarantine_fields(table: Table) -> list[Field]:
    fields = {
        field.name: field
        for field in (*_get_natural_key_fields(table), *table.fields[1:])
    }.values()
    widened = (
        (
            replace(field, type=_WIDE_DECIMAL_TYPE)
            if field.type.startswith("decimal")
            else field
        )
        for field in fields
    )
    return [*widened, Field("broken_rules", "array<string>")]


def _to_ddl(*fields: Field) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)
