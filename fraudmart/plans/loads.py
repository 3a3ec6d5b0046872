"""Jobs that rebuild one warehouse table and its dependencies directly from the source tables.

Every load regenerates surrogate keys. Dependent fact tables are therefore truncated before a dimension is
overwritten and reloaded afterwards, so readers never see a foreign key that references the wrong row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from fraudmart.operators.grouping import count_table_rows
from fraudmart.plans.facts import with_natural_keys
from fraudmart.plans.refresh import finished_warehouse
from fraudmart.plans.star import SourceInputs
from fraudmart.plans.warehouse import Warehouse
from fraudmart.schemas import Table, star
from fraudmart.sources.shop import Source


def load_dim_customer(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reload the customer dimension. Accounts without a type or registration time are quarantined."""
    return _load_dimension(spark, source, target, star.DIM_CUSTOMER)


def load_dim_product(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reload the product dimension from ordered products. Rows whose price overflows the column are quarantined."""
    return _load_dimension(spark, source, target, star.DIM_PRODUCT)


def load_dim_location(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reload the shipping location dimension. Rows whose coordinates overflow are quarantined."""
    return _load_dimension(spark, source, target, star.DIM_LOCATION)


def load_dim_payment_method(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reload the dimension of payment methods and providers. Methods without a category are quarantined."""
    return _load_dimension(spark, source, target, star.DIM_PAYMENT_METHOD)


def load_dim_device(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reload the device fingerprint dimension. Rows with a null flag or an overlong string are quarantined."""
    return _load_dimension(spark, source, target, star.DIM_DEVICE)


def load_fact_transactions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reload the transaction fact table after its dimensions, and return it with natural keys.

    ``transaction_id`` is assigned by order time, first to lines with items and then to orders without items.
    """
    return _load_fact(spark, source, target, star.FACT_TRANSACTIONS)


def load_fact_reviews(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reload the review fact table after its dimensions, and return it with natural keys."""
    return _load_fact(spark, source, target, star.FACT_REVIEWS)


def load_fact_refunds(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reload the refund fact table after its dimensions, and return it with natural keys."""
    return _load_fact(spark, source, target, star.FACT_REFUNDS)


def daily_fraud_summary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the three fact tables, then overwrite and return their summary by day, city and fraud type."""
    return _load_facts(spark, source, target, *star.FACTS, star.DAILY_SUMMARY).read(
        star.DAILY_SUMMARY
    )


def daily_fraud_summary_by_order(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the three fact tables and return their summary with transactions deduplicated by order."""
    return _load_facts(spark, source, target, *star.FACTS).summary(once_per_order=True)


def reload_dimension_cascade(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dimension: str = "dim_device",
) -> DataFrame:
    """Reload a dimension and its dependent facts in a fully loaded warehouse; return row counts for all ten tables."""
    job = _job_name([star.STAR_TABLES[dimension]])
    root = finished_warehouse(spark, source, target, despite=job).tables.root
    return count_table_rows(
        _load(spark, source, root, [star.STAR_TABLES[dimension]]).read_all()
    )


def replace_dimensions(
    warehouse: Warehouse, source: Source, dimensions: Collection[Table]
) -> list[Table]:
    """Truncate existing dependent tables, overwrite ``dimensions``, and return the truncated tables."""
    if not set(dimensions) <= {star.DIM_DATE, *star.DIMENSIONS}:
        raise ValueError("only dimensions can be replaced")
    warehouse.validate(
        SourceInputs(warehouse.spark, source), set(dimensions) - {star.DIM_DATE}
    )
    truncated_tables = list(
        filter(warehouse.has, star.get_dependent_tables(*dimensions))
    )
    warehouse.empty(truncated_tables)
    warehouse.load(dimensions)
    return truncated_tables


def reload_dependent_tables(
    warehouse: Warehouse, source: Source, tables: Collection[Table]
) -> None:
    """Load the facts in ``tables`` using the stored dimension keys, then rebuild the summary if needed."""
    facts = [fact for fact in star.FACTS if fact in tables]
    warehouse.validate(SourceInputs(warehouse.spark, source), facts)
    warehouse.load(facts)
    if star.DAILY_SUMMARY in tables or facts and warehouse.has(star.DAILY_SUMMARY):
        warehouse.load_summary()


def _load_dimension(
    spark: SparkSession, source: Source, target: str | None, dimension: Table
) -> DataFrame:
    return _load(spark, source, target, [dimension]).read(dimension)


def _load_fact(
    spark: SparkSession, source: Source, target: str | None, fact: Table
) -> DataFrame:
    warehouse = _load_facts(spark, source, target, fact)
    return with_natural_keys(
        warehouse.read(fact),
        fact,
        warehouse.read_all(star.get_fact_dimensions(fact).values()),
    )


def _load_facts(
    spark: SparkSession, source: Source, target: str | None, *facts: Table
) -> Warehouse:
    dimensions = {
        dimension
        for fact in facts
        for dimension in star.get_fact_dimensions(fact).values()
    }
    return _load(spark, source, target, {star.DIM_DATE, *dimensions}, facts)


def _load(
    spark: SparkSession,
    source: Source,
    target: str | None,
    dimensions: Collection[Table],
    facts: Sequence[Table] = (),
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    with warehouse.maintenance(_job_name(dimensions)):
        reload_dependent_tables(
            warehouse,
            source,
            {*facts, *replace_dimensions(warehouse, source, dimensions)},
        )
    return warehouse


def _job_name(dimensions: Collection[Table]) -> str:
    return f"reload {', '.join(sorted(dimension.name for dimension in dimensions))}"
