"""Schemas of the ten warehouse tables: column names, types, keys, constraints and defaults.

A length limit is declared only where the warehouse column is narrower than in the shop's database, because no
other string column can overflow.
"""

from fraudmart.schemas.table import MONEY_TOTAL_TYPE, RATE_TYPE, Field, Table

MONEY_TYPE = "decimal(12,2)"
COORDINATE_TYPE = "decimal(9,6)"

DIM_DATE = Table(
    "dim_date",
    "One row per calendar day, with weekend and holiday flags",
    (
        Field("date_id", "int", required=True),
        Field("full_date", "date", required=True),
        Field("day_of_week", "int", required=True),
        Field("day_name", "string", required=True),
        Field("month", "int", required=True),
        Field("month_name", "string", required=True),
        Field("quarter", "int", required=True),
        Field("year", "int", required=True),
        Field("is_weekend", "boolean", required=True, default=False),
        Field("is_holiday", "boolean", required=True, default=False),
    ),
    unique=(("full_date",),),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    "One row per account, whether or not it has ordered",
    (
        Field("customer_id", "bigint", required=True),
        Field("source_customer_id", "bigint", required=True),
        Field("full_name", "string", required=True),
        Field("city", "string"),
        Field("province", "string"),
        Field("account_type", "string", required=True, default="regular"),
        Field("is_active", "boolean", required=True, default=True),
        Field("registered_date", "date", required=True),
    ),
    unique=(("source_customer_id",),),
)

DIM_PRODUCT = Table(
    "dim_product",
    "One row per ordered product; subcategory_name holds the parent of its category",
    (
        Field("product_id", "bigint", required=True),
        Field("source_product_id", "bigint", required=True),
        Field("product_name", "string", required=True),
        Field("category_name", "string"),
        Field("subcategory_name", "string"),
        Field("base_price", MONEY_TYPE, required=True, default=0),
        Field("is_active", "boolean", required=True, default=True),
    ),
    unique=(("source_product_id",),),
)

DIM_LOCATION = Table(
    "dim_location",
    "One row per shipping city and province, placed by its earliest order",
    (
        Field("location_id", "bigint", required=True),
        Field("city", "string"),
        Field("province", "string"),
        Field("postal_code", "string"),
        Field("latitude", COORDINATE_TYPE),
        Field("longitude", COORDINATE_TYPE),
        Field("is_valid_coordinates", "boolean", required=True, default=True),
    ),
    unique=(("city", "province"),),
)

DIM_PAYMENT_METHOD = Table(
    "dim_payment_method",
    "One row per payment method and provider in use",
    (
        Field("payment_method_id", "bigint", required=True),
        Field("payment_method", "string", required=True),
        Field("payment_provider", "string"),
        Field("payment_type_category", "string", required=True),
    ),
    unique=(("payment_method", "payment_provider"),),
)

DIM_DEVICE = Table(
    "dim_device",
    "One row per device fingerprint that was registered, ordered or reviewed, with its subnet",
    (
        Field("device_id", "bigint", required=True),
        Field("device_fingerprint", "string", required=True, max_length=64),
        Field("device_type", "string", max_length=30),
        Field("os", "string"),
        Field("browser", "string"),
        Field("ip_address", "string", max_length=45),
        Field("ip_prefix", "string", max_length=15),
        Field("is_flagged", "boolean", required=True, default=False),
    ),
    unique=(("device_fingerprint",),),
)

FACT_TRANSACTIONS = Table(
    "fact_transactions",
    "One row per item, payment and shipment of an order; the amounts of the order repeat on each",
    (
        Field("transaction_id", "bigint", required=True),
        Field("order_id", "bigint", required=True),
        Field("customer_key", "bigint", required=True, parent="dim_customer"),
        Field("product_key", "bigint", parent="dim_product"),
        Field("date_key", "int", required=True, parent="dim_date"),
        Field("location_key", "bigint", required=True, parent="dim_location"),
        Field("payment_key", "bigint", required=True, parent="dim_payment_method"),
        Field("device_key", "bigint", parent="dim_device"),
        Field("quantity", "int", required=True, default=1),
        Field("unit_price", MONEY_TYPE, default=0),
        Field("total_amount", MONEY_TYPE, required=True),
        Field("discount_amount", MONEY_TYPE, required=True, default=0),
        Field("shipping_cost", MONEY_TYPE, required=True, default=0),
        Field("net_amount", MONEY_TYPE, required=True),
        Field("has_promo", "boolean", required=True, default=False),
        Field("promo_id", "bigint"),
        Field("is_flagged", "boolean", required=True, default=False),
    ),
)

FACT_REVIEWS = Table(
    "fact_reviews",
    "One row per review of an ordered product by a known customer",
    (
        Field("review_id", "bigint", required=True),
        Field("product_key", "bigint", required=True, parent="dim_product"),
        Field("customer_key", "bigint", required=True, parent="dim_customer"),
        Field("date_key", "int", required=True, parent="dim_date"),
        Field("device_key", "bigint", parent="dim_device"),
        Field("rating", "int", required=True, at_least=1, at_most=5),
        Field("review_source", "string", required=True, default="organic"),
        Field("is_verified", "boolean", required=True, default=False),
        Field("is_flagged", "boolean", required=True, default=False),
    ),
)

FACT_REFUNDS = Table(
    "fact_refunds",
    "One row per decided refund, marked if it went to an account other than the customer's",
    (
        Field("refund_id", "bigint", required=True),
        Field("order_id", "bigint", required=True),
        Field("customer_key", "bigint", required=True, parent="dim_customer"),
        Field("date_key", "int", required=True, parent="dim_date"),
        Field("payment_key", "bigint", required=True, parent="dim_payment_method"),
        Field("refund_amount", MONEY_TYPE, required=True),
        Field("refund_category", "string", required=True),
        Field("refund_reason", "string"),
        Field("refund_to_different_account", "boolean", required=True, default=False),
        Field("is_flagged", "boolean", required=True, default=False),
    ),
)

DAILY_SUMMARY = Table(
    "agg_daily_fraud_summary",
    "Counts, amounts and fraud rate per day, city and type of fraud",
    (
        Field("date_key", "int", required=True, parent="dim_date"),
        Field("city", "string", required=True),
        Field("fraud_type", "string", required=True),
        Field("total_transactions", "bigint", required=True, default=0),
        Field("flagged_transactions", "bigint", required=True, default=0),
        Field("total_amount", MONEY_TOTAL_TYPE, required=True, default=0),
        Field("fraud_amount", MONEY_TOTAL_TYPE, required=True, default=0),
        Field("fraud_rate", RATE_TYPE, required=True, default=0),
    ),
    key_width=3,
)

# Dimensions derived from the shop's data. The date dimension is excluded because it is generated.
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION, DIM_PAYMENT_METHOD, DIM_DEVICE)
FACTS = (FACT_TRANSACTIONS, FACT_REVIEWS, FACT_REFUNDS)

# In dependency order: a table references only tables listed before it.
STAR_TABLES = {
    table.name: table
    for table in (
        DIM_CUSTOMER,
        DIM_PRODUCT,
        DIM_DATE,
        DIM_LOCATION,
        DIM_PAYMENT_METHOD,
        DIM_DEVICE,
        *FACTS,
        DAILY_SUMMARY,
    )
}

# Maximum length in characters of text columns in a SQL database, by column name. Other columns are unbounded.
MAX_TEXT_LENGTHS = {
    "product_name": 300,
    "full_name": 200,
    **dict.fromkeys(
        ("city", "province", "category_name", "subcategory_name", "payment_provider"),
        100,
    ),
    "device_fingerprint": 64,
    **dict.fromkeys(
        (
            "payment_method",
            "payment_type_category",
            "os",
            "browser",
            "refund_category",
            "fraud_type",
        ),
        50,
    ),
    "ip_address": 45,
    **dict.fromkeys(("device_type", "review_source"), 30),
    "account_type": 20,
    "ip_prefix": 15,
    **dict.fromkeys(("day_name", "month_name", "postal_code"), 10),
}


def get_dependent_tables(*dimensions: Table) -> list[Table]:
    names = {dimension.name for dimension in dimensions}
    return [
        table
        for table in STAR_TABLES.values()
        if any(field.parent in names for field in table.fields)
    ]


def get_fact_dimensions(fact: Table) -> dict[str, Table]:
    """Map each surrogate key column of ``fact`` to the derived dimension it references."""
    dimensions_by_name = {dimension.name: dimension for dimension in DIMENSIONS}
    return {
        field.name: dimensions_by_name[field.parent]
        for field in fact.fields
        if field.parent in dimensions_by_name
    }
