"""Schemas of the twelve tables exported from the shop's order database: column names, types, keys and defaults."""

from fraudmart.schemas.table import Field, Table

MONEY_TYPE = "decimal(15,2)"
COORDINATE_TYPE = "decimal(10,7)"
SHOP_TIMESTAMP_TYPE = "timestamp_ntz"

CUSTOMERS = Table(
    "customers",
    "One row per account",
    (
        Field("customer_id", "bigint", required=True),
        Field("customer_uuid", "string"),
        Field("full_name", "string", required=True),
        Field("email", "string", required=True),
        Field("phone", "string"),
        Field("address", "string"),
        Field("city", "string"),
        Field("province", "string"),
        Field("postal_code", "string"),
        Field("latitude", COORDINATE_TYPE),
        Field("longitude", COORDINATE_TYPE),
        Field("bank_account", "string"),
        Field("bank_name", "string"),
        Field("is_active", "boolean", default=True),
        Field("registered_at", SHOP_TIMESTAMP_TYPE),
        Field("account_type", "string", default="regular"),
    ),
    unique=(("customer_uuid",), ("email",)),
)

CATEGORIES = Table(
    "categories",
    "One row per node of the category tree",
    (
        Field("category_id", "bigint", required=True),
        Field("category_name", "string", required=True),
        Field("parent_category_id", "bigint", parent="categories"),
        Field("is_active", "boolean", default=True),
    ),
)

PRODUCTS = Table(
    "products",
    "One row per product",
    (
        Field("product_id", "bigint", required=True),
        Field("product_uuid", "string"),
        Field("product_name", "string", required=True),
        Field("category_id", "bigint", parent="categories"),
        Field("base_price", MONEY_TYPE, required=True),
        Field("cost_price", MONEY_TYPE),
        Field("weight_kg", "decimal(8,3)"),
        Field("is_active", "boolean", default=True),
        Field("created_at", SHOP_TIMESTAMP_TYPE),
        Field("discontinued_at", SHOP_TIMESTAMP_TYPE),
    ),
    unique=(("product_uuid",),),
)

PROMO_CODES = Table(
    "promo_codes",
    "One row per promotion, with its rules",
    (
        Field("promo_id", "bigint", required=True),
        Field("promo_code", "string", required=True),
        Field("description", "string"),
        Field("discount_type", "string", required=True),
        Field("discount_value", MONEY_TYPE, required=True),
        Field("min_purchase", MONEY_TYPE, default=0),
        Field("max_discount", MONEY_TYPE),
        Field("usage_limit_total", "int"),
        Field("usage_limit_per_user", "int", default=1),
        Field("valid_from", SHOP_TIMESTAMP_TYPE, required=True),
        Field("valid_until", SHOP_TIMESTAMP_TYPE, required=True),
        Field("is_active", "boolean", default=True),
        Field("can_stack", "boolean", default=False),
        Field("created_by", "string"),
    ),
    unique=(("promo_code",),),
)

CUSTOMER_DEVICES = Table(
    "customer_devices",
    "One row per registration of a device",
    (
        Field("device_id", "bigint", required=True),
        Field("customer_id", "bigint", parent="customers"),
        Field("device_fingerprint", "string", required=True),
        Field("device_type", "string"),
        Field("os", "string"),
        Field("browser", "string"),
        Field("ip_address", "string"),
        Field("first_seen", SHOP_TIMESTAMP_TYPE),
        Field("last_seen", SHOP_TIMESTAMP_TYPE),
        Field("is_flagged", "boolean", default=False),
    ),
    unique=(("customer_id", "device_fingerprint"),),
)

SHOP_ORDERS = Table(
    "shop_orders",
    "One row per order",
    (
        Field("order_id", "bigint", required=True),
        Field("order_uuid", "string"),
        Field("customer_id", "bigint", parent="customers"),
        Field("order_date", SHOP_TIMESTAMP_TYPE, required=True),
        Field("status", "string", default="pending"),
        Field("total_amount", MONEY_TYPE, required=True),
        Field("discount_amount", MONEY_TYPE, default=0),
        Field("shipping_cost", MONEY_TYPE, default=0),
        Field("net_amount", MONEY_TYPE, required=True),
        Field("promo_id", "bigint", parent="promo_codes"),
        Field("shipping_address", "string"),
        Field("shipping_city", "string"),
        Field("shipping_province", "string"),
        Field("shipping_postal", "string"),
        Field("shipping_lat", COORDINATE_TYPE),
        Field("shipping_lng", COORDINATE_TYPE),
        Field("shipping_method", "string", default="regular"),
        Field("notes", "string"),
        Field("device_fingerprint", "string"),
        Field("ip_address", "string"),
        Field("is_flagged", "boolean", default=False),
        Field("created_at", SHOP_TIMESTAMP_TYPE),
    ),
    unique=(("order_uuid",),),
)

ORDER_ITEMS = Table(
    "order_items",
    "One row per order line",
    (
        Field("order_item_id", "bigint", required=True),
        Field("order_id", "bigint", parent="shop_orders"),
        Field("product_id", "bigint", parent="products"),
        Field("quantity", "int", required=True, at_least=1),
        Field("unit_price", MONEY_TYPE, required=True),
        Field("subtotal", MONEY_TYPE, required=True),
        Field("discount_per_item", MONEY_TYPE, default=0),
    ),
)

PAYMENTS = Table(
    "payments",
    "One row per payment attempt",
    (
        Field("payment_id", "bigint", required=True),
        Field("order_id", "bigint", parent="shop_orders"),
        Field("payment_method", "string", required=True),
        Field("payment_provider", "string"),
        Field("amount", MONEY_TYPE, required=True),
        Field("payment_status", "string", default="pending"),
        Field("payment_ref", "string"),
        Field("source_account", "string"),
        Field("destination_account", "string"),
        Field("paid_at", SHOP_TIMESTAMP_TYPE),
        Field("is_flagged", "boolean", default=False),
        Field("created_at", SHOP_TIMESTAMP_TYPE),
    ),
)

SHIPMENTS = Table(
    "shipments",
    "One row per parcel",
    (
        Field("shipment_id", "bigint", required=True),
        Field("order_id", "bigint", parent="shop_orders"),
        Field("courier", "string"),
        Field("tracking_number", "string"),
        Field("shipped_at", SHOP_TIMESTAMP_TYPE),
        Field("delivered_at", SHOP_TIMESTAMP_TYPE),
        Field("shipping_status", "string", default="preparing"),
        Field("delivery_proof", "string"),
        Field("recipient_name", "string"),
        Field("delivery_notes", "string"),
        Field("is_flagged", "boolean", default=False),
    ),
)

PRODUCT_REVIEWS = Table(
    "product_reviews",
    "One row per review",
    (
        Field("review_id", "bigint", required=True),
        Field("product_id", "bigint", parent="products"),
        Field("customer_id", "bigint", parent="customers"),
        Field("order_id", "bigint", parent="shop_orders"),
        Field("rating", "int", required=True, at_least=1, at_most=5),
        Field("review_title", "string"),
        Field("review_text", "string"),
        Field("is_verified", "boolean", default=False),
        Field("review_source", "string", default="web"),
        Field("device_fingerprint", "string"),
        Field("ip_address", "string"),
        Field("is_flagged", "boolean", default=False),
        Field("reviewed_at", SHOP_TIMESTAMP_TYPE),
    ),
)

REFUND_RECORDS = Table(
    "refund_records",
    "One row per refund claim",
    (
        Field("refund_id", "bigint", required=True),
        Field("order_id", "bigint", parent="shop_orders"),
        Field("customer_id", "bigint", parent="customers"),
        Field("refund_amount", MONEY_TYPE, required=True),
        Field("refund_reason", "string"),
        Field("refund_category", "string"),
        Field("refund_to_account", "string"),
        Field("refund_to_bank", "string"),
        Field("refund_status", "string", default="pending"),
        Field("processed_by", "string"),
        Field("processed_at", SHOP_TIMESTAMP_TYPE),
        Field("is_flagged", "boolean", default=False),
        Field("created_at", SHOP_TIMESTAMP_TYPE),
    ),
)

PROMO_USAGE = Table(
    "promo_usage",
    "One row per logged redemption of a promotion",
    (
        Field("usage_id", "bigint", required=True),
        Field("promo_id", "bigint", parent="promo_codes"),
        Field("order_id", "bigint", parent="shop_orders"),
        Field("customer_id", "bigint", parent="customers"),
        Field("device_fingerprint", "string"),
        Field("ip_address", "string"),
        Field("used_at", SHOP_TIMESTAMP_TYPE),
        Field("is_flagged", "boolean", default=False),
    ),
    unique=(("promo_id", "order_id"),),
)

SHOP_TABLES = {
    table.name: table
    for table in (
        CUSTOMERS,
        CATEGORIES,
        PRODUCTS,
        PROMO_CODES,
        CUSTOMER_DEVICES,
        SHOP_ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        SHIPMENTS,
        PRODUCT_REVIEWS,
        REFUND_RECORDS,
        PROMO_USAGE,
    )
}


def _define_correction_log(name: str, table: Table) -> Table:
    audit_fields = (
        Field("correction_id", "bigint", required=True),
        Field("corrected_at", SHOP_TIMESTAMP_TYPE, required=True),
        Field("received_at", SHOP_TIMESTAMP_TYPE),
    )
    return Table(
        name,
        f"One row per later version of a row of {table.name}",
        (*audit_fields, *table.fields),
    )


# Change logs holding the full updated row for each correction, keyed by the name of the corrected table.
CORRECTION_LOGS = {
    CUSTOMERS.name: _define_correction_log("customer_corrections", CUSTOMERS),
    SHOP_ORDERS.name: _define_correction_log("order_corrections", SHOP_ORDERS),
    PRODUCT_REVIEWS.name: _define_correction_log("review_corrections", PRODUCT_REVIEWS),
    REFUND_RECORDS.name: _define_correction_log("refund_corrections", REFUND_RECORDS),
}

EXPORTED_TABLES = SHOP_TABLES | {log.name: log for log in CORRECTION_LOGS.values()}
