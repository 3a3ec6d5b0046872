"""Row-level business rules shared by the warehouse, analytics and streaming jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    try_element_at,
)

from fraudmart.functions.nulls import all_not_null

# Maps each accepted payment method to its category.
PAYMENT_CATEGORIES = {
    "credit_card": "card",
    "bank_transfer": "transfer",
    "virtual_account": "transfer",
    "e_wallet": "digital",
    "cod": "cash",
}

# A failed or spoofed geolocation reports a latitude within this many degrees of zero.
NEAR_ZERO_LATITUDE = Decimal("0.1")

UNKNOWN_CITY = "Unknown"


def payment_category(method: str) -> Column:
    """Return the category of a payment method, or null if there is no exact match."""
    categories = map_from_arrays(
        lit(list(PAYMENT_CATEGORIES)), lit(list(PAYMENT_CATEGORIES.values()))
    )
    return try_element_at(categories, col(method))


def ip_prefix(address: str) -> Column:
    """Return the /24 prefix of an IPv4 address. Values with fewer dots, such as IPv6, are unchanged.

    Some exports write a missing address as ``nan``, which is converted to null.
    """
    return substring_index(nullif(col(address), lit("nan")), ".", 3)


def valid_coordinates(latitude: str, longitude: str) -> Column:
    """Check that both coordinates are non-null and the latitude is not near zero. Never returns null."""
    return all_not_null(latitude, longitude) & ~col(latitude).between(
        -NEAR_ZERO_LATITUDE, NEAR_ZERO_LATITUDE
    )


def normalize_text(text: str) -> Column:
    """Lowercase, collapse whitespace and trim so trivially altered duplicates match. Blank text becomes null."""
    return nullif(trim(regexp_replace(lower(text), r"[ \t\r\n]+", " ")), lit(""))


def city_or_unknown(city: str) -> Column:
    return coalesce(city, lit(UNKNOWN_CITY))
