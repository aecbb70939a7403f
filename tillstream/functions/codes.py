"""Reference codes and lookups for CDC operations, countries and order statuses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_element_at, when

from tillstream.functions.literals import literal
from tillstream.functions.text import normalize_code

# Debezium operation codes for change events.
OPERATION_NAMES = {"r": "snapshot", "c": "insert", "u": "update", "d": "delete"}

# Countries the shop sells to, keyed by two-letter code.
COUNTRY_NAMES = {
    "US": "United States",
    "CA": "Canada",
    "IN": "India",
    "AU": "Australia",
    "GB": "United Kingdom",
    "DE": "Germany",
    "FR": "France",
    "JP": "Japan",
}

# Expected order statuses, in lifecycle order.
ORDER_STATUSES = ("PLACED", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED")
DELETED = "DELETED"

# Row types in the order status history.
TRANSITION_TYPES = ("initial_state", "status_change", "deletion")


def _lookup_name(code: Column | str, names: Mapping[str, str]) -> Column:
    return try_element_at(literal(names, "map<string, string>"), code)


def operation_name(operation: Column | str) -> Column:
    """Map an operation code to its name, or `unknown` if the code is not recognized."""
    return coalesce(_lookup_name(operation, OPERATION_NAMES), lit("unknown"))


def country_name(country: Column | str) -> Column:
    """Normalize a country code and map it to its name, or null for an unsupported country."""
    return _lookup_name(normalize_code(country), COUNTRY_NAMES)


def normalize_order_status(status: Column | str) -> Column:
    """Trim and uppercase an order status, mapping the alias PENDING to PLACED."""
    code = normalize_code(status)
    return when(code == "PENDING", "PLACED").otherwise(code)
