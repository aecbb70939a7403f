"""Data quality checks that gate each layer: 25 for staging, 26 for Silver and 43 for Gold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tillstream.functions.codes import (
    DELETED,
    OPERATION_NAMES,
    ORDER_STATUSES,
    TRANSITION_TYPES,
)
from tillstream.operators.checks import (
    Check,
    accepted_values,
    not_null,
    relationships,
    unique,
)

_OPERATIONS = {"cdc_operation": tuple(OPERATION_NAMES)}
_HISTORY_STATUSES = (*ORDER_STATUSES, DELETED)


def build_model_checks(
    model: str,
    key: str,
    required: Sequence[str] = (),
    parents: Mapping[str, str] | None = None,
    allowed: Mapping[str, Sequence[str]] | None = None,
    may_be_null: Mapping[str, str] | None = None,
) -> list[Check]:
    """Build a model's checks. The key must be unique, and every listed column must be non-null.

    `may_be_null` maps columns to SQL predicates for rows whose nulls are counted but non-blocking.
    Deletes carry only the key, so without this exemption one deleted order would block every refresh.
    """
    parents, allowed, may_be_null = parents or {}, allowed or {}, may_be_null or {}
    not_null_columns = [key, *required, *parents, *allowed]
    return [
        unique(model, key),
        *(
            not_null(model, column, key, may_be_null.get(column, "false"))
            for column in not_null_columns
        ),
        *(relationships(model, column, parent) for column, parent in parents.items()),
        *(accepted_values(model, column, values) for column, values in allowed.items()),
    ]


STAGING_CHECKS = (
    *build_model_checks(
        "stg_customers_cdc", "cdc_event_id", ["customer_id"], allowed=_OPERATIONS
    ),
    *build_model_checks(
        "stg_products_cdc", "cdc_event_id", ["product_id"], allowed=_OPERATIONS
    ),
    *build_model_checks(
        "stg_orders_cdc",
        "cdc_event_id",
        ["order_id"],
        parents={"customer_id": "stg_customers_cdc"},
        allowed=_OPERATIONS,
        may_be_null={"customer_id": "is_deleted"},
    ),
    *build_model_checks(
        "stg_order_items_cdc",
        "cdc_event_id",
        ["order_item_id", "order_id"],
        parents={"product_id": "stg_products_cdc"},
        allowed=_OPERATIONS,
        may_be_null={"order_id": "is_deleted", "product_id": "is_deleted"},
    ),
)

SILVER_CHECKS = (
    *build_model_checks("customers_current", "customer_id"),
    *build_model_checks("products_current", "product_id"),
    *build_model_checks(
        "orders_current",
        "order_id",
        parents={"customer_id": "customers_current"},
        allowed={"status": ORDER_STATUSES},
    ),
    *build_model_checks(
        "order_items_current",
        "order_item_id",
        ["quantity", "line_amount"],
        parents={"order_id": "orders_current", "product_id": "products_current"},
    ),
    *build_model_checks(
        "order_status_history",
        "cdc_event_id",
        ["order_id", "transition_sequence"],
        allowed={
            "order_status": _HISTORY_STATUSES,
            "transition_type": TRANSITION_TYPES,
        },
    ),
)

GOLD_CHECKS = (
    *build_model_checks("dim_customers", "customer_id", ["full_name", "country_name"]),
    *build_model_checks(
        "dim_products",
        "product_id",
        ["product_name", "product_category", "current_unit_price"],
    ),
    *build_model_checks(
        "fct_orders",
        "order_id",
        ["order_date", "order_amount"],
        parents={"customer_id": "dim_customers"},
        allowed={"order_status": ORDER_STATUSES},
    ),
    *build_model_checks(
        "fct_order_items",
        "order_item_id",
        ["order_date", "order_status", "quantity", "unit_price", "line_amount"],
        parents={
            "order_id": "fct_orders",
            "customer_id": "dim_customers",
            "product_id": "dim_products",
        },
    ),
    *build_model_checks(
        "fct_order_status_transitions",
        "order_status_transition_id",
        ["order_id", "transition_sequence", "status_started_at"],
        parents={"customer_id": "dim_customers"},
        allowed={
            "new_order_status": _HISTORY_STATUSES,
            "transition_type": TRANSITION_TYPES,
        },
        may_be_null={"customer_id": "cdc_operation_code = 'd'"},
    ),
    *build_model_checks("time_spine_daily", "date_day"),
)

ALL_CHECKS = STAGING_CHECKS + SILVER_CHECKS + GOLD_CHECKS
