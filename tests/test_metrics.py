"""Tests for metric queries and semantic model validation."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import START, LandingBuilder, at, rows
from tillstream.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillstream.metrics.definitions import METRICS, SEMANTIC_MODELS
from tillstream.metrics.query import (
    MetricRequest,
    RejectedRequest,
    list_dimensions,
    query_metrics,
)
from tillstream.metrics.reports import order_value_from_wide
from tillstream.metrics.validation import validate_semantic_models
from tillstream.plans.models import load_landing_tables
from tillstream.storage.scratch import materialize


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    """Build gold tables containing three orders.

    One is delivered with two items, one is cancelled with one item, and one has no customer
    or items.
    """
    shop = LandingBuilder(tmp_path_factory.mktemp("metrics"))
    shop.event(
        CUSTOMERS, "r", START, customer_id=1, country="FR", created_at=at(days=-400)
    )
    shop.event(PRODUCTS, "r", START, product_id=1, category="garden")
    orders = [
        (1, "DELIVERED", 30, START),
        (1, "CANCELLED", 5, at(days=-70)),
        (None, None, 1, None),
    ]
    for order_id, (customer_id, status, amount, order_date) in enumerate(orders):
        values = {
            "customer_id": customer_id,
            "status": status,
            "total_amount": Decimal(amount),
        }
        shop.event(
            ORDERS, "c", START, order_id=order_id, order_date=order_date, **values
        )
    for item_id, (order_id, amount) in enumerate([(0, 10), (0, 20), (1, 5)]):
        values = {"product_id": 1, "quantity": 2, "line_amount": Decimal(amount)}
        shop.event(
            ORDER_ITEMS, "c", START, order_item_id=item_id, order_id=order_id, **values
        )
    tables = load_landing_tables(spark, shop.write())
    tables.update({name: materialize(tables[name]) for name in SEMANTIC_MODELS})
    return tables


def answer(gold, *args, **kwargs):
    return rows(query_metrics(gold, MetricRequest(*args, **kwargs)))


def test_all_metrics_can_be_queried_together(gold):
    (values,) = answer(gold, list(METRICS), decimals=2)
    assert dict(zip(METRICS, values)) == {
        "order_count": 3,
        "distinct_customer_count": 1,
        "gross_order_value": 36,
        "non_cancelled_order_value": 30,
        "average_non_cancelled_order_value": 30,
        "processing_order_count": 0,
        "processing_order_value": 0,
        "shipped_order_count": 0,
        "shipped_order_value": 0,
        "delivered_order_count": 1,
        "cancelled_order_count": 1,
        "cancellation_rate": Decimal("0.33"),
        "delivery_rate": Decimal("0.33"),
        "line_item_count": 3,
        "non_cancelled_units": 4,
        "delivered_units": 4,
        "product_order_value": 30,
        "product_order_count": 1,
        "product_customer_count": 1,
    }


def test_null_group_keys_match_across_fact_tables(gold):
    actual = answer(
        gold, ["order_count", "line_item_count"], ["full_name", "country_name"]
    )
    assert actual == [(None, None, 1, 0), (None, "France", 2, 3)]


def test_groups_without_contributing_rows_are_omitted(gold):
    assert answer(gold, ["delivered_order_count"], ["order_status"]) == [
        ("DELIVERED", 1)
    ]


def test_sums_are_zero_and_ratios_are_null_when_no_rows_match(gold):
    metrics = ["order_count", "product_order_value", "delivery_rate"]
    assert answer(gold, metrics, where={"country_name": lambda c: c == "Japan"}) == [
        (0, 0, None)
    ]


def test_group_by_supports_all_listed_dimensions(gold):
    dimensions = list_dimensions(["line_item_count"])
    result_df = query_metrics(gold, MetricRequest(["line_item_count"], dimensions))
    multi_hop_dimension = "retail_order__customer__customer_since_date__year"
    actual = rows(
        result_df,
        "order_item",
        "is_cancelled",
        "product__product_category",
        multi_hop_dimension,
    )
    assert actual == [
        (item_id, item_id == 2, "GARDEN", date(2023, 1, 1)) for item_id in range(3)
    ]


def test_dense_result_includes_every_time_spine_period(gold):
    monthly_counts = dict(
        answer(gold, ["line_item_count"], ["metric_time__month"], dense=True)
    )
    assert len(monthly_counts) == 50
    assert [monthly_counts[date(2024, month, 1)] for month in range(1, 6)] == [
        1,
        0,
        0,
        2,
        0,
    ]


def test_ordering_and_limit(gold):
    top_two = {"order_by": ["-gross_order_value"], "limit": 2}
    assert answer(gold, ["gross_order_value"], ["order_id"], **top_two) == [
        (0, 30),
        (1, 5),
    ]


@pytest.mark.parametrize(
    ("bad_request", "reason"),
    [
        (MetricRequest([]), "No metric"),
        (MetricRequest(["net_margin"]), "Unknown metrics: net_margin"),
        (
            MetricRequest(["delivered_units", "order_count"], ["product_name"]),
            "order_count cannot",
        ),
        (
            MetricRequest(["order_count"], where={"product": lambda p: p == 1}),
            "cannot reach",
        ),
        (MetricRequest(["order_count", "order_count"]), "twice"),
        (MetricRequest(["order_count"], order_by=["-delivery_rate"]), "Cannot order"),
        (MetricRequest(["order_count"], grains=["hour"]), "Unknown grains"),
        (
            MetricRequest(["order_count"], ["country_name"], dense=True),
            "metric time alone",
        ),
    ],
)
def test_invalid_requests_are_rejected_with_reason(bad_request, reason):
    with pytest.raises(RejectedRequest, match=reason):
        query_metrics({}, bad_request)


def test_wide_table_does_not_double_count_order_totals(gold):
    wide_df = gold["wide_order_items_analytics"].where("is_delivered")
    assert rows(order_value_from_wide(wide_df, ["country_name"])) == [
        ("France", 2, 30, 1, 30)
    ]


def test_validation_reports_invalid_elements_by_name(gold):
    invalid_tables = {name: gold[name] for name in SEMANTIC_MODELS}
    invalid_tables["dim_products"] = gold["dim_products"].union(gold["dim_products"])
    invalid_tables["dim_customers"] = gold["dim_customers"].drop("country_name")
    invalid_tables["fct_order_items"] = gold["fct_order_items"].drop("quantity")
    report_df = validate_semantic_models(invalid_tables)
    assert report_df.count() == 39
    assert rows(report_df.where("NOT is_valid"), "model_name", "element_name") == [
        ("dim_customers", "country_name"),
        ("dim_products", "product_id"),
        ("fct_order_items", "delivered_units"),
        ("fct_order_items", "non_cancelled_units"),
    ]
