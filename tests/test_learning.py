"""Tests for the machine learning models, evaluated on held-out data."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.builders import START, at, make_df, rows
from tests.comparison import get_reference_rows
from tillstream.entities import ORDERS
from tillstream.learning import jobs
from tillstream.learning.demand import forecast_demand
from tillstream.learning.recommendations import PRIOR_PURCHASES, recommend

SPLIT_DAY = date(2024, 3, 22)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def sales(sample):
    """Return the sold order items in the sample data, enriched with their product category."""
    products = {
        row["product_id"]: row for row in get_reference_rows(sample, "dim_products")
    }
    return [
        products[item["product_id"]] | item
        for item in get_reference_rows(sample, "fct_order_items")
        if item["product_id"] in products
        and item["order_date"]
        and item["order_status"] not in (None, "CANCELLED")
    ]


def test_order_status_does_not_leak_into_cancellation_score(spark, shop):
    shop.event(
        ORDERS, "c", START, order_id=0, order_date=at(days=-60), total_amount=Decimal(9)
    )
    for order_id, status in enumerate(["CANCELLED", "PLACED", None], start=1):
        shop.event(
            ORDERS, "c", START, order_id=order_id, order_date=START, status=status
        )
    scores = rows(jobs.cancellation_risk_model(spark, shop.write()))
    assert [row[:2] for row in scores] == [(1, True), (2, False), (3, False)]
    (probability,) = {row[2] for row in scores}
    assert 0 < probability < 1


def test_segmentation_handles_fewer_customers_than_segments(spark, shop):
    for customer_id in (1, 2):
        values = {"customer_id": customer_id, "order_date": START, "status": "PLACED"}
        shop.event(ORDERS, "c", START, order_id=customer_id, **values)
    assert rows(jobs.customer_segments(spark, shop.write())) == [
        (1, 0, 1, 0, 0),
        (2, 0, 1, 0, 0),
    ]


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(1)
    get_category = lambda p: [None, "", "shop", "B"][p % 4]
    purchases = {c: set(rng.choice(30, c % 9 + 1).tolist()) for c in range(25)}
    purchases |= {98: set(range(28)), 99: set(range(30))}
    customer_ids, product_ids = zip(
        *((c, p) for c, products in purchases.items() for p in products)
    )
    buyer_counts = Counter(product_ids)
    category_counts = Counter(map(get_category, product_ids))

    def score(products, candidate):
        category_matches = sum(
            get_category(p) == get_category(candidate) for p in products
        )
        affinity = category_matches / category_counts[
            get_category(candidate)
        ] + PRIOR_PURCHASES / len(product_ids)
        return buyer_counts[candidate] * affinity

    def get_top_products(products):
        return sorted(
            buyer_counts.keys() - products, key=lambda p: (-score(products, p), p)
        )[:3]

    expected = [
        (c, rank, p)
        for c in purchases
        for rank, p in enumerate(get_top_products(purchases[c]), start=1)
    ]
    categories = list(map(get_category, product_ids))
    sales_df = make_df(
        spark,
        customer_id=customer_ids,
        product_id=product_ids,
        product_category=categories,
    )
    assert [row[:3] for row in rows(recommend(sales_df, 3))] == expected


def test_forecast_ignores_holdout_sales_and_is_non_negative(spark):
    def get_forecast(holdout_units):
        dates = [date(2024, 3, day) for day in range(8, 24)]
        quantities = [*range(14, 0, -1), holdout_units, None]
        sales_df = make_df(
            spark, product_category=["A"] * 16, order_date=dates, quantity=quantities
        )
        return [row[-1] for row in rows(forecast_demand(sales_df, SPLIT_DAY))]

    declining_forecast = get_forecast(0)
    assert declining_forecast == pytest.approx(get_forecast(1_000))
    assert min(declining_forecast) == declining_forecast[-1] == 0


def run_forecast(spark, line_items):
    day_offsets, quantities = zip(*line_items)
    dates = [SPLIT_DAY + timedelta(days=offset) for offset in day_offsets]
    sales_df = make_df(
        spark,
        product_category=["A"] * len(day_offsets),
        order_date=dates,
        quantity=quantities,
    )
    return np.array([row[2:] for row in rows(forecast_demand(sales_df, SPLIT_DAY))]).T


def test_forecast_tracks_large_quantities_but_ignores_single_outlier(spark):
    line_items = [(day, 50) for day in range(-120, 14) for _ in range(130 + day)]
    actual, _, forecast = run_forecast(spark, [*line_items, (-2, 1_000_000)])
    assert forecast == pytest.approx(actual, rel=0.03)


def test_forecast_trains_on_full_history(spark):
    recent_sales = [(day, 100) for day in range(-90, 0)]
    forecasts = [
        run_forecast(spark, recent_sales + [(day, units) for day in range(-150, -90)])[
            2
        ]
        for units in (100, 10)
    ]
    assert forecasts[0] == pytest.approx(100)
    assert (forecasts[1] > 100.5).all()
