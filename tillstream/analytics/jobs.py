"""Analytics jobs over the Bronze logs in a landing folder.

Jobs that write tables take a store path as `out` and default to a scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import customers, life_cycle, products, reach
from tillstream.plans.models import load_landing_tables
from tillstream.storage.store import Store


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each order status transition."""
    history = load_landing_tables(spark, data_dir)["order_status_history"]
    return life_cycle.status_transition_matrix(history)


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the processing, shipping and delivery funnel by order week and country."""
    tables = load_landing_tables(spark, data_dir)
    return life_cycle.order_funnel(tables["stg_orders_cdc"], tables["dim_customers"])


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day order count and value for each status."""
    return life_cycle.daily_status_backlog(
        load_landing_tables(spark, data_dir)["stg_orders_cdc"]
    )


def order_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of delivery, cancellation or deletion for each open status."""
    tables = load_landing_tables(spark, data_dir)
    history = tables["order_status_history"]
    orders = tables["orders_current"]
    return life_cycle.order_outcome_probabilities(history, orders)


def customer_versions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension, with a validity interval for each version."""
    versions = customers.customer_versions(
        load_landing_tables(spark, data_dir)["stg_customers_cdc"]
    )
    return Store(spark, out).save("customer_versions", versions)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that ever shared an email address, directly or transitively."""
    return customers.customer_identity_clusters(
        load_landing_tables(spark, data_dir)["customers_cdc"]
    )


def item_price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price paid for each item with the list price when the item was created."""
    tables = load_landing_tables(spark, data_dir)
    return products.item_price_at_order_time(
        tables["order_items_current"], tables["products_cdc"]
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift."""
    return products.products_bought_together(
        load_landing_tables(spark, data_dir)["fct_order_items"]
    )


def approx_rolling_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate distinct customers over 1, 7 and 30 days."""
    sketches = reach.daily_customer_sketches(
        load_landing_tables(spark, data_dir)["fct_orders"]
    )
    return reach.rolling_customers(
        Store(spark, out).save("daily_customer_sketches", sketches)
    )
