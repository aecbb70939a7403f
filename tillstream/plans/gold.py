"""Gold: the star schema, the wide reporting table and the time spine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, broadcast, date_add, explode, sequence

from tillstream.functions.text import normalize_code
from tillstream.functions.times import utc_date, format_utc_time
from tillstream.operators.joins import fits_broadcast, lookup_join

CALENDAR_YEARS_BACK = 4
CALENDAR_DAYS_AHEAD = 30


def dim_customers(customers: DataFrame) -> DataFrame:
    """Return one row per current customer. `full_name` is null if either name is null."""
    return customers.withColumn(
        "customer_since_date", utc_date("created_at")
    ).selectExpr(
        "customer_id",
        "first_name",
        "last_name",
        "first_name || ' ' || last_name AS full_name",
        "email",
        "country_name",
        "customer_since_date",
        *_audit_columns("customer"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Return one row per current product, with its list price and normalized category."""
    enriched_df = products.withColumns(
        {
            "product_category": normalize_code("category"),
            "product_created_date": utc_date("created_at"),
        }
    )
    return enriched_df.selectExpr(
        "product_id",
        "product_name",
        "product_category",
        "unit_price AS current_unit_price",
        "product_created_date",
        *_audit_columns("product"),
    )


def fct_orders(orders: DataFrame) -> DataFrame:
    """Return one row per current order, whether or not its customer exists."""
    return _with_order_date(orders).selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "order_placed_at",
        "status AS order_status",
        "total_amount AS order_amount",
        "status = 'CANCELLED' AS is_cancelled",
        "status = 'DELIVERED' AS is_delivered",
        *_audit_columns("order"),
    )


def fct_order_items(items: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Return one row per current item of a current order, with its customer, date and status."""
    order_columns = ["order_date", "order_placed_at", "order_status"]
    orders = order_facts.select("order_id", "customer_id", *order_columns)
    return lookup_join(items, orders, "order_id", "inner").selectExpr(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        *order_columns,
        "quantity",
        "unit_price",
        "line_amount",
        *_audit_columns("order_item"),
    )


def fct_order_status_transitions(history: DataFrame) -> DataFrame:
    """Return one row per status transition, including those of deleted orders."""
    return _with_order_date(history).selectExpr(
        "cdc_event_id AS order_status_transition_id",
        "order_id",
        "customer_id",
        "order_date",
        "order_placed_at",
        "previous_status AS previous_order_status",
        "order_status AS new_order_status",
        "transition_sequence",
        "transition_type",
        "previous_status_started_at",
        "status_started_at",
        "seconds_in_previous_status",
        "total_amount AS order_amount",
        "created_at AS order_created_at",
        "updated_at AS order_updated_at",
        "cdc_operation_code",
        "cdc_operation_name",
        "source_lsn",
        "ingested_at",
        "processing_latency_ms",
    )


def wide_order_items_analytics(
    items: DataFrame, order_facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per current item whose order, customer and product are all current.

    `total_amount` repeats on every item of an order, so it must not be summed directly.
    `product_unit_price` is the price paid. Reading the Silver items instead of the item fact table
    avoids joining the orders twice. If the products can be broadcast they are joined last, so the
    items are shuffled only once, for the order join, and without the product columns.
    """
    metadata_columns = ("source_last_changed_at", "ingested_at")
    orders = order_facts.withColumnRenamed("ingested_at", "order_ingested_at").drop(
        *metadata_columns
    )
    orders = lookup_join(
        orders, customers.drop(*metadata_columns), "customer_id", "inner"
    )
    products = products.drop(
        *metadata_columns, "current_unit_price", "product_created_date"
    )
    if fits_broadcast(products):
        line_items = lookup_join(items, orders, "order_id", "inner")
        line_items = lookup_join(line_items, broadcast(products), "product_id", "inner")
    else:
        line_items = lookup_join(items, products, "product_id", "inner")
        line_items = lookup_join(line_items, orders, "order_id", "inner")
    return line_items.withColumn(
        "order_time", format_utc_time("order_placed_at")
    ).selectExpr(
        "order_id",
        "customer_id",
        "full_name AS customer_full_name",
        "email",
        "country_name",
        "customer_created_at",
        "customer_updated_at",
        "order_date",
        "order_time",
        "order_placed_at",
        "order_status",
        "order_amount AS total_amount",
        "is_cancelled",
        "is_delivered",
        "order_created_at",
        "order_updated_at",
        "order_ingested_at",
        "order_item_id",
        "quantity",
        "unit_price AS product_unit_price",
        "line_amount",
        "created_at AS line_item_created_at",
        "updated_at AS line_item_updated_at",
        "ingested_at AS line_item_ingested_at",
        "product_id",
        "product_name",
        "product_category",
        "product_created_at",
        "product_updated_at",
    )


def run_date(orders_log: DataFrame) -> DataFrame:
    """Return the latest ingestion date as a single `run_date` row, so reruns are deterministic."""
    return orders_log.agg(utc_date(F.max("ingested_at")).alias("run_date"))


def time_spine_daily(run: DataFrame) -> DataFrame:
    """Return one row per day from four years before `run_date` through thirty days after it."""
    start_date = add_months("run_date", -12 * CALENDAR_YEARS_BACK)
    end_date = date_add("run_date", CALENDAR_DAYS_AHEAD)
    return run.select(explode(sequence(start_date, end_date)).alias("date_day"))


def _with_order_date(orders: DataFrame) -> DataFrame:
    renamed_df = orders.withColumnRenamed("order_date", "order_placed_at")
    return renamed_df.withColumn("order_date", utc_date("order_placed_at"))


def _audit_columns(prefix: str) -> list[str]:
    """Return the trailing audit columns shared by all tables built on a current-state table."""
    return [
        f"created_at AS {prefix}_created_at",
        f"updated_at AS {prefix}_updated_at",
        "last_changed_at AS source_last_changed_at",
        "ingested_at",
    ]
