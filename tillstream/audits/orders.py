"""Order audits: reconciliation against line items and real-time metrics, and data profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillstream.entities import EVENT_ORDER
from tillstream.functions.aggregates import money_total
from tillstream.functions.times import utc_date
from tillstream.operators.unions import union_all
from tillstream.plans.bronze import EVENT_DAY, without_repeats

MAX_ORDER_LINES = 6


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find current orders with a mismatched total, zero or too many lines, or a duplicate product.

    Lines are pre-aggregated by product and then by order, so the join has one row per order.
    """
    line_totals = (
        items.where("order_id IS NOT NULL")
        .groupBy("order_id", "product_id")
        .agg(count("*").alias("lines"), expr("sum(quantity * unit_price) AS amount"))
        .groupBy("order_id")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(amount) AS line_total"),
            expr("any(product_id IS NOT NULL AND lines > 1) AS repeated_product"),
        )
    )
    return (
        orders.join(line_totals, "order_id", "left")
        .selectExpr(
            "order_id",
            "total_amount",
            "coalesce(line_count, 0) AS line_count",
            "CAST(coalesce(line_total, 0) AS decimal(34,2)) AS line_total",
            "repeated_product IS TRUE AS repeated_product",
        )
        .selectExpr(
            "* EXCEPT (repeated_product)",
            "total_amount - line_total AS difference",
            "NOT (total_amount <=> line_total) AS total_mismatch",
            f"line_count NOT BETWEEN 1 AND {MAX_ORDER_LINES} AS bad_line_count",
            "repeated_product",
        )
        .where("total_mismatch OR bad_line_count OR repeated_product")
    )


def profile_distributions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute counts and shares of orders by status and by line count, and of items by quantity."""
    bucket_cols = ["profile_name", "bucket_value"]
    line_counts = items.groupBy("order_id").count()
    order_attributes = orders.join(line_counts, "order_id", "left").selectExpr(
        "status AS order_status", "string(coalesce(count, 0)) AS lines_per_order"
    )
    item_attributes = items.selectExpr("string(quantity) AS quantity")
    counts = (
        union_all(
            df.unpivot([], df.columns, *bucket_cols)
            for df in (order_attributes, item_attributes)
        )
        .groupBy(*bucket_cols)
        .agg(count("*").alias("row_count"))
    )
    totals = counts.groupBy("profile_name").agg(F.sum("row_count").alias("total"))
    counts_with_totals = counts.join(totals, "profile_name")
    return counts_with_totals.selectExpr(
        *bucket_cols, "row_count", "row_count / total AS share"
    )


def reconcile_realtime_with_gold(orders_log: DataFrame) -> DataFrame:
    """Reconcile the inserts counted by the real-time metrics with the orders in Gold, by day.

    An order is attributed to the day of its first insert. Additional inserts, deletes and later
    amount updates account for the difference.
    """
    inserts = without_repeats(
        orders_log.where("operation = 'c'").select(
            "cdc_event_id", "source_event_at", "total_amount"
        )
    )
    sort_key = f"struct({', '.join(EVENT_ORDER)})"
    orders = (
        orders_log.groupBy("order_id")
        .agg(
            expr(
                "min(source_event_at) FILTER (WHERE operation = 'c') AS source_event_at"
            ),
            expr(
                f"max_by(struct(operation != 'd' AS is_live, total_amount), {sort_key}) AS now"
            ),
        )
        .where("source_event_at IS NOT NULL")
    )
    return (
        union_all([inserts, orders])
        .groupBy(utc_date("source_event_at").alias(EVENT_DAY))
        .agg(
            expr("count(cdc_event_id) AS realtime_orders"),
            money_total("total_amount").alias("realtime_revenue"),
            expr("count(cdc_event_id) - count(order_id) AS extra_inserts"),
            expr("count_if(NOT now.is_live) AS deleted_orders"),
            expr("count_if(now.is_live) AS live_orders"),
            money_total(expr("if(now.is_live, now.total_amount, NULL)")).alias(
                "live_value"
            ),
        )
        .withColumn("revenue_gap", expr("realtime_revenue - live_value"))
    )
