"""Audit reports on the tables in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.audits import delivery, orders, timeliness
from tillstream.entities import ENTITIES, ORDER_ITEMS, ORDERS
from tillstream.operators.unions import union_all, union_labelled
from tillstream.plans.models import load_landing_tables
from tillstream.sources.landing import Landing
from tillstream.sources.messages import parse_change_events, parse_heartbeats

# The warehouse's join and grouping keys.
MONITORED_KEYS = {
    ORDERS: ("customer_id", "order_id"),
    ORDER_ITEMS: ("product_id", "order_id"),
}


def offset_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify exactly-once delivery: report missing and duplicate offsets per topic partition."""
    return delivery.offset_continuity(Landing(spark, data_dir).logs())


def capture_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report p50, p95, p99 and maximum capture latency per log and day."""
    return delivery.capture_latency(Landing(spark, data_dir).logs())


def source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source transactions, with their change counts and ingestion time range."""
    return delivery.source_transactions(Landing(spark, data_dir).logs())


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, product and order keys that skew the change logs."""
    landing = Landing(spark, data_dir)
    hot_keys_by_log = {
        entity.log_name: delivery.hot_keys(landing.log(entity), columns)
        for entity, columns in MONITORED_KEYS.items()
    }
    return union_labelled("log_name", hot_keys_by_log)


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find capture outages from missing heartbeats, and count the changes committed in each."""
    landing = Landing(spark, data_dir)
    changes = union_all(
        parse_change_events(landing.messages(), entity).select(
            "source_ts_ms", "processing_latency_ms"
        )
        for entity in ENTITIES
    )
    return timeliness.heartbeat_gaps(parse_heartbeats(landing.heartbeats()), changes)


def late_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order events that reach Bronze but are too late for the five-minute metrics stream."""
    landing = Landing(spark, data_dir)
    events = parse_change_events(landing.messages(), ORDERS)
    return timeliness.late_order_events(events, parse_heartbeats(landing.heartbeats()))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with a mismatched total, a line count outside 1-6, or a duplicate product."""
    tables = load_landing_tables(spark, data_dir)
    return orders.reconcile_order_totals(
        tables["orders_current"], tables["order_items_current"]
    )


def profile_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the current data by order status, lines per order and quantity per line."""
    tables = load_landing_tables(spark, data_dir)
    return orders.profile_distributions(
        tables["orders_current"], tables["order_items_current"]
    )


def reconcile_realtime_with_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the real-time new-order metrics with the current order fact table, by day."""
    return orders.reconcile_realtime_with_gold(Landing(spark, data_dir).log(ORDERS))
