"""Streaming jobs that process all available messages in a landing directory and then stop.

Each job takes the store path as `out`, defaulting to a scratch directory. Rerunning a job with the
same `out` resumes from its checkpoint. Results are read back from the output tables.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillstream.maintenance.merge import read_current_state, initialize_state
from tillstream.plans.bronze import import_logs, read_bronze
from tillstream.plans.models import Tables
from tillstream.sources.landing import Landing
from tillstream.sources.topics import get_change_topic
from tillstream.storage.scratch import materialize
from tillstream.storage.store import Store
from tillstream.streaming import ingest, order_metrics
from tillstream.streaming.alignment import has_started, start_order_metrics
from tillstream.streaming.backlog import BACKLOG_DIR, split_backlog
from tillstream.streaming.category_revenue import (
    read_category_revenue,
    start_category_revenue,
)
from tillstream.streaming.ingest_reports import build_resume_report, compute_sink_totals
from tillstream.streaming.order_lines import read_order_lines, start_order_lines
from tillstream.streaming.redeliveries import read_changes, start_change_deduplication
from tillstream.streaming.replay import ReplayInbox
from tillstream.streaming.sinks import await_all
from tillstream.streaming.stalled_orders import read_alerts, start_stalled_order_alerts
from tillstream.streaming.status_history import (
    read_history,
    seed_history,
    start_status_history,
)
from tillstream.streaming.upsert import start_upsert

DAILY_DELIVERY_TIME = timedelta(hours=18, minutes=7)


def bronze_customers_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Stream customer messages into their flat, typed, append-only Bronze log."""
    return _ingest(CUSTOMERS, spark, data_dir, out, strict)


def bronze_products_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Stream product messages into their flat, typed, append-only Bronze log."""
    return _ingest(PRODUCTS, spark, data_dir, out, strict)


def bronze_orders_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Stream order messages into their flat, typed, append-only Bronze log."""
    return _ingest(ORDERS, spark, data_dir, out, strict)


def bronze_order_items_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Stream order-item messages into their Bronze log, adding each line's amount."""
    return _ingest(ORDER_ITEMS, spark, data_dir, out, strict)


def realtime_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the four Bronze logs and the five-minute metrics, and return daily totals per sink."""
    feed = Landing(spark, data_dir).feed()
    store = Store(spark, out)
    await_all(*ingest.start_realtime_outputs(feed, store, strict))
    return compute_sink_totals(store)


def bronze_resume_from_offsets(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Import the landed logs, resume ingestion after their offsets, and report per partition."""
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    import_logs(store, landing.logs())
    await_all(*ingest.start_bronze_logs(landing.feed(), store))
    saved_offsets = {
        entity: ingest.starting_offsets(store, entity) for entity in ENTITIES
    }
    return build_resume_report(store.latest(), landing.messages(), saved_offsets)


def unreadable_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Route messages that cannot be decoded to a dead-letter table, with the rejection reason."""
    feed = Landing(spark, data_dir).feed()
    store = Store(spark, out)
    await_all(ingest.start_dead_letter_routing(feed, store))
    return ingest.read_dead_letters(store.latest())


def order_metrics_5m_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream new order counts, revenue and distinct customers per closed five-minute window."""
    feed = Landing(spark, data_dir).feed()
    store = Store(spark, out)
    await_all(*start_order_metrics(feed, store))
    return order_metrics.read_order_metrics(store)


def order_metrics_5m_restart(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    delivery_time: timedelta = DAILY_DELIVERY_TIME,
) -> DataFrame:
    """Run the metrics stream once per daily delivery, stopping between runs.

    Open windows carry over to the next run, and late events for closed windows are dropped.
    """
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    orders = landing.messages().where(
        col("kafka_topic") == get_change_topic(spark, ORDERS)
    )
    inbox = ReplayInbox(store)
    for _ in inbox.daily(orders, landing.heartbeats(), delivery_time):
        await_all(*start_order_metrics(inbox.feed, store))
    return order_metrics.read_order_metrics(store)


def order_metrics_idle_sources(
    spark: SparkSession, data_dir: str, out: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    """Process a throttled order backlog without heartbeats closing its windows prematurely.

    Heartbeats are read unthrottled and buffered by the alignment query. They close the remaining
    windows once the backlog is drained. Orders are split into files in arrival order, so throttling
    also applies to a single-file backlog. A store that started on the landed files keeps using them.
    """
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    feed = landing.feed(files_per_batch)
    if store.files.exists(BACKLOG_DIR) or not has_started(store):
        orders = landing.messages().where(
            col("kafka_topic") == get_change_topic(spark, ORDERS)
        )
        feed = replace(feed, changes_path=split_backlog(orders, store))
    await_all(*start_order_metrics(feed, store))
    return order_metrics.read_order_metrics(store)


def order_metrics_5m_backfill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill the five-minute metrics from the full order log, including late events."""
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    metrics = order_metrics.compute_metrics_from_log(landing.log(ORDERS))
    saved_metrics = store.save(
        "order_metrics_5m_history", metrics, order_metrics.WINDOW_LAYOUT
    )
    return saved_metrics.select(metrics.columns)


def order_items_stream_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Initialize the order items' current state and upsert changes from their CDC topic."""
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    initialize_state(store, landing.log(ORDER_ITEMS), ORDER_ITEMS)
    await_all(start_upsert(landing.feed(), store, ORDER_ITEMS))
    current_state = read_current_state(store.latest(), ORDER_ITEMS)
    return current_state.select(
        *ORDER_ITEMS.business_columns, "latest_cdc_event_id", "last_changed_at"
    )


def status_history_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Seed the order status history and update it incrementally from the order topic."""
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    seed_history(store, landing.log(ORDERS))
    await_all(start_status_history(landing.feed(), store))
    return read_history(store.latest())


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate CDC events, including those redelivered under a new offset."""
    feed = Landing(spark, data_dir).feed()
    store = Store(spark, out)
    await_all(start_change_deduplication(feed, store))
    return read_changes(store.latest())


def new_order_lines_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join new items to their new orders across the two topics."""
    feed = Landing(spark, data_dir).feed()
    store = Store(spark, out)
    await_all(start_order_lines(feed, store))
    return read_order_lines(store.latest())


def category_revenue_5m_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain line counts, units and revenue per product category and five-minute window."""
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    products = Tables(landing.log)["dim_products"].select(
        "product_id", "product_category"
    )
    categories = materialize(products)
    await_all(start_category_revenue(landing.feed(), store, lambda: categories))
    return read_category_revenue(store.latest())


def stalled_order_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit an alert for each new order that is still in placed status after six hours."""
    feed = Landing(spark, data_dir).feed()
    store = Store(spark, out)
    await_all(start_stalled_order_alerts(feed, store))
    return read_alerts(store.latest())


def _ingest(
    entity: Entity, spark: SparkSession, data_dir: str, out: str | None, strict: bool
) -> DataFrame:
    feed = Landing(spark, data_dir).feed()
    store = Store(spark, out)
    await_all(ingest.start_bronze_ingest(feed, store, entity, strict))
    return read_bronze(store.latest(), entity)
