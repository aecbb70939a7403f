"""New-order metrics per five-minute commit-time window, streamed or backfilled from the log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from tillstream.entities import ORDERS
from tillstream.functions.times import format_interval
from tillstream.operators.unions import union_all
from tillstream.plans.bronze import without_repeats
from tillstream.sources.feeds import Feed
from tillstream.sources.messages import parse_change_events, parse_heartbeats
from tillstream.storage.layout import partition_by_day
from tillstream.storage.store import Store
from tillstream.streaming.sinks import append_files, read_files

WINDOW = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(seconds=30)

ORDER_METRICS = "order_metrics_5m"
WINDOW_LAYOUT = partition_by_day("window_day", "window_start", ("window_start",))

_COLUMNS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "order_count": "bigint",
    "gross_revenue": "decimal(31,2)",
    "average_order_value": "decimal(31,2)",
    "unique_customers": "bigint",
    "watermark_advanced_at": "timestamp",
    "metric_generated_at": "timestamp",
}
_ORDER_COLUMNS = (
    "source_event_at",
    "operation",
    "customer_id",
    "total_amount",
    "kafka_partition",
)


def build_order_metric_events(
    orders: DataFrame, heartbeats: DataFrame | None = None
) -> DataFrame:
    """Union typed order events with heartbeats, adding an `is_heartbeat` flag."""
    events = [orders.selectExpr(*_ORDER_COLUMNS, "false AS is_heartbeat")]
    if heartbeats is not None:
        events.append(heartbeats.selectExpr("source_event_at", "true AS is_heartbeat"))
    return union_all(events)


def read_metric_event_stream(feed: Feed, strict: bool = False) -> DataFrame:
    """Read the order and heartbeat streams and combine them with `build_order_metric_events`."""
    orders = parse_change_events(feed.changes(ORDERS), ORDERS, strict)
    return build_order_metric_events(orders, parse_heartbeats(feed.heartbeats()))


def order_metrics_5m(events: DataFrame) -> DataFrame:
    """Return one row per window with any event. Only inserts are counted, with no retractions.

    Streaming does not support distinct counts, and collecting a set of customers per window would
    create one huge state row. Pre-aggregating by customer is exact and spreads a window over tasks.
    """
    per_customer = events.groupBy(
        window("source_event_at", format_interval(WINDOW)),
        expr("if(operation = 'c', customer_id, NULL) AS customer"),
    ).agg(
        expr("count_if(operation = 'c') AS orders"),
        expr("count_if(operation = 'c' AND total_amount IS NOT NULL) AS priced_orders"),
        expr("sum(if(operation = 'c', total_amount, 0)) AS revenue"),
        expr("max(if(is_heartbeat, source_event_at, NULL)) AS heartbeat_at"),
    )
    # Dividing a maximum-precision decimal yields scale 6; the final cast rounds it to scale 2.
    avg_expr = "try_divide(CAST(sum(revenue) AS decimal(38,2)), sum(priced_orders))"
    return (
        per_customer.groupBy("window")
        .agg(
            expr("sum(orders) AS order_count"),
            expr("CAST(sum(revenue) AS decimal(31,2)) AS gross_revenue"),
            expr(f"CAST({avg_expr} AS decimal(31,2)) AS average_order_value"),
            expr("count(customer) AS unique_customers"),
            expr("max(heartbeat_at) AS watermark_advanced_at"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
            "current_timestamp() AS metric_generated_at",
        )
    )


def write_window_metrics(
    events: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Append each window once, when event time has advanced 30 seconds past its end.

    Orders and heartbeats share one watermark, so either can close windows while the other is
    idle. For a throttled order stream, see `tillstream.streaming.alignment`.
    """
    watermarked = events.withWatermark(
        "source_event_at", format_interval(WATERMARK_DELAY)
    )
    return append_files(
        order_metrics_5m(watermarked), store, ORDER_METRICS, WINDOW_LAYOUT, every
    )


def read_order_metrics(store: Store) -> DataFrame:
    """Read the metrics for all closed windows."""
    return read_files(store, ORDER_METRICS, _COLUMNS)


def compute_metrics_from_log(log: DataFrame) -> DataFrame:
    """Compute windowed metrics from a full Bronze log, including late events but not duplicates."""
    events = log.select("cdc_event_id", *_ORDER_COLUMNS)
    # Non-inserts only ensure that their window has a row, so they skip the deduplication shuffle.
    inserts = without_repeats(events.where("operation = 'c'"))
    order_events = inserts.unionByName(events.where("operation != 'c'"))
    metrics = order_metrics_5m(build_order_metric_events(order_events))
    return metrics.drop("watermark_advanced_at", "metric_generated_at")
