"""Alerts for new orders that have not progressed within six hours.

The job's state is stored in three tables, updated atomically with each micro-batch:

* `order_signals`: the first insert and first and last progress times per order and six-hour bucket;
* `pending_orders`: orders that are not yet due, partitioned by deadline hour;
* `stalled_order_alerts`: the output.

Unlike keyed state in a single task, signals are pre-aggregated, so an order with millions of
messages takes only a few rows. Signals are retained, so late or duplicate inserts are also handled
correctly. Each batch only appends, and reads just the due hourly partitions and the signals in the
ID ranges of the due orders.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.entities import ORDERS
from tillstream.functions.codes import normalize_order_status
from tillstream.functions.times import time_bucket_index
from tillstream.operators.pruning import build_range_filter
from tillstream.operators.unions import union_all
from tillstream.sources.feeds import Feed
from tillstream.sources.messages import parse_change_events, parse_heartbeats
from tillstream.storage.appended import AppendOnlyTable
from tillstream.storage.layout import Layout
from tillstream.storage.store import Draft, Release, Store
from tillstream.streaming.order_metrics import WATERMARK_DELAY
from tillstream.streaming.sinks import cached, publish_batches

STALL_TIMEOUT = timedelta(hours=6)

_WATERMARK_KEY = "stalled_orders_horizon_ms"
_MILLISECOND = timedelta(milliseconds=1)
_HOUR_MS = timedelta(hours=1) // _MILLISECOND
_DUE_MS_SQL = f"placement.at_ms + {STALL_TIMEOUT // _MILLISECOND}"
_ORDER_ID_LAYOUT = Layout(cluster_by=("order_id",))


def _merge_signals(signals: DataFrame) -> DataFrame:
    return signals.groupBy("order_id", "block").agg(
        F.min("placement").alias("placement"),
        F.min("first_progress_ms").alias("first_progress_ms"),
        F.max("last_progress_ms").alias("last_progress_ms"),
        F.max("newest_ms").alias("newest_ms"),
    )


SIGNALS = AppendOnlyTable("order_signals", _ORDER_ID_LAYOUT, _merge_signals)
PENDING = AppendOnlyTable(
    "pending_orders",
    Layout("due_hour", ("due_ms",), lambda: floor(col("due_ms") / _HOUR_MS)),
)
ALERTS = AppendOnlyTable("stalled_order_alerts", _ORDER_ID_LAYOUT)


def start_stalled_order_alerts(
    feed: Feed, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Append one alert per stalled order. Heartbeats advance the watermark if no orders arrive."""
    is_progress = expr("operation = 'd'") | (
        normalize_order_status("status") != "PLACED"
    )
    placement_sql = """
        if(operation = 'c',
           struct(source_ts_ms AS at_ms, kafka_offset, kafka_partition, customer_id, total_amount),
           NULL)"""
    orders = parse_change_events(feed.changes(ORDERS), ORDERS).select(
        "order_id",
        "source_event_at",
        expr(f"{placement_sql} AS placement"),
        when(is_progress, col("source_ts_ms")).alias("progress_ms"),
    )
    events = union_all(
        [orders, parse_heartbeats(feed.heartbeats()).select("source_event_at")]
    )
    store.declare(ALERTS.name, _build_alerts(orders))
    return publish_batches(events, store, ALERTS.name, _detect_stalled_orders, every)


def read_alerts(release: Release) -> DataFrame:
    """Return all alerts raised so far. Alerts are not retracted if an order later progresses."""
    return ALERTS.read(release)


def _detect_stalled_orders(draft: Draft, batch: DataFrame) -> None:
    with cached(_extract_signals(batch)) as signals:
        (max_event_ms,) = signals.agg(F.max("newest_ms")).first()
        if max_event_ms is None:
            return
        SIGNALS.append(draft, signals.where("order_id IS NOT NULL"))
        due_orders = _advance_watermark(
            draft,
            _compute_deadlines(signals),
            max_event_ms - WATERMARK_DELAY // _MILLISECOND,
        )
        range_filter = build_range_filter(due_orders, "order_id")
        candidates = due_orders.join(
            draft.read(ALERTS.name).where(range_filter), "order_id", "left_anti"
        )
        candidate_signals = (
            draft.read(SIGNALS.name)
            .where(range_filter)
            .join(candidates, "order_id", "left_semi")
        )
        ALERTS.append(draft, _build_alerts(_find_stalled_orders(candidate_signals)))


def _advance_watermark(
    draft: Draft, deadlines: DataFrame, batch_watermark_ms: int
) -> DataFrame:
    """Advance the watermark, store pending deadlines, and return the IDs of orders now due."""
    prev_watermark_ms = draft.notes.get(_WATERMARK_KEY, batch_watermark_ms)
    watermark_ms = draft.notes[_WATERMARK_KEY] = max(
        prev_watermark_ms, batch_watermark_ms
    )
    is_due = col("due_ms") < watermark_ms
    PENDING.append(draft, deadlines.where(~is_due))

    watermark_hour = watermark_ms // _HOUR_MS
    due_hours = {
        hour for hour in draft.partitions(PENDING.name) if int(hour) <= watermark_hour
    }
    pending_orders = draft.read(PENDING.name, due_hours).where(
        col("due_ms") >= prev_watermark_ms
    )
    draft.drop_partitions(PENDING.name, due_hours - {str(watermark_hour)})
    return union_all([pending_orders, deadlines]).where(is_due).select("order_id")


def _extract_signals(events: DataFrame) -> DataFrame:
    """Aggregate events into signals per order and six-hour bucket.

    The timeout window after an insert spans the end of one bucket and the start of the next. If it
    contains any progress event, it contains the earlier bucket's last or the later bucket's first.
    """
    signal_columns = {
        "block": time_bucket_index("source_event_at", STALL_TIMEOUT),
        "first_progress_ms": col("progress_ms"),
        "last_progress_ms": col("progress_ms"),
        "newest_ms": unix_millis("source_event_at"),
    }
    return _merge_signals(events.withColumns(signal_columns))


def _compute_deadlines(signals: DataFrame) -> DataFrame:
    return signals.where("placement IS NOT NULL").selectExpr(
        "order_id", f"{_DUE_MS_SQL} AS due_ms"
    )


def _find_stalled_orders(signals: DataFrame) -> DataFrame:
    in_window_sql = f"BETWEEN placement.at_ms AND {_DUE_MS_SQL}"
    return (
        signals.withColumn(
            "placement", F.min("placement").over(Window.partitionBy("order_id"))
        )
        .groupBy("order_id", "placement")
        .agg(
            expr(
                f"any(first_progress_ms {in_window_sql} OR last_progress_ms {in_window_sql}) AS moved_on"
            )
        )
        .where("moved_on IS NOT TRUE")
    )


def _build_alerts(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "order_id",
        "placement.customer_id",
        "placement.total_amount",
        "timestamp_millis(placement.at_ms) AS placed_at",
        f"timestamp_millis({_DUE_MS_SQL}) AS due_at",
    )
