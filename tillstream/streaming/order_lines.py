"""Real-time order lines, built by joining the streams of item inserts and order inserts.

Either side can arrive arbitrarily late, so no watermark could safely evict stream-stream join
state. Inserts are instead buffered in two tables sorted by commit time. Matching rows are committed
within a minute of each other, so even a late batch scans only the minutes around its own commits.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.entities import ORDER_ITEMS, ORDERS
from tillstream.operators.unions import union_all
from tillstream.session import run_concurrently
from tillstream.sources.feeds import Feed
from tillstream.sources.messages import parse_change_events
from tillstream.storage.appended import AppendOnlyTable
from tillstream.storage.store import Draft, Release, Store
from tillstream.streaming.commit_times import (
    COMMIT_TIME_LAYOUT,
    COMMITTED_MS,
    make_commit_range_reader,
)
from tillstream.streaming.sinks import cached, publish_batches

COMMIT_TOLERANCE_MS = 60_000

NEW_ORDERS = AppendOnlyTable("new_orders", COMMIT_TIME_LAYOUT)
NEW_ITEMS = AppendOnlyTable("new_order_items", COMMIT_TIME_LAYOUT)
ORDER_LINES = AppendOnlyTable("new_order_lines", COMMIT_TIME_LAYOUT)

_ORDER_COLUMNS = ("order_event_id", "order_id", "customer_id", "ordered_at")
_LINE_COLUMNS = ("order_item_id", "product_id", "quantity", "line_amount")


def new_order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join each item to every insert of its order committed within one minute of the item.

    The two-minute range spans two time buckets. Adding the bucket to the join key means that a
    repeatedly inserted order is compared only with items in the same buckets.
    """
    bucket_ms = 2 * COMMIT_TOLERANCE_MS
    first_bucket = f"floor(({COMMITTED_MS} - {COMMIT_TOLERANCE_MS}) / {bucket_ms})"
    orders = orders.selectExpr(
        "*", f"explode(array({first_bucket}, {first_bucket} + 1)) AS slot"
    )
    items = items.withColumnRenamed(COMMITTED_MS, "added_ms")
    return (
        items.selectExpr("*", f"floor(added_ms / {bucket_ms}) AS slot")
        .join(orders, ["order_id", "slot"])
        .where(f"abs(added_ms - {COMMITTED_MS}) <= {COMMIT_TOLERANCE_MS}")
        .select("item_event_id", *_ORDER_COLUMNS, *_LINE_COLUMNS, COMMITTED_MS)
    )


def start_order_lines(
    feed: Feed, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Append each order-item match exactly once. Either side may arrive arbitrarily late."""
    commit_expr = f"source_ts_ms AS {COMMITTED_MS}"
    orders, items = (
        parse_change_events(feed.changes(entity), entity).where(
            "operation = 'c' AND order_id IS NOT NULL"
        )
        for entity in (ORDERS, ORDER_ITEMS)
    )
    column_renames = {"cdc_event_id": "order_event_id", "source_event_at": "ordered_at"}
    orders = orders.withColumnsRenamed(column_renames).selectExpr(
        *_ORDER_COLUMNS, commit_expr
    )
    items = items.selectExpr(
        "cdc_event_id AS item_event_id", "order_id", *_LINE_COLUMNS, commit_expr
    )
    store.declare(NEW_ORDERS.name, orders, COMMIT_TIME_LAYOUT)
    store.declare(NEW_ITEMS.name, items, COMMIT_TIME_LAYOUT)
    store.declare(ORDER_LINES.name, new_order_lines(orders, items), COMMIT_TIME_LAYOUT)

    def join_batch(draft: Draft, batch: DataFrame) -> None:
        with cached(batch):
            new_orders = batch.where("order_event_id IS NOT NULL").select(
                orders.columns
            )
            new_items = batch.where("item_event_id IS NOT NULL").select(items.columns)
            read_buffered = make_commit_range_reader(draft, batch, COMMIT_TOLERANCE_MS)
            matches = [
                new_order_lines(
                    read_buffered(NEW_ORDERS).unionByName(new_orders), new_items
                ),
                new_order_lines(new_orders, read_buffered(NEW_ITEMS)),
            ]
            outputs = {
                ORDER_LINES: union_all(matches),
                NEW_ORDERS: new_orders,
                NEW_ITEMS: new_items,
            }
            run_concurrently(
                store.spark, lambda table: table.append(draft, outputs[table]), outputs
            )

    return publish_batches(
        union_all([orders, items]), store, ORDER_LINES.name, join_batch, every
    )


def read_order_lines(release: Release) -> DataFrame:
    """Read the order lines joined so far."""
    return ORDER_LINES.read(release).drop(COMMITTED_MS, COMMIT_TIME_LAYOUT.partition_by)
