"""Streaming revenue per category and five-minute window, from items and the product dimension.

All metrics are additive, so each micro-batch is merged into the stored totals. No watermark is
needed: open windows are visible immediately, and late items still update their window.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.entities import ORDER_ITEMS
from tillstream.functions.aggregates import money_total, total
from tillstream.functions.times import time_bucket_start
from tillstream.operators.joins import lookup_join
from tillstream.sources.feeds import Feed
from tillstream.sources.messages import parse_change_events
from tillstream.storage.store import Draft, Release, Store
from tillstream.streaming.order_metrics import WINDOW, WINDOW_LAYOUT
from tillstream.streaming.sinks import cached, publish_batches

CATEGORY_REVENUE = "category_revenue_5m"


def compute_category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute totals per window and category, pre-aggregating by product to avoid join skew."""
    categories = products.select("product_id", "product_category")
    per_product = _aggregate_totals(lines, "product_id")
    return _aggregate_totals(
        lookup_join(per_product, categories, "product_id"), "product_category"
    )


def start_category_revenue(
    feed: Feed,
    store: Store,
    read_products: Callable[[], DataFrame],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start the revenue query. `read_products` supplies the product dimension for each batch."""
    layout = WINDOW_LAYOUT.in_place
    items = parse_change_events(feed.changes(ORDER_ITEMS), ORDER_ITEMS)
    lines = items.where("operation = 'c'").select(
        time_bucket_start("source_event_at", WINDOW).alias("window_start"),
        "product_id",
        lit(1).alias("line_count"),
        col("quantity").alias("units"),
        col("line_amount").alias("revenue"),
    )
    store.declare(
        CATEGORY_REVENUE, compute_category_revenue(lines, read_products()), layout
    )

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        with cached(compute_category_revenue(batch, read_products())) as batch_totals:
            days = layout.partitions_of(batch_totals)
            stored_totals = draft.read(CATEGORY_REVENUE, days).select(
                batch_totals.columns
            )
            updated_totals = _aggregate_totals(
                batch_totals.unionByName(stored_totals), "product_category"
            )
            draft.replace(CATEGORY_REVENUE, updated_totals, layout, days)

    return publish_batches(lines, store, CATEGORY_REVENUE, merge_batch, every)


def read_category_revenue(release: Release) -> DataFrame:
    """Read the current totals per window and category."""
    return release.read(CATEGORY_REVENUE).drop(WINDOW_LAYOUT.partition_by)


def _aggregate_totals(df: DataFrame, group_key: str) -> DataFrame:
    return df.groupBy("window_start", group_key).agg(
        total("line_count").alias("line_count"),
        total("units").alias("units"),
        money_total("revenue").alias("revenue"),
    )
