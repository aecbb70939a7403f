"""Event-time audits: capture outages and late order events dropped by the real-time metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillstream.functions.times import time_bucket_index, time_bucket_start
from tillstream.operators.joins import lookup_join
from tillstream.operators.sequences import (
    with_preceding_aggregates,
    max_before,
    with_slice,
)
from tillstream.operators.unions import union_all
from tillstream.storage.scratch import materialize
from tillstream.streaming.order_metrics import WATERMARK_DELAY, WINDOW
from tillstream.streaming.sinks import LIVE_TRIGGER_INTERVAL

OUTAGE_THRESHOLD = timedelta(minutes=1)

_MILLISECONDS_PER_SLICE = 600_000
_SLOTS_PER_SLICE = 10_000


def heartbeat_gaps(
    heartbeats: DataFrame, changes: DataFrame, threshold: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find heartbeat gaps longer than `threshold` and count changes committed strictly inside.

    To avoid a range join, both inputs are unioned and aggregated per millisecond, and each
    millisecond is tagged with the latest preceding heartbeat.
    """
    timeline_inputs = [
        heartbeats.selectExpr("ts_ms", "ts_ms AS beat_ms"),
        changes.selectExpr("source_ts_ms AS ts_ms", "processing_latency_ms"),
    ]
    timeline = (
        union_all(timeline_inputs)
        .groupBy("ts_ms")
        .agg(
            F.max("beat_ms").alias("beat_ms"),
            count("*").alias("changes"),
            F.max("processing_latency_ms").alias("latency_ms"),
        )
    )
    sliced_timeline = with_slice(
        materialize(timeline), "ts_ms", _MILLISECONDS_PER_SLICE
    )
    return (
        with_preceding_aggregates(
            sliced_timeline, [], ["ts_ms"], start_ms=max_before("beat_ms")
        )
        .groupBy("start_ms")
        .agg(
            expr("max(beat_ms) AS end_ms"),
            expr("sum(if(beat_ms IS NULL, changes, 0)) AS changes_in_gap"),
            expr("max(if(beat_ms IS NULL, latency_ms, NULL)) AS max_latency_ms"),
        )
        .where(f"end_ms - start_ms > {threshold // timedelta(milliseconds=1)}")
        .selectExpr(
            "timestamp_millis(start_ms) AS gap_start",
            "timestamp_millis(end_ms) AS gap_end",
            "end_ms - start_ms AS gap_ms",
            "changes_in_gap",
            "max_latency_ms",
        )
    )


def late_order_events(order_events: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Return the parsed order events that arrived after the watermark had closed their window.

    The streaming job reads in 15-second micro-batches. Each batch's watermark is the maximum
    event time of all earlier batches minus 30 seconds.
    """
    time_cols = [
        "source_event_at",
        time_bucket_index("kafka_timestamp", LIVE_TRIGGER_INTERVAL).alias("slot"),
    ]
    order_cols = ["cdc_event_id", "order_id", "operation"]
    events = materialize(
        union_all(
            [
                order_events.select(*order_cols, "total_amount", *time_cols),
                heartbeats.select(time_cols),
            ]
        )
    )
    micro_batches = events.groupBy("slot").agg(F.max("source_event_at").alias("newest"))
    watermarks = with_preceding_aggregates(
        with_slice(micro_batches, "slot", _SLOTS_PER_SLICE),
        [],
        ["slot"],
        seen=max_before("newest"),
    ).select("slot", (col("seen") - WATERMARK_DELAY).alias("watermark_at"))
    return (
        lookup_join(
            events.where("cdc_event_id IS NOT NULL"), watermarks, "slot", "inner"
        )
        .withColumn("window_end", time_bucket_start("source_event_at", WINDOW) + WINDOW)
        .where("window_end <= watermark_at")
        .selectExpr(
            *order_cols,
            "source_event_at",
            "window_end",
            "watermark_at",
            "if(operation = 'c', total_amount, 0) AS missed_revenue",
        )
    )
