"""Event-time alignment for streaming order metrics from a feed that may be throttled.

With a single watermark across all inputs, recent heartbeats or one fast partition would close
windows that still have events in the backlog. With a watermark per input, an idle input would keep
every window open, since Spark has no idle timeout. Throttled feeds therefore use two queries. The
alignment query buffers events that are ahead of the slowest active order partition, until the order
stream has been idle for a minute. The metrics query aggregates the aligned events into windows.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.feeds import Feed
from tillstream.storage.store import Draft, Store
from tillstream.streaming.order_metrics import (
    ORDER_METRICS,
    read_metric_event_stream,
    write_window_metrics,
)
from tillstream.streaming.sinks import await_all, cached, publish_batches

IDLE_TIMEOUT = timedelta(minutes=1)

_BUFFERED_EVENTS_TABLE = "held_events"
_ALIGNED_EVENTS_TABLE = "aligned_events"
_PROGRESS_TABLE = "alignment_progress"
_ALIGNMENT_STREAM = "alignment"
_RELEASED_EVENTS = "released_events"


def has_started(store: Store) -> bool:
    """Return whether the metrics stream has run on this store, with or without alignment."""
    return _BUFFERED_EVENTS_TABLE in store.latest() or store.files.exists(ORDER_METRICS)


def start_order_metrics(
    feed: Feed, store: Store, strict: bool = False, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Start the order metrics queries. Throttling the feed does not affect the results.

    The checkpoint pins a store to its initial query topology. A store that started with alignment
    keeps using it, and one that started without it keeps reading orders unthrottled.
    """
    is_new = not store.files.exists(ORDER_METRICS)
    if not (
        _BUFFERED_EVENTS_TABLE in store.latest()
        or is_new
        and feed != feed.unthrottled()
    ):
        return [
            write_window_metrics(
                read_metric_event_stream(feed.unthrottled(), strict), store, every
            )
        ]
    alignment_query = start_alignment(feed, store, strict, every)
    if every is None:
        await_all(alignment_query)
        _flush_buffered_events(store)
    return [alignment_query, start_aligned_metrics(store, every)]


def start_alignment(
    feed: Feed,
    store: Store,
    strict: bool = False,
    every: timedelta | None = None,
    idle_timeout: timedelta = IDLE_TIMEOUT,
) -> StreamingQuery:
    """Start the query that aligns all inputs to the order stream's event time."""
    events = read_metric_event_stream(feed, strict)
    store.declare(_BUFFERED_EVENTS_TABLE, events)
    store.files.make_folder(_ALIGNED_EVENTS_TABLE)
    _move_released_events(store)
    return publish_batches(
        events, store, _ALIGNED_EVENTS_TABLE, partial(_align_batch, idle_timeout), every
    )


def start_aligned_metrics(
    store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start the query that computes windowed metrics from the store's aligned events."""
    reader = store.spark.readStream.schema(store.read(_BUFFERED_EVENTS_TABLE).schema)
    return write_window_metrics(
        reader.parquet(store.files.url(f"{_ALIGNED_EVENTS_TABLE}/*")), store, every
    )


def _align_batch(idle_timeout: timedelta, draft: Draft, batch: DataFrame) -> None:
    with cached(batch):
        _record_progress(draft, batch)
        is_idle = col("clock") - col("active_at") >= idle_timeout / timedelta(
            milliseconds=1
        )
        frontier_ms = greatest("orders", when(is_idle, col("clock")), lit(0))
        frontier = draft.read(_PROGRESS_TABLE).select(frontier_ms.alias("frontier"))
        pending = batch.unionByName(draft.read(_BUFFERED_EVENTS_TABLE)).crossJoin(
            broadcast(frontier)
        )
        is_ready = unix_millis("source_event_at") <= col("frontier")
        draft.replace(_BUFFERED_EVENTS_TABLE, pending.where(~is_ready).drop("frontier"))
        batch_number = draft.notes.get(_ALIGNMENT_STREAM, {}).get("batches", 0) + 1
        draft.notes[_ALIGNMENT_STREAM] = {"batches": batch_number}

        # Idempotent: a replayed batch gets the same number, so its target folder already exists.
        files = draft.store.files
        staging_dir = f"_{_ALIGNED_EVENTS_TABLE}/{uuid4().hex}"
        pending.where(is_ready).drop("frontier").write.parquet(files.url(staging_dir))
        files.move(staging_dir, f"{_ALIGNED_EVENTS_TABLE}/{batch_number}")


def _record_progress(draft: Draft, batch: DataFrame) -> None:
    """Update the single-row table that tracks event-time progress, in epoch milliseconds.

    `orders` is the event time that all active order partitions have reached. `clock` is the latest
    heartbeat time. `active_at` is the value of `clock` at the last batch that contained an order,
    falling back to its first observed value.
    """
    by_input = batch.groupBy("is_heartbeat", "kafka_partition")
    batch_progress = by_input.agg(
        expr("unix_millis(max(source_event_at)) AS newest")
    ).selectExpr(
        "min(newest) FILTER (WHERE NOT is_heartbeat) AS orders",
        "max(newest) FILTER (WHERE is_heartbeat) AS clock",
        "CAST(NULL AS bigint) AS active_at",
    )
    progress_rows = batch_progress.withColumn("is_active", isnotnull("orders"))
    if _PROGRESS_TABLE in draft:
        progress_rows = progress_rows.unionByName(
            draft.read(_PROGRESS_TABLE), allowMissingColumns=True
        )
    progress = progress_rows.agg(
        expr("max(orders) AS orders"),
        expr("max(clock) AS clock"),
        expr(
            "if(any(is_active), max(clock), nvl(max(active_at), max(clock))) AS active_at"
        ),
    )
    draft.replace(_PROGRESS_TABLE, progress)


def _flush_buffered_events(store: Store) -> None:
    """Flush the buffer once the backlog is drained, recording its folders for crash recovery."""
    draft = store.draft()
    draft.notes[_RELEASED_EVENTS] = list(draft.table(_BUFFERED_EVENTS_TABLE).folders)
    draft.drop_folders(_BUFFERED_EVENTS_TABLE, draft.notes[_RELEASED_EVENTS])
    draft.publish()
    _move_released_events(store)


def _move_released_events(store: Store) -> None:
    for folder in filter(
        store.files.exists, store.latest().notes.get(_RELEASED_EVENTS, ())
    ):
        store.files.move(folder, f"{_ALIGNED_EVENTS_TABLE}/{folder.rpartition('=')[2]}")
