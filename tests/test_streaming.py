"""Tests for stream stops, restarts, replays and late data. Malformed messages are synthetic."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import START, at, rows
from tillstream.entities import ORDER_ITEMS, ORDERS
from tillstream.session import CLUSTER_DEFAULTS, run_concurrently
from tillstream.sources.feeds import FolderFeed
from tillstream.sources.landing import Landing
from tillstream.storage.store import Store
from tillstream.streaming import jobs
from tillstream.streaming.alignment import (
    start_aligned_metrics,
    start_alignment,
    start_order_metrics,
)
from tillstream.streaming.ingest import (
    read_dead_letters,
    start_bronze_ingest,
    start_realtime_outputs,
)
from tillstream.streaming.order_metrics import read_order_metrics
from tillstream.streaming.sinks import await_all
from tillstream.streaming.stalled_orders import PENDING
from tillstream.streaming.status_history import HISTORY

WINDOW_COUNTS = ("window_start", "order_count", "unique_customers")


def add_order(shop, order_id, committed_at, **overrides):
    defaults = {"customer_id": 1, "status": "PLACED", "total_amount": "10.00"}
    shop.message(ORDERS, "c", committed_at, order_id=order_id, **defaults | overrides)


def delete_last_checkpoint_commit(store_path):
    """Make Spark replay each query's last batch, simulating a crash just before its commit."""
    for commits_dir in Path(store_path).glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_windows_span_restarts_and_are_finalized_by_heartbeats(spark, shop, store):
    def run_stream():
        return jobs.order_metrics_5m_stream(spark, shop.write(), store.path)

    add_order(shop, 1, at(minutes=1))
    shop.heartbeat(at(minutes=5, seconds=29.999))
    assert rows(run_stream()) == []

    add_order(shop, 2, at(minutes=2), total_amount="0.01")
    shop.heartbeat(at(minutes=10, seconds=30))
    extra_columns = ("gross_revenue", "average_order_value", "watermark_advanced_at")
    closed_windows = rows(run_stream(), *WINDOW_COUNTS, *extra_columns)
    assert closed_windows == [
        (START, 2, 1, Decimal("10.01"), Decimal("5.01"), None),
        (at(minutes=5), 0, 0, 0, None, at(minutes=5, seconds=29.999)),
    ]

    add_order(shop, 3, at(minutes=4))
    add_order(shop, 4, at(minutes=10), total_amount=None)
    shop.heartbeat(at(minutes=16))
    delete_last_checkpoint_commit(store.path)
    third_window = (at(minutes=10), 1, 1, 0, None, at(minutes=10, seconds=30))
    assert rows(run_stream(), *WINDOW_COUNTS, *extra_columns) == [
        *closed_windows,
        third_window,
    ]
    assert (Path(store.path) / "order_metrics_5m" / "window_day=2024-04-05").is_dir()


def test_average_order_value_is_rounded_to_six_then_two_decimals(spark, shop):
    for order_id in range(10_001):
        amount = Decimal("50.00" if order_id == 0 else "0.00")
        shop.event(ORDERS, "c", START, order_id=order_id, total_amount=amount)
    windows = jobs.order_metrics_5m_backfill(spark, shop.write())
    assert rows(windows, "average_order_value") == [(Decimal("0.01"),)]


def test_heartbeats_are_deferred_by_backlog_but_not_by_idle_topic(spark, shop, store):
    paths = [
        str(shop.folder / f"{name}_messages.parquet")
        for name in ("change", "heartbeat")
    ]
    feed = FolderFeed(spark, *paths, change_files_per_batch=1)

    def process_pending_messages():
        shop.write()
        delete_last_checkpoint_commit(store.path)
        await_all(start_alignment(feed, store))
        await_all(start_aligned_metrics(store))
        return rows(read_order_metrics(store), *WINDOW_COUNTS)

    shop.heartbeat(at(minutes=60))
    add_order(shop, 1, at(minutes=1))
    assert process_pending_messages() == []
    shop.heartbeat(at(minutes=62))
    add_order(shop, 2, at(minutes=2), customer_id=2)
    add_order(shop, 3, at(minutes=7))
    assert process_pending_messages() == [(START, 2, 2)]
    shop.heartbeat(at(minutes=62, seconds=30))
    assert process_pending_messages() == [(START, 2, 2)]
    shop.heartbeat(at(minutes=63))
    assert process_pending_messages() == [(START, 2, 2), (at(minutes=5), 1, 1)]


def test_recent_heartbeats_do_not_drop_backlogged_orders(spark, shop):
    for day in (0, 1):
        add_order(shop, day, at(days=day))
        shop.heartbeat(at(days=day))
    shop.heartbeat(at(days=1, minutes=6))
    windows = jobs.order_metrics_idle_sources(spark, shop.write())
    assert rows(windows, *WINDOW_COUNTS) == [(START, 1, 1), (at(days=1), 1, 1)]


def test_single_file_backlog_is_rate_limited_in_arrival_order(spark, shop, store):
    event_times = [at(minutes=5 * i) for i in range(4)]
    for order_id, event_time in enumerate(event_times):
        add_order(shop, order_id, event_time)
    shop.heartbeat(at(hours=1))
    windows = jobs.order_metrics_idle_sources(spark, shop.write(), store.path)
    assert rows(windows, *WINDOW_COUNTS) == [
        (event_time, 1, 1) for event_time in event_times
    ]
    for i, event_time in enumerate(event_times, 1):
        aligned_events = spark.read.parquet(store.files.url(f"aligned_events/{i}"))
        assert rows(aligned_events, "source_event_at") == [(event_time,)]


def test_rate_limit_does_not_affect_window_results(spark, shop, tmp_path):
    for order_id in range(6):
        add_order(shop, order_id, at(minutes=3 * order_id))
        shop.write()
    shop.heartbeat(at(hours=1))
    landing = Landing(spark, shop.write())

    def compute_windows(rate):
        store = Store(spark, str(tmp_path / f"rate-{rate}"))
        await_all(*start_realtime_outputs(landing.feed(rate), store))
        return rows(read_order_metrics(store), "window_start", "order_count")

    expected = [
        (START, 2),
        (at(minutes=5), 2),
        (at(minutes=10), 1),
        (at(minutes=15), 1),
    ]
    assert run_concurrently(spark, compute_windows, [1, None]) == [expected, expected]

    add_order(shop, 9, at(hours=1))
    shop.heartbeat(at(hours=2))
    shop.write()
    for initial_rate, rate in [(1, None), (None, 1)]:
        store = Store(spark, str(tmp_path / f"rate-{initial_rate}"))
        await_all(*start_order_metrics(landing.feed(rate), store))
        assert rows(read_order_metrics(store), *WINDOW_COUNTS)[4:] == [
            (at(hours=1), 1, 1)
        ]


def test_live_rate_limited_stream_waits_for_slowest_partition(spark, shop, store):
    feed = Landing(spark, shop.write()).feed(files_per_batch=1)
    queries = start_order_metrics(feed, store, every=timedelta(milliseconds=100))

    def process_pending_messages():
        shop.write()
        for query in queries:
            query.processAllAvailable()
        return rows(read_order_metrics(store), "window_start", "order_count")

    try:
        for minutes in (1, 2):
            add_order(shop, 1, at(minutes=minutes))
            add_order(shop, 2, at(minutes=20 + minutes), place={"kafka_partition": 1})
            shop.heartbeat(at(hours=1, minutes=minutes))
            assert process_pending_messages() == []
        shop.heartbeat(at(hours=1, minutes=3))
        assert process_pending_messages() == [(START, 2), (at(minutes=20), 2)]
    finally:
        for query in queries:
            query.stop()


def test_open_windows_recover_from_cluster_state_store_after_restart(
    spark, configure, shop, store
):
    configure(CLUSTER_DEFAULTS)
    for order_id, minutes in enumerate([1, 6]):
        add_order(shop, order_id, START)
        shop.heartbeat(at(minutes=minutes))
        windows = jobs.order_metrics_5m_stream(spark, shop.write(), store.path)
    assert rows(windows, *WINDOW_COUNTS) == [(START, 2, 1)]
    assert list(Path(store.path).glob("_checkpoints/*/state/*/*/*.changelog"))


def test_items_join_to_orders_regardless_of_lateness_or_age(spark, shop, store):
    old_timestamp = at(days=-20_000)
    for order_id, committed_at in enumerate(
        [old_timestamp, at(seconds=-1), at(days=30)]
    ):
        add_order(shop, order_id, committed_at)
    shop.message(ORDER_ITEMS, "c", at(days=30), order_item_id=12, order_id=2)
    jobs.new_order_lines_stream(spark, shop.write(), store.path)
    shop.message(ORDER_ITEMS, "c", old_timestamp, order_item_id=10, order_id=0)
    shop.message(ORDER_ITEMS, "c", START, order_item_id=11, order_id=1)
    lines = jobs.new_order_lines_stream(spark, shop.write(), store.path)
    assert rows(lines, "order_id", "order_item_id") == [(0, 10), (1, 11), (2, 12)]


def test_sparse_updates_write_only_changed_keys(spark, shop, store):
    def run_and_list_files():
        jobs.status_history_stream(spark, shop.write(), store.path)
        jobs.stalled_order_alerts(spark, str(shop.folder), store.path)
        return [
            set(store.read(table.name).inputFiles()) for table in (HISTORY, PENDING)
        ]

    for order_id in range(500):
        shop.event(ORDERS, "r", at(days=-1), order_id=order_id, status="PLACED")
        add_order(shop, order_id, START)
    initial_files = run_and_list_files()
    updated_ids = range(0, 500, 50)
    for order_id in updated_ids:
        add_order(shop, order_id, at(minutes=1), status="SHIPPED")
    for old, new in zip(initial_files, run_and_list_files()):
        assert old < new
        assert set(rows(spark.read.parquet(*new - old), "order_id")) == set(
            zip(updated_ids)
        )


def test_order_line_join_buffers_both_sides_across_restart(spark, shop, store):
    add_order(shop, 1, START)
    shop.message(ORDER_ITEMS, "c", START, order_item_id=20, order_id=2)
    assert rows(jobs.new_order_lines_stream(spark, shop.write(), store.path)) == []

    add_order(shop, 2, at(seconds=60))
    shop.message(ORDER_ITEMS, "c", at(seconds=60), order_item_id=10, order_id=1)
    shop.message(ORDER_ITEMS, "c", at(seconds=60.001), order_item_id=11, order_id=1)
    shop.message(ORDER_ITEMS, "u", START, order_item_id=12, order_id=1)
    lines = jobs.new_order_lines_stream(spark, shop.write(), store.path)
    assert rows(lines, "order_id", "order_item_id") == [(1, 10), (2, 20)]


def test_stalled_order_alert_is_emitted_once_when_due(spark, shop, store):
    def run_stream():
        delete_last_checkpoint_commit(store.path)
        alerts = jobs.stalled_order_alerts(spark, shop.write(), store.path)
        return rows(alerts, "order_id", "due_at")

    add_order(shop, 1, at(hours=1), status=" pending")
    add_order(shop, 2, at(hours=1))
    shop.message(ORDERS, "d", at(hours=2), order_id=3)
    shop.message(ORDERS, "u", at(minutes=59), order_id=1, status="SHIPPED")
    shop.heartbeat(at(hours=7, seconds=30))
    assert run_stream() == []

    shop.message(ORDERS, "u", at(hours=7), order_id=2, status="PROCESSING")
    add_order(shop, 3, at(hours=1))
    assert run_stream() == []

    shop.heartbeat(at(hours=7, seconds=30.001))
    assert run_stream() == [(1, at(hours=7))]

    for order_id in (1, 2, 4):
        add_order(shop, order_id, at(hours=1))
    shop.message(ORDERS, "u", at(hours=3), order_id=1, status="SHIPPED")
    assert run_stream() == [(1, at(hours=7)), (4, at(hours=7))]


def test_strict_ingest_fails_without_committing_batch(spark, shop, store):
    add_order(shop, 1, START)
    shop.raw_message(ORDERS.topic, None, '{"op":')
    with pytest.raises(StreamingQueryException, match="Malformed message"):
        jobs.bronze_orders_ingest(spark, shop.write(), store.path, strict=True)
    assert store.read(ORDERS.log_name).isEmpty()
    assert not spark.streams.active


def test_live_ingest_writes_messages_as_they_arrive(spark, shop, store):
    feed = Landing(spark, shop.write()).feed()
    query = start_bronze_ingest(feed, store, ORDERS, every=timedelta(milliseconds=200))
    try:
        add_order(shop, 1, at(milliseconds=-1))
        add_order(shop, 2, START)
        shop.raw_message(ORDERS.topic, None, "")
        shop.write()
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.latest().partitions(ORDERS.log_name) == {"2024-04-04", "2024-04-05"}
    assert rows(read_dead_letters(store.latest()), "kafka_offset", "reason") == [
        (2, "no_value")
    ]
