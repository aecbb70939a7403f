"""Compaction of streaming tables, whose many small files are unsorted and may hold duplicates."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import timedelta
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstream.entities import ENTITIES
from tillstream.functions.times import utc_date
from tillstream.maintenance.merge import state_table
from tillstream.operators.unions import union_labelled
from tillstream.plans.bronze import EVENT_DAY, Logs, union_logs, log_table
from tillstream.storage.folders import parse_batch_folder, list_partition_folders
from tillstream.storage.layout import Partition
from tillstream.storage.store import RELEASES_DIR, PublishConflictError, Store
from tillstream.streaming.ingest import DEAD_LETTERS
from tillstream.streaming.order_lines import NEW_ITEMS, NEW_ORDERS, ORDER_LINES
from tillstream.streaming.redeliveries import CHANGES
from tillstream.streaming.stalled_orders import ALERTS, PENDING, SIGNALS
from tillstream.streaming.status_history import EVENTS, HISTORY

INGESTED_TABLES = (*map(log_table, ENTITIES), DEAD_LETTERS)
INCREMENTAL_TABLES = (
    *map(state_table, ENTITIES),
    *(EVENTS, HISTORY),
    CHANGES,
    *(NEW_ORDERS, NEW_ITEMS, ORDER_LINES),
    *(SIGNALS, PENDING, ALERTS),
)


def compact_store(store: Store) -> dict[str, set[Partition]]:
    """Compact every append-only table in a store and return the rewritten partitions by table."""
    release = store.latest()
    tables = (*INGESTED_TABLES, *INCREMENTAL_TABLES)
    return {
        table.name: table.compact(store) for table in tables if table.name in release
    }


def make_compaction_callback(store: Store, every: timedelta) -> Callable[[], None]:
    """Return a callback to poll during live ingestion that compacts the logs when due."""
    last_run = monotonic()

    def compact_if_due() -> None:
        nonlocal last_run
        if monotonic() - last_run >= every.total_seconds():
            for table in INGESTED_TABLES:
                # On a conflict, the concurrent writer has already incorporated the table's batches.
                with suppress(PublishConflictError):
                    table.compact(store)
            last_run = monotonic()

    return compact_if_due


def find_unused_paths(store: Store) -> list[str]:
    """Return the paths of old releases and of data folders that no table references.

    They can be deleted in the returned order once all jobs started before the latest release have
    finished and no draft is in progress.
    """
    files, latest = store.files, store.latest()
    stems = (name.removesuffix(".json") for name in files.children(RELEASES_DIR))
    old_versions = sorted(
        n for n in map(int, filter(str.isdigit, stems)) if n < latest.number
    )
    unused_paths = [f"{RELEASES_DIR}/{version}.json" for version in old_versions]
    for name, table in latest.tables.items():
        for write_dir in files.children(name):
            stream, batch_id = parse_batch_folder(write_dir) or (None, -1)
            if batch_id < table.streams.get(stream, 0):
                folders = list_partition_folders(files, f"{name}/{write_dir}") or [
                    f"{name}/{write_dir}"
                ]
                unused_paths += [
                    folder for folder in folders if folder not in table.folders
                ]
    return [files.url(path) for path in unused_paths]


def compaction_report(before: Logs, after: Logs) -> DataFrame:
    """Report pre-compaction row counts and post-compaction statistics per log and day."""
    columns = ("source_event_at", "operation")
    versions = {
        "before": union_logs(before, *columns),
        "after": union_logs(after, *columns),
    }
    return (
        union_labelled("version", versions)
        .groupBy("log_name", utc_date("source_event_at").alias(EVENT_DAY))
        .agg(
            expr("count_if(version = 'before') AS rows_before"),
            expr("count_if(version = 'after') AS rows_after"),
            expr("count_if(version = 'after' AND operation = 'd') AS delete_events"),
            expr("min(record_id) FILTER (WHERE version = 'after') AS min_id"),
            expr("max(record_id) FILTER (WHERE version = 'after') AS max_id"),
        )
    )
