"""Streaming deduplication of CDC events, which may be delivered more than once.

Duplicates can arrive arbitrarily far apart, so no watermark could safely evict `dropDuplicates`
state. The output table serves as the state instead. Commit time is part of the deduplication key,
so each batch is compared only with the row groups around its own commit times.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillstream.entities import ENTITIES
from tillstream.operators.unions import union_all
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

CHANGES = AppendOnlyTable("distinct_changes", COMMIT_TIME_LAYOUT)
CHANGE_DEDUP_KEY = (
    "kafka_topic",
    "record_id",
    "operation",
    "source_event_at",
    "source_lsn",
)


def start_change_deduplication(
    feed: Feed, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Append deduplicated changes from the four topics, keeping one event ID per change."""
    events = union_all(
        parse_change_events(feed.changes(entity), entity)
        .withColumnsRenamed({entity.key: "record_id", "source_ts_ms": COMMITTED_MS})
        .select(*CHANGE_DEDUP_KEY, COMMITTED_MS, "cdc_event_id")
        for entity in ENTITIES
    )
    store.declare(CHANGES.name, events, COMMIT_TIME_LAYOUT)
    return publish_batches(events, store, CHANGES.name, _append_new_changes, every)


def read_changes(release: Release) -> DataFrame:
    """Return the deduplicated changes."""
    return CHANGES.read(release).select(*CHANGE_DEDUP_KEY, "cdc_event_id")


def _append_new_changes(draft: Draft, batch: DataFrame) -> None:
    min_event_id = F.min("cdc_event_id").alias("cdc_event_id")
    with cached(
        batch.groupBy(*CHANGE_DEDUP_KEY, COMMITTED_MS).agg(min_event_id)
    ) as changes:
        # Semi-join first so a small batch can be broadcast and stored rows need no shuffle.
        existing = _match(
            make_commit_range_reader(draft, changes)(CHANGES), changes, "left_semi"
        )
        CHANGES.append(draft, _match(changes, existing, "left_anti"))


def _match(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    join_condition = " AND ".join(
        f"change.{name} <=> other.{name}" for name in CHANGE_DEDUP_KEY
    )
    return left.alias("change").join(right.alias("other"), expr(join_condition), how)
