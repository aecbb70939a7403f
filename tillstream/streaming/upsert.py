"""Streaming upserts from a CDC topic into its current-state table."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tillstream.entities import Entity
from tillstream.maintenance.merge import merge_changes, state_table
from tillstream.plans.staging import stage_events
from tillstream.sources.feeds import Feed
from tillstream.sources.messages import parse_change_events
from tillstream.storage.store import Store
from tillstream.streaming.sinks import publish_batches


def start_upsert(
    feed: Feed, store: Store, entity: Entity, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the state table, handling late and out-of-order messages."""
    changes = stage_events(parse_change_events(feed.changes(entity), entity), entity)
    upsert = partial(merge_changes, entity=entity)
    return publish_batches(changes, store, state_table(entity).name, upsert, every)
