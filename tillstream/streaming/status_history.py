"""Incrementally maintain order status history from the CDC stream, including late events.

A late event can turn a previously repeated status into a transition, so the history alone is not
sufficient and the store also retains every order's status events. Each batch appends a new history
*revision* for only the affected orders. Readers select the latest revision per order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.entities import EVENT_ORDER, ORDERS
from tillstream.operators.joins import lookup_join
from tillstream.operators.pruning import build_range_filter
from tillstream.plans.silver import event_status, build_status_transitions
from tillstream.plans.staging import stage_events
from tillstream.session import run_concurrently
from tillstream.sources.feeds import Feed
from tillstream.sources.messages import parse_change_events
from tillstream.storage.appended import AppendOnlyTable
from tillstream.storage.layout import DEFAULT_LAYOUT, Layout
from tillstream.storage.store import Draft, Release, Store
from tillstream.streaming.sinks import cached, publish_batches

_HISTORY_COLUMNS = (
    "order_id",
    "transition_sequence",
    "previous_status",
    "order_status",
    "status_started_at",
    "seconds_in_previous_status",
    "transition_type",
)


def _get_latest_revisions(history: DataFrame) -> DataFrame:
    latest_revisions = history.groupBy("order_id").agg(
        F.max("revision").alias("newest")
    )
    return (
        lookup_join(history, latest_revisions, "order_id")
        .where("revision >= newest")
        .drop("newest")
    )


EVENTS = AppendOnlyTable("status_events", Layout(cluster_by=("order_id",)))
HISTORY = AppendOnlyTable("live_status_history", DEFAULT_LAYOUT, _get_latest_revisions)


def seed_history(store: Store, change_log: DataFrame) -> None:
    """Initialize the status history from the order change log, unless it already exists."""
    draft = store.draft()
    if HISTORY.name not in draft:
        events = _extract_status_events(change_log)
        seed_dfs = {EVENTS: events, HISTORY: _build_history_revision(draft, events)}
        run_concurrently(
            store.spark,
            lambda t: draft.replace(t.name, seed_dfs[t], t.layout),
            seed_dfs,
        )
        draft.publish()


def start_status_history(
    feed: Feed, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Incrementally update a seeded history so it matches a full rebuild from all events."""
    events = _extract_status_events(parse_change_events(feed.changes(ORDERS), ORDERS))
    return publish_batches(events, store, HISTORY.name, _update_history, every)


def read_history(release: Release) -> DataFrame:
    """Return the order status history, with one row per transition."""
    return HISTORY.read(release).drop("revision")


def _extract_status_events(change_log: DataFrame) -> DataFrame:
    status = event_status().alias("order_status")
    return stage_events(change_log, ORDERS).select(
        "order_id", status, "is_deleted", *EVENT_ORDER
    )


def _build_history_revision(draft: Draft, events: DataFrame) -> DataFrame:
    return build_status_transitions(events).selectExpr(
        *_HISTORY_COLUMNS, f"{draft.number}L AS revision"
    )


def _update_history(draft: Draft, batch: DataFrame) -> None:
    """Append the batch's new events and recompute the history of the affected orders."""
    with cached(batch):
        events_in_range = draft.read(EVENTS.name).where(
            build_range_filter(batch, "order_id")
        )
        order_ids = batch.select("order_id").distinct()
        with cached(
            lookup_join(events_in_range, order_ids, "order_id", "left_semi")
        ) as existing:
            dedup_key = ["order_id", "cdc_event_id"]
            new_events = batch.join(
                existing.select(dedup_key).distinct(), dedup_key, "left_anti"
            )
            EVENTS.append(draft, new_events)
            HISTORY.append(
                draft, _build_history_revision(draft, existing.unionByName(new_events))
            )
