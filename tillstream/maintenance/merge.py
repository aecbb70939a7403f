"""Merge-on-read current-state tables that are updated incrementally instead of rebuilt.

A merge appends the latest event per id in its batch without reading the table, so its cost depends
only on the batch. Readers select the latest event per id, and compaction persists that result.
Deletes are kept as tombstones, hidden from readers, so that a late-arriving older event cannot
restore a deleted record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillstream.entities import EVENT_ORDER, Entity
from tillstream.operators.latest import latest_by_key
from tillstream.plans.silver import get_latest_events, get_active_records
from tillstream.plans.staging import stage_events
from tillstream.storage.appended import AppendOnlyTable
from tillstream.storage.layout import DEFAULT_LAYOUT
from tillstream.storage.store import Draft, Release, Store

IS_KNOWN = "is_known"

# Decreases with every merge, so ties resolve to the event that was stored first.
_TIE_BREAKER = "seniority"


def state_table(entity: Entity) -> AppendOnlyTable:
    """Return the table that stores an entity's state."""
    order_by = [*EVENT_ORDER, _TIE_BREAKER]
    return AppendOnlyTable(
        f"{entity.name}_state",
        DEFAULT_LAYOUT,
        lambda df: latest_by_key(df, [entity.key], order_by),
    )


def merge_latest_events(
    existing_df: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    """Return the latest event per id. Existing events are flagged `is_known` and win ties."""
    tagged_df = existing_df.withColumn(IS_KNOWN, lit(True))
    events_df = tagged_df.unionByName(changes.withColumn(IS_KNOWN, lit(False)))
    return latest_by_key(events_df, [entity.key], [*EVENT_ORDER, IS_KNOWN])


def initialize_state(store: Store, log_df: DataFrame, entity: Entity) -> None:
    """Initialize the state table from a Bronze log, unless the table already exists."""
    draft = store.draft()
    if state_table(entity).name not in draft:
        merge_changes(draft, stage_events(log_df, entity), entity)
        draft.publish()


def merge_changes(draft: Draft, changes: DataFrame, entity: Entity) -> None:
    """Idempotently merge staged events into the state table. Events may arrive out of order."""
    latest_df = get_latest_events(changes, entity).selectExpr(
        "*", f"{-draft.number}L AS {_TIE_BREAKER}"
    )
    state_table(entity).append(draft, latest_df)


def read_current_state(release: Release, entity: Entity) -> DataFrame:
    """Read the stored state with the schema of the entity's Silver table."""
    return get_active_records(state_table(entity).read(release), entity)
