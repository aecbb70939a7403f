"""Silver layer: current-state tables and order status history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, unix_micros, when

from tillstream.entities import EVENT_ORDER, ORDERS, Entity
from tillstream.functions.codes import DELETED, normalize_order_status
from tillstream.functions.times import whole_seconds_between
from tillstream.operators.latest import latest_by_key
from tillstream.operators.sequences import (
    SLICE_COLUMN,
    last_non_null_before,
    with_preceding_aggregates,
    slice_hot_keys,
    sum_before,
)
from tillstream.plans.staging import staged_business_columns

# When events tie on EVENT_ORDER, the one ingested first is treated as the latest.
_TIE_BREAKER = "_seniority"
_TOTAL_ORDER = (*EVENT_ORDER, _TIE_BREAKER)


def get_latest_events(events: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest event per key, including deletes, from a Bronze log or staging model."""
    return latest_by_key(events, [entity.key], EVENT_ORDER)


def get_active_records(latest_events: DataFrame, entity: Entity) -> DataFrame:
    """Build the current-state table from the latest staged events, excluding deleted records."""
    active_df = latest_events.where("NOT is_deleted")
    if entity is ORDERS:
        active_df = active_df.withColumn("status", normalize_order_status("status"))
    return active_df.selectExpr(
        *staged_business_columns(entity),
        "cdc_event_id AS latest_cdc_event_id",
        "cdc_operation AS latest_cdc_operation_code",
        "cdc_operation_name AS latest_cdc_operation_name",
        "source_lsn AS latest_source_lsn",
        "source_event_at AS last_changed_at",
        "ingested_at",
    )


def current_state(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per active key, with the values from its latest event.

    Deletes are filtered out after deduplication; filtering first would restore deleted records.
    """
    return get_active_records(
        latest_by_key(_with_tie_breaker(staged), [entity.key], _TOTAL_ORDER), entity
    )


def event_status() -> Column:
    """Return an expression for the order status after a staged event is applied."""
    return when(expr("is_deleted"), DELETED).otherwise(normalize_order_status("status"))


def deduplicate_consecutive_statuses(
    events: DataFrame, order_by: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Keep only events that change `order_status`, so A, A, B, A becomes A, B, A.

    A null status means unknown. It is not a change itself, but the next event counts as one.
    """
    with_previous_df = with_preceding_aggregates(
        events,
        ["order_id"],
        order_by,
        before=last_non_null_before(struct("order_status")),
    )
    is_status_change = (
        "before.order_status IS NULL OR before.order_status != order_status"
    )
    return with_previous_df.where(is_status_change).drop("before")


def build_transition_timeline(
    changes: DataFrame, order_by: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Add a per-order sequence number, transition type and previous-status details to changes."""
    with_previous_df = with_preceding_aggregates(
        changes,
        ["order_id"],
        order_by,
        before=last_non_null_before(struct("order_status", "source_event_at")),
        earlier_changes=sum_before(lit(1)),
    )
    transition_type_sql = """
        CASE WHEN before.order_status IS NULL THEN 'initial_state'
             WHEN is_deleted THEN 'deletion'
             ELSE 'status_change' END"""
    transition_columns = {
        "previous_status": expr("before.order_status"),
        "transition_sequence": expr("coalesce(earlier_changes, 0) + 1"),
        "previous_status_started_at": expr("before.source_event_at"),
        "status_started_at": expr("source_event_at"),
        "seconds_in_previous_status": whole_seconds_between(
            "before.source_event_at", "source_event_at"
        ),
        "transition_type": expr(transition_type_sql),
    }
    return with_previous_df.withColumns(transition_columns).drop(
        "before", "earlier_changes"
    )


def build_status_transitions(
    events: DataFrame, order_by: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Build transitions from events with `order_id`, `order_status`, `is_deleted` and sort columns.

    Both window passes share one shuffle and one sort. Hot order IDs are split to mitigate skew.
    """
    sliced_df = slice_hot_keys(events, "order_id", order_by)
    return build_transition_timeline(
        deduplicate_consecutive_statuses(sliced_df, order_by), order_by
    ).drop(SLICE_COLUMN)


def order_status_history(staged_orders: DataFrame) -> DataFrame:
    """Return one row per status transition, with the time spent in the previous status."""
    events = _with_tie_breaker(staged_orders).withColumn("order_status", event_status())
    return build_status_transitions(events, _TOTAL_ORDER).selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "previous_status",
        "order_status",
        "transition_sequence",
        "previous_status_started_at",
        "status_started_at",
        "seconds_in_previous_status",
        "transition_type",
        "total_amount",
        "created_at",
        "updated_at",
        "md5(cdc_event_id) AS cdc_event_id",
        "cdc_operation AS cdc_operation_code",
        "cdc_operation_name",
        "source_lsn",
        "ingested_at",
        "processing_latency_ms",
    )


def _with_tie_breaker(events: DataFrame) -> DataFrame:
    return events.withColumn(_TIE_BREAKER, -unix_micros("ingested_at"))
