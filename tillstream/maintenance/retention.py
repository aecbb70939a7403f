"""Two log retention strategies: dropping expired partitions, and state-preserving pruning.

Silver is rebuilt from all of Bronze. Plain expiry therefore loses every record that hasn't changed
within the retention period. Pruning keeps one baseline event for each such record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillstream.entities import ENTITIES, EVENT_ORDER, Entity
from tillstream.functions.literals import literal_rows
from tillstream.operators.unions import union_all
from tillstream.plans.bronze import EVENT_DAY, union_logs, log_layout, without_repeats
from tillstream.plans.silver import get_latest_events
from tillstream.storage.layout import Partition
from tillstream.storage.store import Release, Store

RETENTION_DAYS = 60


def get_retention_cutoff(run_date: date, days: int = RETENTION_DAYS) -> date:
    """Return the earliest date within the retention period."""
    return run_date - timedelta(days=days)


def is_committed_before(cutoff: date) -> Column:
    """Return a predicate for events committed before the start of `cutoff` in UTC."""
    return col("source_event_at") < datetime.combine(cutoff, time(), UTC)


def apply_retention(
    store: Store,
    run_date: date,
    days: int = RETENTION_DAYS,
    entities: Sequence[Entity] = ENTITIES,
) -> dict[Entity, set[Partition]]:
    """Drop expired partitions from the stored logs and return them. No rows are read or written."""
    draft = store.draft()
    cutoff = get_retention_cutoff(run_date, days)
    expired = {
        entity: _get_expired_partitions(draft, entity, cutoff) for entity in entities
    }
    for entity, partitions in expired.items():
        if partitions:
            draft.drop_partitions(entity.log_name, partitions)
    draft.publish()
    return expired


def retention_report(
    before: Release, after: Release, expired: Mapping[Entity, set[Partition]]
) -> DataFrame:
    """Report, per log, the expired data and how many active records a later rebuild would lose."""
    columns = ("operation", EVENT_DAY, f"struct({', '.join(EVENT_ORDER)}) AS position")
    expired_logs = {
        entity: before.read(entity.log_name, days) for entity, days in expired.items()
    }
    retained_logs = {entity: after.read(entity.log_name) for entity in expired}
    events_df = union_all(
        [
            union_logs(expired_logs, *columns, "false AS kept"),
            union_logs(retained_logs, *columns, "true AS kept"),
        ]
    )
    record_stats_df = events_df.groupBy("log_name", "record_id").agg(
        expr("count_if(kept) AS rows_kept"),
        expr("count_if(NOT kept) AS rows_expired"),
        expr(f"min({EVENT_DAY}) FILTER (WHERE kept) AS oldest_kept_day"),
        expr("max_by(operation != 'd', position) AS is_live"),
    )
    # Retained events are newer than expired ones, so an id with any left keeps its latest event.
    log_stats_df = record_stats_df.groupBy("log_name").agg(
        expr("sum(rows_kept) AS rows_kept"),
        expr("sum(rows_expired) AS rows_expired"),
        expr("min(oldest_kept_day) AS oldest_kept_day"),
        expr("count_if(is_live) AS live_ids_before"),
        expr("count_if(is_live AND rows_kept > 0) AS live_ids_after"),
    )
    day_counts = [
        {"log_name": e.log_name, "days_expired": len(d)} for e, d in expired.items()
    ]
    return (
        literal_rows(
            events_df.sparkSession, day_counts, "log_name string, days_expired bigint"
        )
        .join(log_stats_df, "log_name", "left")
        .fillna(0)
        .selectExpr(
            "log_name",
            "rows_kept",
            "rows_expired",
            "days_expired",
            "oldest_kept_day",
            "live_ids_before",
            "live_ids_after",
            "live_ids_before - live_ids_after AS live_ids_lost",
        )
    )


def prune_log(log_df: DataFrame, entity: Entity, cutoff: date) -> DataFrame:
    """Return events from `cutoff` onward, plus the latest earlier event for each id active then.

    The state at the start of that day, or at any later time, is the same as with the full log.
    """
    baselines_df = get_latest_events(
        log_df.where(is_committed_before(cutoff)), entity
    ).where("operation != 'd'")
    return without_repeats(log_df.where(~is_committed_before(cutoff))).unionByName(
        baselines_df
    )


def prune_stored_logs(
    store: Store,
    run_date: date,
    days: int = RETENTION_DAYS,
    entities: Sequence[Entity] = ENTITIES,
) -> dict[Entity, set[Partition]]:
    """Rewrite expired log partitions to keep only baseline events, and return those partitions."""
    draft = store.draft()
    cutoff = get_retention_cutoff(run_date, days)
    expired = {
        entity: _get_expired_partitions(draft, entity, cutoff) for entity in entities
    }
    for entity, partitions in expired.items():
        if partitions:
            baselines_df = prune_log(
                draft.read(entity.log_name, partitions), entity, cutoff
            )
            draft.replace(entity.log_name, baselines_df, log_layout(entity), partitions)
    draft.publish()
    return expired


def _get_expired_partitions(
    release: Release, entity: Entity, cutoff: date
) -> set[Partition]:
    return {
        day for day in release.partitions(entity.log_name) if day < cutoff.isoformat()
    }
