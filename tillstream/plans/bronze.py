"""Bronze: CDC logs stored as append-only tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillstream.entities import Entity
from tillstream.operators.unions import union_labelled
from tillstream.session import run_concurrently
from tillstream.storage.appended import AppendOnlyTable
from tillstream.storage.layout import Layout, ShuffleStrategy, partition_by_day
from tillstream.storage.store import Release, Store

EVENT_DAY = "event_day"

Logs = Mapping[Entity, DataFrame]


def log_layout(entity: Entity) -> Layout:
    """Partition by UTC commit date and sort by entity key, foreign keys and operation."""
    return partition_by_day(
        EVENT_DAY, "source_event_at", (entity.key, *entity.parents, "operation")
    )


def log_table(entity: Entity) -> AppendOnlyTable:
    """Return the entity's Bronze table, which is deduplicated during compaction."""
    return AppendOnlyTable(entity.log_name, log_layout(entity), without_repeats)


def read_bronze(release: Release, entity: Entity) -> DataFrame:
    """Read a Bronze log without its partition column."""
    return release.read(entity.log_name).drop(EVENT_DAY)


def write_logs(
    store: Store, logs: Logs, shuffle: ShuffleStrategy = ShuffleStrategy.BY_SORT_RANGE
) -> None:
    """Write logs in the Bronze layout and publish them together, replacing previous versions."""
    draft = store.draft()

    def write_log(entity: Entity) -> None:
        draft.replace(
            entity.log_name, logs[entity], log_layout(entity).shuffled(shuffle)
        )

    run_concurrently(store.spark, write_log, logs)
    draft.publish()


def import_logs(store: Store, logs: Logs) -> None:
    """Import the logs that are missing from the store.

    As with an ingested batch, there is no shuffle: each task writes one sorted file per day in its
    input, and compaction merges them.
    """
    release = store.latest()
    if missing_logs := {
        entity: log for entity, log in logs.items() if entity.log_name not in release
    }:
        write_logs(store, missing_logs, ShuffleStrategy.NONE)


def without_repeats(events: DataFrame) -> DataFrame:
    """Deduplicate events by `cdc_event_id`. Redeliveries have a different id and are kept.

    Rows with the same id are exact duplicates, so comparing whole rows is equivalent. It also lets
    Spark use a hash aggregate, whereas taking each column's first value would require a sort.
    """
    return events.distinct()


def union_logs(logs: Logs, *columns: str) -> DataFrame:
    """Union the logs with `log_name`, the entity key as `record_id`, and the shared `columns`."""
    projected_logs = {
        entity.log_name: log.selectExpr(f"{entity.key} AS record_id", *columns)
        for entity, log in logs.items()
    }
    return union_labelled("log_name", projected_logs)
