"""Backfill existing change logs from a snapshot without overriding newer changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.entities import SOURCE_NAME, SOURCE_SCHEMA, Entity
from tillstream.plans.bronze import log_layout
from tillstream.plans.silver import get_latest_events
from tillstream.snapshots.changes import SNAPSHOT_PARTITION
from tillstream.storage.store import Draft

BACKFILL_TOPIC = "backfill"


def build_snapshot_events(records: DataFrame, entity: Entity) -> DataFrame:
    """Convert exported records to snapshot read (`r`) events with commit time `exported_at`.

    The events have no LSN and a negative offset, so they sort before CDC events of the same time.
    Event IDs are deterministic and contain a slash, so they can't collide with real topic names.
    """
    event_id_parts = (
        f"'{BACKFILL_TOPIC}/{entity.name}', unix_micros(exported_at), {entity.key}"
    )
    column_exprs = {name: name for name in entity.source_columns} | {
        "cdc_event_id": f"concat_ws(':', {event_id_parts})",
        "operation": "'r'",
        "source_name": f"'{SOURCE_NAME}'",
        "source_ts_ms": "unix_millis(exported_at)",
        "source_ts_us": "unix_micros(exported_at)",
        "source_snapshot": "'incremental'",
        "source_schema": f"'{SOURCE_SCHEMA}'",
        "source_table": f"'{entity.name}'",
        "source_event_at": "exported_at",
        "kafka_topic": f"'{BACKFILL_TOPIC}'",
        "kafka_partition": str(SNAPSHOT_PARTITION),
        "kafka_offset": "-1",
        "kafka_timestamp": "exported_at",
        "ingested_at": "current_timestamp()",
    }
    column_exprs |= {
        name: expression for name, (_, expression) in entity.derived.items()
    }
    return records.selectExpr(
        *(
            f"try_cast({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in entity.log_columns.items()
        )
    )


def append_snapshot(draft: Draft, records: DataFrame, entity: Entity) -> None:
    """Idempotently append snapshot events to the stored log, skipping those already backfilled."""
    layout = log_layout(entity)
    events = build_snapshot_events(records, entity)
    target_partitions_df = draft.read(entity.log_name, layout.partitions_of(events))
    existing_df = target_partitions_df.where(f"kafka_topic = '{BACKFILL_TOPIC}'")
    draft.append(
        entity.log_name, events.join(existing_df, "cdc_event_id", "left_anti"), layout
    )


def classify_backfill_outcomes(
    records: DataFrame, log: DataFrame, entity: Entity
) -> DataFrame:
    """Classify each record's backfill outcome by comparing it with the pre-backfill log."""
    record_sql = f"struct({', '.join(entity.source_columns)})"
    export_df = records.selectExpr(
        entity.key, "exported_at", f"{record_sql} AS exported"
    )
    log_state_df = get_latest_events(log, entity).selectExpr(
        entity.key, "source_event_at", "operation", f"{record_sql} AS logged"
    )
    is_superseded = "source_event_at >= exported_at"
    outcome_sql = f"""
        CASE WHEN {is_superseded} THEN 'superseded'
             WHEN operation IS NULL OR operation = 'd' THEN 'added'
             WHEN exported <=> logged THEN 'unchanged'
             ELSE 'corrected' END"""
    return export_df.join(log_state_df, entity.key, "left").selectExpr(
        f"'{entity.name}' AS source_table",
        f"{entity.key} AS record_id",
        f"{outcome_sql} AS outcome",
        f"if({is_superseded}, operation != 'd', true) AS is_live",
        f"if({is_superseded}, logged.updated_at, exported.updated_at) AS updated_at",
    )
