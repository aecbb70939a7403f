"""Jobs that process the CSV exports in a landing zone.

Jobs that write data take an output directory as `out`, defaulting to a scratch directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    PRODUCTS,
    ROW_TIMESTAMP_COLUMNS,
    Entity,
)
from tillstream.operators.unions import union_all
from tillstream.plans.bronze import import_logs
from tillstream.session import run_concurrently
from tillstream.snapshots import validation
from tillstream.snapshots.backfill import append_snapshot, classify_backfill_outcomes
from tillstream.snapshots.bootstrap import bootstrap, bootstrap_report
from tillstream.snapshots.changes import snapshot_to_changes, write_changes
from tillstream.snapshots.drift import find_drift, get_states_as_of
from tillstream.snapshots.load import load_snapshots
from tillstream.sources.exports import (
    parse_deduplicated_records,
    list_export_times,
    parse_lines,
)
from tillstream.sources.landing import Landing
from tillstream.storage.scratch import materialize, create_scratch_dir
from tillstream.storage.store import Store


def read_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export data line into a typed row, flagging rows that don't match the schema."""
    lines = Landing(spark, data_dir).export_lines()
    rows = union_all(parse_lines(lines, entity) for entity in ENTITIES)
    return rows.select(
        *(name for name in rows.columns if name not in ROW_TIMESTAMP_COLUMNS),
        *ROW_TIMESTAMP_COLUMNS,
    )


def validate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check exports against the manifest for missing or unlisted files and row count mismatches."""
    landing = Landing(spark, data_dir)
    return validation.validate_row_counts(
        landing.export_lines(), landing.export_files()
    )


def validate_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for the three foreign keys in each export."""
    return validation.validate_referential_integrity(
        Landing(spark, data_dir).export_lines()
    )


def check_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export against the 43 constraints of the source database."""
    return validation.check_source_constraints(Landing(spark, data_dir).export_lines())


def snapshot_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the exports into the four source tables, publishing only those that pass validation."""
    landing = Landing(spark, data_dir)
    return load_snapshots(
        Store(spark, out), landing.export_lines(), landing.export_files()
    )


def snapshot_to_change_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each export as keyed snapshot messages that can seed a change stream."""
    lines = Landing(spark, data_dir).export_lines()
    messages = union_all(
        snapshot_to_changes(parse_deduplicated_records(lines, e), e) for e in ENTITIES
    )
    stored_messages = write_changes(
        messages, f"{out or create_scratch_dir(spark)}/snapshot_messages"
    )
    return stored_messages.select(
        "exported_at", "kafka_topic", "record_id", "message_key", "message_value"
    )


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    entities: Sequence[Entity] = (CUSTOMERS, PRODUCTS, ORDER_ITEMS),
) -> DataFrame:
    """Append the latest export to stored copies of the logs, and report the outcome per record."""
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    logs = {entity: landing.log(entity) for entity in entities}
    import_logs(store, logs)
    latest_export_micros = max(list_export_times(landing.export_lines()), default=0)
    lines = landing.export_lines().where(
        f"exported_at = timestamp_micros({latest_export_micros})"
    )
    draft = store.draft()

    def backfill_entity(entity: Entity) -> DataFrame:
        records = materialize(parse_deduplicated_records(lines, entity))
        append_snapshot(draft, records, entity)
        return classify_backfill_outcomes(records, logs[entity], entity)

    outcomes = run_concurrently(spark, backfill_entity, entities)
    draft.publish()
    return union_all(outcomes)


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build Bronze through Gold from the latest valid export, and report each layer's outcome."""
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    results = bootstrap(store, landing.export_lines(), landing.export_files())
    return bootstrap_report(store.latest(), results)


def reconcile_snapshot_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that differ between each export and the change log state as of export time."""
    landing = Landing(spark, data_dir)
    lines = landing.export_lines()
    export_times = list_export_times(lines)
    return union_all(
        find_drift(
            parse_deduplicated_records(lines, entity),
            get_states_as_of(log, entity, export_times),
            entity,
        )
        for entity, log in landing.logs().items()
    )
