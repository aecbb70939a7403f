"""Bootstrap a warehouse from exports, using the same pipeline as subsequent CDC events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_micros

from tillstream.entities import ENTITIES, Entity
from tillstream.functions.literals import literal_rows
from tillstream.operators.unions import union_all
from tillstream.plans.models import GOLD, SILVER, load_ingested_tables
from tillstream.plans.refresh import LayerResult, refresh_layers
from tillstream.session import run_concurrently
from tillstream.snapshots.changes import (
    SNAPSHOT_PARTITION,
    snapshot_to_changes,
    write_changes,
    list_written_exports,
)
from tillstream.snapshots.load import PUBLISHED_EXPORT_KEY, load_snapshots
from tillstream.sources.feeds import FolderFeed
from tillstream.storage.store import Release, Store
from tillstream.streaming.ingest import start_bronze_logs
from tillstream.streaming.sinks import await_all

_MESSAGES_DIR = "snapshot_messages"
_TABLES_BY_LAYER = {
    "source": [entity.name for entity in ENTITIES],
    "bronze": [entity.log_name for entity in ENTITIES],
    "silver": list(SILVER),
    "gold": list(GOLD),
}


def bootstrap(store: Store, lines: DataFrame, manifest: DataFrame) -> list[LayerResult]:
    """Load the exports, ingest the latest valid one as snapshot messages, and run a refresh.

    Nothing is built if no export is valid, and the usual data quality checks gate the refresh.
    Later runs ingest an export only if it is new, emitting deletes for records missing from it.
    """
    load_snapshots(store, lines, manifest)
    if PUBLISHED_EXPORT_KEY not in store.latest().notes:
        return []
    feed = FolderFeed(store.spark, f"{_write_snapshot_messages(store)}/*/*")
    await_all(*start_bronze_logs(feed, store, strict=True))
    return refresh_layers(load_ingested_tables(store.latest()), store, run="bootstrap")


def bootstrap_report(release: Release, results: Sequence[LayerResult]) -> DataFrame:
    """Report the layer outcome and published row count for every table from source to Gold."""
    outcomes = {"source": "failed"}
    if results:
        outcomes = {"source": "passed", "bronze": "passed"} | {
            r.layer: r.outcome for r in results
        }
    entries = [
        {"layer": layer, "outcome": outcomes.get(layer, "skipped"), "table_name": name}
        for layer, names in _TABLES_BY_LAYER.items()
        for name in names
    ]

    def add_row_count(entry: dict[str, str]) -> dict[str, object]:
        name = entry["table_name"]
        return {
            **entry,
            "row_count": release.read(name).count() if name in release else None,
        }

    spark = release.store.spark
    schema = "layer string, outcome string, table_name string, row_count bigint"
    return literal_rows(spark, run_concurrently(spark, add_row_count, entries), schema)


def _write_snapshot_messages(store: Store) -> str:
    """Write the published export's messages if missing, and return the messages directory."""
    release = store.latest()
    messages_dir = store.files.url(_MESSAGES_DIR)
    written_exports = list_written_exports(store.files, _MESSAGES_DIR)
    if release.notes[PUBLISHED_EXPORT_KEY] not in written_exports:
        partition = SNAPSHOT_PARTITION - len(written_exports)
        write_changes(
            union_all(_messages(release, e, partition) for e in ENTITIES), messages_dir
        )
    return messages_dir


def _messages(release: Release, entity: Entity, partition: int) -> DataFrame:
    exported_at = timestamp_micros(lit(release.notes[PUBLISHED_EXPORT_KEY]))
    records_by_op = {"r": release.read(entity.name)}
    if entity.log_name in release:
        active_keys = load_ingested_tables(release)[f"{entity.name}_current"].select(
            entity.key
        )
        deleted_keys = active_keys.join(records_by_op["r"], entity.key, "left_anti")
        records_by_op["d"] = union_all([deleted_keys, records_by_op["r"].limit(0)])
    return union_all(
        snapshot_to_changes(
            df.withColumn("exported_at", exported_at), entity, op, partition
        )
        for op, df in records_by_op.items()
    )
