"""Load CSV exports atomically into the four source tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillstream.entities import ENTITIES, ROW_TIMESTAMP_COLUMNS, Entity, to_ddl
from tillstream.functions.literals import literal_rows
from tillstream.operators.unions import union_labelled
from tillstream.session import run_concurrently
from tillstream.snapshots.validation import assess_exports
from tillstream.sources.csv_files import build_export_manifest, read_export_folder
from tillstream.sources.exports import parse_valid_rows, list_export_times
from tillstream.storage.layout import Layout
from tillstream.storage.scratch import materialize
from tillstream.storage.store import (
    Draft,
    Release,
    Store,
    TableMetadata,
    get_table_schema,
)

PUBLISHED_EXPORT_KEY = "published_export_micros"

_EXPORT_LAYOUT = Layout("export", derive=lambda: unix_micros("exported_at")).in_place
_IS_VALID_SQL = "expected_rows = actual_rows AND malformed_rows + constraint_failures + orphan_references = 0"


def load_export_folder(
    store: Store, folder: str, expected_rows: Mapping[str, int], exported_at: datetime
) -> DataFrame:
    """Load one export from CSV files, given expected row counts per table; see `load_snapshots`."""
    lines = read_export_folder(store.spark, folder, exported_at)
    return load_snapshots(
        store, lines, build_export_manifest(store.spark, expected_rows, exported_at)
    )


def load_snapshot(
    store: Store, lines: DataFrame, manifest: DataFrame, exported_at: datetime
) -> DataFrame:
    """Load only the export taken at `exported_at`; see `load_snapshots`."""
    is_target_export = col("exported_at") == exported_at
    return load_snapshots(
        store, lines.where(is_target_export), manifest.where(is_target_export)
    )


def load_snapshots(store: Store, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Validate and load exports, oldest first, and return one report row per export and table.

    An export that passes the row count, constraint and foreign key checks atomically replaces all
    four tables. An invalid export or an interrupted load leaves them unchanged. Lines are parsed
    only once, so the validated files are the ones that get published.
    """
    parsed_draft = store.draft()

    def parse_table(entity: Entity) -> tuple[str, DataFrame]:
        rows = parse_valid_rows(lines, entity).select(
            "exported_at", *entity.source_columns
        )
        parsed_draft.replace(entity.name, rows, _EXPORT_LAYOUT)
        return entity.name, parsed_draft.read(entity.name)

    tables = dict(run_concurrently(store.spark, parse_table, ENTITIES))
    is_accepted = bool_and(expr(_IS_VALID_SQL)).over(Window.partitionBy("exported_at"))
    report = materialize(
        assess_exports(tables, lines, manifest).withColumn("accepted", is_accepted)
    )
    for export_micros in list_export_times(report.where("accepted")):
        _publish_export(parsed_draft, export_micros)
    return _with_published_row_counts(report, store.latest())


def read_published_records(release: Release) -> DataFrame:
    """Union the four source tables, adding `exported_at`, `source_table` and `record_id`."""

    def read_table(entity: Entity) -> DataFrame:
        rows = release.get(entity.name)
        if rows is None:
            rows = literal_rows(release.store.spark, [], to_ddl(entity.source_columns))
        return rows.selectExpr(f"{entity.key} AS record_id", "*")

    rows = union_labelled(
        "source_table", {entity.name: read_table(entity) for entity in ENTITIES}
    )
    exported_at = timestamp_micros(lit(release.notes.get(PUBLISHED_EXPORT_KEY)))
    data_columns = (name for name in rows.columns if name not in ROW_TIMESTAMP_COLUMNS)
    return rows.select(
        exported_at.alias("exported_at"), *data_columns, *ROW_TIMESTAMP_COLUMNS
    )


def _publish_export(parsed_draft: Draft, export_micros: int) -> None:
    """Replace each published table with the given export's partition of the parsed table."""
    draft = parsed_draft.store.draft()
    for entity in ENTITIES:
        folders = parsed_draft.table(entity.name).folders
        export_folders = dict.fromkeys(
            folder for folder, export in folders.items() if export == str(export_micros)
        )
        empty_df = parsed_draft.read_folders(entity.name, ()).select(
            *entity.source_columns
        )
        draft.put(
            entity.name, TableMetadata(get_table_schema(empty_df), export_folders, {})
        )
    draft.notes[PUBLISHED_EXPORT_KEY] = export_micros
    draft.publish()


def _with_published_row_counts(report: DataFrame, release: Release) -> DataFrame:
    join_keys = ["exported_at", "source_table"]
    published_counts = read_published_records(release).groupBy(*join_keys).count()
    return report.join(published_counts, join_keys, "left").selectExpr(
        *report.columns, "coalesce(count, 0) AS published_rows"
    )
