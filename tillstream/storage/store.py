"""Parquet tables with atomic commits, using the write-audit-publish pattern.

Overwriting a Parquet folder is not atomic, so every write goes to a new folder and is committed by
a versioned manifest, `_releases/<n>.json`. Append-only streams bypass the manifest; see
`tillstream.storage.folders`. Published files are never modified or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from threading import RLock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillstream.storage.files import FileSystem
from tillstream.storage.folders import (
    get_batch_folder,
    list_partition_folders,
    write_folder,
)
from tillstream.storage.layout import DEFAULT_LAYOUT, Layout, Partition
from tillstream.storage.scratch import create_scratch_dir

RELEASES_DIR = "_releases"
_PUBLISH_LOCK = RLock()


class MissingTable(KeyError):
    """Raised when the requested table has not been published in the store."""


class PublishConflictError(RuntimeError):
    """Raised when a draft conflicts with a concurrent write."""


class TableMetadata(NamedTuple):
    """A manifest entry. `streams` maps each appending stream to its first batch not in `folders`."""

    schema: dict[str, Any]
    folders: dict[str, Partition]
    streams: dict[str, int]


class Release(Mapping[str, DataFrame]):
    """A version of a store's tables. `notes` holds small metadata values published with them."""

    def __init__(self, store: Store, version: int):
        manifest = json.loads(
            store.files.read_text(f"{RELEASES_DIR}/{version}.json") if version else "{}"
        )
        entries = manifest.get("tables", {})
        self.store = store
        self.number = version
        self.notes = manifest.get("notes", {})
        self.tables = {name: TableMetadata(*entry) for name, entry in entries.items()}
        self._as_read = dict(self.tables), dict(self.notes)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def table(self, name: str) -> TableMetadata:
        """Return a table's metadata, including streaming batches committed since this release."""
        if name not in self:
            raise MissingTable(
                f"No table {name} has been published in {self.store.path}"
            )
        schema, folders, streams = map(dict, self.tables[name])
        for stream in streams:
            while self.store.files.exists(
                folder := get_batch_folder(name, stream, streams[stream])
            ):
                folders |= list_partition_folders(self.store.files, folder)
                streams[stream] += 1
        return TableMetadata(schema, folders, streams)

    def partitions(self, name: str) -> set[Partition]:
        """Return the non-empty partitions of a table."""
        return set(self.table(name).folders.values()) if name in self else set()

    def read(
        self, name: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        return self.read_folders(name, _get_table_folders(self.table(name), partitions))

    def read_folders(self, name: str, folders: Iterable[str]) -> DataFrame:
        spark, files = self.store.spark, self.store.files
        schema = StructType.fromJson(self.tables[name].schema)
        if paths := [files.url(folder) for folder in folders]:
            reader = spark.read.schema(schema).option("basePath", files.url(name))
            return reader.parquet(*paths).select(schema.names)
        # limit(0) lets the optimizer eliminate joins and unions with this empty table.
        return (
            spark.range(1)
            .select(lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )


class Draft(Release):
    """Changes staged on top of a release, visible only to this draft until published."""

    def __init__(self, store: Store, version: int):
        super().__init__(store, version)
        self._seen: dict[str, TableMetadata] = {}

    def table(self, name: str) -> TableMetadata:
        """Return table metadata, cached on first access so the draft replaces only data it read."""
        if name not in self._seen:
            self._seen[name] = super().table(name)
        return self._seen[name]

    def put(self, name: str, metadata: TableMetadata) -> None:
        self.tables[name] = self._seen[name] = metadata

    def append(self, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> None:
        """Append rows to a table, creating it if it does not exist."""
        files = self.store.files
        folder = write_folder(files, name, df, layout)
        new_folders = (
            list_partition_folders(files, folder)
            if layout.partition_by
            else {folder: None}
        )
        _, folders, streams = self.table(name) if name in self else ({}, {}, {})
        self.put(
            name,
            TableMetadata(get_table_schema(df, layout), folders | new_folders, streams),
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite a table, or only the given partitions."""
        old_folders = (
            _get_table_folders(self.table(name), partitions) if name in self else []
        )
        self.append(name, df, layout)
        self.drop_folders(name, old_folders)

    def drop_partitions(self, name: str, partitions: Collection[Partition]) -> None:
        """Drop partitions from a table as a metadata-only operation."""
        self.drop_folders(name, _get_table_folders(self.table(name), partitions))

    def drop_folders(self, name: str, folders: Iterable[str]) -> None:
        metadata, dropped = self.table(name), set(folders)
        remaining = {
            folder: part
            for folder, part in metadata.folders.items()
            if folder not in dropped
        }
        self.put(name, metadata._replace(folders=remaining))

    def publish(self) -> None:
        """Commit all changes atomically, failing if another writer changed the same entries."""
        with _PUBLISH_LOCK:
            latest = self.store.latest()
            manifest = {"tables": latest.tables, "notes": latest.notes}
            sections = zip(self._as_read, (self.tables, self.notes), manifest.values())
            for base, ours, theirs in sections:
                changes = {
                    name: value
                    for name, value in ours.items()
                    if value != base.get(name)
                }
                if conflicts := [
                    name for name in changes if theirs.get(name) != base.get(name)
                ]:
                    raise PublishConflictError(
                        f"Another writer changed {', '.join(conflicts)}"
                    )
                theirs |= changes
            manifest_path = f"{RELEASES_DIR}/{latest.number + 1}.json"
            if not self.store.files.create_text(manifest_path, json.dumps(manifest)):
                raise PublishConflictError(
                    f"Another writer published in {self.store.path} first"
                )


class Store:
    """A directory of tables with atomic multi-table commits. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.files = FileSystem(spark, path or create_scratch_dir(spark))
        self.path, self._seen_number = self.files.root, 0

    def latest(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        return Release(self, self._latest_number())

    def draft(self) -> Draft:
        """Create a draft based on the latest release."""
        return Draft(self, self._latest_number())

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.latest().read(name)

    def save(
        self, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> DataFrame:
        """Overwrite a table, publish it and read it back."""
        draft = self.draft()
        draft.replace(name, df, layout)
        draft.publish()
        return draft.read(name)

    def declare(
        self,
        name: str,
        template_df: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        stream: str | None = None,
    ) -> None:
        """Create a table with `template_df`'s schema if missing; register `stream` for appends."""
        with _PUBLISH_LOCK:
            draft = self.draft()
            metadata = draft.tables.get(name) or TableMetadata(
                get_table_schema(template_df, layout), {}, {}
            )
            if stream:
                metadata = metadata._replace(streams={stream: 0} | metadata.streams)
            if metadata != draft.tables.get(name):
                draft.put(name, metadata)
                draft.publish()

    def _latest_number(self) -> int:
        """Return the latest version. Versions are consecutive, so streams skip per-batch listing."""
        version = self._seen_number
        if not self.files.exists(f"{RELEASES_DIR}/{version}.json"):
            stems = (
                name.removesuffix(".json") for name in self.files.children(RELEASES_DIR)
            )
            version = max(map(int, filter(str.isdigit, stems)), default=0)
        while self.files.exists(f"{RELEASES_DIR}/{version + 1}.json"):
            version += 1
        self._seen_number = version
        return version


def get_table_schema(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> dict[str, Any]:
    return layout.with_partition(df).schema.toNullable().jsonValue()


def _get_table_folders(
    metadata: TableMetadata, partitions: Collection[Partition] | None
) -> list[str]:
    return [
        name
        for name, part in metadata.folders.items()
        if partitions is None or part in partitions
    ]
