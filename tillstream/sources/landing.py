"""Read the Parquet tables in the CDC landing zone with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstream.entities import ENTITIES, Entity, to_ddl
from tillstream.sources.exports import FILE_COLUMNS, LINE_COLUMNS
from tillstream.sources.feeds import FolderFeed
from tillstream.sources.messages import MESSAGE_COLUMNS


class Landing:
    """Reader for the input tables in `data_dir`, each a file or folder named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def log(self, entity: Entity) -> DataFrame:
        """Read the entity's Bronze log, which has one row per change event."""
        return self._read(entity.log_name, entity.log_columns)

    def logs(self) -> dict[Entity, DataFrame]:
        """Read all four Bronze logs, keyed by entity."""
        return {entity: self.log(entity) for entity in ENTITIES}

    def messages(self) -> DataFrame:
        """Read the raw broker records from the change topics."""
        return self._read("change_messages", MESSAGE_COLUMNS)

    def heartbeats(self) -> DataFrame:
        """Read the raw broker records from the heartbeat topic."""
        return self._read("heartbeat_messages", MESSAGE_COLUMNS)

    def export_lines(self) -> DataFrame:
        """Read the raw CSV export lines."""
        return self._read("snapshot_lines", LINE_COLUMNS)

    def export_files(self) -> DataFrame:
        """Read the export manifest: the files and row counts declared by the sender."""
        return self._read("snapshot_files", FILE_COLUMNS)

    def feed(self, files_per_batch: int | None = None) -> FolderFeed:
        """Return a streaming feed of the broker records, optionally rate-limiting the changes."""
        # File streams accept a single file only as a glob; `{name}` matches exactly `name`.
        return FolderFeed(
            self.spark,
            f"{self.data_dir}/{{change_messages.parquet}}",
            f"{self.data_dir}/{{heartbeat_messages.parquet}}",
            files_per_batch,
        )

    def _read(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.data_dir}/{table}.parquet"
        )
