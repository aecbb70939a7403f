"""Streams of raw broker records, from Kafka or from Parquet files with the same schema."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_element_at

from tillstream.entities import Entity, to_ddl
from tillstream.functions.literals import literal
from tillstream.sources.messages import MESSAGE_COLUMNS
from tillstream.sources.topics import get_change_topic, heartbeat_topic

Offsets = Mapping[int, int]
"""A topic's offsets, keyed by partition."""

_KAFKA_EARLIEST = -2


class Feed(Protocol):
    """Message source for the streaming jobs. Every stream has the `MESSAGE_COLUMNS` schema."""

    def changes(
        self, entity: Entity, after_offsets: Offsets | None = None
    ) -> DataFrame:
        """Stream the entity's change topic, resuming after the given offsets.

        Partitions without an offset are read from the beginning.
        """

    def heartbeats(self) -> DataFrame:
        """Stream the heartbeat topic."""

    def unthrottled(self) -> Feed:
        """Return a copy of this feed with no batch size limit."""


@dataclass(frozen=True)
class FolderFeed:
    """Feed of messages archived as Parquet. `change_files_per_batch` rate-limits change streams."""

    spark: SparkSession
    changes_path: str
    heartbeats_path: str | None = None
    change_files_per_batch: int | None = None

    def changes(
        self, entity: Entity, after_offsets: Offsets | None = None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(MESSAGE_COLUMNS))
        if self.change_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.change_files_per_batch)
        topic_filter = col("kafka_topic") == get_change_topic(self.spark, entity)
        messages_df = reader.parquet(self.changes_path).where(topic_filter)
        return (
            messages_df.where(is_after(after_offsets)) if after_offsets else messages_df
        )

    def heartbeats(self) -> DataFrame:
        return self.spark.readStream.schema(to_ddl(MESSAGE_COLUMNS)).parquet(
            self.heartbeats_path
        )

    def unthrottled(self) -> FolderFeed:
        return replace(self, change_files_per_batch=None)


@dataclass(frozen=True)
class KafkaFeed:
    """Feed that reads directly from Kafka. Requires Spark's Kafka connector on the classpath.

    Attributes:
        servers: The bootstrap servers.
        partitions: Number of partitions per change topic; Spark needs a starting offset for each.
        changes_per_batch: Maximum offsets per micro-batch for each change topic.
    """

    spark: SparkSession
    servers: str
    partitions: int = 3
    changes_per_batch: int | None = None

    def changes(
        self, entity: Entity, after_offsets: Offsets | None = None
    ) -> DataFrame:
        return self._subscribe(self.change_options(entity, after_offsets))

    def heartbeats(self) -> DataFrame:
        # Past heartbeats carry no business data, so a new job doesn't replay them.
        options = {
            "subscribe": heartbeat_topic(self.spark),
            "startingOffsets": "latest",
        }
        return self._subscribe(options)

    def unthrottled(self) -> KafkaFeed:
        return replace(self, changes_per_batch=None)

    def change_options(
        self, entity: Entity, after_offsets: Offsets | None = None
    ) -> dict[str, str]:
        """Build the Kafka connector options for the entity's change topic."""
        topic = get_change_topic(self.spark, entity)
        options = {"subscribe": topic, "startingOffsets": "earliest"}
        if after_offsets:
            starting_offsets = dict.fromkeys(range(self.partitions), _KAFKA_EARLIEST)
            # Negative partitions hold snapshot events, which were never published to Kafka.
            starting_offsets |= {
                partition: offset + 1
                for partition, offset in after_offsets.items()
                if partition >= 0
            }
            options["startingOffsets"] = json.dumps({topic: starting_offsets})
        if self.changes_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.changes_per_batch)
        return options

    def _subscribe(self, options: Mapping[str, str]) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**options)
        return from_kafka_records(
            reader.option("kafka.bootstrap.servers", self.servers).load()
        )


def is_after(offsets: Offsets) -> Column:
    """Return a filter for records past their partition's offset, or in a partition without one."""
    partition = col("kafka_partition").cast("string")
    offset = try_element_at(literal(dict(offsets), "map<string, bigint>"), partition)
    return offset.isNull() | (col("kafka_offset") > offset)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka connector rows to the `MESSAGE_COLUMNS` schema."""
    return records_df.selectExpr(
        "topic AS kafka_topic",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        "timestamp AS kafka_timestamp",
        "CAST(key AS string) AS message_key",
        "CAST(value AS string) AS message_value",
    )
