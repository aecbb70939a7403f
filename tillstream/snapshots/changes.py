"""Convert snapshot rows to CDC messages that seed a change stream with a table's current state."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, unix_micros

from tillstream.entities import SOURCE_NAME, SOURCE_SCHEMA, Entity
from tillstream.sources.topics import get_change_topic
from tillstream.storage.files import FileSystem

# Kafka partitions are never negative, so snapshot event IDs can't collide with live event IDs.
SNAPSHOT_PARTITION = -1

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def snapshot_to_changes(
    records: DataFrame,
    entity: Entity,
    operation: str = "r",
    partition: int = SNAPSHOT_PARTITION,
) -> DataFrame:
    """Serialize each record as a lossless snapshot read (`r`) message or a delete (`d`) message.

    `records` must have `exported_at` and the source columns. The result has `exported_at`,
    `record_id` and the Kafka record columns. The record ID is used as the offset, so each snapshot
    written to the same log needs a distinct negative `partition`.
    """
    # Serialize decimals as strings, because JSON readers may parse numbers as floating point.
    after_fields = ", ".join(
        f"CAST({name} AS string) AS {name}" if data_type.startswith("decimal") else name
        for name, data_type in entity.source_columns.items()
    )
    envelope = f"""
        struct(
            if('{operation}' = 'd', NULL, struct({after_fields})) AS after,
            struct(
                '{SOURCE_NAME}' AS name,
                unix_millis(exported_at) AS ts_ms,
                unix_micros(exported_at) AS ts_us,
                'true' AS snapshot,
                '{SOURCE_SCHEMA}' AS schema,
                '{entity.name}' AS table
            ) AS source,
            '{operation}' AS op,
            unix_millis(exported_at) AS ts_ms
        )"""
    return records.select(
        "exported_at",
        lit(get_change_topic(records.sparkSession, entity)).alias("kafka_topic"),
        expr(f"{entity.key} AS record_id"),
        to_json(struct(entity.key)).alias("message_key"),
        to_json(expr(envelope), _JSON_OPTIONS).alias("message_value"),
        lit(partition).alias("kafka_partition"),
        expr(f"{entity.key} AS kafka_offset"),
        expr("exported_at AS kafka_timestamp"),
    )


def write_changes(messages: DataFrame, path: str) -> DataFrame:
    """Write messages for exports not yet in `path`, and return all messages stored there.

    Output is partitioned as `export=<epoch microseconds>/topic=<topic>`, and each export is
    committed atomically. To stream a single export, pass `<path>/export=<n>/*` to a `FolderFeed`.
    """
    fs = FileSystem(messages.sparkSession, path)
    pending_dir = f"_pending/{uuid4().hex}"
    partition_columns = {
        "export": unix_micros("exported_at"),
        "topic": col("kafka_topic"),
    }
    new_messages = messages.withColumns(partition_columns).where(
        ~col("export").isin(list_written_exports(fs))
    )
    new_messages.write.parquet(fs.url(pending_dir), partitionBy=list(partition_columns))
    for export_micros in list_written_exports(fs, pending_dir):
        fs.move(f"{pending_dir}/export={export_micros}", f"export={export_micros}")
    stored_messages = messages.sparkSession.read.schema(messages.schema).parquet(path)
    return stored_messages.select(messages.columns)


def list_written_exports(fs: FileSystem, folder: str = "") -> list[int]:
    """Return the timestamps (epoch microseconds) of the exports with messages in `folder`."""
    name_parts = (name.partition("export=") for name in fs.children(folder))
    return [int(micros) for _, _, micros in name_parts if micros]
