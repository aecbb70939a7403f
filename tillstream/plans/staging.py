"""Staging layer: Bronze events with decoded operations and a subset of the CDC metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstream.entities import CUSTOMERS, Entity
from tillstream.functions.codes import country_name, operation_name

EVENT_COLUMNS = (
    "cdc_event_id",
    "cdc_operation",
    "cdc_operation_name",
    "is_deleted",
    "source_snapshot",
    "source_lsn",
    "source_event_at",
    "kafka_topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_timestamp",
    "ingested_at",
    "processing_latency_ms",
)


def staged_business_columns(entity: Entity) -> list[str]:
    """Return the staging and Silver business columns, with `country` renamed to `country_name`."""
    return [
        "country_name" if name == "country" else name
        for name in entity.business_columns
    ]


def stage_events(log: DataFrame, entity: Entity) -> DataFrame:
    """Stage every log row, including duplicates and deletes. Supports batch and streaming input."""
    decoded_columns = {
        "cdc_operation": expr("operation"),
        "cdc_operation_name": operation_name("operation"),
        "is_deleted": expr("operation = 'd'"),
    }
    if entity is CUSTOMERS:
        decoded_columns["country_name"] = country_name("country")
    return log.withColumns(decoded_columns).select(
        *staged_business_columns(entity), *EVENT_COLUMNS
    )
