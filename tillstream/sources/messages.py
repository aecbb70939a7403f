"""Decode JSON change messages and heartbeats from batch or streaming input.

A change message is *valid* if its value is a single JSON object, every known field is missing, null
or of its declared type, and it has an operation, a commit timestamp and an id.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillstream.entities import Entity, to_ddl
from tillstream.sources.fields import (
    with_columns_evaluated_once,
    parse_json_object_sql,
    try_cast_sql,
)
from tillstream.sources.topics import get_change_topic

MESSAGE_COLUMNS = {
    "kafka_topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_timestamp": "timestamp",
    "message_key": "string",
    "message_value": "string",
}

_RAW_TEXT_COLUMNS = ("message_key", "message_value")

# Change envelope fields other than `after`, which holds the source table's columns.
SOURCE_FIELDS = {
    "version": "string",
    "connector": "string",
    "name": "string",
    "ts_ms": "bigint",
    "ts_us": "bigint",
    "ts_ns": "bigint",
    "snapshot": "string",
    "db": "string",
    "sequence": "string",
    "schema": "string",
    "table": "string",
    "txId": "bigint",
    "lsn": "bigint",
    "xmin": "bigint",
    "origin": "string",
    "origin_lsn": "bigint",
}
TRANSACTION_FIELDS = {
    "id": "string",
    "total_order": "bigint",
    "data_collection_order": "bigint",
}
TOP_FIELDS = {"op": "string", "ts_ms": "bigint", "ts_us": "bigint", "ts_ns": "bigint"}

# Overrides for log columns that don't follow the `<section>_<field>` naming convention.
_COLUMN_NAMES = {
    "source.db": "source_database",
    "source.txId": "source_transaction_id",
    "op": "operation",
    "ts_ms": "debezium_ts_ms",
    "ts_us": "debezium_ts_us",
    "ts_ns": "debezium_ts_ns",
}

# Years 1 through 9999 in epoch milliseconds. Other values cannot be converted to timestamps.
_VALID_EPOCH_MILLIS_RANGE = "-62135596800000 AND 253402300799999"

# Topic, partition and offset uniquely identify an event and are stable across replays.
_EVENT_ID = "concat_ws(':', kafka_topic, kafka_partition, kafka_offset)"


@dataclass(frozen=True)
class _Field:
    """Mapping from a field of the parsed `body` to its log column."""

    path: str
    data_type: str

    @property
    def column(self) -> str:
        return _COLUMN_NAMES.get(
            self.path, self.path.removeprefix("after.").replace(".", "_")
        )

    @property
    def is_converted(self) -> bool:
        """Whether the field is serialized as a string and then cast to a decimal or timestamp."""
        return _wire_type(self.data_type) == "string"

    @property
    def value(self) -> str:
        if self.data_type == "string":
            return f"coalesce(texts.{self.path}, try_cast(body.{self.path} AS string))"
        return try_cast_sql(f"body.{self.path}", self.data_type)

    @property
    def misfit(self) -> str | None:
        """SQL predicate for type or range violations that the JSON parser doesn't catch."""
        if self.is_converted:
            return f"(body.{self.path} IS NOT NULL AND {self.column} IS NULL)"
        if self.data_type == "string":
            return f"schema_of_variant(body.{self.path}) NOT IN ('STRING', 'VOID')"
        if self.path.endswith("ts_ms"):
            return f"{self.column} NOT BETWEEN {_VALID_EPOCH_MILLIS_RANGE}"
        return None


def _wire_type(data_type: str) -> str:
    """Return the type used to parse a field from JSON.

    Decimals and timestamps are serialized as strings. String fields are parsed as variants to
    preserve their JSON type; parsing them as strings would also accept numbers, booleans and objects.
    """
    return {"int": "int", "bigint": "bigint", "string": "variant"}.get(
        data_type, "string"
    )


def _sections(entity: Entity) -> dict[str, Mapping[str, str]]:
    return {
        "after": entity.source_columns,
        "source": SOURCE_FIELDS,
        "transaction": TRANSACTION_FIELDS,
    }


def _fields(entity: Entity) -> list[_Field]:
    nested_fields = [
        _Field(f"{section}.{name}", data_type)
        for section, fields in _sections(entity).items()
        for name, data_type in fields.items()
    ]
    return nested_fields + [
        _Field(name, data_type) for name, data_type in TOP_FIELDS.items()
    ]


def _envelope_schema(entity: Entity) -> str:
    def to_wire_ddl(fields: Mapping[str, str]) -> str:
        return to_ddl(
            {name: _wire_type(data_type) for name, data_type in fields.items()}
        )

    section_types = {
        name: f"struct<{to_wire_ddl(fields)}>"
        for name, fields in _sections(entity).items()
    }
    return f"{to_ddl(section_types)}, {to_wire_ddl(TOP_FIELDS)}"


def _millis_to_timestamp_sql(millis: str) -> str:
    """Build SQL that converts epoch milliseconds to a timestamp, or to null if out of range.

    The range check is needed because a downstream filter on the timestamp may be evaluated before
    invalid rows are dropped.
    """
    return f"timestamp_millis(if({millis} BETWEEN {_VALID_EPOCH_MILLIS_RANGE}, {millis}, NULL))"


def _with_parsed_body(messages_df: DataFrame, schema: str) -> DataFrame:
    return with_columns_evaluated_once(
        messages_df, {"body": parse_json_object_sql("message_value", schema)}
    )


def _parse_as_strings_sql(entity: Entity) -> str:
    """Build SQL that re-parses the message with strings instead of variants; null if all ASCII.

    Spark decodes variant strings with the platform's default charset, which may not be UTF-8.
    """
    is_ascii = "octet_length(message_value) = length(message_value)"
    schema = _envelope_schema(entity).replace("variant", "string")
    parsed_sql = f"from_json(message_value, '{schema}')"
    return rf"if({is_ascii} AND NOT contains(message_value, r'\u'), NULL, {parsed_sql})"


def _error_reason_sql(entity: Entity, fields: list[_Field]) -> str:
    any_object_sql = parse_json_object_sql("message_value", "op string")
    has_type_mismatch = " OR ".join(field.misfit for field in fields if field.misfit)
    return f"""
        CASE
            WHEN message_value IS NULL OR message_value = '' THEN 'no_value'
            WHEN body IS NULL THEN if({any_object_sql} IS NULL, 'bad_json', 'bad_type')
            WHEN {has_type_mismatch} THEN 'bad_type'
            WHEN operation IS NULL OR source_ts_ms IS NULL OR {entity.key} IS NULL
                THEN 'incomplete'
        END"""


def parse_envelope(
    messages_df: DataFrame, entity: Entity, strict: bool = False
) -> DataFrame:
    """Parse messages from the entity's topic into one column per known field, plus `reason`.

    `reason` is null for a valid message, otherwise `no_value`, `bad_json`, `bad_type` or
    `incomplete`. Only invalid messages keep their raw key and value. With `strict`, malformed JSON
    or a type mismatch in either the key or the value fails the job instead.
    """
    id_field, *fields = _fields(entity)
    passthrough_exprs = [
        f"{field.value} AS {field.column}" for field in fields if not field.is_converted
    ]
    computed_exprs = {
        field.column: field.value for field in fields if field.is_converted
    }
    computed_exprs["texts"] = _parse_as_strings_sql(entity)
    # Delete events have no `after`, so fall back to the id in the message key.
    key_sql = parse_json_object_sql("message_key", f"{entity.key} bigint")
    computed_exprs[entity.key] = f"coalesce({id_field.value}, {key_sql}.{entity.key})"
    if strict:
        computed_exprs["has_bad_key"] = f"message_key IS NOT NULL AND {key_sql} IS NULL"

    topic_df = messages_df.where(
        col("kafka_topic") == get_change_topic(messages_df.sparkSession, entity)
    )
    typed_df = with_columns_evaluated_once(
        _with_parsed_body(topic_df, _envelope_schema(entity)), computed_exprs
    )
    # If `reason` were inlined into a filter, Catalyst's constraint propagation would derive a
    # constraint for every combination of the underlying fields' aliases and run out of memory.
    validated_df = with_columns_evaluated_once(
        typed_df.selectExpr("*", *passthrough_exprs),
        {"reason": _error_reason_sql(entity, fields)},
    )
    parsed = validated_df.drop("body", "texts").withColumns(
        {
            column: expr(f"if(reason IS NULL, NULL, {column})")
            for column in _RAW_TEXT_COLUMNS
        }
    )
    if not strict:
        return parsed
    fatal_reason_sql = "if(reason IN ('bad_json', 'bad_type'), reason, if(has_bad_key, 'bad_key', NULL))"
    raise_error_sql = f"raise_error(concat('Malformed message ', {_EVENT_ID}, ': ', {fatal_reason_sql}))"
    return parsed.where(
        f"if({fatal_reason_sql} IS NULL, true, {raise_error_sql})"
    ).drop("has_bad_key")


def log_rows(parsed: DataFrame, entity: Entity) -> DataFrame:
    """Project the valid rows from `parse_envelope` onto the Bronze log schema."""
    computed_exprs = {
        "cdc_event_id": _EVENT_ID,
        "source_event_at": _millis_to_timestamp_sql("source_ts_ms"),
        "debezium_processed_at": _millis_to_timestamp_sql("debezium_ts_ms"),
        "ingested_at": "current_timestamp()",
        "processing_latency_ms": "debezium_ts_ms - source_ts_ms",
    }
    for name, (data_type, expression) in entity.derived.items():
        computed_exprs[name] = f"try_cast({expression} AS {data_type})"
    column_exprs = [
        f"{computed_exprs.get(name, name)} AS {name}" for name in entity.log_columns
    ]
    return parsed.where("reason IS NULL").selectExpr(*column_exprs)


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from `parse_envelope` with their raw message and error reason."""
    return parsed.where("reason IS NOT NULL").select(*MESSAGE_COLUMNS, "reason")


def parse_change_events(
    messages_df: DataFrame, entity: Entity, strict: bool = False
) -> DataFrame:
    """Parse the valid messages from the entity's topic into Bronze log rows."""
    return log_rows(parse_envelope(messages_df, entity, strict), entity)


def parse_heartbeats(heartbeats_df: DataFrame) -> DataFrame:
    """Parse valid heartbeats into `ts_ms`, its timestamp `source_event_at`, and `kafka_timestamp`."""
    event_time_sql = f"{_millis_to_timestamp_sql('body.ts_ms')} AS source_event_at"
    return (
        _with_parsed_body(heartbeats_df, "ts_ms bigint")
        .selectExpr("body.ts_ms", event_time_sql, "kafka_timestamp")
        .where("source_event_at IS NOT NULL")
    )
