"""Definitions of the four retail source tables and the schemas of their CDC logs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

SOURCE_NAME = "retail"
SOURCE_SCHEMA = "public"
HEARTBEAT_TOPIC = f"{SOURCE_NAME}.heartbeat"

# Sort key for a record's change events. Neither `updated_at` nor arrival order is reliable.
EVENT_ORDER = ("source_event_at", "source_lsn", "kafka_offset", "cdc_event_id")

ROW_TIMESTAMP_COLUMNS = {"created_at": "timestamp", "updated_at": "timestamp"}

# Metadata columns that follow the business columns in a CDC log: source database, Debezium
# capture, Kafka position and ingestion.
LOG_METADATA = {
    "source_version": "string",
    "source_connector": "string",
    "source_name": "string",
    "source_ts_ms": "bigint",
    "source_ts_us": "bigint",
    "source_ts_ns": "bigint",
    "source_snapshot": "string",
    "source_database": "string",
    "source_sequence": "string",
    "source_schema": "string",
    "source_table": "string",
    "source_transaction_id": "bigint",
    "source_lsn": "bigint",
    "source_xmin": "bigint",
    "source_origin": "string",
    "source_origin_lsn": "bigint",
    "transaction_id": "string",
    "transaction_total_order": "bigint",
    "transaction_data_collection_order": "bigint",
    "debezium_ts_ms": "bigint",
    "debezium_ts_us": "bigint",
    "debezium_ts_ns": "bigint",
    "source_event_at": "timestamp",
    "debezium_processed_at": "timestamp",
    "kafka_topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_timestamp": "timestamp",
    "ingested_at": "timestamp",
    "processing_latency_ms": "bigint",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Entity:
    """A source table definition.

    Attributes:
        name: Table name in the source database.
        fields: Table-specific columns and their types. The first is the primary key.
        parents: Mapping of each foreign key column to the table where it is the primary key.
        derived: Computed columns added in the CDC log, as `(type, SQL expression)`.
    """

    name: str
    fields: Mapping[str, str]
    parents: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    @property
    def topic(self) -> str:
        return f"{SOURCE_NAME}.{SOURCE_SCHEMA}.{self.name}"

    @property
    def log_name(self) -> str:
        return f"{self.name}_cdc"

    @property
    def source_columns(self) -> dict[str, str]:
        """The columns of the source table, in export order."""
        return {**self.fields, **ROW_TIMESTAMP_COLUMNS}

    @property
    def business_columns(self) -> dict[str, str]:
        """The source columns plus the derived columns."""
        derived = {name: data_type for name, (data_type, _) in self.derived.items()}
        return {**self.fields, **derived, **ROW_TIMESTAMP_COLUMNS}

    @property
    def log_columns(self) -> dict[str, str]:
        """The columns of the Bronze CDC log."""
        event_columns = {"cdc_event_id": "string", "operation": "string"}
        return {**event_columns, **self.business_columns, **LOG_METADATA}


CUSTOMERS = Entity(
    "customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "country": "string",
    },
)
PRODUCTS = Entity(
    "products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "unit_price": "decimal(12,2)",
    },
)
ORDERS = Entity(
    "orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "timestamp",
        "status": "string",
        "total_amount": "decimal(14,2)",
    },
    parents={"customer_id": "customers"},
)
ORDER_ITEMS = Entity(
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
    },
    parents={"order_id": "orders", "product_id": "products"},
    derived={"line_amount": ("decimal(14,2)", "quantity * unit_price")},
)
ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
