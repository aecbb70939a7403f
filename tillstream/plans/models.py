"""Warehouse model definitions: their dependencies and storage layouts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.entities import ENTITIES, Entity
from tillstream.functions.literals import literal_rows
from tillstream.plans import gold, silver
from tillstream.plans.bronze import read_bronze
from tillstream.plans.staging import stage_events
from tillstream.sources.landing import Landing
from tillstream.storage.layout import (
    DEFAULT_LAYOUT,
    Layout,
    ShuffleStrategy,
    partition_by_range,
    range_bucket,
)
from tillstream.storage.store import Release

CUSTOMER_RANGE = "customer_range"
CUSTOMER_RANGES = range(1, 140_001, 10_000)

_TRANSITION_KEY = ("order_id", "transition_sequence")


@dataclass(frozen=True)
class Model:
    """A table that `build` derives from the tables named in `inputs`, with primary key `key`."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: tuple[str, ...] = ()
    layout: Layout = DEFAULT_LAYOUT


def _order_date_layout(*cluster_by: str) -> Layout:
    """Partition and shuffle by order date. Range shuffle sampling would run the last join twice."""
    return Layout("order_date", cluster_by, shuffle=ShuffleStrategy.BY_PARTITION)


STAGING = {
    f"stg_{entity.log_name}": Model(
        partial(stage_events, entity=entity), (entity.log_name,)
    )
    for entity in ENTITIES
}

SILVER = {
    f"{e.name}_current": Model(
        partial(silver.current_state, entity=e), (f"stg_{e.log_name}",), (e.key,)
    )
    for e in ENTITIES
} | {
    "order_status_history": Model(
        silver.order_status_history, ("stg_orders_cdc",), _TRANSITION_KEY
    )
}

GOLD = {
    "dim_customers": Model(
        gold.dim_customers, ("customers_current",), ("customer_id",)
    ),
    "dim_products": Model(gold.dim_products, ("products_current",), ("product_id",)),
    "fct_orders": Model(
        gold.fct_orders,
        ("orders_current",),
        ("order_id",),
        _order_date_layout("customer_id", "order_status"),
    ),
    "fct_order_items": Model(
        gold.fct_order_items,
        ("order_items_current", "fct_orders"),
        ("order_item_id",),
        _order_date_layout("customer_id", "product_id", "order_status"),
    ),
    "fct_order_status_transitions": Model(
        gold.fct_order_status_transitions,
        ("order_status_history",),
        _TRANSITION_KEY,
        # There are only a few fixed ranges, so each task writes few files even without a shuffle.
        partition_by_range(
            CUSTOMER_RANGE,
            "customer_id",
            CUSTOMER_RANGES,
            ("status_started_at", "new_order_status", "transition_type"),
        ).in_place,
    ),
    "wide_order_items_analytics": Model(
        gold.wide_order_items_analytics,
        ("order_items_current", "fct_orders", "dim_customers", "dim_products"),
        ("order_item_id",),
        _order_date_layout("order_id", "customer_id", "product_id", "order_status"),
    ),
    "time_spine_daily": Model(gold.time_spine_daily, ("run_date",), ("date_day",)),
}

MODELS = STAGING | SILVER | GOLD | {"run_date": Model(gold.run_date, ("orders_cdc",))}

_ENTITIES_BY_LOG_NAME = {entity.log_name: entity for entity in ENTITIES}


class Tables(dict[str, DataFrame]):
    """Logs and models by name. A missing model's plan is built lazily from its inputs.

    Assigning a materialized table makes subsequent models read it instead of recomputing it.
    """

    def __init__(
        self,
        read_log: Callable[[Entity], DataFrame],
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        super().__init__(overrides or {})
        self._read_log = read_log

    def __missing__(self, name: str) -> DataFrame:
        if name in _ENTITIES_BY_LOG_NAME:
            self[name] = self._read_log(_ENTITIES_BY_LOG_NAME[name])
        else:
            model = MODELS[name]
            self[name] = model.build(*(self[source] for source in model.inputs))
        return self[name]


def load_landing_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return `Tables` backed by the logs in a landing directory."""
    return Tables(Landing(spark, data_dir).log)


def load_ingested_tables(release: Release) -> Tables:
    """Return `Tables` backed by a store release, a consistent snapshot of all four logs."""
    return Tables(partial(read_bronze, release))


def make_run_date_override(
    spark: SparkSession, run_date: date | None
) -> dict[str, DataFrame]:
    """Return a `Tables` entry that pins the time spine's run date, defaulting to today in UTC."""
    row = {"run_date": run_date or datetime.now(UTC).date()}
    return {"run_date": literal_rows(spark, [row], "run_date date")}


def filter_customer_transitions(
    stored_transitions: DataFrame, customer_id: int
) -> DataFrame:
    """Filter the stored transition fact table to one customer, using partition pruning."""
    bucket = range_bucket(lit(customer_id), CUSTOMER_RANGES)
    partition_df = stored_transitions.where(col(CUSTOMER_RANGE) == bucket)
    return partition_df.where(col("customer_id") == customer_id)
