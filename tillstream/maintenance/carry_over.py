"""Incremental warehouse builds that avoid shuffling rows unaffected by new events.

Unaffected rows are copied from the stored table, and the model rebuilds the rest from its full
inputs. This matches a full build only if the logs have been append-only since the tables were
written, so each build records the log and table folders. Published folders are immutable.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from tillstream.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from tillstream.operators.marks import (
    build_id_bitmap,
    filter_by_bitmaps,
    exclude_by_bitmaps,
)
from tillstream.plans.models import Model, Tables
from tillstream.storage.store import Draft

# Each incremental build may add files to a partition. A full build compacts them.
MAX_CONSECUTIVE_BUILDS = 8

NewIds = Mapping[str, DataFrame]
"""Maps each entity's key column to its values in the events added since the last build."""

_LAST_BUILD_KEY = "last_build"
_WIDE_TABLE = "wide_order_items_analytics"

# For each model that shuffles, the id columns that link a row to the events it depends on.
_INCREMENTAL_KEYS = {f"{entity.name}_current": (entity.key,) for entity in ENTITIES} | {
    "order_status_history": (ORDERS.key,),
    "fct_orders": (ORDERS.key,),
    "fct_order_items": (ORDER_ITEMS.key, ORDERS.key),
    _WIDE_TABLE: (ORDER_ITEMS.key, ORDERS.key, PRODUCTS.key),
}


def get_changed_ids(draft: Draft) -> NewIds | None:
    """Return the record ids with new events, or `None` if a full rebuild is required."""
    last_build = draft.notes.get(_LAST_BUILD_KEY)
    if not last_build or last_build["in_a_row"] >= MAX_CONSECUTIVE_BUILDS:
        return None
    if last_build["tables"] != _get_table_folders(draft, _INCREMENTAL_KEYS):
        return None
    changed_ids = {}
    for entity in ENTITIES:
        processed = set(last_build["logs"][entity.log_name])
        current = set(draft.table(entity.log_name).folders)
        if not processed <= current:
            return None
        changed_ids[entity.key] = draft.read_folders(
            entity.log_name, sorted(current - processed)
        ).select(entity.key)
    return changed_ids


def record_build_metadata(draft: Draft, carried_over: bool) -> None:
    """Record this build's log and table folders and the count of consecutive incremental builds."""
    draft.notes[_LAST_BUILD_KEY] = {
        "logs": _get_table_folders(draft, (entity.log_name for entity in ENTITIES)),
        "tables": _get_table_folders(draft, _INCREMENTAL_KEYS),
        "in_a_row": draft.notes[_LAST_BUILD_KEY]["in_a_row"] + 1 if carried_over else 0,
    }


def build_incremental(
    models: Mapping[str, Model], tables: Tables, draft: Draft, changed_ids: NewIds
) -> dict[str, Model]:
    """Update `tables` with a layer's incremental plans and return the models to write."""
    plans, output_models = {}, dict(models)
    for name in models.keys() & _INCREMENTAL_KEYS.keys():
        model = models[name]
        ids = (
            _add_customer_order_ids(changed_ids, tables)
            if name == _WIDE_TABLE
            else changed_ids
        )
        bitmaps = {
            key: build_id_bitmap(ids[key], key) for key in _INCREMENTAL_KEYS[name]
        }
        source_df, *dimensions = (tables[table] for table in model.inputs)
        rebuilt_df = model.layout.distribute(
            model.build(filter_by_bitmaps(source_df, bitmaps), *dimensions)
        )
        plans[name] = rebuilt_df.unionByName(
            exclude_by_bitmaps(draft.read(name), bitmaps)
        )
        output_models[name] = replace(model, layout=model.layout.in_place)
    tables.update(plans)
    return output_models


def _add_customer_order_ids(changed_ids: NewIds, tables: Tables) -> NewIds:
    """Mark all orders of changed customers as changed, since order items have no customer id."""
    bitmaps = {
        CUSTOMERS.key: build_id_bitmap(changed_ids[CUSTOMERS.key], CUSTOMERS.key)
    }
    order_ids_df = filter_by_bitmaps(tables["orders_current"], bitmaps).select(
        ORDERS.key
    )
    return {
        **changed_ids,
        ORDERS.key: changed_ids[ORDERS.key].unionByName(order_ids_df),
    }


def _get_table_folders(draft: Draft, names: Iterable[str]) -> dict[str, list[str]]:
    return {name: sorted(draft.table(name).folders) for name in names}
