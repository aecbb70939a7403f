"""Tests for single-layer runs and live changes on a running warehouse. All data is synthetic."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.builders import START, at, rows
from tests.comparison import LANDING_TABLES, run_sql
from tillstream.entities import CUSTOMERS, ENTITIES, ORDERS
from tillstream.maintenance.jobs import live_changes_to_gold
from tillstream.plans.jobs import layer_by_layer_runs
from tillstream.plans.layer_runs import run_layer
from tillstream.sources.landing import Landing
from tillstream.specifications import build_specification_query
from tillstream.storage.store import MissingTable

FEBRUARY = at(days=-50)
CUSTOMER = {
    "customer_id": 1,
    "first_name": "Ilse",
    "last_name": "Voss",
    "country": "DE",
}
ORDER = {
    "customer_id": 1,
    "order_date": FEBRUARY,
    "status": "PLACED",
    "total_amount": Decimal(5),
}


def test_gold_builds_from_published_silver_even_if_stale(spark, shop):
    shop.event(CUSTOMERS, "c", FEBRUARY, **CUSTOMER)
    shop.event(ORDERS, "c", FEBRUARY, order_id=1, **ORDER)
    shop.event(
        ORDERS,
        "c",
        START,
        order_id=2,
        **ORDER | {"status": "MISLAID", "customer_id": 9},
    )
    runs_df = layer_by_layer_runs(spark, shop.write())
    assert runs_df.count() == 3 * 5 + 4 * 7 + 4
    order_runs_df = runs_df.where("model_name IN ('orders_current', 'fct_orders')")
    assert rows(order_runs_df.drop("model_name")) == [
        (1, "build", "silver", 1, None, None),
        (2, "build", "gold", 1, None, None),
        (3, "build", "silver", 2, None, None),
        (4, "test", "silver", 2, 2, 2),
        (5, "test", "gold", 1, 0, 0),
        (6, "build", "gold", 2, None, None),
        (7, "test", "gold", 2, 2, 2),
        (8, "validate", "semantic", 2, 0, None),
    ]


@pytest.mark.parametrize(
    ("command", "layer", "table"),
    [
        ("build", "silver", "customers_cdc"),
        ("build", "gold", "customers_current"),
        ("test", "silver", "customers_current"),
        ("validate", "semantic", "dim_customers"),
    ],
)
def test_missing_table_error_includes_table_name(store, command, layer, table):
    with pytest.raises(MissingTable, match=table):
        run_layer(store, command, layer)


def test_failed_data_test_is_reported_without_modifying_store(spark, shop, store):
    shop.event(ORDERS, "c", START, order_id=1, **ORDER)
    read_log = Landing(spark, shop.write()).log
    assert not run_layer(store, "build", "staging", read_log).failed
    assert spark.table("stg_orders_cdc").count() == 1
    assert run_layer(store, "test", "staging", read_log).failed
    assert store.latest().number == 1
    with pytest.raises(ValueError, match="Cannot validate the gold layer"):
        run_layer(store, "validate", "gold")


def test_pending_messages_are_applied_to_gold_exactly_once(spark, shop, store):
    shop.event(CUSTOMERS, "c", FEBRUARY, **CUSTOMER)
    for order_id in (1, 2, 3):
        shop.event(ORDERS, "c", FEBRUARY, order_id=order_id, **ORDER)
    shop.message(ORDERS, "u", START, order_id=1, **ORDER | {"status": "SHIPPED"})
    shop.message(ORDERS, "d", START, order_id=2)
    shop.message(ORDERS, "c", START, order_id=4, **ORDER)
    tied_event_metadata = {
        "kafka_offset": 50,
        "cdc_event_id": f"{CUSTOMERS.topic}:1:50",
    }
    shop.event(CUSTOMERS, "u", START, **CUSTOMER, **tied_event_metadata)
    kafka_position = {"kafka_partition": 1, "kafka_offset": 50}
    shop.message(CUSTOMERS, "d", START, place=kafka_position, **CUSTOMER)

    changes = rows(live_changes_to_gold(spark, shop.write(), store.path).drop("layer"))
    assert len(changes) == 12
    assert [row for row in changes if row[1]] == [
        ("customers_current", 1, 1, 0, 0, 0),
        ("dim_customers", 1, 1, 0, 0, 0),
        ("fct_order_status_transitions", 3, 6, 3, 0, 0),
        ("fct_orders", 3, 3, 1, 1, 1),
        ("order_status_history", 3, 6, 3, 0, 0),
        ("orders_current", 3, 3, 1, 1, 1),
        ("time_spine_daily", 1492, 1492, 2, 2, 0),
    ]
    rerun_df = live_changes_to_gold(spark, shop.write(), store.path)
    assert set(rows(rerun_df, "added_rows", "removed_rows", "changed_rows")) == {
        (0, 0, 0)
    }


def with_messages_landed(data_dir, output_dir):
    """Copy the landing tables to `output_dir`, using SQL to append new messages to the CDC logs."""
    queries = {table: f"FROM {table}" for table in LANDING_TABLES}
    for entity, name in zip(ENTITIES, ("customer", "product", "order", "item")):
        queries[
            entity.log_name
        ] += f"""
            UNION ALL BY NAME
            SELECT *, now() AS ingested_at FROM ({build_specification_query(f"{name}_changes")}) AS message
            WHERE kafka_offset > ALL (SELECT kafka_offset FROM {entity.log_name}
                                      WHERE kafka_partition = message.kafka_partition)"""
    for table, query in queries.items():
        pq.write_table(run_sql(data_dir, query), output_dir / f"{table}.parquet")
    return output_dir
