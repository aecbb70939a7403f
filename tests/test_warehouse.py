"""Tests for the Silver and Gold models and the refresh's data quality gates."""

from datetime import UTC, date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import START, LandingBuilder, at, rows
from tillstream.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillstream.plans import jobs
from tillstream.plans.models import load_landing_tables, filter_customer_transitions
from tillstream.plans.refresh import refresh_layers
from tillstream.plans.suites import GOLD_CHECKS, SILVER_CHECKS, STAGING_CHECKS

EVENTS = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.integers(0, 2),
        st.sampled_from([None, 1, 2]),
        st.sampled_from("rcud"),
        st.sampled_from(["PLACED", "SHIPPED", "DELIVERED"]),
    ),
    min_size=8,
    max_size=30,
)


def add_valid_records(shop, landed):
    """Add one customer, product, order and order item that pass all data quality checks."""
    timestamps = {"created_at": START, "updated_at": START, "ingested_at": landed}
    price = Decimal("5.00")
    customer = {"first_name": "Ilse", "last_name": "Voss", "country": "DE"}
    order = {
        "customer_id": 1,
        "order_date": START,
        "status": "PLACED",
        "total_amount": price,
    }
    order_item = {
        "product_id": 1,
        "quantity": 1,
        "unit_price": price,
        "line_amount": price,
    }
    product = {"product_name": "Lamp", "category": "Home", "unit_price": price}
    shop.event(CUSTOMERS, "r", START, customer_id=1, **customer, **timestamps)
    shop.event(PRODUCTS, "r", START, product_id=1, **product, **timestamps)
    shop.event(ORDERS, "c", START, order_id=1, **order, **timestamps)
    shop.event(
        ORDER_ITEMS, "c", START, order_item_id=1, order_id=1, **order_item, **timestamps
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(events=EVENTS, order=st.randoms())
def test_current_state_matches_replay_in_commit_order(
    spark, tmp_path_factory, events, order
):
    shop = LandingBuilder(tmp_path_factory.mktemp("log"))
    expected_state = {}
    for order_id, second, lsn, operation, status in events:
        values = {"order_id": order_id, "status": status, "source_lsn": lsn}
        shop.event(ORDERS, operation, at(seconds=second), **values)
    for order_id, _, _, operation, status in sorted(
        events, key=lambda e: (e[1], e[2] or 0)
    ):
        expected_state[order_id] = "DELETED" if operation == "d" else status
    shop.pending[ORDERS.log_name] *= 2
    order.shuffle(shop.pending[ORDERS.log_name])

    tables = load_landing_tables(spark, shop.write())
    history = tables["order_status_history"]
    transitions = rows(history, "order_id", "transition_sequence", "order_status")
    assert {order_id: status for order_id, _, status in transitions} == expected_state
    expected_current = sorted(
        entry for entry in expected_state.items() if entry[1] != "DELETED"
    )
    assert rows(tables["orders_current"], "order_id", "status") == expected_current


def test_status_history_handles_duplicates_deletes_and_null_statuses(spark, shop):
    timelines = {
        1: {
            0: "pending",
            10.9: " placed ",
            60.9: "PROCESSING",
            62.1: "d",
            100: "PLACED",
        },
        2: {0: "d"},
        3: {0: "PLACED", 1: None, 2: "PLACED"},
    }
    for order_id, timeline in timelines.items():
        for second, status in timeline.items():
            operation = "d" if status == "d" else "u"
            shop.event(
                ORDERS, operation, at(seconds=second), order_id=order_id, status=status
            )
    history = jobs.order_status_history(spark, shop.write())
    columns = ["transition_sequence", "order_status", "transition_type"]
    assert rows(history, "order_id", *columns, "seconds_in_previous_status") == [
        (1, 1, "PLACED", "initial_state", None),
        (1, 2, "PROCESSING", "status_change", 60),
        (1, 3, "DELETED", "deletion", 1),
        (1, 4, "PLACED", "status_change", 37),
        (2, 1, "DELETED", "initial_state", None),
        (3, 1, "PLACED", "initial_state", None),
        (3, 2, "PLACED", "status_change", 2),
    ]


def test_time_spine_has_no_missing_dates(spark, shop):
    shop.event(ORDERS, "c", datetime(2024, 2, 1, 23, 59, tzinfo=UTC), order_id=1)
    days = [day for (day,) in rows(jobs.time_spine_daily(spark, shop.write()))]
    assert (len(set(days)), days[0], days[-1]) == (
        1_492,
        date(2020, 2, 1),
        date(2024, 3, 2),
    )


def test_fact_table_rebuild_replaces_partitions(spark, shop, store):
    shop.event(ORDERS, "c", START, order_id=1, order_date=START)
    shop.event(ORDERS, "c", START, order_id=2)
    jobs.fct_orders(spark, shop.write(), store.path)
    shop.event(ORDERS, "u", at(hours=1), order_id=1, order_date=at(days=-1))
    assert jobs.fct_orders(spark, shop.write(), store.path).count() == 2
    assert store.latest().partitions("fct_orders") == {"2024-04-04", None}


def test_transitions_are_partitioned_by_customer_range(spark, shop, store):
    for order_id, customer_id in enumerate([None, 0, 1, 10_001, 140_000, 140_001]):
        shop.event(ORDERS, "c", START, order_id=order_id, customer_id=customer_id)
    assert (
        jobs.fct_order_status_transitions(spark, shop.write(), store.path).count() == 6
    )
    assert store.latest().partitions("fct_order_status_transitions") == {
        None,
        "-1",
        "0",
        "1",
        "13",
    }
    transitions = store.read("fct_order_status_transitions")
    assert rows(filter_customer_transitions(transitions, 140_001), "order_id") == [(5,)]


def test_layer_suites_define_94_checks():
    assert [len(suite) for suite in (STAGING_CHECKS, SILVER_CHECKS, GOLD_CHECKS)] == [
        25,
        26,
        43,
    ]


def test_failed_layer_skips_downstream_layers_and_keeps_published_tables(
    spark, shop, store
):
    add_valid_records(shop, landed=START)
    shop.event(ORDERS, "u", at(days=1), order_id=2, customer_id=1, status="ON_HOLD")
    shop.event(ORDERS, "t", at(days=2), order_id=3, customer_id=1)
    schedule = [at(hours=1), at(days=1, hours=1), None]
    report = jobs.scheduled_refresh(spark, shop.write(), store.path, schedule)
    gold_row_count = 6 + 1_492
    assert rows(report) == [
        (1, "gold", "passed", 0, 1, gold_row_count),
        (1, "semantic", "passed", 0, 1, None),
        (1, "silver", "passed", 0, 1, 5),
        (1, "staging", "passed", 0, 1, None),
        (2, "gold", "skipped", None, 1, gold_row_count),
        (2, "semantic", "skipped", None, 1, None),
        (2, "silver", "failed", 2, 1, 5),
        (2, "staging", "passed", 0, 2, None),
        (3, "gold", "skipped", None, 1, gold_row_count),
        (3, "semantic", "skipped", None, 1, None),
        (3, "silver", "skipped", None, 1, 5),
        (3, "staging", "failed", 1, 2, None),
    ]
    assert spark.table("stg_orders_cdc").count() == 2


def test_not_null_failure_on_delete_blocks_only_in_strict_mode(spark, shop, store):
    add_valid_records(shop, landed=START)
    shop.event(ORDERS, "d", at(hours=1), order_id=1)
    report = jobs.staging_layer_build(spark, shop.write()).where("failures > 0")
    assert rows(report) == [("stg_orders_cdc", "customer_id", "not_null", 2, 1, 0)]
    results = refresh_layers(
        load_landing_tables(spark, shop.folder), store, strict=True
    )
    assert [result.outcome for result in results] == [
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
