"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import date
from decimal import Decimal

from tests.builders import START, at, rows
from tillstream.catalogue import all_jobs
from tillstream.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

TIMES = "2024-01-01T00:00:00Z,2024-01-01T00:00:00Z"
FIRST_DAY, SECOND_DAY, THIRD_DAY = (date(2024, 4, day) for day in (5, 6, 7))


def report(spark, shop, job_name, *columns):
    return rows(all_jobs()[job_name](spark, shop.write()), *columns)


def order(shop, op, committed_at, order_id, status=None, amount=None, **fields):
    fields |= {
        "status": status,
        "total_amount": None if amount is None else Decimal(amount),
    }
    shop.event(ORDERS, op, committed_at, order_id=order_id, **fields)


def item(shop, item_id, order_id, product_id, quantity, price=1):
    line_item = {
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": Decimal(price),
    }
    amount = quantity and Decimal(quantity * price)
    ids = {"order_item_id": item_id, "order_id": order_id}
    shop.event(ORDER_ITEMS, "c", START, **ids, **line_item, line_amount=amount)


def test_row_counts(spark, shop):
    shop.export(START, "orders", ["a", None], declared=3)
    shop.export(START, "orders", ["a"], declared=None)
    shop.export(START, "products", None, declared=2)
    shop.export(START, "products", ["a", "a"], declared=1)
    shop.export(START, "products", [])
    columns = (
        "source_table",
        "outcome",
        "expected_rows",
        "actual_rows",
        "table_complete",
    )
    assert report(spark, shop, "validate_row_counts", *columns) == [
        ("orders", "short", 3, 2, True),
        ("orders", "unannounced", None, 1, True),
        ("products", "long", 1, 2, False),
        ("products", "missing", 2, 0, False),
        ("products", "ok", 0, 0, False),
    ]


def test_referential_integrity(spark, shop):
    shop.export(START, "customers", ["1,,,,,,", "1,,,,,,", "2,malformed"])
    shop.export(at(days=1), "customers", ["3,,,,,,"])
    shop.export(
        START, "orders", [f"9,{customer_id},,,,," for customer_id in (1, 2, 2, 3, "")]
    )
    actual = report(spark, shop, "validate_referential_integrity")
    assert len(actual) == 6
    assert [row for row in actual if row[4]] == [
        (START, "orders", "customer_id", "customers", 5, 4, 1, 2)
    ]


def test_source_constraints(spark, shop):
    products = [
        f"1,{'é' * 255},,0.00",
        f"1,{'x' * 256},A,-0.01",
        "1,Lamp,A,",
        ",Lamp,A,1",
    ]
    shop.export(START, "products", [f"{fields},{TIMES}" for fields in products])
    shop.export(START, "order_items", [f"1,1,1,0,1.00,{TIMES}"])
    actual = report(
        spark, shop, "check_source_constraints", "column_name", "check_name", "failures"
    )
    assert len(actual) == 43
    assert [row for row in actual if row[2]] == [
        ("product_id", "not_null", 1),
        ("product_id", "unique", 1),
        ("product_name", "max_length", 1),
        ("quantity", "positive", 1),
        ("unit_price", "non_negative", 1),
        ("unit_price", "not_null", 1),
    ]


def test_order_totals_and_distributions(spark, shop):
    for order_args in [(1, "pending", 6), (2, "PLACED", 5), (3, None, 0), (4, "X", 2)]:
        order(shop, "c", START, *order_args)
    for item_args in [
        (1, 1, 7, 2, 3),
        (2, 2, 7, 2),
        (3, 4, 7, 2),
        (4, 4, 7, None),
        (5, 99, 7, 2),
    ]:
        item(shop, *item_args)
    assert report(spark, shop, "reconcile_order_totals") == [
        (2, 5, 1, 2, 3, True, False, False),
        (3, 0, 0, 0, 0, False, True, False),
        (4, 2, 2, 2, 0, False, False, True),
    ]
    assert report(spark, shop, "profile_distributions") == [
        ("lines_per_order", "0", 1, 0.25),
        ("lines_per_order", "1", 2, 0.5),
        ("lines_per_order", "2", 1, 0.25),
        ("order_status", None, 1, 0.25),
        ("order_status", "PLACED", 2, 0.5),
        ("order_status", "X", 1, 0.25),
        ("quantity", None, 1, 0.2),
        ("quantity", "2", 4, 0.8),
    ]


def test_detects_drift_between_snapshot_and_cdc_log(spark, shop):
    for product_id in (1, 2, 3, 4):
        shop.event(
            PRODUCTS,
            "c",
            at(days=-1),
            product_id=product_id,
            product_name="a",
            category="",
        )
    shop.event(PRODUCTS, "d", START, product_id=4)
    shop.event(PRODUCTS, "d", at(milliseconds=1), product_id=1)
    shop.export(START, "products", ["1,a,,,,", "2,A,,1.00,,", "4,a,,,,"])
    columns = ("record_id", "finding", "differing_columns")
    assert report(spark, shop, "reconcile_snapshot_with_log", *columns) == [
        (2, "different", "product_name,unit_price"),
        (3, "only_in_log", None),
        (4, "only_in_export", None),
    ]


def test_realtime_gold_reconciliation_and_daily_backlog(spark, shop):
    order(shop, "c", START, 1, "PLACED", 10)
    order(shop, "c", START, 2, " pending", 20)
    order(shop, "c", at(days=2), 1, "PLACED", 10)
    order(shop, "u", at(days=2, hours=1), 1, "SHIPPED", 7)
    order(shop, "d", at(days=2), 2)
    assert report(spark, shop, "reconcile_realtime_with_gold") == [
        (FIRST_DAY, 2, 30, 0, 1, 1, 7, 23),
        (THIRD_DAY, 1, 10, 1, 0, 0, 0, 10),
    ]
    assert report(spark, shop, "daily_status_backlog") == [
        (FIRST_DAY, "PLACED", 2, 30),
        (SECOND_DAY, "PLACED", 2, 30),
        (THIRD_DAY, "SHIPPED", 1, 7),
    ]


def test_heartbeat_gaps(spark, shop):
    for seconds in (300, 0, 60, 60, 121):
        shop.heartbeat(at(seconds=seconds))
    for seconds in (60, 61, 61, 121, 301):
        shop.message(PRODUCTS, "u", at(seconds=seconds), product_id=1)
    assert report(spark, shop, "heartbeat_gaps") == [
        (at(seconds=60), at(seconds=121), 61_000, 2, 40),
        (at(seconds=121), at(seconds=300), 179_000, 0, None),
    ]


def test_late_order_events(spark, shop):
    shop.heartbeat(at(seconds=330))
    messages = [(1, "c", 9, 344), (2, "c", 9, 345), (3, "u", 299, 400)]
    for order_id, op, commit_seconds, arrival_seconds in messages:
        timestamps = at(seconds=commit_seconds), at(seconds=arrival_seconds)
        shop.message(ORDERS, op, *timestamps, order_id=order_id, total_amount="4.00")
    shop.message(ORDERS, "c", at(seconds=300), at(seconds=400), order_id=4)
    columns = ("order_id", "window_end", "watermark_at", "missed_revenue")
    assert report(spark, shop, "late_order_events", *columns) == [
        (2, at(minutes=5), at(minutes=5), 4),
        (3, at(minutes=5), at(minutes=5), 0),
    ]


def test_source_transactions(spark, shop):
    for ingest_minutes in (1, 9):
        order(
            shop,
            "c",
            START,
            1,
            source_transaction_id=5,
            ingested_at=at(minutes=ingest_minutes),
        )
    shop.event(CUSTOMERS, "d", at(minutes=2), customer_id=1, source_transaction_id=5)
    order(shop, "r", START, 2, source_transaction_id=6)
    assert report(spark, shop, "source_transactions") == [
        (5, at(minutes=2), 2, 1, 0, 1, at(minutes=1), at(minutes=2))
    ]


def test_order_funnel_and_status_transition_matrix(spark, shop):
    shop.event(CUSTOMERS, "c", START, customer_id=1, country="de")
    updates = [
        (1, 0, "PLACED"),
        (1, 1, "SHIPPED"),
        (1, 4, "DELIVERED"),
        (2, 0, "PLACED"),
    ]
    updates += [(2, 2, "SHIPPED"), (3, 0, "PLACED"), (3, 0.5, "DELIVERED")]
    for order_id, hours, status in updates:
        order(
            shop,
            "u",
            at(hours=hours),
            order_id,
            status,
            customer_id=1,
            order_date=START,
        )
    order(shop, "r", START, 4, "DELIVERED", customer_id=2, order_date=START)
    assert report(spark, shop, "order_funnel") == [
        (date(2024, 4, 1), None, 1, 0, 0, 1, 0, None),
        (date(2024, 4, 1), "Germany", 3, 0, 2, 2, 0, 2.25),
    ]
    assert report(spark, shop, "status_transition_matrix") == [
        ("PLACED", "DELIVERED", 1, 1, 1 / 3, 1800, 1800, 1800, 1800),
        ("PLACED", "SHIPPED", 2, 2, 2 / 3, 5400, 3600, 7200, 7200),
        ("SHIPPED", "DELIVERED", 1, 1, 1, 10800, 10800, 10800, 10800),
    ]


def test_customer_versions(spark, shop):
    changes = [("c", "us"), ("u", " US"), ("u", "fr"), ("d", None), ("c", "fr")]
    for hours, (op, country) in enumerate(changes):
        shop.event(CUSTOMERS, op, at(hours=hours), customer_id=1, country=country)
    columns = ("version_no", "country_name", "valid_from", "valid_to", "is_current")
    assert report(spark, shop, "customer_versions", *columns) == [
        (1, "United States", START, at(hours=2), False),
        (2, "France", at(hours=2), at(hours=3), False),
        (3, "France", at(hours=4), None, True),
    ]


def test_customer_cohorts(spark, shop):
    for customer_id in (1, 2, 3, 4):
        shop.event(
            CUSTOMERS, "c", START, customer_id=customer_id, created_at=at(days=-5)
        )
    for order_id, customer_id, status in [
        (1, 1, "PLACED"),
        (2, 1, "CANCELLED"),
        (3, 9, None),
    ]:
        order(
            shop,
            "c",
            START,
            order_id,
            status,
            10,
            customer_id=customer_id,
            order_date=START,
        )
    assert report(spark, shop, "customer_cohort_metrics") == [
        (None, date(2024, 4, 1), 1, 1, 0, None, None),
        (date(2024, 3, 1), date(2024, 4, 1), 2, 1, 10, 4, 0.25),
    ]


def test_window_metrics_across_daily_batches(spark, shop):
    def add_order(commit_minutes, arrival_minutes, customer_id):
        timestamps = at(hours=18, minutes=commit_minutes), at(
            hours=18, minutes=arrival_minutes
        )
        shop.message(
            ORDERS,
            "c",
            *timestamps,
            order_id=1,
            customer_id=customer_id,
            total_amount="3.00",
        )

    for order_args in [(1, 1, 1), (6, 6, 1), (2, 8, 2), (8, 8, 1)]:
        add_order(*order_args)
    shop.heartbeat(at(hours=18, minutes=11))
    columns = ("window_start", "order_count", "gross_revenue", "unique_customers")
    assert report(spark, shop, "order_metrics_5m_restart", *columns) == [
        (at(hours=18), 1, 3, 1),
        (at(hours=18, minutes=5), 2, 6, 1),
    ]


def test_realtime_ingest(spark, shop):
    shop.message(CUSTOMERS, "c", at(days=1), customer_id=1)
    shop.message(ORDERS, "c", START, order_id=1, total_amount="5.00")
    shop.message(ORDERS, "u", at(minutes=6), order_id=1, total_amount="6.00")
    shop.message(
        ORDER_ITEMS, "c", START, order_item_id=1, quantity=2, unit_price="2.00"
    )
    shop.raw_message(PRODUCTS.topic, None, "unreadable")
    assert report(spark, shop, "realtime_ingest") == [
        ("customers_cdc", SECOND_DAY, 1, 1, None),
        ("order_items_cdc", FIRST_DAY, 1, 1, 4),
        ("order_metrics_5m", FIRST_DAY, 1, 1, 5),
        ("orders_cdc", FIRST_DAY, 2, 1, 11),
    ]
