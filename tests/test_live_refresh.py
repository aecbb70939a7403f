"""Tests for the shuffle volume and output of a live refresh. All data is synthetic."""

from datetime import date
from decimal import Decimal
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tests.builders import START, at, make_df, rows
from tillstream.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillstream.maintenance import carry_over
from tillstream.maintenance.live_refresh import (
    ingest_and_rebuild,
    summarize_model_changes,
    rebuild_warehouse,
)
from tillstream.operators.marks import (
    BITMAP_BITS,
    build_id_bitmap,
    filter_by_bitmaps,
    exclude_by_bitmaps,
)
from tillstream.plans.bronze import import_logs
from tillstream.plans.models import (
    GOLD,
    SILVER,
    make_run_date_override,
    load_ingested_tables,
)
from tillstream.sources.landing import Landing
from tillstream.storage.layout import Layout

RUN_DATE = date(2024, 4, 7)
EARLIER = at(days=-3)
WIDE_TABLE = "wide_order_items_analytics"
ORDER = {"order_date": EARLIER, "status": "PLACED", "total_amount": Decimal(5)}


def log_purchase(shop, record_id, committed_at=EARLIER):
    """Add create events for a customer, product, order and order item that share one ID."""
    shop.event(
        CUSTOMERS, "c", committed_at, customer_id=record_id, email="old@example.org"
    )
    shop.event(PRODUCTS, "c", committed_at, product_id=record_id, product_name="Cup")
    shop.event(
        ORDERS, "c", committed_at, order_id=record_id, customer_id=record_id, **ORDER
    )
    ids = dict.fromkeys(("order_item_id", "order_id", "product_id"), record_id)
    shop.event(ORDER_ITEMS, "c", committed_at, **ids)


def start_warehouse(shop, store):
    landing = Landing(store.spark, shop.write())
    import_logs(store, landing.logs())
    rebuild_warehouse(store, RUN_DATE)
    return landing.feed()


def shuffled_rows(result):
    """Execute `result` and return the row count of its largest shuffle. AQE must be disabled."""

    def get_max_shuffle_rows(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        rows_written = metric.get().value() if metric.isDefined() else 0
        return max(
            [
                rows_written,
                *(
                    get_max_shuffle_rows(children.apply(i))
                    for i in range(children.size())
                ),
            ]
        )

    result.collect()
    return get_max_shuffle_rows(result._jdf.queryExecution().executedPlan())


@pytest.fixture
def writes(monkeypatch):
    """Capture every DataFrame passed to a table writer."""
    original_arrange = Layout.arrange
    captured_dfs = []

    def arrange_and_capture(layout, df):
        captured_dfs.append(result := original_arrange(layout, df))
        return result

    monkeypatch.setattr(Layout, "arrange", arrange_and_capture)
    return captured_dfs


def test_refresh_shuffles_only_affected_rows(shop, store, writes, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    for record_id in range(1, 51):
        log_purchase(shop, record_id)
    shop.message(
        ORDERS, "u", START, order_id=7, customer_id=7, **ORDER | {"status": "SHIPPED"}
    )
    feed = start_warehouse(shop, store)
    writes.clear()
    ingest_and_rebuild(feed, store, RUN_DATE)
    model_dfs = [result for result in writes if "kafka_offset" not in result.columns]
    assert len(model_dfs) == 12
    assert max(map(shuffled_rows, model_dfs)) == 2


def test_incremental_build_matches_full_build(spark, shop, store):
    for record_id in range(1, 13):
        log_purchase(shop, record_id)
    shop.event(ORDERS, "c", EARLIER, order_id=20, customer_id=30, **ORDER)
    shop.event(ORDER_ITEMS, "c", EARLIER, order_item_id=40, order_id=20, product_id=12)
    shop.event(ORDER_ITEMS, "c", EARLIER, order_item_id=41, order_id=21, product_id=12)
    shop.event(ORDER_ITEMS, "c", EARLIER, order_item_id=42, order_id=12, product_id=50)
    shop.event(ORDER_ITEMS, "c", EARLIER, order_item_id=43)
    shop.message(CUSTOMERS, "c", START, customer_id=30)
    shop.message(ORDERS, "c", START, order_id=21, customer_id=12, **ORDER)
    shop.message(PRODUCTS, "c", START, product_id=50)
    shop.message(CUSTOMERS, "u", START, customer_id=1, email="new@example.org")
    shop.message(PRODUCTS, "u", START, product_id=2, product_name="Mug")
    shop.message(
        ORDERS, "u", START, order_id=3, customer_id=11, **ORDER | {"order_date": START}
    )
    shop.message(ORDER_ITEMS, "u", START, order_item_id=4, order_id=11, product_id=11)
    shop.message(ORDERS, "c", at(days=-9), order_id=5, **ORDER | {"status": "SHIPPED"})
    for record_id, entity in enumerate((CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS), 6):
        shop.message(entity, "d", START, **{entity.key: record_id})

    ingest_and_rebuild(start_warehouse(shop, store), store, RUN_DATE)
    full_build = load_ingested_tables(store.latest())
    full_build.update(make_run_date_override(spark, RUN_DATE))
    for name, model in (SILVER | GOLD).items():
        assert rows(store.read(name)) == rows(
            model.layout.with_partition(full_build[name])
        ), name
    item_ids = [item_id for (item_id,) in rows(store.read(WIDE_TABLE), "order_item_id")]
    assert item_ids == [1, 2, 3, 4, 5, 10, 11, 12, 40, 41, 42]


def test_incremental_build_requires_append_only_log_changes(shop, store):
    log_purchase(shop, 1)
    log_purchase(shop, 2, START)
    start_warehouse(shop, store)
    assert carry_over.get_changed_ids(store.draft())

    overwrite_draft = store.draft()
    build_limit_draft = store.draft()
    overwrite_draft.replace("orders_current", store.read("orders_current").limit(1))
    assert carry_over.get_changed_ids(overwrite_draft) is None
    for _ in range(carry_over.MAX_CONSECUTIVE_BUILDS):
        carry_over.record_build_metadata(build_limit_draft, carried_over=True)
    assert carry_over.get_changed_ids(build_limit_draft) is None

    retention_draft = store.draft()
    retention_draft.drop_partitions(ORDERS.log_name, [str(EARLIER.date())])
    retention_draft.publish()
    rebuild_warehouse(store, RUN_DATE)
    assert rows(store.read(WIDE_TABLE), "order_id") == [(2,)]


def test_bitmap_filters_preserve_rows_with_null_negative_or_colliding_ids(spark):
    included_ids = [None, -(2**63), -1, 63, 2**63 - 1]
    excluded_ids = [62, 64, 1000]
    bitmaps = {"id": build_id_bitmap(make_df(spark, id=included_ids), "id")}
    df = make_df(spark, id=[*included_ids, 63 + BITMAP_BITS, *excluded_ids])
    assert {row.id for row in filter_by_bitmaps(df, bitmaps).collect()} == {
        *included_ids,
        63 + BITMAP_BITS,
    }
    assert rows(exclude_by_bitmaps(df, bitmaps)) == [
        (record_id,) for record_id in excluded_ids
    ]


def test_log_import_uses_zstd_and_avoids_shuffle(spark, shop, store, writes):
    log_purchase(shop, 1)
    import_logs(store, {ORDERS: Landing(spark, shop.write()).log(ORDERS)})
    assert "Exchange" not in writes[0]._jdf.queryExecution().executedPlan().toString()
    (url,) = store.read(ORDERS.log_name).inputFiles()
    metadata = pq.read_metadata(unquote(urlparse(url).path))
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_change_summary_detects_values_moved_between_columns(spark, store):
    def publish_customers(first_names, last_names, ingested_at):
        columns = {
            "first_name": first_names,
            "last_name": last_names,
            "ingested_at": [ingested_at] * 4,
        }
        store.save(
            "dim_customers", make_df(spark, customer_id=[1, 2, 3, None], **columns)
        )
        return store.latest()

    before = publish_customers(["a", "ab", None, "a"], [None, "c", "b", None], EARLIER)
    after = publish_customers([None, "a", "", "a"], ["a", "bc", "b", None], START)
    changes_df = summarize_model_changes(before, after).where("rows_before > 0")
    assert rows(changes_df) == [("gold", "dim_customers", 4, 4, 0, 0, 3)]
