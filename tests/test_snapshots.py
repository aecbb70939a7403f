"""Tests for loading, converting and backfilling snapshot exports. All records are synthetic."""

from tests.builders import START, at, rows
from tests.comparison import assert_same_rows
from tillstream.entities import ENTITIES, PRODUCTS
from tillstream.plans.bronze import read_bronze
from tillstream.plans.models import GOLD, load_ingested_tables
from tillstream.snapshots import jobs
from tillstream.snapshots.load import load_snapshot
from tillstream.sources.exports import parse_deduplicated_records
from tillstream.sources.landing import Landing
from tillstream.sources.messages import parse_change_events

TIME = "2024-01-01T00:00:00+00:00"


def add_export(shop, exported_at, ordered_product=1, price="5.00", status="PLACED"):
    timestamps = f"{TIME},{TIME}"
    shop.export(
        exported_at, "customers", [f"1,Ilse,Voss,ilse@shop.example,DE,{timestamps}"]
    )
    shop.export(exported_at, "products", [f"1,Lamp,Home,{price},{timestamps}"])
    shop.export(exported_at, "orders", [f"1,1,{TIME},{status},5.00,{timestamps}"])
    shop.export(
        exported_at, "order_items", [f"1,1,{ordered_product},1,5.00,{timestamps}"]
    )


def test_export_with_orphan_reference_leaves_all_tables_unchanged(spark, shop, store):
    add_export(shop, START)
    add_export(shop, at(days=1), ordered_product=2, price="6.00")
    landing = Landing(spark, shop.write())
    lines = landing.export_lines()
    files = landing.export_files()

    first_report = load_snapshot(store, lines, files, START)
    assert rows(first_report, "accepted", "published_rows") == [(True, 1)] * 4
    second_report = load_snapshot(store, lines, files, at(days=1))
    assert rows(second_report, "orphan_references", "accepted") == [(0, False)] * 3 + [
        (1, False)
    ]
    assert rows(store.read("products"), "unit_price") == [(5,)]
    assert all(dict(store.read(e.name).dtypes) == e.source_columns for e in ENTITIES)


def test_snapshot_messages_round_trip_to_exported_rows(spark, awkward_dir, tmp_path):
    messages = jobs.snapshot_to_change_messages(spark, awkward_dir, str(tmp_path))
    key_columns = {e.topic: e.key for e in ENTITIES}
    actual = rows(messages, "kafka_topic", "record_id", "message_key")
    assert all(
        key == f'{{"{key_columns[topic]}":{record_id}}}'
        for topic, record_id, key in actual
    )

    lines = Landing(spark, awkward_dir).export_lines()
    stored_messages = spark.read.parquet(str(tmp_path / "snapshot_messages"))
    for entity in ENTITIES:
        events = parse_change_events(stored_messages, entity, strict=True).where(
            f"operation = 'r' AND source_snapshot = 'true' AND source_table = '{entity.name}'"
        )
        parsed = events.selectExpr(
            "source_event_at AS exported_at", *entity.source_columns
        )
        assert_same_rows(parsed, parse_deduplicated_records(lines, entity))


def test_backfill_is_idempotent_and_preserves_newer_changes(spark, shop, store):
    shop.event(
        PRODUCTS, "u", at(days=-1), product_id=1, product_name="same", category=""
    )
    shop.event(
        PRODUCTS, "u", at(days=-1), product_id=2, product_name="stale", category=""
    )
    shop.event(PRODUCTS, "u", START, product_id=3, product_name="newer", category="")
    shop.event(PRODUCTS, "d", at(days=1), product_id=4)
    shop.export(START, "products", [f"{n},same,,,," for n in range(1, 6)])
    data_dir = shop.write()

    for _ in range(2):
        outcomes = jobs.snapshot_backfill(spark, data_dir, store.path, [PRODUCTS])
        assert rows(outcomes, "record_id", "outcome", "is_live") == [
            (1, "unchanged", True),
            (2, "corrected", True),
            (3, "superseded", True),
            (4, "superseded", False),
            (5, "added", True),
        ]
        event_ids = rows(read_bronze(store.latest(), PRODUCTS), "cdc_event_id")
        assert len(event_ids) == len(set(event_ids)) == 9
    current_products = load_ingested_tables(store.latest())["products_current"]
    names = dict(rows(current_products, "product_id", "product_name"))
    assert names == {1: "same", 2: "same", 3: "newer", 5: "same"}


def test_bootstrap_builds_gold_from_latest_valid_export(spark, shop, store):
    add_export(shop, START, price="4.00")
    add_export(shop, at(days=1), price="5.00")
    add_export(shop, at(days=2), price="-6.00")
    report = jobs.bootstrap_warehouse(spark, shop.write(), store.path)
    assert set(rows(report, "outcome")) == {("passed",)}
    row_counts = dict(rows(report, "table_name", "row_count"))
    assert len(row_counts) == 13 + len(GOLD)
    assert row_counts.pop("time_spine_daily") >= 1_491
    assert set(row_counts.values()) == {1}
    assert rows(store.read("dim_products"), "current_unit_price") == [(5,)]


def test_bootstrap_rerun_applies_updates_and_deletes_from_newer_export(
    spark, shop, store
):
    add_export(shop, START, price="4.00")
    shop.export(START, "products", [f"2,Desk,Home,1.00,{TIME},{TIME}"])
    jobs.bootstrap_warehouse(spark, shop.write(), store.path)
    add_export(shop, at(days=1), price="9.00")
    report = jobs.bootstrap_warehouse(spark, shop.write(), store.path)
    assert set(rows(report, "outcome")) == {("passed",)}
    assert rows(store.read("dim_products"), "product_id", "current_unit_price") == [
        (1, 9)
    ]


def test_bootstrap_stops_at_first_layer_with_failed_checks(spark, shop):
    add_export(shop, START, status="MISLAID")
    report = jobs.bootstrap_warehouse(spark, shop.write())
    assert set(rows(report, "layer", "outcome", "row_count")) == {
        ("source", "passed", 1),
        ("bronze", "passed", 1),
        ("silver", "failed", None),
        ("gold", "skipped", None),
    }
