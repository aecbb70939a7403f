"""Tests for incremental updates, compaction and retention of stored tables."""

from datetime import date

from tests.builders import START, at, rows
from tests.comparison import assert_same_rows
from tillstream.entities import ENTITIES, ORDERS
from tillstream.maintenance import jobs
from tillstream.maintenance.compaction import find_unused_paths
from tillstream.maintenance.merge import (
    merge_changes,
    read_current_state,
    initialize_state,
    state_table,
)
from tillstream.maintenance.retention import apply_retention, prune_stored_logs
from tillstream.plans.bronze import import_logs, log_layout, log_table, read_bronze
from tillstream.plans.models import load_ingested_tables, load_landing_tables
from tillstream.plans.staging import stage_events
from tillstream.sources.landing import Landing
from tillstream.sources.messages import parse_change_events


def test_merge_is_idempotent_and_writes_only_affected_ids(spark, shop, store):
    shop.event(ORDERS, "d", START, order_id=1)
    shop.event(ORDERS, "u", START, order_id=2, status="SHIPPED")
    shop.event(ORDERS, "c", START, order_id=3, status="PLACED")
    shop.event(ORDERS, "c", START, order_id=50, status="PLACED")
    shop.message(ORDERS, "c", at(days=-1), order_id=1, status="PLACED")
    shop.message(ORDERS, "c", at(days=-1), order_id=2, status="PLACED")
    shop.message(ORDERS, "d", at(days=1), order_id=3)
    shop.message(ORDERS, "c", at(days=1), order_id=24, status="pending")
    landing = Landing(spark, shop.write())
    initialize_state(store, landing.log(ORDERS), ORDERS)
    table = state_table(ORDERS)
    initial_files = set(store.read(table.name).inputFiles())

    for _ in range(2):
        draft = store.draft()
        merge_changes(
            draft,
            stage_events(parse_change_events(landing.messages(), ORDERS), ORDERS),
            ORDERS,
        )
        draft.publish()
        current_rows = rows(
            read_current_state(store.latest(), ORDERS), "order_id", "status"
        )
        assert current_rows == [(2, "SHIPPED"), (24, "PLACED"), (50, "PLACED")]
    current_files = set(store.read(table.name).inputFiles())
    assert initial_files < current_files
    assert set(
        rows(spark.read.parquet(*current_files - initial_files), "order_id")
    ) == {(1,), (2,), (3,), (24,)}

    table.compact(store)
    assert rows(store.read(table.name), "order_id") == [(1,), (2,), (3,), (24,), (50,)]
    assert (
        rows(read_current_state(store.latest(), ORDERS), "order_id", "status")
        == current_rows
    )


def test_order_date_change_removes_row_from_old_partition(spark, shop, store):
    shop.event(ORDERS, "c", START, order_id=1)
    shop.event(ORDERS, "c", START, order_id=2, order_date=at(days=-2))
    shop.message(ORDERS, "u", at(hours=1), order_id=1, order_date=START)
    shop.message(ORDERS, "u", at(hours=-1), order_id=2, order_date=START)
    report_df = jobs.fct_orders_partition_refresh(spark, shop.write(), store.path)
    assert rows(report_df, "order_date", "rows_before", "rows_after", "rewritten") == [
        (None, 1, 0, True),
        (date(2024, 4, 3), 1, 1, False),
        (date(2024, 4, 5), 0, 1, True),
    ]
    assert store.latest().partitions("fct_orders") == {"2024-04-03", "2024-04-05"}
    assert not any(path.endswith("2024-04-03") for path in find_unused_paths(store))


def test_compaction_preserves_values(spark, awkward_dir, store):
    jobs.bronze_compaction(spark, awkward_dir, store.path)
    for entity, log_df in Landing(spark, awkward_dir).logs().items():
        assert_same_rows(
            read_bronze(store.latest(), entity), log_df.dropDuplicates(["cdc_event_id"])
        )


def test_only_fragmented_partitions_are_compacted(spark, shop, store):
    shop.event(ORDERS, "c", at(days=-1), order_id=1)
    shop.event(ORDERS, "c", START, order_id=2)
    log_df = Landing(spark, shop.write()).log(ORDERS)
    layout = log_layout(ORDERS)
    draft = store.draft()
    draft.append(ORDERS.log_name, log_df, layout)
    draft.append(ORDERS.log_name, log_df.where("order_id = 2"), layout)
    draft.publish()
    assert log_table(ORDERS).compact(store) == {"2024-04-05"}
    assert log_table(ORDERS).compact(store) == set()
    assert_same_rows(read_bronze(store.latest(), ORDERS), log_df)


def test_retention_drops_expired_partitions_without_rewriting_files(spark, shop, store):
    for order_id, committed_at in enumerate(
        [at(days=-2, milliseconds=-1), at(days=-2), at(days=9)]
    ):
        shop.event(ORDERS, "c", committed_at, order_id=order_id)
    import_logs(store, {ORDERS: Landing(spark, shop.write()).log(ORDERS)})
    initial_files = set(store.read(ORDERS.log_name).inputFiles())
    assert apply_retention(store, START.date(), 2, [ORDERS]) == {ORDERS: {"2024-04-02"}}
    assert apply_retention(store, START.date(), 2, [ORDERS]) == {ORDERS: set()}
    assert rows(store.read(ORDERS.log_name), "order_id") == [(1,), (2,)]
    assert set(store.read(ORDERS.log_name).inputFiles()) < initial_files


def test_in_place_pruning_preserves_baseline_events_and_recent_files(
    spark, shop, store
):
    for order_id, operation, day in [
        (1, "c", -9),
        (1, "u", -8),
        (2, "c", -9),
        (2, "d", -7),
    ]:
        shop.event(ORDERS, operation, at(days=day), order_id=order_id)
    shop.event(ORDERS, "d", START, order_id=1)
    import_logs(store, {ORDERS: Landing(spark, shop.write()).log(ORDERS)})
    prune_stored_logs(store, START.date(), 2, [ORDERS])
    assert rows(store.read(ORDERS.log_name), "order_id", "operation") == [
        (1, "d"),
        (1, "u"),
    ]
    assert not any(path.endswith("2024-04-05") for path in find_unused_paths(store))


def test_pruned_logs_rebuild_to_same_state(spark, awkward_dir, store):
    jobs.state_preserving_log_pruning(spark, awkward_dir, store.path, days=5)
    pruned_tables = load_ingested_tables(store.latest())
    full_tables = load_landing_tables(spark, awkward_dir)
    for entity in ENTITIES:
        assert (
            pruned_tables[entity.log_name].count()
            < full_tables[entity.log_name].count()
        )
        assert_same_rows(
            pruned_tables[f"{entity.name}_current"],
            full_tables[f"{entity.name}_current"],
        )
