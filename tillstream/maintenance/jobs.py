"""Maintenance jobs that run on stored copies of landing tables, leaving the originals unchanged.

Each job takes the store directory as `out` and defaults to a scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.entities import ENTITIES, ORDERS
from tillstream.maintenance import merge, retention
from tillstream.maintenance.compaction import compaction_report
from tillstream.maintenance.live_refresh import ingest_and_rebuild, rebuild_warehouse
from tillstream.maintenance.partition_refresh import (
    FACT_TABLE,
    refresh_order_partitions,
    refresh_report,
)
from tillstream.plans.bronze import (
    Logs,
    union_logs,
    import_logs,
    read_bronze,
    without_repeats,
    write_logs,
)
from tillstream.plans.models import GOLD, Tables
from tillstream.plans.staging import stage_events
from tillstream.sources.landing import Landing
from tillstream.sources.messages import parse_change_events
from tillstream.storage.layout import partition_by_day
from tillstream.storage.store import Store

DEFAULT_RUN_DATE = date(2024, 4, 5)


def orders_current_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Initialize the orders state table, then merge new messages in batches by arrival day."""
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    merge.initialize_state(store, landing.log(ORDERS), ORDERS)

    batches = Store(spark).draft()
    changes_df = stage_events(parse_change_events(landing.messages(), ORDERS), ORDERS)
    batches.append(
        "changes",
        changes_df,
        partition_by_day("arrival_day", "kafka_timestamp").in_place,
    )
    for day in sorted(batches.partitions("changes")):
        draft = store.draft()
        merge.merge_changes(
            draft, batches.read("changes", [day]).drop("arrival_day"), ORDERS
        )
        draft.publish()
    current_df = merge.read_current_state(store.latest(), ORDERS)
    return current_df.drop("latest_cdc_operation_name", "ingested_at")


def fct_orders_partition_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the orders fact table, refresh partitions with new messages, and report per day."""
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    before_df = store.save(
        FACT_TABLE, Tables(landing.log)[FACT_TABLE], GOLD[FACT_TABLE].layout
    )
    partitions = refresh_order_partitions(
        store, landing.log(ORDERS), parse_change_events(landing.messages(), ORDERS)
    )
    return refresh_report(before_df, store.read(FACT_TABLE), partitions)


def live_changes_to_gold(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = date(2024, 4, 7),
) -> DataFrame:
    """Propagate pending messages through Bronze to Gold and count the changes in each model.

    If the store has no warehouse yet, it is first built from the landing logs.
    """
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    import_logs(store, landing.logs())
    if FACT_TABLE not in store.latest():
        rebuild_warehouse(store, DEFAULT_RUN_DATE)
    return ingest_and_rebuild(landing.feed(), store, run_date)


def bronze_compaction(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rewrite the logs as sorted, deduplicated daily partitions and report per day."""
    logs = Landing(spark, data_dir).logs()
    store = Store(spark, out)
    write_logs(
        store, {entity: without_repeats(log_df) for entity, log_df in logs.items()}
    )
    return compaction_report(logs, _read_stored_logs(store))


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Drop expired log partitions and report how many active records a later rebuild would lose."""
    logs = Landing(spark, data_dir).logs()
    store = Store(spark, out)
    import_logs(store, logs)
    before = store.latest()
    expired = retention.apply_retention(store, run_date, days)
    return retention.retention_report(before, store.latest(), expired)


def state_preserving_log_pruning(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Prune logs to recent history plus one baseline event per id, and return retained events."""
    logs = Landing(spark, data_dir).logs()
    store = Store(spark, out)
    cutoff = retention.get_retention_cutoff(run_date, days)
    write_logs(
        store, {e: retention.prune_log(log_df, e, cutoff) for e, log_df in logs.items()}
    )
    retained_df = union_logs(
        _read_stored_logs(store), "cdc_event_id", "operation", "source_event_at"
    )
    return retained_df.select(
        "log_name",
        "cdc_event_id",
        "record_id",
        "operation",
        "source_event_at",
        retention.is_committed_before(cutoff).alias("is_baseline"),
    )


def _read_stored_logs(store: Store) -> Logs:
    release = store.latest()
    return {entity: read_bronze(release, entity) for entity in ENTITIES}
