"""Propagate pending messages through Bronze to Silver and Gold, and report the changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit, xxhash64

from tillstream.functions.literals import literal_rows
from tillstream.maintenance.carry_over import (
    build_incremental,
    get_changed_ids,
    record_build_metadata,
)
from tillstream.operators.unions import union_all, union_labelled
from tillstream.plans.models import MODELS, make_run_date_override, load_ingested_tables
from tillstream.plans.refresh import GOLD_LAYER, SILVER_LAYER, write_models
from tillstream.sources.feeds import Feed
from tillstream.storage.store import Release, Store
from tillstream.streaming.ingest import start_bronze_logs
from tillstream.streaming.sinks import await_all

_LAYERS = (SILVER_LAYER, GOLD_LAYER)


def ingest_and_rebuild(
    feed: Feed, store: Store, run_date: date | None = None
) -> DataFrame:
    """Ingest pending messages, rebuild the warehouse, and report via `summarize_model_changes`."""
    before = store.latest()
    await_all(*start_bronze_logs(feed, store))
    rebuild_warehouse(store, run_date)
    return summarize_model_changes(before, store.latest())


def rebuild_warehouse(store: Store, run_date: date | None = None) -> None:
    """Atomically rebuild Silver and Gold from the store's logs, without running data tests.

    If the logs have been append-only since the last build, unaffected rows are copied.
    """
    draft = store.draft()
    tables = load_ingested_tables(draft)
    tables.update(make_run_date_override(store.spark, run_date))
    changed_ids = get_changed_ids(draft)
    for layer in _LAYERS:
        models = (
            build_incremental(layer.models, tables, draft, changed_ids)
            if changed_ids
            else layer.models
        )
        write_models(models, tables, draft)
    record_build_metadata(draft, carried_over=bool(changed_ids))
    draft.publish()


def summarize_model_changes(before: Release, after: Release) -> DataFrame:
    """Count rows in both releases and added, removed and changed keys per Silver and Gold model.

    Ingestion timestamps are ignored. Only each row's key and 64-bit digest are shuffled. Digests
    are compared per key, so the chance of a collision hiding a change is independent of table size.
    """
    models = [
        {"layer": layer.name, "model_name": name}
        for layer in _LAYERS
        for name in layer.models
    ]
    stored_names = [
        name
        for layer in _LAYERS
        for name in layer.models
        if name in before or name in after
    ]
    counts_df = union_labelled(
        "model_name", {name: _changes(before, after, name) for name in stored_names}
    )
    models_df = literal_rows(
        after.store.spark, models, "layer string, model_name string"
    )
    return (
        models_df.join(counts_df, "model_name", "left")
        .select("layer", *counts_df.columns)
        .fillna(0)
    )


def _changes(before: Release, after: Release, name: str) -> DataFrame:
    key_columns = MODELS[name].key
    versions_df = union_all(
        _compute_row_digests(release, name, is_after)
        for is_after, release in ((False, before), (True, after))
        if name in release
    )
    # No task reads both versions of a key, so aggregating before the shuffle would only spill.
    grouped = versions_df.repartition(*key_columns).groupBy(*key_columns)
    digests_df = grouped.agg(
        expr("max(if(is_after, NULL, digest)) AS before"),
        expr("max(if(is_after, digest, NULL)) AS after"),
    )
    return digests_df.agg(
        expr("count(before) AS rows_before"),
        expr("count(after) AS rows_after"),
        expr("count_if(before IS NULL) AS added_rows"),
        expr("count_if(after IS NULL) AS removed_rows"),
        expr("count_if(before != after) AS changed_rows"),
    )


def _compute_row_digests(release: Release, name: str, is_after: bool) -> DataFrame:
    df = release.read(name)
    hash_columns = [
        column for column in df.columns if not column.endswith("ingested_at")
    ]
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to the next column.
    digest = xxhash64(*hash_columns, *map(isnull, hash_columns))
    return df.select(
        lit(is_after).alias("is_after"), digest.alias("digest"), *MODELS[name].key
    )
