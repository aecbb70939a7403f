"""Exactly-once ingestion of the CDC topics into Bronze logs and a dead-letter table."""

from __future__ import annotations

import json
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.entities import ENTITIES, Entity
from tillstream.operators.unions import union_all
from tillstream.plans.bronze import log_table
from tillstream.session import run_concurrently
from tillstream.sources.feeds import Feed, Offsets
from tillstream.sources.messages import dead_letters, log_rows, parse_envelope
from tillstream.sources.topics import get_change_topic
from tillstream.storage.appended import AppendOnlyTable
from tillstream.storage.layout import partition_by_day
from tillstream.storage.store import Release, Store
from tillstream.streaming.alignment import start_order_metrics
from tillstream.streaming.sinks import append_batches

DEAD_LETTERS = AppendOnlyTable(
    "dead_letters", partition_by_day("arrival_day", "kafka_timestamp")
)


def start_bronze_ingest(
    feed: Feed,
    store: Store,
    entity: Entity,
    strict: bool = False,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append a topic's valid messages to its log and malformed ones to the dead-letter table.

    Each batch is decoded once and written to each table exactly once, without a shuffle. Missing
    tables are created; for an existing log, ingestion resumes after its last offsets. With
    `strict`, a malformed message fails the query instead.
    """
    parsed = parse_envelope(
        feed.changes(entity, starting_offsets(store, entity)), entity, strict
    )
    outputs = {
        log_table(entity): partial(log_rows, entity=entity),
        DEAD_LETTERS: dead_letters,
    }
    return append_batches(parsed, store, entity.log_name, outputs, every)


def start_bronze_logs(
    feed: Feed, store: Store, strict: bool = False, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Start Bronze ingestion for all four topics."""
    start_ingest = partial(start_bronze_ingest, feed, store, strict=strict, every=every)
    return run_concurrently(store.spark, start_ingest, ENTITIES)


def start_realtime_outputs(
    feed: Feed, store: Store, strict: bool = False, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Start all five outputs: the five-minute order metrics and the four Bronze logs."""
    metrics_queries = start_order_metrics(feed, store, strict, every)
    return [*metrics_queries, *start_bronze_logs(feed, store, strict, every)]


def start_dead_letter_routing(
    feed: Feed, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Dead-letter malformed messages from all four topics. No ingest may write to this store."""
    malformed = union_all(
        dead_letters(parse_envelope(feed.changes(e), e)) for e in ENTITIES
    )
    outputs = {DEAD_LETTERS: lambda batch: batch}
    return append_batches(malformed, store, DEAD_LETTERS.name, outputs, every)


def read_dead_letters(release: Release) -> DataFrame:
    """Read the dead-lettered messages, each with its rejection `reason`."""
    return DEAD_LETTERS.read(release).drop(DEAD_LETTERS.layout.partition_by)


def get_ingested_offsets(release: Release, entity: Entity) -> Offsets:
    """Return the maximum offset per partition across the entity's log and dead letters."""
    ingested_dfs = []
    if release.partitions(entity.log_name):
        ingested_dfs.append(release.read(entity.log_name))
    if release.partitions(DEAD_LETTERS.name):
        topic_filter = col("kafka_topic") == get_change_topic(
            release.store.spark, entity
        )
        ingested_dfs.append(DEAD_LETTERS.read(release).where(topic_filter))
    if not ingested_dfs:
        return {}
    offsets = union_all(
        df.select("kafka_partition", "kafka_offset") for df in ingested_dfs
    )
    return dict(offsets.groupBy("kafka_partition").max("kafka_offset").collect())


def starting_offsets(store: Store, entity: Entity) -> Offsets:
    """Return the entity's starting offsets, computed once and saved with the query's checkpoint.

    Recomputing them from the log on every restart would skip files delivered out of offset order.
    """
    path = f"_checkpoints/{entity.log_name}/starting_offsets.json"
    if not store.files.exists(path):
        store.files.create_text(
            path, json.dumps(get_ingested_offsets(store.latest(), entity))
        )
    return {
        int(part): offset
        for part, offset in json.loads(store.files.read_text(path)).items()
    }
