"""Exactly-once sinks and trigger configuration for the streaming jobs.

Throughout this package, `every` is the micro-batch trigger interval. If omitted, the query
processes all available data and stops. On restart, it resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.entities import to_ddl
from tillstream.functions.times import format_interval
from tillstream.storage.appended import AppendOnlyTable
from tillstream.storage.folders import commit_batch
from tillstream.storage.layout import DEFAULT_LAYOUT, Layout
from tillstream.storage.store import Draft, PublishConflictError, Store

LIVE_TRIGGER_INTERVAL = timedelta(seconds=15)


def append_files(
    stream: DataFrame,
    store: Store,
    name: str,
    layout: Layout = DEFAULT_LAYOUT,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append a stream to `<store>/<name>` with Spark's file sink. Use for immutable output."""
    writer = layout.with_partition(stream).writeStream.format("parquet")
    if layout.partition_by:
        writer = writer.partitionBy(layout.partition_by)
    return _start_query(
        writer.option("path", store.files.url(name)), store, name, every
    )


def read_files(store: Store, name: str, columns: Mapping[str, str]) -> DataFrame:
    """Read the rows committed by `append_files`, excluding the partition column."""
    return (
        store.spark.read.schema(to_ddl(columns))
        .parquet(store.files.url(name))
        .select(*columns)
    )


def append_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    outputs: Mapping[AppendOnlyTable, Callable[[DataFrame], DataFrame]],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each micro-batch of a stateless stream to partitioned tables, as numbered folders.

    `outputs` maps each table to a transform of the batch. Unlike Spark's file sink, this avoids a
    growing metadata log, writes multiple tables in one pass, and supports compaction.
    """
    # Batch IDs reset with a new checkpoint, so each checkpoint needs its own writer ID.
    writer_id_path = f"_checkpoints/{name}/stream_name"
    store.files.create_text(writer_id_path, f"s{uuid4().hex}")
    writer_id = store.files.read_text(writer_id_path)
    for table, transform in outputs.items():
        store.declare(table.name, transform(stream), table.layout, writer_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_disable_cache_compression(batch)):
            for table, transform in outputs.items():
                output_df, layout = transform(batch), table.layout.in_place
                commit_batch(
                    store.files, table.name, writer_id, batch_id, output_df, layout
                )

    return _start_query(
        stream.writeStream.foreachBatch(process_batch), store, name, every
    )


def publish_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Update a store's tables by calling `apply_batch` on each micro-batch of a stateless stream.

    The batch ID is published atomically with the changes, so a batch that Spark replays after a
    failure is detected and skipped.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last_batch:{name}:{query_id}"
        draft = store.draft()
        if batch_id > draft.notes.get(last_batch_key, -1):
            apply_batch(draft, _disable_cache_compression(batch))
            draft.notes[last_batch_key] = batch_id
            draft.publish()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            publish_batch(batch, batch_id)
        except PublishConflictError:
            # A concurrent compaction published first; retry against the new release.
            publish_batch(batch, batch_id)

    return _start_query(
        stream.writeStream.foreachBatch(process_batch), store, name, every
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the context so it is decoded only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def await_all(
    *queries: StreamingQuery, meanwhile: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    `meanwhile` is called every few seconds.
    """
    try:
        running = list(queries)
        while running := [query for query in running if not query.awaitTermination(1)]:
            meanwhile()
    finally:
        for query in queries:
            query.stop()


def _disable_cache_compression(batch: DataFrame) -> DataFrame:
    """Disable cache compression for this query only; batches are cached too briefly to benefit."""
    batch.sparkSession.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
    return batch


def _start_query(
    writer: DataStreamWriter, store: Store, name: str, every: timedelta | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    checkpoint = store.files.url(f"_checkpoints/{name}")
    return writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
