"""Table directory structure: one folder per write, with one subfolder per partition.

    <table>/write=w3f2a.../order_date=2024-03-01/part-....parquet
    <table>/write=s91c0...-17/event_day=2024-03-01/part-....parquet

The second path is micro-batch 17 of a stream. A batch is committed by renaming its folder, at a
cost independent of the number of earlier batches. Commits are idempotent: a replayed batch is
skipped because its folder already exists.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from tillstream.storage.files import FileSystem
from tillstream.storage.layout import Layout, Partition

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Tables are mostly ids and timestamps, where dictionary encoding adds an index and saves little.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def write_folder(fs: FileSystem, table: str, df: DataFrame, layout: Layout) -> str:
    """Write `df` to a new table folder, not yet visible to readers, and return its relative path."""
    folder = f"{table}/write=w{uuid4().hex}"
    writer = layout.arrange(df).write.options(**_PARQUET_OPTIONS)
    writer.parquet(fs.url(folder), partitionBy=layout.partition_by)
    return folder


def list_partition_folders(fs: FileSystem, folder: str) -> dict[str, Partition]:
    """Map each partition folder of a write to its partition value."""
    partition_values = {child: child.partition("=")[2] for child in fs.children(folder)}
    return {
        f"{folder}/{child}": None if value == _NULL_PARTITION else value
        for child, value in partition_values.items()
        if value
    }


def get_batch_folder(table: str, stream_id: str, batch_id: int) -> str:
    return f"{table}/write={stream_id}-{batch_id}"


def parse_batch_folder(folder: str) -> tuple[str, int] | None:
    """Return the stream id and batch id of a micro-batch folder, or `None` for any other write."""
    stream_id, _, batch_id = folder.rpartition("=")[2].partition("-")
    return (stream_id, int(batch_id)) if batch_id else None


def commit_batch(
    fs: FileSystem,
    table: str,
    stream_id: str,
    batch_id: int,
    df: DataFrame,
    layout: Layout,
) -> None:
    """Append a stream's next micro-batch to a partitioned table, unless already committed."""
    folder = get_batch_folder(table, stream_id, batch_id)
    if fs.exists(folder):
        return
    if not fs.move(write_folder(fs, table, df, layout), folder):
        raise OSError(f"Could not commit {fs.url(folder)}")
