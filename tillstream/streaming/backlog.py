"""Split a backlog into files in arrival order, since file streams throttle only by whole files."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame

from tillstream.storage.scratch import materialize
from tillstream.storage.store import Store

BACKLOG_DIR = "_backlog"

_MESSAGE_ID_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset"]
_MIN_FILES = 8
_MESSAGES_PER_FILE = 1_000_000
_FIRST_FILE_TIME = datetime(2000, 1, 1, tzinfo=UTC)


def split_backlog(messages: DataFrame, store: Store) -> str:
    """Append new messages to the store's backlog and return a glob pattern for all its files.

    Existing files keep their paths, so checkpoints can still track which have been processed.
    """
    files = store.files
    files.make_folder(BACKLOG_DIR)
    reader = store.spark.read.schema(messages.schema).option(
        "recursiveFileLookup", True
    )
    existing_messages = reader.parquet(files.url(BACKLOG_DIR))
    new_messages = materialize(
        messages.join(existing_messages, _MESSAGE_ID_COLUMNS, "left_anti")
    )
    if count := new_messages.count():
        num_files = max(_MIN_FILES, -(-count // _MESSAGES_PER_FILE))
        dir_name = uuid4().hex
        staging_dir = f"{BACKLOG_DIR}_pending/{dir_name}"
        new_messages.repartitionByRange(
            num_files, "kafka_timestamp", *_MESSAGE_ID_COLUMNS
        ).write.parquet(files.url(staging_dir))
        # File streams read in modification-time order, but write tasks can finish in any order.
        part_files = [
            part for part in files.children(staging_dir) if part.startswith("part-")
        ]
        for index, part in enumerate(part_files, len(existing_messages.inputFiles())):
            files.set_modified(
                f"{staging_dir}/{part}", _FIRST_FILE_TIME + timedelta(seconds=index)
            )
        if not files.move(staging_dir, f"{BACKLOG_DIR}/{dir_name}"):
            raise OSError(f"Could not commit {files.url(staging_dir)}")
    return files.url(f"{BACKLOG_DIR}/*")
