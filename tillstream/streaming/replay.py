"""Replay archived messages to a stream in daily batches, delivering each message once."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, unix_seconds

from tillstream.entities import to_ddl
from tillstream.operators.unions import union_labelled
from tillstream.sources.feeds import FolderFeed
from tillstream.sources.messages import MESSAGE_COLUMNS
from tillstream.storage.files import FileSystem
from tillstream.storage.store import Store

_INPUTS = ("changes", "heartbeats")
_MESSAGE_ID_COLUMNS = ["input", "kafka_topic", "kafka_partition", "kafka_offset"]
_DELIVERED = "delivered"
_DAY = timedelta(days=1)


class ReplayInbox:
    """A store's replay input directory. Stable paths let checkpoints track processed files."""

    def __init__(self, store: Store):
        self._spark = store.spark
        self._files = FileSystem(store.spark, store.files.url("deliveries"))
        self._files.make_folder(_DELIVERED)
        paths = (self._files.url(f"{_DELIVERED}/*/input={name}") for name in _INPUTS)
        self.feed = FolderFeed(store.spark, *paths)

    def daily(
        self, changes: DataFrame, heartbeats: DataFrame, time_of_day: timedelta
    ) -> Iterator[None]:
        """Deliver new records, one 24-hour arrival window from `time_of_day` (UTC) per iteration.

        If previous deliveries exist, the first iteration delivers nothing, so an interrupted stream
        can finish the last delivery separately. Always yields at least once.
        """
        records = union_labelled("input", dict(zip(_INPUTS, (changes, heartbeats))))
        if previous_deliveries := self._files.children(_DELIVERED):
            reader = self._spark.read.schema(to_ddl(MESSAGE_COLUMNS))
            delivered = reader.parquet(self._files.url(_DELIVERED))
            records = records.join(delivered, _MESSAGE_ID_COLUMNS, "left_anti")

        shifted_seconds = unix_seconds("kafka_timestamp") - int(
            time_of_day.total_seconds()
        )
        records = records.withColumn(
            "day", floor(shifted_seconds / _DAY.total_seconds())
        )
        staging_dir = f"waiting/{uuid4().hex}"
        records.write.parquet(
            self._files.url(staging_dir), partitionBy=["day", "input"]
        )
        days = sorted(
            int(name[4:])
            for name in self._files.children(staging_dir)
            if name[:4] == "day="
        )

        if previous_deliveries or not days:
            yield
        for delivery_id, day in enumerate(days, len(previous_deliveries)):
            self._files.move(
                f"{staging_dir}/day={day}", f"{_DELIVERED}/delivery={delivery_id}"
            )
            yield
