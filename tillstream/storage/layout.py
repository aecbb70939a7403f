"""Physical table layout: partitioning, clustering and write distribution."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, spark_partition_id, when

from tillstream.functions.times import utc_date

Partition = str | None
"""A partition value as it appears in the folder name. `None` denotes the null partition."""

OUT_OF_RANGE = -1


class ShuffleStrategy(Enum):
    """How rows are distributed across write tasks. Both shuffles split large partitions."""

    BY_SORT_RANGE = auto()
    """Files cover disjoint sort key ranges. Computing the bounds costs an extra pass over the data."""

    BY_PARTITION = auto()
    """Produces few files, each sorted, but with overlapping sort key ranges."""

    NONE = auto()
    """No shuffle, for input that is small or already distributed."""


@dataclass(frozen=True)
class Layout:
    """Partitioning and clustering of a table.

    Attributes:
        partition_by: The partition column, with one folder per value.
        cluster_by: The sort columns within a partition.
        derive: Computes the partition column if it is missing from the input.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    derive: Callable[[], Column] | None = None
    shuffle: ShuffleStrategy = ShuffleStrategy.BY_SORT_RANGE

    @property
    def in_place(self) -> Layout:
        """A copy of this layout with shuffling disabled."""
        return self.shuffled(ShuffleStrategy.NONE)

    def shuffled(self, strategy: ShuffleStrategy) -> Layout:
        """Return a copy of this layout with the given shuffle strategy."""
        return replace(self, shuffle=strategy)

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column if it is missing."""
        if self.derive is None or self.partition_by in df.columns:
            return df
        return df.withColumn(self.partition_by, self.derive())

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `df`."""
        values_df = self.with_partition(df).select(
            col(self.partition_by).cast("string")
        )
        return {value for (value,) in values_df.distinct().collect()}

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add the partition column and distribute rows across write tasks."""
        if not self._order:
            return df
        df = self.with_partition(df)
        if self.shuffle is ShuffleStrategy.BY_SORT_RANGE:
            # Break ties by input partition id so that even a single hot key is split across writers.
            return df.repartitionByRange(*self._order, spark_partition_id())
        if self.shuffle is ShuffleStrategy.BY_PARTITION:
            return df.hint("rebalance", self.partition_by)
        return df

    def arrange(self, df: DataFrame) -> DataFrame:
        """Distribute and sort rows for writing."""
        return (
            self.distribute(df).sortWithinPartitions(*self._order)
            if self._order
            else df
        )

    @property
    def _order(self) -> list[str]:
        return [column for column in (self.partition_by, *self.cluster_by) if column]


DEFAULT_LAYOUT = Layout()


def partition_by_day(
    partition_column: str, timestamp_column: str, cluster_by: tuple[str, ...] = ()
) -> Layout:
    """Return a layout partitioned by the UTC date of `timestamp_column`."""
    return Layout(partition_column, cluster_by, lambda: utc_date(timestamp_column))


def range_bucket(value: Column, bounds: range) -> Column:
    """Return the value's zero-based bucket index in `bounds`, with buckets of width `bounds.step`.

    Values outside the bounds map to `OUT_OF_RANGE`, and nulls stay null.
    """
    in_range = value.between(bounds.start, bounds.stop - 1)
    bucket = call_function("div", value - bounds.start, lit(bounds.step))
    return when(in_range, bucket).when(~in_range, OUT_OF_RANGE).cast("int")


def partition_by_range(
    partition_column: str,
    source_column: str,
    bounds: range,
    cluster_by: tuple[str, ...] = (),
) -> Layout:
    """Return a layout partitioned by integer range buckets of `source_column`."""
    return Layout(
        partition_column, cluster_by, lambda: range_bucket(col(source_column), bounds)
    )
