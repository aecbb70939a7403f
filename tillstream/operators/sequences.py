"""Skew-resistant window aggregates over each key's preceding rows.

A standard window sorts all rows of a key in a single task. Here a key's rows can be split into
consecutive *slices*. The window runs within each slice, per-slice summaries are aggregated over
the key's preceding slices, and the two are merged. The result matches a standard window.

Assign slices with `slice_hot_keys`, which splits only skewed keys, or with `with_slice` when the
ordering column itself bounds the slice size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tillstream.session import get_shuffle_partitions
from tillstream.storage.scratch import materialize

SLICE_COLUMN = "_slice"

HOT_KEY_SETTING = "spark.tillstream.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_SAMPLES_PER_HOT_KEY = 50
_UNSLICED = -(2**63)

# Slices are hash-partitioned. With too few of them, hash collisions would skew the tasks.
_MIN_SLICES = 48


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate over the rows preceding the current row. It is null for a key's first row.

    Attributes:
        value: The column or expression to aggregate.
        fold: The window aggregate over ordered values.
        summarize: The equivalent aggregate over a whole slice, given the values and their ordering.
        merge: Combines the result for preceding slices with the result within the current slice.
    """

    value: Column | str
    fold: Callable[[Column | str], Column]
    summarize: Callable[[Column | str, Column], Column]
    merge: Callable[[str, str], Column]


def last_non_null_before(value: Column | str) -> WindowMeasure:
    """Build a measure for the last preceding non-null value. Wrap it in a struct to get `lag`."""
    return WindowMeasure(
        value,
        fold=lambda values: last(values, ignorenulls=True),
        summarize=lambda values, order: max_by(values, when(isnotnull(values), order)),
        merge=lambda preceding, current: coalesce(current, preceding),
    )


def sum_before(value: Column | str) -> WindowMeasure:
    """Build a measure for the running sum, excluding the current row."""
    return WindowMeasure(
        value,
        fold=F.sum,
        summarize=lambda values, _: F.sum(values),
        merge=lambda preceding, current: coalesce(
            col(preceding) + col(current), preceding, current
        ),
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Build a measure for the running maximum, excluding the current row."""
    return WindowMeasure(
        value, fold=F.max, summarize=lambda values, _: F.max(values), merge=greatest
    )


def with_preceding_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add a column per measure, aggregated over the key's preceding rows. Keys must be non-null.

    If `df` has `SLICE_COLUMN`, each window partition holds only one slice of a key.
    """
    if SLICE_COLUMN not in df.columns:
        return _apply_window_measures(df, keys, order, measures)

    slice_keys = [*keys, SLICE_COLUMN]
    prefix_columns = {name: f"_carried_{name}" for name in measures}
    sort_key = struct(*order)
    slice_window = _preceding_rows_window(keys, [SLICE_COLUMN])
    prefix_aggregates = (
        df.where(col(SLICE_COLUMN) != _UNSLICED)
        .groupBy(*slice_keys)
        .agg(
            *(
                m.summarize(m.value, sort_key).alias(name)
                for name, m in measures.items()
            )
        )
        .select(
            *slice_keys,
            *(
                m.fold(n).over(slice_window).alias(prefix_columns[n])
                for n, m in measures.items()
            ),
        )
    )
    windowed_df = _apply_window_measures(
        df.join(prefix_aggregates, slice_keys, "left"), slice_keys, order, measures
    )
    merged_df = windowed_df.withColumns(
        {n: m.merge(prefix_columns[n], n) for n, m in measures.items()}
    )
    return merged_df.select(*df.columns, *measures)


def with_slice(df: DataFrame, order_column: Column | str, width: int) -> DataFrame:
    """Assign slices by bucketing the integer `order_column` into ranges of `width` values."""
    return df.withColumn(SLICE_COLUMN, call_function("div", order_column, lit(width)))


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys estimated by sampling to have more than `spark.tillstream.hotKeyRows` rows."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    return sample_counts.where(col("count") > threshold * fraction).select(key)


def slice_hot_keys(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Split hot keys into evenly sized slices. Return `df` unchanged if there are none."""
    hot_keys_df = hot_keys(df, key)
    if hot_keys_df.isEmpty():
        return df
    # Materialize so that both joins see the same keys and Spark has size statistics for them.
    hot_keys_df = materialize(hot_keys_df)
    slice_count = max(get_shuffle_partitions(df.sparkSession), _MIN_SLICES)
    # The input partition id breaks ties, so even duplicate rows are spread out. Range bounds are
    # sampled; materializing the slices keeps them consistent across readers and retries.
    sliced_df = materialize(
        df.join(hot_keys_df, key, "left_semi")
        .withColumn("_origin", spark_partition_id())
        .repartitionByRange(slice_count, key, *order, "_origin")
        .withColumn(SLICE_COLUMN, spark_partition_id().cast("bigint"))
        .drop("_origin")
    )
    unsliced_df = df.join(hot_keys_df, key, "left_anti").select(df.columns)
    return unsliced_df.withColumn(SLICE_COLUMN, lit(_UNSLICED)).unionByName(sliced_df)


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = _preceding_rows_window(keys, order)
    return df.withColumns(
        {name: m.fold(m.value).over(window) for name, m in measures.items()}
    )
