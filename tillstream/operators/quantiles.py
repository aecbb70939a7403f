"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillstream.operators.sequences import (
    with_preceding_aggregates,
    sum_before,
    with_slice,
)

_VALUES_PER_SLICE = 100_000


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact discrete percentiles per group, with one column per entry in `percentiles`.

    Each is the smallest value whose cumulative share of the rows reaches the given percent.
    `column` must be a non-null integer column. Spark's `percentile_disc` holds a group's distinct
    values in memory; this builds a histogram first and computes its cumulative counts in slices.
    """
    histogram = df.groupBy(*keys, column).count()
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("group_rows"))
    sliced_df = with_slice(histogram, column, _VALUES_PER_SLICE)
    scaled_running_count = "100 * (coalesce(rows_below, 0) + count)"
    return (
        with_preceding_aggregates(
            sliced_df, keys, [column], rows_below=sum_before("count")
        )
        .join(group_sizes, list(keys))
        .groupBy(*keys)
        .agg(
            *(
                expr(
                    f"min({column}) FILTER (WHERE {scaled_running_count} >= {percent} * group_rows) AS {name}"
                )
                for name, percent in percentiles.items()
            )
        )
    )
