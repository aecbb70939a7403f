"""Pushdown filters that prune the row groups a small batch cannot match."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    percentile_approx,
    signum,
)

_MAX_INTERVALS = 32
_BANDS_PER_DOUBLING = 8


def build_range_filter(batch: DataFrame, column: str, margin: int = 0) -> Column:
    """Build a filter of a few ranges covering all values of a bigint column, padded by `margin`.

    A batch is mostly recent data with a few very late records, so a single min/max range would
    span the whole table. Values are instead bucketed by the logarithm of their distance from the
    median, which gives about a thousand buckets at most, and the widest gaps are excluded.
    """
    (median,) = batch.agg(percentile_approx(column, 0.5, 100)).first()
    if median is None:
        return lit(False)
    distance = col(column).cast("double") - float(median)
    bucket = floor(signum(distance) * log2(1 + F.abs(distance)) * _BANDS_PER_DOUBLING)
    bucket_bounds = (
        batch.where(isnotnull(column)).groupBy(bucket).agg(F.min(column), F.max(column))
    )
    _, lower_bounds, upper_bounds = zip(*sorted(bucket_bounds.collect()))

    gap_indices = sorted(
        range(1, len(lower_bounds)), key=lambda i: upper_bounds[i - 1] - lower_bounds[i]
    )
    split_indices = [0, *sorted(gap_indices[: _MAX_INTERVALS - 1]), len(lower_bounds)]
    intervals = (
        f"({column} >= {lower_bounds[start] - margin} AND {column} <= {upper_bounds[end - 1] + margin})"
        for start, end in pairwise(split_indices)
    )
    return expr(" OR ".join(intervals))
