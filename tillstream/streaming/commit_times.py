"""Streaming state tables, sorted by commit time so each batch scans only the ranges it needs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_millis

from tillstream.functions.times import utc_date
from tillstream.operators.pruning import build_range_filter
from tillstream.plans.bronze import EVENT_DAY
from tillstream.storage.appended import AppendOnlyTable
from tillstream.storage.layout import Layout
from tillstream.storage.store import Release

# A numeric column gets Parquet statistics regardless of the session's timestamp encoding.
COMMITTED_MS = "committed_ms"
COMMIT_TIME_LAYOUT = Layout(
    EVENT_DAY, (COMMITTED_MS,), lambda: utc_date(timestamp_millis(COMMITTED_MS))
)


def make_commit_range_reader(
    release: Release, batch: DataFrame, margin_ms: int = 0
) -> Callable[[AppendOnlyTable], DataFrame]:
    """Return a reader that prunes to the batch's commit ranges +/- `margin_ms` (under one day)."""
    bounds_expr = f"array({COMMITTED_MS} - {margin_ms}, {COMMITTED_MS}, {COMMITTED_MS} + {margin_ms})"
    days = COMMIT_TIME_LAYOUT.partitions_of(
        batch.selectExpr(f"explode({bounds_expr}) AS {COMMITTED_MS}")
    )
    range_filter = build_range_filter(batch, COMMITTED_MS, margin_ms)
    return (
        lambda table: release.read(table.name, days).where(range_filter).drop(EVENT_DAY)
    )
