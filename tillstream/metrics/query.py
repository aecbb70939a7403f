"""Query any combination of metrics by the dimensions they have in common."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from tillstream.functions.aggregates import MONEY_TOTAL_TYPE, money_total, total
from tillstream.functions.times import GRAINS, period_start
from tillstream.metrics.definitions import METRICS, Aggregation, Metric, Ratio
from tillstream.metrics.dimensions import (
    METRIC_TIME,
    reachable_dimensions,
    with_dimensions,
)
from tillstream.operators.unions import union_all

GRAIN = "grain"

_AGGREGATES = {
    Aggregation.COUNT: count,
    Aggregation.COUNT_DISTINCT: count_distinct,
    Aggregation.SUM_UNITS: total,
    Aggregation.SUM_MONEY: money_total,
}


class RejectedRequest(ValueError):
    """Raised when a metric request fails validation. The message gives the reason."""


@dataclass(frozen=True)
class MetricRequest:
    """The specification of a metric query.

    Attributes:
        metrics: Metric names from `METRICS`.
        group_by: Dimension names from `list_dimensions`. Nulls form their own group.
        where: Maps a dimension name to a function that builds a predicate from its column.
        order_by: Result columns to sort by; a leading `-` sorts in descending order.
        limit: The maximum number of rows to return.
        decimals: Decimal places to round the exact values to, half up. If unset, averages and
            ratios are doubles.
        grains: Time grains at which to report `metric_time`, identified by a `grain` column.
        dense: Whether to return exactly the periods in the time spine, including empty ones.
            Requires grouping by metric time only.
    """

    metrics: Sequence[str]
    group_by: Sequence[str] = ()
    where: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    order_by: Sequence[str] = ()
    limit: int | None = None
    decimals: int | None = None
    grains: Sequence[str] = ()
    dense: bool = False

    @property
    def group_columns(self) -> list[str]:
        return [*([GRAIN, METRIC_TIME] if self.grains else []), *self.group_by]


def list_dimensions(metrics: Sequence[str]) -> list[str]:
    """Return the sorted names of the dimensions shared by all the given metrics."""
    fact_tables = {metric.table for metric in _resolve_metrics(metrics)}
    return sorted(
        set.intersection(*(set(reachable_dimensions(table)) for table in fact_tables))
    )


def query_metrics(tables: Mapping[str, DataFrame], request: MetricRequest) -> DataFrame:
    """Run a request against the Gold tables, or raise `RejectedRequest` if it is invalid.

    Each fact table is aggregated separately before the results are combined, so an order counts
    once regardless of its number of items. A group is included if at least one of its rows matches
    the filter of a requested metric.
    """
    _validate_request(request)
    metrics = _resolve_metrics(request.metrics)
    fact_tables = dict.fromkeys(metric.table for metric in metrics)
    aggregated_dfs = [
        _aggregate_fact(
            tables, table, [m for m in metrics if m.table == table], request
        )
        for table in fact_tables
    ]
    result_df = union_all(aggregated_dfs)
    if len(aggregated_dfs) > 1:
        agg_exprs = [F.max(name).alias(name) for name in request.metrics]
        result_df = result_df.groupBy(*request.group_columns).agg(*agg_exprs)
    if request.dense:
        (period,) = request.group_by
        grain = reachable_dimensions(metrics[0].table)[period].grain
        spine_df = tables["time_spine_daily"].select(
            period_start("date_day", grain).alias(period)
        )
        result_df = spine_df.distinct().join(result_df, period, "left")

    metric_columns = [
        _finalize_metric(metric, request.decimals).alias(metric.name)
        for metric in metrics
    ]
    result_df = result_df.select(*request.group_columns, *metric_columns)
    if request.order_by:
        result_df = result_df.orderBy(*map(_sort_order, request.order_by))
    return result_df if request.limit is None else result_df.limit(request.limit)


def metric_value(metric: Metric | Ratio, exact: bool = False) -> Column:
    """Build a metric's aggregate expression. `exact` uses decimal instead of double division."""
    if isinstance(metric, Ratio):
        return _safe_divide(
            metric_value(metric.numerator), metric_value(metric.denominator), exact
        )
    measure = expr(f"if({metric.where}, {metric.column}, NULL)")
    if metric.aggregation is Aggregation.AVERAGE:
        return _safe_divide(F.sum(measure), count(measure), exact)
    return _AGGREGATES[metric.aggregation](measure)


def _safe_divide(dividend: Column, divisor: Column, exact: bool) -> Column:
    numeric_type = MONEY_TOTAL_TYPE if exact else "double"
    return try_divide(dividend.cast(numeric_type), divisor)


def _resolve_metrics(names: Sequence[str]) -> list[Metric | Ratio]:
    if not names:
        raise RejectedRequest("No metric was requested")
    if unknown := [name for name in names if name not in METRICS]:
        raise RejectedRequest(f"Unknown metrics: {', '.join(unknown)}")
    return [METRICS[name] for name in names]


def _validate_request(request: MetricRequest) -> None:
    for metric in _resolve_metrics(request.metrics):
        for name in (*request.group_by, *request.where):
            if name not in reachable_dimensions(metric.table):
                raise RejectedRequest(
                    f"{metric.name} cannot reach the dimension {name}"
                )
    columns = [*request.group_columns, *request.metrics]
    if len(set(columns)) < len(columns):
        raise RejectedRequest("A metric or dimension was requested twice")
    if unknown := [grain for grain in request.grains if grain not in GRAINS]:
        raise RejectedRequest(f"Unknown grains: {', '.join(unknown)}")
    if unknown := [
        name for name in request.order_by if name.removeprefix("-") not in columns
    ]:
        raise RejectedRequest(
            f"Cannot order by columns outside the result: {', '.join(unknown)}"
        )
    is_time_only = len(request.group_columns) == 1 and request.group_by[0].startswith(
        METRIC_TIME
    )
    if request.dense and not is_time_only:
        raise RejectedRequest("A dense result must be grouped by the metric time alone")


def _aggregate_fact(
    tables: Mapping[str, DataFrame],
    fact_table: str,
    metrics: Sequence[Metric | Ratio],
    request: MetricRequest,
) -> DataFrame:
    names = [
        *request.group_by,
        *request.where,
        *([METRIC_TIME] if request.grains else []),
    ]
    dimensions = reachable_dimensions(fact_table)
    df = with_dimensions(tables, fact_table, {name: dimensions[name] for name in names})
    for name, predicate in request.where.items():
        df = df.where(predicate(col(name)))
    df = df.where(" OR ".join(f"({metric.where})" for metric in metrics))
    if request.grains:
        periods = [
            struct(
                lit(grain).alias(GRAIN), period_start("_day", grain).alias(METRIC_TIME)
            )
            for grain in request.grains
        ]
        df = df.withColumnRenamed(METRIC_TIME, "_day").select(
            "*", inline(array(*periods))
        )
    exact = request.decimals is not None
    agg_exprs = [metric_value(metric, exact).alias(metric.name) for metric in metrics]
    return df.groupBy(*request.group_columns).agg(*agg_exprs)


def _finalize_metric(metric: Metric | Ratio, decimals: int | None) -> Column:
    """Fill null counts and sums with 0 and round if requested. Averages and ratios keep nulls."""
    is_quotient = isinstance(metric, Ratio) or metric.aggregation is Aggregation.AVERAGE
    value = col(metric.name) if is_quotient else coalesce(metric.name, lit(0))
    return value if decimals is None else F.round(value, decimals)


def _sort_order(name: str) -> Column:
    return desc(name[1:]) if name.startswith("-") else asc(name)
