"""Reports that need more than a single metric request."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    to_json,
)

from tillstream.functions.aggregates import money_total
from tillstream.functions.literals import literal_rows
from tillstream.functions.times import period_start
from tillstream.metrics.query import MetricRequest, RejectedRequest, query_metrics
from tillstream.operators.unions import union_all

logger = logging.getLogger(__name__)

_METRIC_VALUE_TYPE = "decimal(28,4)"
_RESULT_SCHEMA = (
    "request_no int, outcome string, group_value string, metric_name string, "
    f"metric_value {_METRIC_VALUE_TYPE}"
)


def run_metric_requests(
    tables: Mapping[str, DataFrame], requests: Sequence[MetricRequest]
) -> DataFrame:
    """Run several requests and return one row per request, group and metric.

    An invalid request produces a single `rejected` row, and the reason is logged.
    """
    result_dfs, rejected_rows = [], []
    for request_no, request in enumerate(requests, start=1):
        try:
            result_df = query_metrics(tables, request)
        except RejectedRequest as error:
            logger.warning("Request %d was rejected: %s", request_no, error)
            rejected_rows.append({"request_no": request_no, "outcome": "rejected"})
        else:
            result_dfs.append(_unpivot_metrics(result_df, request, request_no))
    spark = tables["fct_orders"].sparkSession
    return union_all([literal_rows(spark, rejected_rows, _RESULT_SCHEMA), *result_dfs])


def top_products(
    tables: Mapping[str, DataFrame], countries: Sequence[str], limit: int
) -> DataFrame:
    """Return the top products, ranked by order value, for customers in the given countries."""
    metrics = ["product_order_value", "non_cancelled_units", "product_order_count"]
    request = MetricRequest(
        metrics,
        group_by=["product_id"],
        where={
            "country_name": lambda name: name.isin(*countries),
            "product_id": isnotnull,
        },
        order_by=["-product_order_value", "product_id"],
        limit=limit,
    )
    # Rank and join product names after the limit, so both steps process at most `limit` rows.
    window = Window.orderBy(desc("product_order_value"), "product_id")
    ranked_df = query_metrics(tables, request).withColumn(
        "value_rank", row_number().over(window)
    )
    enriched_df = ranked_df.join(tables["dim_products"], "product_id", "left")
    return enriched_df.select(
        "value_rank", "product_id", "product_name", "product_category", *metrics
    )


def cohort_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute order count, active customers and order value by signup month and order month."""
    renames = {
        "customer_since_date__month": "cohort_month",
        "metric_time__month": "order_month",
    }
    metrics = ["order_count", "distinct_customer_count", "non_cancelled_order_value"]
    activity_df = query_metrics(tables, MetricRequest(metrics, group_by=list(renames)))
    cohort_sizes_df = (
        tables["dim_customers"]
        .groupBy(period_start("customer_since_date", "month").alias("cohort_month"))
        .agg(count("*").alias("cohort_size"))
    )
    return (
        activity_df.withColumnsRenamed(renames)
        .join(cohort_sizes_df, "cohort_month", "left")
        .withColumn("active_share", expr("distinct_customer_count / cohort_size"))
    )


def order_value_from_wide(wide_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Aggregate line and order totals from the wide table, counting each order once per group."""
    per_order_df = wide_df.groupBy(*group_by, "order_id").agg(
        count("*").alias("lines"),
        F.sum("line_amount").alias("line_amount"),
        F.max("total_amount").alias("total_amount"),
    )
    return per_order_df.groupBy(*group_by).agg(
        F.sum("lines").alias("line_item_count"),
        money_total("line_amount").alias("line_value"),
        count("*").alias("order_count"),
        money_total("total_amount").alias("order_value"),
    )


def _unpivot_metrics(
    result_df: DataFrame, request: MetricRequest, request_no: int
) -> DataFrame:
    group_columns = [col(name).cast("string") for name in request.group_columns]
    if len(group_columns) > 1:
        group_columns = [to_json(array(*group_columns))]
    labelled_df = result_df.select(
        lit(request_no).alias("request_no"),
        lit("answered").alias("outcome"),
        *(column.alias("group_value") for column in group_columns),
        *(col(name).cast(_METRIC_VALUE_TYPE) for name in request.metrics),
    )
    id_columns = [name for name in labelled_df.columns if name not in request.metrics]
    return labelled_df.unpivot(
        id_columns, list(request.metrics), "metric_name", "metric_value"
    )
