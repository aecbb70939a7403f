"""Jobs that compute business metrics from the Bronze logs in a landing directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.entities import ORDERS
from tillstream.functions.times import GRAINS
from tillstream.maintenance.merge import merge_latest_events
from tillstream.metrics import reports
from tillstream.metrics.definitions import METRICS, SEMANTIC_MODELS, list_metrics
from tillstream.metrics.query import MetricRequest, query_metrics
from tillstream.metrics.validation import validate_semantic_models
from tillstream.plans.models import Tables, load_landing_tables
from tillstream.plans.silver import get_active_records
from tillstream.plans.staging import stage_events
from tillstream.session import run_concurrently
from tillstream.sources.landing import Landing
from tillstream.sources.messages import parse_change_events
from tillstream.storage.scratch import materialize

# Requests for the operations dashboard. The last two are deliberately invalid to show rejection.
DASHBOARD_REQUESTS = (
    MetricRequest(
        [
            "order_count",
            "gross_order_value",
            "non_cancelled_order_value",
            "average_non_cancelled_order_value",
        ],
        decimals=2,
    ),
    MetricRequest(
        [
            "processing_order_count",
            "processing_order_value",
            "shipped_order_count",
            "shipped_order_value",
        ],
        decimals=2,
    ),
    MetricRequest(["cancellation_rate", "delivery_rate"], decimals=4),
    MetricRequest(
        ["shipped_order_value", "cancelled_order_count"], ["order_status"], decimals=2
    ),
    MetricRequest(["order_count"], ["product_category"], decimals=2),
    MetricRequest(["net_margin"], decimals=2),
)

WEEKLY_SALES_BY_COUNTRY = MetricRequest(
    [
        "order_count",
        "non_cancelled_order_value",
        "cancellation_rate",
        "non_cancelled_units",
    ],
    group_by=["metric_time__week", "customer__country_name"],
    where={"order_status": lambda status: status.isNotNull()},
    order_by=["-metric_time__week", "customer__country_name"],
)

_ORDER_AUDIT_COLUMNS = (
    "order_created_at",
    "order_updated_at",
    "source_last_changed_at",
    "ingested_at",
)


def ad_hoc_metric_query(
    spark: SparkSession, data_dir: str, request: MetricRequest = WEEKLY_SALES_BY_COUNTRY
) -> DataFrame:
    """Run a metric request. Defaults to weekly order and item sales by country."""
    tables = load_landing_tables(spark, data_dir)
    if len({METRICS[name].table for name in request.metrics if name in METRICS}) > 1:
        # The item fact table depends on fct_orders, so materialize it to avoid computing it twice.
        tables["fct_orders"] = materialize(
            tables["fct_orders"].drop(*_ORDER_AUDIT_COLUMNS)
        )
    return query_metrics(tables, request)


def metric_requests(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[MetricRequest] = DASHBOARD_REQUESTS,
) -> DataFrame:
    """Return the results of several requests in long format, marking invalid ones as rejected."""
    tables = load_landing_tables(spark, data_dir)
    tables["fct_orders"] = materialize(tables["fct_orders"])
    return reports.run_metric_requests(tables, requests)


def order_metrics_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thirteen order metrics over all current orders."""
    return ad_hoc_metric_query(
        spark, data_dir, MetricRequest(list_metrics("fct_orders"))
    )


def order_metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thirteen order metrics by customer country."""
    request = MetricRequest(list_metrics("fct_orders"), ["country_name"])
    return ad_hoc_metric_query(spark, data_dir, request)


def product_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six item metrics by product category."""
    request = MetricRequest(list_metrics("fct_order_items"), ["product_category"])
    return ad_hoc_metric_query(spark, data_dir, request)


def metrics_across_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order and item metrics in one table, by month and country."""
    metrics = [
        "order_count",
        "gross_order_value",
        "non_cancelled_order_value",
        "line_item_count",
        "non_cancelled_units",
        "product_order_value",
        "product_customer_count",
    ]
    request = MetricRequest(metrics, ["metric_time__month", "country_name"])
    monthly_df = ad_hoc_metric_query(spark, data_dir, request)
    return monthly_df.withColumnRenamed("metric_time__month", "order_month")


def metrics_by_time_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order metrics by day, week, month, quarter and year, each from order-level rows."""
    metrics = [
        "order_count",
        "distinct_customer_count",
        "gross_order_value",
        "cancellation_rate",
        "delivery_rate",
    ]
    return ad_hoc_metric_query(spark, data_dir, MetricRequest(metrics, grains=GRAINS))


def daily_metrics_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order metrics for every day in the time spine, including days without orders."""
    metrics = [
        "order_count",
        "gross_order_value",
        "average_non_cancelled_order_value",
        "cancellation_rate",
    ]
    return ad_hoc_metric_query(
        spark, data_dir, MetricRequest(metrics, ["metric_time"], dense=True)
    )


def top_products_by_value(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = ("United States", "Canada"),
    limit: int = 25,
) -> DataFrame:
    """Return the top products by order value for customers in the given countries."""
    return reports.top_products(load_landing_tables(spark, data_dir), countries, limit)


def customer_cohort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly purchase activity for each signup-month cohort."""
    return reports.cohort_metrics(load_landing_tables(spark, data_dir))


def order_value_from_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the wide table by country and category, counting each order total once per group."""
    wide_df = load_landing_tables(spark, data_dir)["wide_order_items_analytics"]
    return reports.order_value_from_wide(wide_df, ["country_name", "product_category"])


def changes_to_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly orders, value and cancellations from the log and pending CDC messages."""
    landing = Landing(spark, data_dir)
    latest_df = merge_latest_events(
        landing.log(ORDERS), parse_change_events(landing.messages(), ORDERS), ORDERS
    )
    orders_df = get_active_records(stage_events(latest_df, ORDERS), ORDERS)
    metrics = [
        "order_count",
        "gross_order_value",
        "cancelled_order_count",
        "cancellation_rate",
    ]
    tables = Tables(landing.log, {"orders_current": orders_df})
    monthly_df = query_metrics(tables, MetricRequest(metrics, ["metric_time__month"]))
    return monthly_df.withColumnRenamed("metric_time__month", "order_month")


def semantic_layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every entity, dimension and metric can be evaluated on the Gold tables."""
    tables = load_landing_tables(spark, data_dir)
    gold_dfs = run_concurrently(
        spark, materialize, [tables[name] for name in SEMANTIC_MODELS]
    )
    return validate_semantic_models(dict(zip(SEMANTIC_MODELS, gold_dfs)))
