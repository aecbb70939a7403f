"""Order lifecycle analytics: status transitions, funnel, backlog and outcome probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    lead,
)

from tillstream.entities import EVENT_ORDER
from tillstream.functions.aggregates import MONEY_TOTAL_TYPE
from tillstream.functions.codes import DELETED
from tillstream.functions.times import micros_between, period_start, utc_date
from tillstream.operators.absorption import absorption_probabilities
from tillstream.operators.joins import lookup_join
from tillstream.operators.latest import latest_by_key
from tillstream.operators.quantiles import exact_percentiles
from tillstream.plans.silver import event_status
from tillstream.storage.scratch import materialize

FUNNEL_STAGES = {
    "reached_processing": "PROCESSING",
    "reached_shipped": "SHIPPED",
    "reached_delivered": "DELIVERED",
    "reached_cancelled": "CANCELLED",
}
OUTCOMES = {
    "p_delivered": "DELIVERED",
    "p_cancelled": "CANCELLED",
    "p_deleted": DELETED,
}

_TRANSITION_COLUMNS = ["previous_status", "order_status"]
_MICROS_PER_HOUR = 3_600_000_000


def status_transition_matrix(history: DataFrame) -> DataFrame:
    """Compute counts and duration statistics for each status transition."""
    duration_col = "seconds_in_previous_status"
    transitions = materialize(
        history.dropna(subset=_TRANSITION_COLUMNS).select(
            *_TRANSITION_COLUMNS, "order_id", duration_col
        )
    )
    totals = transitions.groupBy(*_TRANSITION_COLUMNS).agg(
        count("*").alias("transition_count"),
        count_distinct("order_id").alias("order_count"),
        avg(duration_col).alias("average_seconds"),
        F.max(duration_col).alias("max_seconds"),
    )
    exit_counts = transitions.groupBy("previous_status").agg(count("*").alias("exits"))
    percentiles = exact_percentiles(
        transitions,
        _TRANSITION_COLUMNS,
        duration_col,
        {"median_seconds": 50, "p90_seconds": 90},
    )
    return (
        totals.join(percentiles, _TRANSITION_COLUMNS)
        .join(exit_counts, "previous_status")
        .selectExpr(
            *_TRANSITION_COLUMNS,
            "transition_count",
            "order_count",
            "transition_count / exits AS share_of_exits",
            "average_seconds",
            "median_seconds",
            "p90_seconds",
            "max_seconds",
        )
    )


def order_funnel(staged_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the current orders that ever reached each funnel stage, by order week and country.

    Delivery time uses only update events, since a snapshot doesn't record when delivery happened.
    """
    latest_state_expr = f"max_by(struct(is_deleted, customer_id, order_date), struct({', '.join(EVENT_ORDER)}))"
    delivery_filter = "status = 'DELIVERED' AND cdc_operation = 'u'"
    stage_exprs = [
        f"any(status = '{status}') AS {name}" for name, status in FUNNEL_STAGES.items()
    ]
    orders = (
        staged_orders.withColumn("status", event_status())
        .groupBy("order_id")
        .agg(
            expr(f"{latest_state_expr} AS state"),
            expr(
                f"min(source_event_at) FILTER (WHERE {delivery_filter}) AS delivered_at"
            ),
            *map(expr, stage_exprs),
        )
        .where("NOT state.is_deleted")
        .select("state.customer_id", "state.order_date", "delivered_at", *FUNNEL_STAGES)
    )
    hours_to_delivery = micros_between("order_date", "delivered_at") / _MICROS_PER_HOUR
    return (
        lookup_join(
            orders, customers.select("customer_id", "country_name"), "customer_id"
        )
        .groupBy(
            period_start(utc_date("order_date"), "week").alias("order_week"),
            "country_name",
        )
        .agg(
            count("*").alias("order_count"),
            *(count_if(name).alias(name) for name in FUNNEL_STAGES),
            avg(hours_to_delivery).alias("average_hours_to_delivery"),
        )
    )


def daily_status_backlog(staged_orders: DataFrame) -> DataFrame:
    """Compute the end-of-day order count and value for each status.

    To avoid exploding orders into one row per day, each emits a delta on entering and leaving a
    status. Only the daily net deltas are accumulated and forward-filled. Partitions of both
    windows hold at most one row per day.
    """
    events = staged_orders.withColumns(
        {"day": utc_date("source_event_at"), "order_status": event_status()}
    )
    last_day = events.agg(F.max("day")).scalar()
    order_window = Window.partitionBy("order_id").orderBy("day")
    status_window = Window.partitionBy("order_status").orderBy("day")
    daily_deltas = (
        latest_by_key(events, ["order_id", "day"], EVENT_ORDER)
        .withColumn("left_on", lead("day").over(order_window))
        .where("NOT is_deleted")
        .selectExpr(
            "order_status",
            "stack(2, day, 1, total_amount, left_on, -1, -total_amount) AS (day, orders, value)",
        )
        .where("day IS NOT NULL")
        .groupBy("order_status", "day")
        .agg(F.sum("orders").alias("orders"), expr("coalesce(sum(value), 0) AS value"))
    )
    running_totals = daily_deltas.select(
        "order_status",
        "day",
        coalesce(date_sub(lead("day").over(status_window), 1), last_day).alias(
            "through"
        ),
        F.sum("orders").over(status_window).alias("order_count"),
        F.sum("value").over(status_window).cast(MONEY_TOTAL_TYPE).alias("order_value"),
    )
    return running_totals.where("order_count > 0").selectExpr(
        "explode(sequence(day, through)) AS as_of_day",
        "order_status",
        "order_count",
        "order_value",
    )


def order_outcome_probabilities(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate the probability of delivery, cancellation or deletion for each open status.

    Statuses are modelled as an absorbing Markov chain fitted to historical transition counts.
    """
    terminal_statuses = list(OUTCOMES.values())
    transition_counts = materialize(
        history.selectExpr("previous_status AS source", "order_status AS target")
        .groupBy("source", "target")
        .count()
    )
    transitions = transition_counts.where("source != target").where(
        ~col("source").isin(terminal_statuses)
    )
    open_statuses = transition_counts.where(
        ~col("target").isin(terminal_statuses)
    ).selectExpr("target AS source")
    order_counts = orders.groupBy(col("status").alias("source")).agg(
        count("*").alias("open_orders")
    )
    return (
        open_statuses.distinct()
        .join(absorption_probabilities(transitions, OUTCOMES), "source", "left")
        .join(order_counts, "source", "left")
        .fillna(0)
        .withColumnRenamed("source", "order_status")
        .withColumn("expected_deliveries", expr("open_orders * p_delivered"))
    )
