"""Approximate distinct customer counts over rolling windows, from daily HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

ROLLING_WINDOW_DAYS = (1, 7, 30)

# 2^14 registers: each sketch takes at most 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_customer_sketches(order_facts: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer IDs for each order day."""
    return (
        order_facts.dropna(subset=["order_date", "customer_id"])
        .groupBy(col("order_date").alias("order_day"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
        )
    )


def rolling_customers(
    sketches: DataFrame, window_days: Sequence[int] = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct customers over trailing windows ending on each day that has orders."""
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(expr(f"if(age < {days}, customers, NULL)"))
        ).alias(f"customers_{days}d")
        for days in window_days
    ]
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .groupBy(date_add("order_day", "age").alias("order_day"))
        .agg(expr("sum(order_count) FILTER (WHERE age = 0) AS order_count"), *estimates)
        .where("order_count IS NOT NULL")
    )
