"""Daily demand forecast: a linear trend per product category times global weekly seasonality.

Sales are first aggregated to one row per category and day, then the model is fitted with aggregate
expressions. No days or units are excluded. Recent days get more weight, and a Huber loss limits
the effect of outliers, such as bulk orders, on the trend.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    lit,
    median,
    pmod,
    when,
)

from tillstream.functions.aggregates import total
from tillstream.storage.scratch import materialize

HORIZON_DAYS = 14
BASELINE_DAYS = 28
HALF_LIFE_DAYS = 21

_IRLS_ITERATIONS = 6
# The Huber loss is quadratic up to this fraction of a category's median daily units, then linear.
_RESIDUAL_THRESHOLD = 0.1
_CATEGORY_DAY_KEY = ["product_category", "day"]


def forecast_demand(
    sales: DataFrame, start_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast, baseline and actual units per category for `horizon` days from `start_date`.

    `sales` needs `product_category`, `order_date` and `quantity`. Only days before `start_date`
    are used for training.
    """
    day_offset = datediff("order_date", lit(start_date)).alias("day")
    daily = sales.groupBy("product_category", day_offset).agg(
        total("quantity").alias("units")
    )
    daily = materialize(daily)
    history = _densify_history(daily.where("day < 0"))
    seasonality = broadcast(_weekly_seasonality(history))
    recent_units = f"sum(if(day >= -{BASELINE_DAYS}, units, 0))"
    trends = (
        _with_trend(history.join(seasonality, "weekday", "left"))
        .groupBy("product_category")
        .agg(
            F.max("level").alias("level"),
            F.max("slope").alias("slope"),
            F.expr(f"{recent_units} / {BASELINE_DAYS} AS baseline_units"),
        )
    )
    return (
        _with_days(trends, 0, horizon - 1)
        .join(seasonality, "weekday", "left")
        .join(daily, _CATEGORY_DAY_KEY, "left")
        .select(
            "product_category",
            date_add(lit(start_date), "day").alias("forecast_day"),
            F.expr("coalesce(units, 0) AS actual_units"),
            "baseline_units",
            F.expr(
                "greatest((level + slope * day) * coalesce(factor, 1), 0) AS forecast_units"
            ),
        )
    )


def _with_days(df: DataFrame, first_offset: int, last_offset: int) -> DataFrame:
    exploded = df.selectExpr(
        "*", f"explode(sequence({first_offset}, {last_offset})) AS day"
    )
    return exploded.withColumn("weekday", pmod("day", 7))


def _densify_history(history: DataFrame) -> DataFrame:
    """Return a row per category and day since the first sale overall, filling gaps with 0 units."""
    (min_day,) = history.agg(F.min("day")).first()
    grid = _with_days(history.select("product_category").distinct(), min_day or -1, -1)
    return grid.join(history, _CATEGORY_DAY_KEY, "left").fillna(0, "units")


def _recency_weight(day_col: str) -> Column:
    return F.pow(2, col(day_col) / HALF_LIFE_DAYS)


def _with_weighted_median(
    df: DataFrame, key_col: str, value_col: str, weight: Column
) -> DataFrame:
    """Add `median`: the smallest value whose cumulative weight reaches half the group total."""
    window = Window.partitionBy(key_col)
    is_upper_half = 2 * F.sum(weight).over(window.orderBy(value_col)) >= F.sum(
        weight
    ).over(window)
    candidates = df.withColumn("median", when(is_upper_half, col(value_col)))
    return candidates.withColumn("median", F.min("median").over(window))


def _weekly_seasonality(history: DataFrame) -> DataFrame:
    """Return the seasonal factor for each weekday (at most seven rows).

    The factor is the weighted median ratio of daily units to their centered 7-day moving average.
    """
    ratios = (
        history.groupBy("day")
        .agg(F.sum("units").alias("units"))
        .selectExpr("*", "explode(sequence(day - 3, day + 3)) AS centre")
        .groupBy("centre")
        .agg(
            F.expr(
                "try_divide(max(units) FILTER (WHERE day = centre), avg(units)) AS ratio"
            ),
            median("units").alias("volume"),
            count("*").alias("days"),
        )
        .where("days = 7 AND ratio >= 0")
        .withColumn("weekday", pmod("centre", 7))
    )
    medians = _with_weighted_median(
        ratios, "weekday", "ratio", (F.abs("volume") + 1) * _recency_weight("centre")
    )
    return medians.groupBy("weekday").agg(F.max("median").alias("factor"))


def _with_trend(history: DataFrame) -> DataFrame:
    """Add `level` and `slope` per category, fitted by iteratively reweighted least squares (IRLS).

    The fit is initialized with the weighted median of the deseasonalized daily units.
    """
    deseasonalized = F.expr("try_divide(units, coalesce(factor, 1))")
    recency = when(deseasonalized.isNotNull(), _recency_weight("day"))
    df = history.withColumns(
        {"y": deseasonalized, "x": F.expr("double(day)"), "recency": recency}
    )
    df = _with_weighted_median(df, "product_category", "y", col("recency"))
    df = df.withColumns({"level": coalesce("median", lit(0.0)), "slope": lit(0.0)})

    def weighted_mean(expr: str) -> Column:
        over_clause = "OVER (PARTITION BY product_category)"
        return F.expr(
            f"try_divide(sum(weight * {expr}) {over_clause}, sum(weight) {over_clause})"
        )

    clamped_residual = (
        f"greatest(abs(y - level - slope * x), {_RESIDUAL_THRESHOLD} * median, 1)"
    )
    variance = "(mean_xx - mean_x * mean_x)"
    slope = f"if({variance} > 1e-9, (mean_xy - mean_x * mean_y) / {variance}, 0)"
    means = {
        f"mean_{term}": weighted_mean(" * ".join(term))
        for term in ("x", "y", "xx", "xy")
    }
    for _ in range(_IRLS_ITERATIONS):
        df = df.withColumn(
            "weight", F.expr(f"recency / {clamped_residual}")
        ).withColumns(means)
        df = df.withColumn("slope", F.expr(slope))
        df = df.withColumn("level", F.expr("coalesce(mean_y - slope * mean_x, 0)"))
    return df
