"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from tillstream.functions.aggregates import money_total
from tillstream.metrics.definitions import NOT_CANCELLED
from tillstream.session import run_concurrently
from tillstream.storage.scratch import materialize

NUM_SEGMENTS = 5
RFM_FEATURES = ("recency_days", "order_count", "order_value")

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def compute_rfm_features(order_facts: DataFrame) -> DataFrame:
    """Compute `RFM_FEATURES` per customer from non-cancelled orders that have an order date.

    Recency is relative to the latest of these orders across all customers.
    """
    orders = order_facts.where(NOT_CANCELLED).dropna(
        subset=["customer_id", "order_date"]
    )
    customers = materialize(
        orders.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_count"),
            money_total("order_amount").alias("order_value"),
        )
    )
    (latest_order_day,) = customers.agg(unix_date(F.max("last_order"))).first()
    recency = (lit(latest_order_day) - unix_date("last_order")).alias("recency_days")
    return customers.select("customer_id", recency, "order_count", "order_value")


def assign_segments(rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add `segment`, the index of the nearest cluster centroid.

    The model is fitted on all customers, with identical feature rows merged into a weighted point.
    """
    scaled_cols = _log_z_scores(rfm_df)
    if not scaled_cols:
        return rfm_df.withColumn("segment", lit(0))
    features = array_to_vector(array(*scaled_cols)).alias("features")
    train_df = materialize(
        rfm_df.groupBy(*RFM_FEATURES).count().select(features, "count")
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, tol=0.01, weightCol="count").fit(
            train_df
        )

    models = run_concurrently(rfm_df.sparkSession, fit, _SEEDS)
    best = min(models, key=lambda model: model.summary.trainingCost).setPredictionCol(
        "segment"
    )
    return best.transform(rfm_df.select("*", features)).drop("features")


def _log_z_scores(rfm_df: DataFrame) -> list[Column]:
    """Standardize each non-constant feature after a log transform to dampen very large accounts."""
    log_cols = [log1p(greatest(name, lit(0))) for name in RFM_FEATURES]
    stats = rfm_df.agg(*(struct(avg(x), stddev_pop(x)) for x in log_cols)).first()
    return [(x - mean) / stddev for x, (mean, stddev) in zip(log_cols, stats) if stddev]
