"""Order cancellation risk model: logistic regression on features known at order time.

All features are low-cardinality, so identical examples are aggregated into counts before training.
The optimizer then iterates over a few thousand weighted rows, regardless of order volume.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor, isnotnull, lit

from tillstream.functions.literals import literal_rows
from tillstream.functions.times import utc_hour, whole_seconds_between
from tillstream.operators.joins import lookup_join
from tillstream.operators.unions import union_all
from tillstream.storage.scratch import materialize

# Bucket boundaries for customer account age, in days.
TENURE_BANDS = (1, 7, 30, 90, 365)

FEATURES = ("log_amount", "has_amount", "time_of_day", "tenure_band", "country")


def order_features(order_facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute `FEATURES` and the label for each order. Missing values get their own category."""
    customer_attrs = customers.select(
        "customer_id", "country_name", "customer_created_at"
    )
    tenure_days = (
        whole_seconds_between("customer_created_at", "order_placed_at") / 86_400
    )
    tenure_band = sum((tenure_days >= days).cast("int") for days in TENURE_BANDS)
    return lookup_join(order_facts, customer_attrs, "customer_id").select(
        "order_id",
        "order_date",
        expr("is_cancelled IS TRUE AS is_cancelled"),
        expr("round(4 * log1p(greatest(order_amount, 0))) / 4 AS log_amount"),
        isnotnull("order_amount").alias("has_amount"),
        _to_category(floor(utc_hour("order_placed_at") / 3)).alias("time_of_day"),
        _to_category(tenure_band).alias("tenure_band"),
        _to_category(col("country_name")).alias("country"),
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit the model on the output of `order_features`."""
    counts = examples.groupBy(*FEATURES, expr("double(is_cancelled) AS label")).count()
    # Add one featureless pseudo-observation per class so the fit is defined if a class is absent.
    prior = [{"label": 0.0, "count": 1}, {"label": 1.0, "count": 1}]
    prior_df = literal_rows(examples.sparkSession, prior, "label double, count bigint")
    train_df = materialize(union_all([counts, prior_df]).hint("rebalance"))
    stages = [
        FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=4096),
        LogisticRegression(weightCol="count", regParam=0.001, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return `cancel_probability` and the actual label for each row of `order_features`."""
    probability = vector_to_array(col("probability"))[1].alias("cancel_probability")
    return model.transform(examples).select("order_id", "is_cancelled", probability)


def _to_category(value: Column) -> Column:
    return coalesce(value.cast("string"), lit("unknown"))
