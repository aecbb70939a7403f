"""ML jobs that train on the Bronze CDC logs in a landing directory.

`split_day` is the train/test cutoff: models train on earlier days and predict from that day on.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.learning import cancellation
from tillstream.learning.demand import forecast_demand
from tillstream.learning.recommendations import recommend
from tillstream.learning.segments import assign_segments, compute_rfm_features
from tillstream.metrics.definitions import NOT_CANCELLED
from tillstream.operators.joins import lookup_join
from tillstream.plans.models import Tables, load_landing_tables
from tillstream.storage.scratch import materialize
from tillstream.storage.store import Store

CANCELLATION_MODEL = "cancellation_model"


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    split_day: date = date(2024, 3, 15),
) -> DataFrame:
    """Train and save the cancellation model, then score the holdout orders with it.

    The model path is published to the store at `out` under the `cancellation_model` key of `notes`.
    """
    tables = load_landing_tables(spark, data_dir)
    draft = Store(spark, out).draft()
    orders = materialize(
        cancellation.order_features(tables["fct_orders"], tables["dim_customers"])
    )
    is_train = col("order_date") < split_day

    model_path = draft.store.files.url(f"{CANCELLATION_MODEL}/{uuid4().hex}")
    cancellation.train(orders.where(is_train)).save(model_path)
    draft.notes[CANCELLATION_MODEL] = model_path
    draft.publish()
    return cancellation.score(PipelineModel.load(model_path), orders.where(~is_train))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return assign_segments(
        compute_rfm_features(load_landing_tables(spark, data_dir)["fct_orders"])
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, split_day: date = date(2024, 3, 22)
) -> DataFrame:
    """Recommend to each customer ten products that they haven't bought yet."""
    sales = _sales(load_landing_tables(spark, data_dir)).where(
        "customer_id IS NOT NULL"
    )
    return recommend(sales.where(col("order_date") < split_day))


def category_demand_forecast(
    spark: SparkSession, data_dir: str, split_day: date = date(2024, 3, 22)
) -> DataFrame:
    """Forecast two weeks of daily units per category, alongside a baseline and actuals."""
    sales = _sales(load_landing_tables(spark, data_dir)).where(
        "product_category IS NOT NULL"
    )
    return forecast_demand(sales, split_day)


def _sales(tables: Tables) -> DataFrame:
    """Return items of non-cancelled orders with an order date, joined to their current category."""
    order_items = tables["fct_order_items"].where(
        f"{NOT_CANCELLED} AND order_date IS NOT NULL"
    )
    categories = tables["dim_products"].select("product_id", "product_category")
    return lookup_join(order_items, categories, "product_id", "inner")
