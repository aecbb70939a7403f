"""Product recommendations based on each customer's category affinity.

The model is a mixture: a customer picks a category in proportion to their earlier purchases,
smoothed toward the global distribution, and then a product by its popularity within the category.

To avoid scoring the full catalog for each customer, products are ranked by popularity within
scopes (the `shelf` column): one per category and one global. If a customer has bought `n` products
in a scope, its ten best unpurchased products are among the top `n + 10`. These candidates
therefore contain the exact top ten, and their count is linear in the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from tillstream.operators.joins import lookup_join
from tillstream.operators.sequences import (
    with_preceding_aggregates,
    slice_hot_keys,
    sum_before,
)
from tillstream.operators.unions import union_all
from tillstream.storage.scratch import materialize

NUM_RECOMMENDATIONS = 10

# Smoothing strength: the global category distribution counts as this many customer purchases.
PRIOR_PURCHASES = 4

_GLOBAL_SCOPE = "shop"
_RANKS_PER_CHUNK = 1_000


def recommend(sales: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each customer's `top_k` products among those purchased only by other customers.

    `sales` needs `customer_id`, `product_id` and `product_category`.
    """
    interactions = sales.select("customer_id", "product_id", "product_category")
    purchases = materialize(interactions.distinct())
    scopes = f"array('{_GLOBAL_SCOPE}', concat_ws(':', 'category', product_category))"
    scoped_df = purchases.selectExpr(
        "customer_id", "product_id", f"explode({scopes}) AS shelf"
    )

    category_affinity = f"if(shelf = '{_GLOBAL_SCOPE}', 0, owned / shelf_purchases)"
    global_prior = lit(PRIOR_PURCHASES / max(purchases.count(), 1))
    score = col("buyers") * (expr(category_affinity) + global_prior)
    candidates = (
        _candidate_ranks(scoped_df, top_k)
        .join(_rank_products_by_popularity(scoped_df), ["shelf", "place"])
        .select("customer_id", "product_id", score.alias("score"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        union_all(
            [
                candidates,
                purchases.selectExpr("customer_id", "product_id", "true AS is_own"),
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("is_own").alias("is_own"))
        .where("is_own IS NULL")
        .withColumn("recommendation_rank", row_number().over(rank_window))
        .where(col("recommendation_rank") <= top_k)
        .select("customer_id", "recommendation_rank", "product_id", "score")
    )


def _rank_products_by_popularity(scoped_df: DataFrame) -> DataFrame:
    """Return each product's zero-based rank (`place`) per scope, by `buyers` descending."""
    order_by = ["rarity", "product_id"]
    buyer_counts = scoped_df.groupBy("shelf", "product_id").agg(
        count("*").alias("buyers")
    )
    products = materialize(buyer_counts).withColumn("rarity", -col("buyers"))
    sliced = slice_hot_keys(products, "shelf", order_by)
    ranked = with_preceding_aggregates(
        sliced, ["shelf"], order_by, place=sum_before(lit(1))
    ).fillna(0, ["place"])
    scope_totals = products.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_purchases")
    )
    return lookup_join(ranked, scope_totals, "shelf", "inner")


def _candidate_ranks(scoped_df: DataFrame, top_k: int) -> DataFrame:
    """Generate the popularity ranks to score for each customer and scope.

    Ranks are exploded in chunks so that very large accounts don't produce oversized arrays.
    """
    max_rank = f"owned + {top_k - 1}"
    return (
        scoped_df.groupBy("customer_id", "shelf")
        .agg(count("*").alias("owned"))
        .selectExpr(
            "*", f"explode(sequence(0L, {max_rank}, {_RANKS_PER_CHUNK}L)) AS start"
        )
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_RANKS_PER_CHUNK - 1}, {max_rank}))) AS place",
        )
    )
