"""Point-in-time product pricing and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from tillstream.entities import EVENT_ORDER
from tillstream.metrics.definitions import NOT_CANCELLED
from tillstream.operators.joins import as_of_join, lookup_join
from tillstream.operators.pairs import frequent_pairs
from tillstream.storage.scratch import materialize

MINIMUM_SHARED_ORDERS = 3


def item_price_at_order_time(items: DataFrame, products_log: DataFrame) -> DataFrame:
    """Join each current item to its product's list price as of the item's creation time."""
    paid_prices = materialize(
        items.select("order_item_id", "product_id", "unit_price", "created_at")
    )
    price_history = products_log.selectExpr(
        "product_id",
        "if(operation = 'd', NULL, unit_price) AS list_price",
        "if(operation = 'd', NULL, source_event_at) AS priced_at",
        *EVENT_ORDER,
    )
    return as_of_join(
        paid_prices, price_history, "product_id", "created_at", EVENT_ORDER
    ).selectExpr(
        "order_item_id",
        "product_id",
        "unit_price",
        "list_price",
        "priced_at",
        "list_price - unit_price AS discount",
    )


def products_bought_together(
    item_facts: DataFrame, min_orders: int = MINIMUM_SHARED_ORDERS
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` non-cancelled orders.

    `lift` is the ratio of observed co-occurrence to that expected if the two were independent.
    """
    sold_items = item_facts.where(f"{NOT_CANCELLED} AND product_id IS NOT NULL")
    order_lines = sold_items.selectExpr("order_id AS basket", "product_id AS item")
    basket_items = materialize(order_lines.distinct())
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count()

    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        product_col = f"product_{side}"
        pairs = lookup_join(
            pairs, item_counts.toDF(product_col, f"orders_{side}"), product_col, "inner"
        )
    return pairs.withColumn(
        "lift", expr("pair_orders / orders_a / orders_b") * basket_count
    )
