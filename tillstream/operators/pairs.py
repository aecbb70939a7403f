"""Exact counts of the item pairs that co-occur in at least a given number of baskets.

Enumerating all pairs in a basket is quadratic in its size. Three exact optimizations avoid that:

1. Items below the minimum support cannot be in a frequent pair and are filtered out.
2. A frequent pair shares a basket outside both items' `min_support - 1` largest baskets (prefix
   filtering; Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).
   Those large baskets are deferred: they generate no candidates and are only probed for known ones.
3. The rest of a large basket is split into tiles of bounded size, distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    struct,
)

from tillstream.operators.joins import lookup_join
from tillstream.storage.scratch import materialize

LARGE_BASKET_THRESHOLD = 128

_PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the frequent pairs (`item_a` < `item_b`) with their co-occurrence count, `baskets`.

    `basket_items` must have distinct (`basket`, `item`) rows and is read several times.
    `size_threshold`, above which a basket counts as large, affects only performance.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .where(col("count") >= min_support)
        .select("item")
    )
    basket_sizes = (
        basket_items.groupBy("basket").agg(count("*").alias("size")).where("size > 1")
    )
    eligible_items = lookup_join(basket_items, frequent_items, "item", "left_semi")
    items = materialize(lookup_join(eligible_items, basket_sizes, "basket", "inner"))

    large_basket_items = items.where(col("size") > size_threshold)
    if large_basket_items.isEmpty():
        pair_counts = _count_pairs(items, size_threshold)
    else:
        size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
        ranked = large_basket_items.withColumn("rank", row_number().over(size_window))
        deferred = materialize(
            ranked.where(col("rank") < min_support).select("basket", "item")
        )
        prefix_items = items.join(deferred, ["basket", "item"], "left_anti")
        pair_counts = _add_deferred_counts(
            _count_pairs(prefix_items, size_threshold), deferred, large_basket_items
        )
    return pair_counts.where(col("baskets") >= min_support)


def _count_pairs(basket_items: DataFrame, bucket_size: int) -> DataFrame:
    """Count pairs by hashing each basket's items into buckets, with one tile per bucket pair."""
    return (
        basket_items.selectExpr(
            "basket", "item", f"ceil(size / {bucket_size}) AS parts"
        )
        .selectExpr(
            "*",
            "pmod(hash(item), parts) AS part",
            "explode(sequence(0, parts - 1)) AS to",
        )
        .selectExpr("*", "least(part, to) AS low", "greatest(part, to) AS high")
        .groupBy("basket", "low", "high")
        .agg(collect_list(struct("item", "part")).alias("tile"))
        .selectExpr("low = high AS is_one_part", "tile", "explode(tile) AS a")
        .selectExpr("is_one_part", "a", "explode(tile) AS b")
        .where("a.item < b.item AND (is_one_part OR a.part != b.part)")
        .groupBy(col("a.item").alias("item_a"), col("b.item").alias("item_b"))
        .agg(count("*").alias("baskets"))
    )


def _add_deferred_counts(
    pairs: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Add to each pair's count the baskets deferred for one item that also contain the other."""
    deferred_by_item = deferred.groupBy("item").agg(
        collect_list("basket").alias("aside")
    )
    for column in _PAIR_COLUMNS:
        pairs = lookup_join(
            pairs,
            deferred_by_item.selectExpr(f"item AS {column}", f"aside AS of_{column}"),
            column,
        )
    baskets_a, baskets_b = (
        f"coalesce(of_{column}, array())" for column in _PAIR_COLUMNS
    )
    probes = pairs.selectExpr(
        *_PAIR_COLUMNS,
        "baskets",
        "of_item_a",
        f"explode_outer(array_union({baskets_a}, {baskets_b})) AS basket",
    ).withColumn("item", expr("if(array_contains(of_item_a, basket), item_b, item_a)"))
    return (
        probes.join(basket_items, ["basket", "item"], "left")
        .groupBy(*_PAIR_COLUMNS)
        .agg(expr("max(baskets) + count(size) AS baskets"))
    )
