"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, treating nulls as earliest.

    Spark also applies the rank limit on the map side, so a hot key shuffles only one row per
    input task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked_df = df.withColumn("_rank", row_number().over(window))
    return ranked_df.where("_rank = 1").drop("_rank")
