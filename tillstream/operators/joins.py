"""Joins from a large table with skewed foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from tillstream.operators.sequences import (
    last_non_null_before,
    with_preceding_aggregates,
    slice_hot_keys,
)
from tillstream.operators.unions import union_all

MAX_BROADCAST_BYTES = 64 * 2**20


def fits_broadcast(dimension: DataFrame) -> bool:
    """Whether a flat table's values, measured now, are few enough to send to every executor."""
    sizes = (
        f"8L + coalesce(octet_length({name}), 0)" if data_type == "string" else "8L"
        for name, data_type in dimension.dtypes
    )
    return (
        dimension.selectExpr(f"sum({' + '.join(sizes)})").first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join many facts to one dimension row on an integer or text key, however skewed they are.

    Adaptive execution broadcasts the dimension if it measures it to be small, and otherwise splits
    a hot key's facts between tasks. It can split only if both sides come straight from a shuffle
    and nothing later relies on the join's partitioning. A dimension that was just deduplicated by
    its key would skip that shuffle. Comparing a one-to-one function of the keys prevents that.
    """
    is_text = dict(dimension.dtypes)[key] == "string"
    image = "CAST({} AS binary)" if is_text else "~{}"
    condition = f"{image.format(key)} = {image.format('_lookup_key')}"
    renamed = dimension.withColumnRenamed(key, "_lookup_key")
    return facts.join(renamed, expr(condition), how).drop("_lookup_key")


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, at: str, order: Sequence[str]
) -> DataFrame:
    """Give each fact the last version of its key that isn't later than the fact's time `at`.

    `order` sorts a key's versions and begins with their time. The versions' other columns are
    added to the facts, as nulls if nothing matches. Both inputs are merged into one timeline, so
    the work is linear even for a key with many rows in each. They are read more than once.
    """
    values = [name for name in versions.columns if name not in (key, *order)]
    version_rows = versions.where(isnotnull(key)).select(
        key,
        col(order[0]).alias("_at"),
        lit(False).alias("_is_fact"),
        struct(*order).alias("_order"),
        struct(*values).alias("_version"),
    )
    matchable = isnotnull(key) & isnotnull(at)
    fact_rows = facts.where(matchable).withColumns(
        {"_at": col(at), "_is_fact": lit(True)}
    )

    timeline_order = ["_at", "_is_fact", "_order"]
    timeline = slice_hot_keys(union_all([version_rows, fact_rows]), key, timeline_order)
    matched = with_preceding_aggregates(
        timeline, [key], timeline_order, _match=last_non_null_before("_version")
    )
    return union_all(
        [
            matched.where("_is_fact").select(*facts.columns, "_match.*"),
            facts.where(~matchable),
        ]
    )
