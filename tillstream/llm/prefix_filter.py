"""Exact prefix filter that partitions sets into candidate groups for a similarity join.

Elements are ordered globally from rarest to most frequent. An element's suffix length in a set (the
`reach` column) is the number of elements from that position to the end. The overlap of two sets is
bounded by the suffix length of their first shared element, so similar sets must share an element
with a long suffix (Xiao, Wang, Lin and Yu, 2008). Documents that share only common boilerplate do
not, because its elements sort last in each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc, explode, expr

from tillstream.llm.linking import components_to_groups, components
from tillstream.operators.joins import lookup_join
from tillstream.storage.scratch import materialize


def find_candidate_groups(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Group nodes so that any pair with Jaccard similarity >= `threshold_pct` shares a group.

    `sets` has `node` and its distinct bigint `elements`. Returns `group`, `node` and `rank`, the
    number of elements unique to that node. Nodes with no possible match are dropped.
    """
    sets = sets.selectExpr(
        "*", "xxhash64(elements) AS version", "bigint(size(elements)) AS size"
    )
    entries = (
        materialize(sets).withColumn("element", explode("elements")).drop("elements")
    )
    shared_elements = entries.groupBy("element").count().where("count > 1")
    frequency_window = Window.partitionBy("node", "version").orderBy(
        desc("count"), "element"
    )
    suffix_length = dense_rank().over(frequency_window).cast("bigint")
    entries = lookup_join(entries, shared_elements, "element", "inner").withColumn(
        "reach", suffix_length
    )
    prefixes = materialize(entries.where(f"100 * reach >= {threshold_pct} * size"))

    def overlap_condition(other_size_col: str) -> str:
        return f"{100 + threshold_pct} * reach >= {threshold_pct} * (size + {other_size_col})"

    # The smaller set of a matching pair also meets the overlap bound for a set of its own size.
    prefix_index = prefixes.where(overlap_condition("size")).groupBy("element")
    prefix_index = prefix_index.agg(
        F.min("size").alias("least_size"), F.min("node").alias("root")
    )
    edges = lookup_join(prefixes, prefix_index, "element", "inner").where(
        overlap_condition("least_size")
    )
    ranks = prefixes.groupBy("node").agg(expr("min(size - reach) AS rank"))
    return components_to_groups(
        components(edges.select("node", "root").distinct())
    ).join(ranks, "node")
