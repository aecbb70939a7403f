"""Connected components of a large graph.

Alternating *large-star* and *small-star* steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) turn each component into a star rooted at its minimum node id. The number of
iterations is logarithmic in component size, even for long chains. Before each iteration, every
task also contracts its local edges, which greatly reduces the number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillstream.operators.joins import lookup_join
from tillstream.storage.scratch import materialize


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node id in its component.

    `graph_df` is an edge list with two bigint columns. Each iteration is materialized to shared
    storage, so losing an executor requires recomputing at most part of one iteration.
    """
    src, dst = graph_df.columns
    edges_df = graph_df.where(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )
    while True:
        edges_df = materialize(_contract_batches(edges_df).distinct())
        if _is_forest_of_stars(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _min_neighbours(edges_df: DataFrame, key: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(key)).agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df, "root"), "root")
    return joined_df.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df, "node"), "node", "inner"
    )
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, has_root)"
    )
    nodes_df = endpoints_df.groupBy("id").agg(
        expr("any(has_root) AND count(*) > 1 AS is_tangled")
    )
    return nodes_df.where("is_tangled").isEmpty()


def _contract_batches(edges_df: DataFrame) -> DataFrame:
    """Contract the edges in each Arrow batch into one star per local component."""

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoint_ids = np.concatenate(
                [column.to_numpy() for column in batch.columns]
            )
            ids, inverse_indices = np.unique(endpoint_ids, return_inverse=True)
            endpoints = inverse_indices.reshape(2, -1)
            node_indices = np.arange(len(ids))
            roots = node_indices.copy()
            while (roots[endpoints[0]] != roots[endpoints[1]]).any():
                np.minimum.at(
                    roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            is_leaf = roots != node_indices
            yield pa.record_batch(
                [ids[is_leaf], ids[roots[is_leaf]]], names=["node", "root"]
            )

    return edges_df.mapInArrow(contract_to_stars, "node bigint, root bigint")
