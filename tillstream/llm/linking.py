"""Compute connected components of similar nodes within groups, without materializing all pairs.

Groups are partitioned into tiles of bounded size. A task compares the members of a tile that aren't
connected yet, and returns only a spanning forest. Each group's *pivot* member is replicated to all
its tiles, so one linear pass connects a large group of duplicates. Members outside their group's
largest component are then compared with all other members, tile by tile, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    count,
    max_by,
    min_by,
    struct,
)

from tillstream.llm.arrays import counts_to_offsets
from tillstream.llm.corpus import map_blocks
from tillstream.operators.components import connected_components
from tillstream.operators.joins import lookup_join
from tillstream.storage.scratch import materialize

# Takes the members' features and returns a vectorized similarity predicate over pairs of indices.
PairPredicate = Callable[
    [pa.StructArray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_LINKS_SCHEMA = "node bigint, root bigint"
_LINKS_PER_TASK = 500_000


def link_within_groups(
    members: DataFrame, features: DataFrame, test: PairPredicate
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `members` has the bigints `group` and `node`; `load`, the fraction of a tile that the node
    occupies; and `rank`, which is lowest for the best pivot. `features` has `node` and the columns
    that `test` uses to compare two nodes.
    """
    members = _with_tiles(members)
    roots = components(_link_within_tiles(_assign_pivot_tiles(members), features, test))
    multi_tile = members.where("tiles > 1")
    if multi_tile.isEmpty():
        return roots
    labelled = lookup_join(multi_tile, roots, "node").withColumn(
        "label", coalesce("root", "node")
    )
    disconnected_groups = materialize(_multi_component_groups(labelled))
    if disconnected_groups.isEmpty():
        return roots
    assignments = _assign_grid_tiles(
        lookup_join(labelled, disconnected_groups, "group", "inner")
    )
    return components(
        roots.unionByName(_link_within_tiles(assignments, features, test))
    )


def screen_groups(
    members: DataFrame, features: DataFrame, test: PairPredicate
) -> DataFrame:
    """Approximate `link_within_groups` in one pass by treating multi-tile groups as connected."""
    members = _with_tiles(members)
    edges = _link_within_tiles(
        _assign_pivot_tiles(members.where("tiles = 1")), features, test
    )
    return components(edges.union(members.where("tiles > 1").select("node", "pivot")))


def components(edges: DataFrame) -> DataFrame:
    """Compute connected components. Both `edges` and the result have `node` and `root` columns.

    Tiles emit many duplicate edges. Merging them within bounded partitions first reduces the number
    of global passes, and none are needed if there is only one partition.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [np.stack(batch.columns) for batch in batches]
        if endpoints:
            labels, nodes = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = _union_components(np.arange(len(labels)), *nodes.reshape(2, -1))
            yield pa.record_batch(
                list(_star_edges(labels, roots)), names=["node", "root"]
            )

    edges = materialize(edges)
    n_partitions = edges.count() // _LINKS_PER_TASK + 1
    star_edges = edges.repartition(n_partitions).mapInArrow(
        merge_partition, _LINKS_SCHEMA
    )
    return (
        connected_components(star_edges)
        if n_partitions > 1
        else materialize(star_edges)
    )


def components_to_groups(roots: DataFrame) -> DataFrame:
    """Convert components to rows of `group` and `node`, including the root nodes."""
    return roots.selectExpr(
        "root AS group", "explode(array(node, root)) AS node"
    ).distinct()


def _with_tiles(members: DataFrame) -> DataFrame:
    """Drop singleton groups and add each group's `pivot` and tile count (`tiles`) to its members."""
    groups = members.groupBy("group").agg(
        min_by("node", "rank").alias("pivot"),
        ceil(F.sum("load")).alias("tiles"),
        count("*").alias("size"),
    )
    groups = groups.where("size > 1").drop("size")
    return materialize(lookup_join(members.drop("rank"), groups, "group", "inner"))


def _link_within_tiles(
    assignments: DataFrame, features: DataFrame, test: PairPredicate
) -> DataFrame:
    member = struct("label", *(name for name in features.columns if name != "node"))
    tiles = lookup_join(assignments, features, "node", "inner").groupBy("group", "tile")
    tiles = tiles.agg(collect_list(member).alias("seats")).select("seats")
    return map_blocks(tiles, partial(_spanning_forest, test), _LINKS_SCHEMA)


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    tiles = "if(node = pivot, sequence(0L, tiles - 1), array(pmod(xxhash64(node, group), tiles)))"
    return members.selectExpr(
        "group", "node", "node AS label", f"explode({tiles}) AS tile"
    )


def _multi_component_groups(labelled: DataFrame) -> DataFrame:
    """Return disconnected groups with their largest component and the tile count of the others."""
    component_loads = labelled.groupBy("group", "label").agg(
        F.sum("load").alias("load")
    )
    groups = component_loads.groupBy("group").agg(
        count("*").alias("components"),
        max_by("label", "load").alias("main"),
        ceil(F.sum("load") - F.max("load")).alias("stray_tiles"),
    )
    return groups.where("components > 1")


def _assign_grid_tiles(labelled: DataFrame) -> DataFrame:
    """Assign members to a grid of tiles per group.

    Every member is replicated across one column, and those outside `main` also across one row.
    """
    row = "transform(sequence(0L, tiles - 1), x -> array(pmod(xxhash64(node), stray_tiles), x))"
    column = "transform(sequence(0L, stray_tiles - 1), y -> array(y, pmod(xxhash64(node), tiles)))"
    tiles = f"if(label = main, {column}, array_union({row}, {column}))"
    return labelled.selectExpr("group", "node", "label", f"explode({tiles}) AS tile")


def _spanning_forest(
    test: PairPredicate, tiles: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Link similar members of each tile at distance 1, 2, ..., skipping already connected pairs."""
    sizes = tiles["seats"].value_lengths().to_numpy()
    members = tiles["seats"].flatten()
    labels, nodes = np.unique(members.field("label").to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    are_similar = test(members)
    tile_ends = np.repeat(counts_to_offsets(sizes)[1:], sizes)
    active = np.arange(len(members))
    for distance in range(1, sizes.max()):
        active = active[active + distance < tile_ends[active]]
        candidates = active[roots[nodes[active]] != roots[nodes[active + distance]]]
        if len(candidates):
            matched = candidates[are_similar(candidates, candidates + distance)]
            roots = _union_components(roots, nodes[matched], nodes[matched + distance])
    return _star_edges(labels, roots)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the edges. `roots` maps each node to its smallest reachable node."""
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _star_edges(labels: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_leaf = roots != np.arange(len(roots))
    return labels[is_leaf], labels[roots[is_leaf]]
